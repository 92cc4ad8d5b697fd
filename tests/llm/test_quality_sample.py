"""Which labelled documents the quality model is fitted to."""

from pyspark.sql import functions as F

from rivulet.llm import quality


def test_fit_takes_the_smallest_hashes(spark, monkeypatch):
    taken = []
    monkeypatch.setattr(quality.gam, "fit", lambda x, y: taken.append(sorted(x[:, 0].astype(int).tolist())))
    width = len(quality.FEATURES)
    featured = spark.range(4000).select(F.col("id").alias("doc_id"), F.array_repeat(F.col("id").cast("double"), width).alias("x"))
    labels = spark.range(4000).selectExpr("id AS doc_id", "int(id % 2) AS quality")
    usable = featured.where(quality.crc_remainder(F.col("doc_id"), quality.FOLDS) != quality.HELD_OUT_FOLD)
    hashed = sorted((r.h, r.doc_id) for r in usable.select("doc_id", F.xxhash64("doc_id").alias("h")).collect())
    for rows in (100, 10_000):
        quality.fit_quality(featured, labels, rows)
        assert taken[-1] == sorted(doc_id for _, doc_id in hashed[:rows])
