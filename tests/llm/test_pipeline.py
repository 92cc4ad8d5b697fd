"""The corpus pipeline on small documents, all made up for these tests."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline

WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "rn st lk mp nd ve ss".split()]
SCHEMA = "doc_id long, text string, source string, digest string, own_id int, score double"


def prose(seed: int) -> str:
    words = np.random.default_rng(seed).choice(WORDS, 120).tolist()
    return " ".join(w + "." * (k % 9 == 8) for k, w in enumerate(words))


def junk(seed: int) -> str:
    return "$$$ 777 CLICK " * (40 + seed % 7) + str(seed)


ITEM = prose(1).split()[10:40]
GOOD = {k: prose(k) for k in range(100, 160)}
ODD = [
    (None, prose(201)), (None, prose(202)), (None, junk(203)),  # no id
    (300, prose(300)), (300, prose(300)), (300, prose(300)),  # repeated rows
    (301, prose(301)), (301, junk(301)),  # one id, two fates
    (302, prose(302)), (303, "  " + prose(302).replace(" ", "\n")), (None, prose(302)),  # equal texts
    (304, prose(304) + " " + " ".join(ITEM)), (None, " ".join(ITEM) + " " + prose(305)),  # a test item
]
KEPT = [(None, prose(201)), (None, prose(202)), (300, prose(300)), (301, prose(301)), (302, prose(302))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    bad = {k: junk(k) for k in range(400, 460)}
    labels = [(k, 1) for k in GOOD] + [(k, 0) for k in bad] + [(None, 1), (400, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    items = [(1, " ".join(ITEM)), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    rows = [(k, t, None, "clash", 7, 0.5) for k, t in [*GOOD.items(), *bad.items(), *ODD]]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def test_stages_decide_on_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
    got = Counter((r.doc_id, r.text) for r in docs.collect())
    assert got == Counter([*GOOD.items(), *KEPT])


def test_whole_run(spark, folder):
    got = corpus_pipeline.run(spark, folder)
    assert Counter(r.doc_id for r in got.collect()) == Counter([*GOOD, *(k for k, _ in KEPT)])
    assert got.where("n_tokens = 0 OR NOT round_trip").isEmpty()


def test_empty_table_and_null_texts(spark, folder):
    docs = spark.createDataFrame([(1, None, "a", "b", 1, 0.0), (2, "", "a", "b", 1, 0.0)], SCHEMA)
    for of, most in ((docs.limit(0), 0), (docs, 1)):
        for _, stage in corpus_pipeline.STAGES[1:]:
            of = stage(spark, of, folder).checkpoint()
        assert of.count() == most
    assert corpus_pipeline.keep_good(spark, docs.limit(0), folder).isEmpty()
