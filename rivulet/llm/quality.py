"""Quality scores of documents from an additive model over features of the whole text.

The model (see ``gam``) is fitted to labelled documents outside the held-out
quarter and then applied to every document. Only features of the text enter a
score; language, source and id do not. Null and empty texts have features like
any other text (all zero) and get a score. Labels without a quality are left
out; if there are none at all, nothing speaks against a document and every
score is near 1.
"""

from __future__ import annotations

import zlib
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import gam
from rivulet.llm.common import crc_remainder, map_arrow, read_columns, saved

# At most so many labelled documents are used for fitting, those with the smallest hashes.
FIT_ROWS = 20_000
FOLDS, HELD_OUT_FOLD = 4, 2
ACCEPT_FROM = 0.7
PLAIN = bytes(range(128, 256)) + b" \t\n\r\v\fabcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ.,'\"-:;()?"

FEATURES = ["log_words", "distinct_share", "repeated_next", "top_share", "word_length", "upper_share", "letter_share",
            "digit_share", "symbol_share", "sentence_share", "repeated_lines", "packed_share"]


def features(text: str | None) -> list[float]:
    """The features named in ``FEATURES``."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    data = text.encode("utf-8", "surrogatepass")
    n, lines = len(words), [line for line in text.split("\n") if line.strip()]
    return [
        float(np.log1p(n)),
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        Counter(words).most_common(1)[0][1] / n,
        sum(map(len, words)) / n,
        sum(map(str.isupper, words)) / n,
        sum(map(str.isalpha, words)) / n,
        sum(map(data.count, b"0123456789")) / len(data),
        len(data.translate(None, PLAIN)) / len(data),
        sum(map(text.count, ".!?")) / n,
        1 - len(set(lines)) / len(lines),
        len(zlib.compress(data, 1)) / len(data),
    ]


def text_features(docs: DataFrame) -> DataFrame:
    """(doc_id, x) with the features of each text."""

    def each(batches):
        for batch in batches:
            rows = [features(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "x"])

    return map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), each, "doc_id long, x array<double>")


def fit_quality(featured: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> gam.AdditiveModel:
    """Fit to at most ``fit_rows`` labelled documents that aren't held out."""
    known = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
    usable = featured.where(crc_remainder(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD).join(known, "doc_id")
    # Hashes are spread evenly, so those below this bound hold the smallest ones and hardly more.
    share = (fit_rows + 10 * fit_rows ** 0.5) / max(usable.count(), 1)
    if share < 1:
        usable = usable.where(F.xxhash64("doc_id") < int(share * 2 ** 64) - 2 ** 63)
    rows = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows).select("x", "quality").collect()
    x = np.array([r.x for r in rows], float).reshape(len(rows), len(FEATURES))
    return gam.fit(x, np.array([r.quality for r in rows], float))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text), learnt from ``labels``."""
    featured = saved(text_features(docs), "text-features")
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(featured, labels))

    def each(batches):
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.value.score(x))], names=["doc_id", "score"])

    return map_arrow(featured, each, "doc_id long, score double").select(
        "doc_id", F.coalesce(crc_remainder(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted"))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    return score_quality(read_columns(spark, folder, "documents", "doc_id", "text"),
                         read_columns(spark, folder, "labels", "doc_id", "quality"))
