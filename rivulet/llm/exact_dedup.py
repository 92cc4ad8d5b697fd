"""Exact duplicates, found through a persistent index of text digests.

The index is a table of (digest, keep_id) rows, bucketed and sorted by digest.
A batch of documents is reduced to one row per digest, anti-joined with the
index by a sort-merge join, and what is new is appended. Only digests are
shuffled, never texts, and everything runs as built-in Spark expressions.

Texts are equal when they are identical after every run of ASCII white space
becomes one space. A null text counts as empty. Within a batch the smallest
doc_id of a group stays; a text that an earlier batch brought keeps that id.
A null doc_id stays only in a group without any other id. Rows that repeat
both id and text are all marked alike. An empty input gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import read_columns, saved
from rivulet.session import new_run_dir

# A digest shared by at least this part of the rows is joined by broadcast; there are at most so many.
HOT_SHARES = 1000


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 after white-space runs became one space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def stored_buckets(spark: SparkSession, path: str) -> int | None:
    """The number of buckets of the index in ``path``, which its folder is named after; None without an index."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return next((int(n.removeprefix("buckets-")) for n in names if n.startswith("buckets-")), None)


class DigestIndex:
    """A table of known digests in ``path``; reopening the same path continues it.

    ``buckets`` counts for a new index only, since all its files must agree.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark = spark
        self.buckets = buckets = stored_buckets(spark, path) or buckets
        self.name = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}/buckets-{buckets}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def append_new(self, groups: DataFrame) -> None:
        """Add the digests of ``groups`` (digest, first_id; one row each) that are not known yet."""
        new = groups.hint("merge").join(self.rows(), "digest", "left_anti")
        new = new.repartition(self.buckets, "digest").select("digest", F.col("first_id").alias("keep_id"))
        new.write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Enter ``docs`` (doc_id, text) into the index; one row per document tells whether it stays."""
    digests = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest")),
                    "digests")
    groups = saved(digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("group_size")),
                   "digest-groups")
    index.append_new(groups)
    kept = saved(groups.hint("merge").join(index.rows(), "digest").select("digest", "keep_id", "group_size"), "digest-kept")

    # Digests with very many copies meet their rows by broadcast, the others by a shuffle.
    hot = kept.where(F.col("group_size") * HOT_SHARES >= max(digests.count(), 1))
    cold = kept.join(F.broadcast(hot.select("digest")), "digest", "left_anti")
    rare = digests.join(F.broadcast(hot.select("digest")), "digest", "left_anti")
    return (
        digests.join(F.broadcast(hot), "digest").unionByName(rare.join(cold, "digest"))
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                F.lower(F.hex("digest")).alias("text_sha256"))
    )


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a fresh folder, with as many buckets as shuffles have partitions."""
    return DigestIndex(spark, new_run_dir(spark, "digest-index"), int(spark.conf.get("spark.sql.shuffle.partitions")))


def run_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id of the copy that stays."""
    return deduplicate(read_columns(spark, folder, "documents", "doc_id", "text"), new_index(spark))
