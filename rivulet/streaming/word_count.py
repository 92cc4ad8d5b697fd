"""Continuously updated word counts over the stored word tuples.

Word tuples carry no time, so a replayed tuple (same seq) can arrive in any
later micro-batch. Deduplication therefore keeps every seen seq in Spark's
state store (use the RocksDB provider for large state), and the count is a
streaming aggregation in update mode. Each micro-batch writes the words whose
counts changed to ``batch=<id>``; the result table is, per word, the row of
the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.streaming.common import read_batches, write_batch


def running_counts(tuples: DataFrame) -> DataFrame:
    """Stream of (word, cnt) updates: count(word) over tuples, each seq once."""
    return tuples.dropDuplicates(["seq"]).groupBy("word").agg(F.count("word").alias("cnt"))


class CountUpdates:
    """``foreachBatch`` handler appending each batch's updated counts."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("at_batch", F.lit(int(batch_id)).cast("long")), self.out_dir, batch_id)


def result_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """(word, cnt): the latest count of every word."""
    updates = read_batches(spark, out_dir, "word string, cnt bigint, at_batch bigint")
    return updates.groupBy("word").agg(F.max_by("cnt", "at_batch").alias("cnt"))
