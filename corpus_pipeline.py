"""A corpus pipeline: quality filter, exact and near duplicates, test items, piece encoding.

``STAGES`` lists the stages in order. Each takes (spark, docs, folder), where
``docs`` is what the stage before kept and ``folder`` holds the tables that the
stage looks things up in. ``run`` writes every stage's result to the shared work
folder and reads it again for the next one.

Stages decide on rows, not on ids: of rows that repeat both id and text one stays,
a row without an id can be dropped like any other, and of two texts with one id
each has its own fate. Null texts count as empty. Columns other than doc_id and
text pass through, whatever their names. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import read_columns, saved
from rivulet.llm.decontamination import contaminated
from rivulet.llm.exact_dedup import deduplicate, new_index
from rivulet.llm.piece_encoding import encode_pieces, read_model
from rivulet.llm.quality import score_quality
from rivulet.llm.simhash_dedup import near_duplicate_groups


class Rows:
    """The rows of ``docs``, each with an id of its own, by which a stage decides.

    That is doc_id where no row lacks or shares one. Otherwise the rows are
    numbered in the order of doc_id, nulls last, and saved with their numbers.
    """

    def __init__(self, docs: DataFrame):
        self.columns, self.own = docs.columns, "own_id"
        while self.own in docs.columns:
            self.own += "_"
        self.known = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty()
        if self.known:
            self.rows = docs.withColumn(self.own, F.col("doc_id"))
        else:
            read = docs.withColumn(self.own, F.monotonically_increasing_id())
            ordered = read.repartitionByRange(F.col("doc_id").asc_nulls_last(), self.own).sortWithinPartitions(
                F.col("doc_id").asc_nulls_last(), self.own)
            self.rows = saved(ordered.withColumn(self.own, F.monotonically_increasing_id()), "numbered-documents")

    def texts(self) -> DataFrame:
        """(doc_id, text) with each row's own id as doc_id."""
        return self.rows.select(F.col(self.own).alias("doc_id"), "text")

    def labels(self, labels: DataFrame) -> DataFrame:
        """``labels`` with the own ids of the rows that they belong to."""
        if self.known:
            return labels
        own = self.rows.select("doc_id", self.own).join(labels, "doc_id")
        return own.drop("doc_id").withColumnRenamed(self.own, "doc_id")

    def without(self, dropped: DataFrame) -> DataFrame:
        """The rows less those with an own id among the doc_ids of ``dropped``, with the columns they came with."""
        ids = dropped.select(F.col("doc_id").alias(self.own)).distinct()
        return self.rows.join(ids, self.own, "left_anti").select(self.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model accepts."""
    rows = Rows(docs)
    labels = rows.labels(read_columns(spark, folder, "labels", "doc_id", "quality"))
    return rows.without(score_quality(rows.texts(), labels).where("predicted = 0"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, the one with the smallest doc_id."""
    rows = Rows(docs)
    return rows.without(deduplicate(rows.texts(), new_index(spark)).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id."""
    rows = Rows(docs)
    return rows.without(near_duplicate_groups(rows.texts()).where("doc_id <> component_id"))


def drop_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows = Rows(docs)
    return rows.without(contaminated(rows.texts(), read_columns(spark, folder, "benchmark", "item_id", "text")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are left, as piece ids."""
    return encode_pieces(docs, read_model())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("simhash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_test_items),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
