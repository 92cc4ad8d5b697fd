"""The person table: uncompressed ORC, partitioned by age, optionally bucketed by id.

Rows are written first and become visible when their commit is entered in the
commit log, table ``<name>_commits``. A log entry makes one whole commit visible,
so readers never see part of one. Any number of commits can be written together,
and a stop can fall between any two of them. Commits that are in the log are not
written again. What a stopped writer left outside the log stays invisible.

Frequent commits leave many small files. ``compact`` merges those of an age into
one file per bucket in a new folder, and then points the partition there.

Readers see the table's columns (id, name, sex, age).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.records import DEMO_COLUMNS

BUCKETS = 3
ROWS_PER_COMMIT = 20
ENTRY = ["write_id", "commit_no"]


def create_table(spark: SparkSession, name: str, location: str, buckets: int | None = BUCKETS) -> None:
    """Create the table at ``location`` and its commit log beside it if they do not exist."""
    cols = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in DEMO_COLUMNS.fields)
    clustered = f"CLUSTERED BY (id) INTO {int(buckets)} BUCKETS" if buckets else ""
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} ({cols}, write_id STRING, commit_no BIGINT, age INT)
        USING ORC OPTIONS (compression 'none')
        PARTITIONED BY (age) {clustered}
        LOCATION '{location}'"""
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name}_commits (write_id STRING, commit_no BIGINT) USING PARQUET LOCATION '{location}_commits'")


def write_commits(rows: DataFrame, name: str) -> DataFrame:
    """Write mapped rows (id, name, sex, age, commit_no) of all commits that the log lacks.

    Returns the log entries that make them visible, for ``finish``. Rows are
    dealt out by age before the write, so that a partition gets few files; an age
    with very many rows is split.
    """
    spark = rows.sparkSession
    spark.sql(f"REFRESH TABLE {name}_commits")
    done = spark.table(f"{name}_commits").select("commit_no").distinct()
    new = rows.join(done, "commit_no", "left_anti").withColumn("write_id", F.lit(uuid.uuid4().hex))
    new.select("id", "name", "sex", *ENTRY, "age").hint("rebalance", "age").write.insertInto(name)
    return new.select(*ENTRY).distinct()


def finish(entries: DataFrame, name: str) -> None:
    """Enter written commits in the log."""
    entries.write.insertInto(f"{name}_commits")


def append_commit(rows: DataFrame, name: str, commit_no: Column | int) -> None:
    """Insert mapped rows (id, name, sex, age) as commit ``commit_no``; a replay adds nothing.

    ``commit_no`` may be a column, so one write can hold several commits.
    """
    commit = F.lit(commit_no) if isinstance(commit_no, int) else commit_no
    finish(write_commits(rows.withColumn("commit_no", commit.cast("long")), name), name)


def read_rows(spark: SparkSession, name: str) -> DataFrame:
    """The rows of all commits in the log, age taken from the partition."""
    for table in (name, f"{name}_commits"):
        spark.sql(f"REFRESH TABLE {table}")
    return spark.table(name).join(spark.table(f"{name}_commits"), ENTRY, "left_semi").select("id", "name", "sex", "age")


def file_counts(spark: SparkSession, name: str) -> DataFrame:
    """(age, files): how many data files each partition of the table has."""
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name).groupBy("age").agg(F.countDistinct("_metadata.file_path").alias("files"))


def merge_files(spark: SparkSession, name: str, folder: str) -> list[int | None]:
    """Write the rows of every age with more than ``BUCKETS`` files to ``folder``, one file per bucket.

    The table stays as it is. Rows that a stopped writer left are not carried
    over. Returns the ages.
    """
    ages = file_counts(spark, name).where(F.col("files") > BUCKETS).select("age")
    table = spark.table(name)
    chosen = table.join(F.broadcast(ages.withColumnRenamed("age", "merged_age")), F.col("age").eqNullSafe(F.col("merged_age")), "left_semi")
    rows = chosen.join(spark.table(f"{name}_commits"), ENTRY, "left_semi").select(table.columns)
    copy = f"merge_{uuid.uuid4().hex}"
    bucket = F.pmod(F.hash("id"), F.lit(BUCKETS))
    (rows.repartition("age", bucket).write.format("orc").option("compression", "none").option("path", folder)
     .partitionBy("age").bucketBy(BUCKETS, "id").saveAsTable(copy))
    merged = [r.age for r in spark.table(copy).select("age").distinct().collect()]
    spark.sql(f"DROP TABLE {copy}")  # the files stay
    return merged


def use_merged(spark: SparkSession, name: str, folder: str, ages: list[int | None]) -> None:
    """Let the partitions of ``ages`` read the files that ``merge_files`` wrote to ``folder``.

    Each partition changes in one step between equal sets of rows, so a reader
    sees every row once, also if this stops between two of them.
    """
    for age in ages:
        value, part = ("NULL", "__HIVE_DEFAULT_PARTITION__") if age is None else (int(age), int(age))
        spark.sql(f"ALTER TABLE {name} PARTITION (age = {value}) SET LOCATION '{folder}/age={part}'")
    spark.sql(f"REFRESH TABLE {name}")


def compact(spark: SparkSession, name: str, folder: str) -> None:
    """Merge the small files of every partition into a new ``folder``.

    No writer may be at work meanwhile; readers may. The files that were merged
    stay where they are, unread.
    """
    use_merged(spark, name, folder, merge_files(spark, name, folder))
