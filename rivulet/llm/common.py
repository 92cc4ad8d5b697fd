"""Helpers shared by the corpus operators: table access, saved stages, text mapping."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import new_run_dir, ship_package


def read_columns(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """Only ``columns`` of a Parquet table, so that the scan reads nothing else."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").select(*columns)


# Rows handed to a Python worker at once. Whole texts are large, and buffers for them lie outside the heap.
ROWS_AT_ONCE = 2000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """What runs inside hands rows to Python workers in small batches."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, min(int(before), ROWS_AT_ONCE) if int(before) > 0 else ROWS_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: if an executor is lost, later stages reread the
    files instead of repeating what led to them.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    with small_batches(spark):
        df.write.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    out.saved_in = path
    return out


def discard(df: DataFrame) -> None:
    """Delete the files of a stage that ``saved`` wrote in this run, once later stages are saved themselves."""
    context = df.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(df.saved_in)
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package made importable in the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def crc_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a stable split of documents."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus
