"""Shared pieces of the streaming jobs: sources, versioned per-batch outputs, running queries.

Outputs of ``foreachBatch`` jobs are written to ``<folder>/batch=<id>`` with
overwrite, so a micro-batch that Spark retries after a failure, or replays
after a restart, rewrites the same folder and adds nothing. Small job state
(offsets, leaders, pending rows) is kept the same way, and a batch reads the
state of the latest earlier batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


# Groups of words that share a state, since every call of a state function takes milliseconds and a stream has many
# different words. A running job keeps the number that it started with.
WORD_GROUPS = 1024


def file_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream of Parquet files from ``source_dir``, read in arrival order."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch={int(batch_id)}")


def exists(spark: SparkSession, path: str) -> bool:
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def read_batches(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """All batches written to ``folder`` (empty when none), without the batch column."""
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).drop("batch")


def latest_batch(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """The last batch (before ``before``) that was written to ``folder`` to its end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    found = [st.getPath() for st in fs.listStatus(path) if st.getPath().getName().startswith("batch=")]
    done = [int(p.getName().split("=", 1)[1]) for p in found if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return max((b for b in done if before is None or b < before), default=None)


def latest_state(spark: SparkSession, folder: str, before: int, schema: StructType | str) -> DataFrame:
    """The state written by the latest batch before ``before``, or an empty frame."""
    last = latest_batch(spark, folder, before)
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/batch={last}")


def run_available(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None] | None = None,
    sink_path: str | None = None,
    output_mode: str = "append",
    state_partitions: int | None = None,
    idle_batches: bool = True,
) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint``.

    A stateful query fixes its number of state partitions when it first
    starts, from ``spark.sql.shuffle.partitions``; that setting is applied
    here (default: the cluster's parallelism) only while the query starts,
    and a restart keeps the number stored in the checkpoint.

    State that expires by the wall clock makes Spark run empty batches for ever;
    without ``idle_batches`` it expires when the next rows arrive.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode).trigger(availableNow=True)
    settings = {"spark.sql.shuffle.partitions": str(state_partitions or spark.sparkContext.defaultParallelism),
                "spark.sql.streaming.noDataMicroBatches.enabled": str(idle_batches).lower()}
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        if handler is not None:
            query: StreamingQuery = writer.foreachBatch(handler).start()
        else:
            query = writer.format("parquet").start(sink_path)
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
