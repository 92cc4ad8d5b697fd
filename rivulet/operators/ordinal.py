"""Row numbers in a total order without a single-partition window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task. Here rows are range-partitioned on the (key, order) columns, each task
numbers its own sorted rows, the numbered rows are checkpointed, and a small
table of per-partition totals gives each partition its starting offset. The offsets table has at most a few rows
per partition (only keys that straddle a partition boundary carry over), so
it is broadcast. A key holding a third of all rows is spread over many range
partitions instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rivulet.session import work_root


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_ordinal(
    df: DataFrame,
    order: Sequence[str | Column],
    keys: Sequence[str] = (),
    weight: Column | None = None,
    name: str = "ordinal",
    partitions: int | None = None,
) -> DataFrame:
    """Add column ``name``: the running sum of ``weight`` (default 1) over rows of
    the same ``keys`` whose position in ``order`` is at or before this row's.

    ``order`` must break every tie within a key, which makes the numbering
    deterministic when a task is retried.
    """
    spark = df.sparkSession
    keys = list(keys)
    order_cols = [_col(c) for c in order]
    n = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    work_root(spark)
    w = (weight if weight is not None else F.lit(1)).cast("long")
    staged = (
        df.withColumn("_w", w)
        .repartitionByRange(n, *[F.col(k) for k in keys], *order_cols)
        .sortWithinPartitions(*[F.col(k) for k in keys], *order_cols)
        .withColumn("_pid", F.spark_partition_id())
    )
    out_schema = StructType(staged.schema.fields + [StructField("_local", LongType(), True)])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only weights and keys become Python values; all columns pass through as they are.
        carry: dict = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            weights = pd.Series(batch.column("_w").to_pylist())
            if keys:
                part = pd.Series(list(zip(*[batch.column(k).to_pylist() for k in keys])))
                local = weights.groupby(part, sort=False).cumsum() + part.map(lambda g: carry.get(g, 0))
                carry.update(local.groupby(part, sort=False).last().to_dict())
            else:
                local = weights.cumsum() + carry.get((), 0)
                carry[()] = int(local.iloc[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(local, pa.int64())], names=[*batch.schema.names, "_local"])

    # Range bounds come from a sample, so the numbered rows are written to the
    # checkpoint folder once; the offsets and the final join then read the
    # same partitioning (and a lost executor cannot renumber them).
    if keys or weight is not None:
        numbered = staged.mapInArrow(number, out_schema).checkpoint()
    else:  # the low 33 bits count the rows of a partition from 0
        numbered = staged.withColumn("_local", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + 1).checkpoint()
    totals = numbered.groupBy("_pid", *keys).agg(F.sum("_w").alias("_tot"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        totals.withColumn("_off", F.coalesce(F.sum("_tot").over(before), F.lit(0)))
        .where(F.col("_off") != 0)
        .select("_pid", *[F.col(k).alias(f"_k_{k}") for k in keys], "_off")
    )
    cond = F.col("_pid") == F.col("_opid")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    offsets = offsets.withColumnRenamed("_pid", "_opid")
    joined = numbered.join(F.broadcast(offsets), cond, "left")
    return joined.withColumn(name, F.col("_local") + F.coalesce(F.col("_off"), F.lit(0))).drop(
        "_w", "_pid", "_local", "_opid", "_off", *[f"_k_{k}" for k in keys]
    )
