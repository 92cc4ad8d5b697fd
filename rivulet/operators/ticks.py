"""Periodic ticks over a data stream: tick series, counters, per-stage periods, timelines.

Ticks fall at ``start + k * period <= end`` for k >= 1, and tick k covers
``[tick - period, tick)``. By default ``start`` is the first row's time
floored to the period and ``end`` the last row's time. Tick times are made
with ``spark.range`` from the two bounds, so a stretch without data still has
its ticks and no task has to generate the whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.ordinal import with_ordinal
from rivulet.operators.windows import from_micros, micros

US = 1_000_000
# Ticks made from one row.
TICKS_AT_ONCE = 10_000


def kept_rows(rows: DataFrame, key: str = "sentence_id") -> DataFrame:
    """Rows with a time, one per ``key``."""
    return rows.where(F.col("ts").isNotNull()).dropDuplicates([key])


def tick_bounds(rows: DataFrame, period_s: int, start_us: int | None = None, end_us: int | None = None) -> tuple[int, int] | None:
    """(start, end) in microseconds; None when there are no rows and no override."""
    p = int(period_s) * US
    lo, hi = rows.agg(F.min(micros(F.col("ts"))), F.max(micros(F.col("ts")))).first()
    if start_us is None:
        if lo is None:
            return None
        start_us = (lo // p) * p
    if end_us is None:
        if hi is None:
            return None
        end_us = hi
    return start_us, end_us


def tick_series(
    rows: DataFrame, period_s: int = 5, start_us: int | None = None, end_us: int | None = None
) -> DataFrame:
    """(tick_ts, period_s, num, rows_seen): every tick with its counter and rows in its interval."""
    spark: SparkSession = rows.sparkSession
    p = int(period_s) * US
    bounds = tick_bounds(rows, period_s, start_us, end_us)
    schema = "tick_ts timestamp, period_s int, num bigint, rows_seen bigint"
    if bounds is None:
        return spark.createDataFrame([], schema)
    start, end = bounds
    k_max = (end - start) // p if end >= start else 0
    ticks = spark.range(1, k_max + 1).select(F.col("id").alias("num"), (F.lit(start) + F.col("id") * p).alias("t"))
    seen = (
        rows.select((F.floor((micros(F.col("ts")) - start) / p) + 1).cast("long").alias("num"))
        .where(F.col("num").between(1, k_max))
        .groupBy("num")
        .agg(F.count(F.lit(1)).alias("rows_seen"))
    )
    return ticks.join(seen, "num", "left").select(
        from_micros(F.col("t")).alias("tick_ts"),
        F.lit(int(period_s)).cast("int").alias("period_s"),
        "num",
        F.coalesce(F.col("rows_seen"), F.lit(0)).cast("long").alias("rows_seen"),
    )


def tick_override(rows: DataFrame, stages: DataFrame, default_s: int = 5) -> DataFrame:
    """(stage, period_s, tick_ts, num, rows_seen): each stage ticks with its own period.

    A null period means ``default_s``. Rows are counted by second first, and each
    different period is worked out once, however many stages share it.
    """
    spark = rows.sparkSession
    staged = stages.select("stage", F.coalesce(F.col("period_s"), F.lit(int(default_s))).cast("int").alias("period_s"))
    periods = [r.period_s for r in staged.select("period_s").distinct().collect()]
    first, last = rows.agg(F.min(micros(F.col("ts"))), F.max(micros(F.col("ts")))).first()
    starts = [] if first is None else [(p, first // (p * US) * p) for p in periods]
    series = spark.createDataFrame(
        [(p, start, (last - start * US) // (p * US)) for p, start in starts], "period_s int, start long, ticks long").where("ticks > 0")
    ticks = (
        series.select("*", F.explode(F.expr(f"sequence(0, (ticks - 1) DIV {TICKS_AT_ONCE})")).alias("block"))
        .repartition("period_s", "block")
        .select("period_s", "start", F.explode(F.expr(
            f"sequence(block * {TICKS_AT_ONCE} + 1, least(ticks, (block + 1) * {TICKS_AT_ONCE}))")).alias("num"))
    )
    numbers = F.array(*[F.struct(F.lit(p).alias("period_s"), (F.floor((F.col("second") - start) / p) + 1).alias("num")) for p, start in starts])
    seen = rows.groupBy(F.floor(micros(F.col("ts")) / US).alias("second")).agg(F.count(F.lit(1)).alias("n"))
    if starts:
        seen = seen.select("n", F.explode(numbers).alias("tick")).groupBy("tick.period_s", "tick.num").agg(F.sum("n").alias("rows_seen"))
    else:
        seen = spark.createDataFrame([], "period_s int, num long, rows_seen long")
    return ticks.join(seen, ["period_s", "num"], "left").join(staged, "period_s").select(
        "stage", "period_s", from_micros((F.col("start") + F.col("num") * F.col("period_s")) * US).alias("tick_ts"), "num",
        F.coalesce("rows_seen", F.lit(0)).cast("long").alias("rows_seen"))


def route_by_source(rows: DataFrame, period_s: int = 5) -> DataFrame:
    """(source, ts, sentence_id, sentence, num): ticks and data rows in one stream.

    Ticks drive the counter; data rows pass unchanged with a null num.
    """
    ticks = tick_series(rows, period_s).select(
        F.lit("tick").alias("source"), F.col("tick_ts").alias("ts"),
        F.lit(None).cast("long").alias("sentence_id"), F.lit(None).cast("string").alias("sentence"), "num",
    )
    data = rows.select(
        F.lit("data").alias("source"), "ts", "sentence_id", "sentence", F.lit(None).cast("long").alias("num")
    )
    return ticks.unionByName(data)


def tick_lines(stage: int, ticks: DataFrame, period_s: int) -> DataFrame:
    """Lines (t, o, sid, line) of one stage's ``ticks`` (t, num); ``o`` orders lines of the same time.

    Stage 1 writes '__system<p>' and then its counter, stage 2 '===>__system<p>'.
    """
    texts = [(0, F.lit(f"__system{int(period_s)}")), (1, F.col("num").cast("string"))] if stage == 1 else [
        (2, F.lit(f"===>__system{int(period_s)}"))]
    lines = F.array(*[F.struct(F.lit(o).alias("o"), F.lit(None).cast("long").alias("sid"), text.alias("line")) for o, text in texts])
    return ticks.select("t", F.inline(lines))


def data_lines(rows: DataFrame) -> DataFrame:
    """Lines (t, o, sid, line) of sentences."""
    return rows.select(micros(F.col("ts")).alias("t"), F.lit(3).alias("o"), F.col("sentence_id").alias("sid"),
                       F.coalesce(F.col("sentence"), F.lit("null")).alias("line"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """(line_no, ts, line) of lines (t, o, sid, line), numbered from 1."""
    return with_ordinal(lines, ["t", "o", "sid"], name="line_no").select("line_no", from_micros(F.col("t")).alias("ts"), "line")


def tick_timeline(rows: DataFrame, first_s: int = 5, second_s: int = 10) -> DataFrame:
    """(line_no, ts, line): sentences interleaved with the tick lines of two stages.

    At equal times the order is: stage-one tick, its counter, stage-two tick, data.
    """
    lines = data_lines(rows)
    for stage, period_s in ((1, first_s), (2, second_s)):
        ticks = tick_series(rows, period_s).select(micros(F.col("tick_ts")).alias("t"), "num")
        lines = lines.unionByName(tick_lines(stage, ticks, period_s))
    return numbered_lines(lines)
