"""Stream jobs whose state is a position: count windows and event-time ticks.

Both run in ``foreachBatch`` and keep a small state table per batch id
(``state/batch=<id>``): a batch reads the state of the latest earlier batch,
so a batch that is retried or replayed after a restart recomputes the same
output and state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ordinal import with_ordinal
from rivulet.operators.windows import from_micros, micros
from rivulet.streaming.common import latest_state, write_batch

COUNT_STATE = "kind string, row_no long, word string"
TICK_STATE = "kind string, k long, n long"
US = 1_000_000


class CountWindows:
    """Tumbling windows of ``n`` rows numbered in arrival order across micro-batches.

    State: the number of rows seen so far, and the rows of the unfinished
    window (fewer than ``n``). A window is emitted once, in the batch where
    its last row arrives.
    """

    def __init__(self, out_dir: str, state_dir: str, n: int = 10):
        self.out_dir, self.state_dir, self.n = out_dir, state_dir, n

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = latest_state(spark, self.state_dir, batch_id, COUNT_STATE).persist()
        offset = prev.where(F.col("kind") == "offset").agg(F.max("row_no")).first()[0] or 0
        rows = batch.where(F.col("word").isNotNull()).select("event_id", "arrived_at", "word")
        numbered = with_ordinal(rows, ["arrived_at", "event_id"], name="local_no").select(
            (F.col("local_no") + F.lit(offset)).alias("row_no"), "word"
        ).persist()
        total = offset + numbered.count()
        held = prev.where(F.col("kind") == "pending").select("row_no", "word").unionByName(numbered)
        full = total // self.n
        tagged = held.withColumn("window_no", F.floor((F.col("row_no") - 1) / self.n).cast("long"))
        done = tagged.where(F.col("window_no") < full).groupBy("window_no", "word").agg(F.count(F.lit(1)).alias("cnt"))
        write_batch(done, self.out_dir, batch_id)
        left = tagged.where(F.col("window_no") >= full).select(F.lit("pending").alias("kind"), "row_no", "word")
        marker = spark.createDataFrame([("offset", total, None)], COUNT_STATE)
        write_batch(left.unionByName(marker), self.state_dir, batch_id)
        numbered.unpersist()
        prev.unpersist()


class EventTimeTicks:
    """Ticks at start + k * period emitted once the stream has seen a row at or after them.

    State: start (first time floored to the period), the last emitted tick
    number, and row counts of intervals whose tick is still ahead. Ticks of
    intervals without rows are emitted with rows_seen 0.
    """

    def __init__(self, out_dir: str, state_dir: str, period_s: int = 5):
        self.out_dir, self.state_dir, self.p = out_dir, state_dir, int(period_s) * US

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        p = self.p
        prev = {(r.kind, r.k): r.n for r in latest_state(spark, self.state_dir, batch_id, TICK_STATE)
                .where(F.col("kind") != "pending").collect()}
        pending = latest_state(spark, self.state_dir, batch_id, TICK_STATE).where(F.col("kind") == "pending")
        rows = batch.where(F.col("ts").isNotNull()).select(micros(F.col("ts")).alias("t"))
        lo, hi = rows.agg(F.min("t"), F.max("t")).first()
        start = prev.get(("start", 0))
        clock = prev.get(("clock", 0))
        last_k = prev.get(("last", 0), 0)
        if start is None and lo is not None:
            start = (lo // p) * p
        if hi is not None:
            clock = hi if clock is None else max(clock, hi)
        if start is None:
            write_batch(spark.createDataFrame([], "tick_ts timestamp, num bigint, rows_seen bigint"), self.out_dir, batch_id)
            write_batch(spark.createDataFrame([], TICK_STATE), self.state_dir, batch_id)
            return
        k_now = (clock - start) // p
        counts = (
            rows.select((F.floor((F.col("t") - start) / p) + 1).cast("long").alias("k"))
            .groupBy("k").agg(F.count(F.lit(1)).alias("n"))
            .unionByName(pending.select("k", "n"))
            .groupBy("k").agg(F.sum("n").alias("n"))
        ).persist()
        ticks = spark.range(last_k + 1, k_now + 1).select(F.col("id").alias("k"))
        out = ticks.join(counts, "k", "left").select(
            from_micros(F.lit(start) + F.col("k") * p).alias("tick_ts"),
            F.col("k").alias("num"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("rows_seen"),
        )
        write_batch(out, self.out_dir, batch_id)
        marks = spark.createDataFrame(
            [("start", 0, start), ("clock", 0, clock), ("last", 0, max(last_k, k_now))], TICK_STATE
        )
        ahead = counts.where(F.col("k") > k_now).select(F.lit("pending").alias("kind"), "k", "n")
        write_batch(ahead.unionByName(marks), self.state_dir, batch_id)
        counts.unpersist()
