"""Time windows, count windows and window change sets over the word stream.

Windows are ``[start, start + length)`` with starts at multiples of ``slide``
seconds since the epoch in UTC. Counts per window first count the rows between
two window bounds, map-side before the shuffle, so a hot word costs one partial
row per task rather than one shuffled row per event. Only these counts are then
copied into the length / slide windows that hold them.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.ordinal import with_ordinal


ROWS_PER_TASK = 250_000  # rows of a table for each task that copies them into windows
SPAN_WINDOWS = 1000  # window ends of a word that one task adds up


def _interval(seconds: int) -> str:
    return f"{int(seconds)} seconds"


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def kept_events(events: DataFrame, need_word: bool = True, tasks: int | None = None) -> DataFrame:
    """Drop rows with a null ts (and null word), then keep one row per event_id.

    ``tasks`` is the number of tasks that look for copies, ``tasks_for`` the table
    for instance. Without it Spark merges small partitions, and the rows that one
    task sorts grow with the table.
    """
    cond = F.col("ts").isNotNull()
    if need_word:
        cond = cond & F.col("word").isNotNull()
    kept = events.where(cond)
    return (kept.repartition(tasks, "event_id") if tasks else kept).dropDuplicates(["event_id"])


def sliding_time_window(events: DataFrame, length_s: int = 50, slide_s: int = 10) -> DataFrame:
    """(event_id, window_start, window_end, word): one row per event and window holding it."""
    if length_s % slide_s:
        raise ValueError("length must be a multiple of slide")
    w = F.window("ts", _interval(length_s), _interval(slide_s))
    return events.select("event_id", w.alias("w"), "word").select(
        "event_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word"
    )


def tasks_for(table: DataFrame) -> int:
    """Tasks that share ``table`` with at most ``ROWS_PER_TASK`` rows each; Parquet files know their row counts."""
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // ROWS_PER_TASK))


def unit_start(length_s: int, slide_s: int) -> Column:
    """Start of a row's unit in microseconds; windows start and end between units."""
    unit_us = gcd(int(length_s), int(slide_s)) * 1_000_000
    return F.floor(micros(F.col("ts")) / unit_us) * unit_us


def per_window(counts: DataFrame, length_s: int, slide_s: int, tasks: int | None) -> DataFrame:
    """Each row of ``counts`` (u, word, ...) once for every window that holds the unit ``u``, with the window's ``end``.

    With ``tasks``, rows are dealt out by word and ``span``, a stretch of window ends,
    before they are copied. Grouping by span, end and word then needs no further
    shuffle, and a task holds only its share of the copies.
    """
    length_us, slide_us = int(length_s) * 1_000_000, int(slide_s) * 1_000_000
    last = F.floor(F.col("u") / slide_us) * slide_us + length_us
    first = (F.floor((F.col("u") - length_us) / slide_us) + 1) * slide_us + length_us
    ends = F.when(first <= last, F.sequence(first, last, F.lit(slide_us)))
    if tasks is None:
        return counts.select("*", F.lit(0).alias("span"), F.explode(ends).alias("end"))
    span = lambda end: F.floor(end / (SPAN_WINDOWS * slide_us))
    spans = F.when(first <= last, F.sequence(span(first), span(last)))
    dealt = counts.select("*", F.explode(spans).alias("span")).repartition(tasks, "word", "span")
    return dealt.select("*", F.explode(ends).alias("end")).where(span(F.col("end")) == F.col("span"))


def window_word_count(events: DataFrame, length_s: int = 50, slide_s: int = 10, tasks: int | None = None) -> DataFrame:
    """(window_start, window_end, word, cnt) for every window and word with a row.

    ``tasks`` is the number of tasks that add up the windows, ``tasks_for`` the
    table for instance; without it Spark chooses one.
    """
    # Units are counted first, so only counts are copied.
    counts = events.groupBy(unit_start(length_s, slide_s).alias("u"), "word").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_window(counts, length_s, slide_s, tasks).groupBy("span", "end", "word")
        .agg(F.sum("n").alias("cnt"))
        .select(from_micros(F.col("end") - int(length_s) * 1_000_000).alias("window_start"),
                from_micros(F.col("end")).alias("window_end"), "word", "cnt")
    )


def tumbling_time_window(events: DataFrame, length_s: int = 50, tasks: int | None = None) -> DataFrame:
    """Word counts in non-overlapping windows: slide equal to length."""
    return window_word_count(events, length_s, length_s, tasks)


def cumulative_window_count(counts: DataFrame, tasks: int | None = None) -> DataFrame:
    """(window_end, word, cnt, total): running per-word totals over window ends, never reset.

    The window partitions by word over already-aggregated (window, word) rows,
    so a hot word's partition holds one row per window, not one per event.
    ``tasks`` is as for ``kept_events``.
    """
    if tasks:
        counts = counts.repartition(tasks, "word")
    running = Window.partitionBy("word").orderBy("window_end").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("window_end", "word", "cnt", F.sum("cnt").over(running).alias("total"))


def late_event_report(
    events: DataFrame, length_s: int = 50, slide_s: int = 10, delay_s: int = 60, tasks: int | None = None
) -> DataFrame:
    """(window_start, window_end, word, late, cnt): rows that arrived at or after the window closed.

    A window closes at arrival time end + delay. ``cnt`` is the full batch count.
    ``tasks`` is as for ``window_word_count``.
    """
    length_us, slide_us = int(length_s) * 1_000_000, int(slide_s) * 1_000_000
    # The last window end that had closed on arrival. Only ends of windows with the row matter, so others are drawn in.
    closed = F.floor((micros(F.col("arrived_at")) - int(delay_s) * 1_000_000 - length_us) / slide_us) * slide_us + length_us
    closed = F.greatest(F.col("u"), F.when(closed.isNotNull(), F.least(closed, F.col("u") + length_us)))
    counts = (
        events.select(unit_start(length_s, slide_s).alias("u"), "word", "arrived_at")
        .groupBy("u", "word", closed.alias("closed")).agg(F.count(F.lit(1)).alias("n"))
    )
    late = F.when(F.col("end") <= F.col("closed"), F.col("n")).otherwise(0)
    return (
        per_window(counts, length_s, slide_s, tasks).groupBy("span", "end", "word")
        .agg(F.sum(late).alias("late"), F.sum("n").alias("cnt"))
        .where(F.col("late") > 0)
        .select(from_micros(F.col("end") - length_us).alias("window_start"), from_micros(F.col("end")).alias("window_end"),
                "word", "late", "cnt")
    )


def window_changes(events: DataFrame, length_s: int = 50, slide_s: int = 10) -> DataFrame:
    """(window_end, change, event_id, word): rows new at a firing and rows expired from it.

    A row is new at the first window end after it and expires one window
    length later; both are firings by construction, so each row gives
    exactly two rows and nothing is expanded per window.
    """
    if length_s % slide_s:
        raise ValueError("length must be a multiple of slide")
    slide_us = int(slide_s) * 1_000_000
    length_us = int(length_s) * 1_000_000
    first_end = (F.floor(micros(F.col("ts")) / slide_us) + 1) * slide_us
    change = F.explode(
        F.array(
            F.struct(F.lit("new").alias("change"), first_end.alias("e")),
            F.struct(F.lit("expired").alias("change"), (first_end + length_us).alias("e")),
        )
    )
    return events.select("event_id", "word", change.alias("c")).select(
        from_micros(F.col("c.e")).alias("window_end"), F.col("c.change").alias("change"), "event_id", "word"
    )


def window_sizes(events: DataFrame, length_s: int = 50, slide_s: int = 10) -> DataFrame:
    """(window_end, size, new_rows, expired_rows) at every firing of ``window_changes``.

    Rows are first counted per slide bucket; sizes are sums of length / slide
    bucket counts, so the work after the first aggregation is per bucket.
    """
    if length_s % slide_s:
        raise ValueError("length must be a multiple of slide")
    k = length_s // slide_s
    slide_us = int(slide_s) * 1_000_000
    length_us = int(length_s) * 1_000_000
    buckets = events.groupBy(((F.floor(micros(F.col("ts")) / slide_us) + 1) * slide_us).alias("b")).agg(
        F.count(F.lit(1)).alias("n")
    )
    contrib = buckets.select(
        F.explode(
            F.concat(
                F.transform(
                    F.sequence(F.lit(0), F.lit(k - 1)),
                    lambda j: F.struct(
                        (F.col("b") + j * slide_us).alias("e"),
                        F.col("n").alias("size"),
                        F.when(j == 0, F.col("n")).otherwise(0).alias("new_rows"),
                        F.lit(0).cast("long").alias("expired_rows"),
                    ),
                ),
                F.array(
                    F.struct(
                        (F.col("b") + length_us).alias("e"),
                        F.lit(0).cast("long").alias("size"),
                        F.lit(0).cast("long").alias("new_rows"),
                        F.col("n").alias("expired_rows"),
                    )
                ),
            )
        ).alias("c")
    )
    return (
        contrib.groupBy(F.col("c.e").alias("e"))
        .agg(
            F.sum("c.size").alias("size"),
            F.sum("c.new_rows").alias("new_rows"),
            F.sum("c.expired_rows").alias("expired_rows"),
        )
        .select(from_micros(F.col("e")).alias("window_end"), "size", "new_rows", "expired_rows")
    )


def numbered_events(events: DataFrame, name: str = "row_no") -> DataFrame:
    """Kept events numbered 1, 2, ... in (ts, event_id) order."""
    return with_ordinal(events, ["ts", "event_id"], name=name)


def count_window(numbered: DataFrame, n: int = 10, row_col: str = "row_no") -> DataFrame:
    """(window_no, word, cnt) over tumbling windows of ``n`` numbered rows.

    The incomplete last window never fires.
    """
    total = numbered.agg(F.max(row_col)).first()[0] or 0
    full_windows = total // n
    return (
        numbered.select(F.floor((F.col(row_col) - 1) / n).cast("long").alias("window_no"), "word")
        .where(F.col("window_no") < full_windows)
        .groupBy("window_no", "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def sliding_count_window(numbered: DataFrame, n: int = 10, s: int = 5, row_col: str = "row_no") -> DataFrame:
    """(fire_no, word, cnt): the last ``n`` rows at every ``s``-th row.

    A firing at j holds rows max(1, j - n + 1) .. j; rows after the last
    multiple of ``s`` never fire. Each row is copied to at most ceil(n / s)
    firings.
    """
    total = numbered.agg(F.max(row_col)).first()[0] or 0
    last_fire = (total // s) * s
    o = F.col(row_col)
    first = F.ceil(o / s) * s
    last = F.least(o + (n - 1), F.lit(last_fire))
    fires = F.when(first <= last, F.sequence(first, last, F.lit(s).cast("long")))
    return (
        numbered.select(F.explode(fires).alias("fire_no"), "word")
        .groupBy("fire_no", "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def per_event_window(events: DataFrame, length_s: int = 10) -> DataFrame:
    """(event_id, ts, size, word_cnt) for each event's window (ts - length, ts].

    The window holds rows at or before the event in (ts, event_id) order.
    size = (rows up to this one) - (rows with ts <= ts - length), and likewise
    per word; both counts come from running ordinals over a merged stream of
    rows and probe points, so no pairs of rows are ever formed.
    """
    length_us = int(length_s) * 1_000_000
    t = micros(F.col("ts"))
    data = events.select(
        "event_id", "word", t.alias("t"), F.lit(0).alias("kind"), F.lit(1).alias("wt")
    )
    probes = events.select(
        "event_id", "word", (t - length_us).alias("t"), F.lit(1).alias("kind"), F.lit(0).alias("wt")
    )
    merged = data.unionByName(probes)
    order = ["t", "kind", "event_id"]
    overall = with_ordinal(merged, order, weight=F.col("wt"), name="upto")
    by_word = with_ordinal(merged, order, keys=["word"], weight=F.col("wt"), name="upto_w")
    both = overall.join(by_word.select("event_id", "kind", "upto_w"), ["event_id", "kind"])
    at = both.where(F.col("kind") == 0).select("event_id", F.col("t"), "upto", "upto_w")
    before = both.where(F.col("kind") == 1).select("event_id", F.col("upto").alias("b"), F.col("upto_w").alias("bw"))
    return at.join(before, "event_id").select(
        "event_id",
        from_micros(F.col("t")).alias("ts"),
        (F.col("upto") - F.col("b")).alias("size"),
        (F.col("upto_w") - F.col("bw")).alias("word_cnt"),
    )
