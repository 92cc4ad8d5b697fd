"""Batch window and ranking jobs over the word stream.

The window job reports, at every window firing, the top three words of the
window and the top three by running totals that are never reset. Windows are
50 s long and slide by 10 s by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.ranking import (
    approx_distinct_words,
    cumulative_top_n,
    top_n_report,
    window_top_n,
)
from rivulet.operators.windows import (
    count_window,
    cumulative_window_count,
    kept_events,
    late_event_report,
    numbered_events,
    per_event_window,
    sliding_count_window,
    sliding_time_window,
    tasks_for,
    tumbling_time_window,
    window_changes,
    window_sizes,
    window_word_count,
)
from rivulet.sources.tables import read_table

LENGTH_S = 50
SLIDE_S = 10
TOP_N = 3
DELAY_S = 60


def events(spark: SparkSession, base: str, need_word: bool = True) -> DataFrame:
    return kept_events(read_table(spark, base, "word_events"), need_word, event_tasks(spark, base))


def event_tasks(spark: SparkSession, base: str) -> int:
    return tasks_for(read_table(spark, base, "word_events"))


def window_top3_job(ev: DataFrame, length_s: int = LENGTH_S, slide_s: int = SLIDE_S, n: int = TOP_N,
                    tasks: int | None = None) -> DataFrame:
    """(window_end, kind, report): per-window and cumulative top-n reports per firing."""
    counts = window_word_count(ev, length_s, slide_s, tasks)
    per_window = top_n_report(window_top_n(counts, n), "window").select(
        "window_end", F.lit("window").alias("kind"), "report"
    )
    running = cumulative_window_count(counts, tasks)
    cumulative = top_n_report(cumulative_top_n(running, slide_s, n), "cumulative", length_s).select(
        "window_end", F.lit("cumulative").alias("kind"), "report"
    )
    return per_window.unionByName(cumulative)


def run_window_top3_job(spark: SparkSession, base: str) -> DataFrame:
    return window_top3_job(events(spark, base), tasks=event_tasks(spark, base))


def run_sliding_time_window(spark: SparkSession, base: str) -> DataFrame:
    return sliding_time_window(events(spark, base, need_word=False), LENGTH_S, SLIDE_S)


def run_tumbling_time_window(spark: SparkSession, base: str) -> DataFrame:
    return tumbling_time_window(events(spark, base), LENGTH_S, event_tasks(spark, base))


def run_window_word_count(spark: SparkSession, base: str) -> DataFrame:
    return window_word_count(events(spark, base), LENGTH_S, SLIDE_S, event_tasks(spark, base))


def run_cumulative_window_count(spark: SparkSession, base: str) -> DataFrame:
    return cumulative_window_count(run_window_word_count(spark, base), event_tasks(spark, base))


def run_window_top_n(spark: SparkSession, base: str) -> DataFrame:
    return window_top_n(run_window_word_count(spark, base), TOP_N)


def run_cumulative_top_n(spark: SparkSession, base: str) -> DataFrame:
    return cumulative_top_n(run_cumulative_window_count(spark, base), SLIDE_S, TOP_N)


def run_top_n_report(spark: SparkSession, base: str) -> DataFrame:
    return top_n_report(run_window_top_n(spark, base), "window")


def run_approx_distinct_words(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_words(events(spark, base), LENGTH_S, SLIDE_S)


def run_late_event_report(spark: SparkSession, base: str) -> DataFrame:
    return late_event_report(events(spark, base), LENGTH_S, SLIDE_S, DELAY_S, event_tasks(spark, base))


def run_window_changes(spark: SparkSession, base: str) -> DataFrame:
    return window_changes(events(spark, base), LENGTH_S, SLIDE_S)


def run_window_sizes(spark: SparkSession, base: str) -> DataFrame:
    return window_sizes(events(spark, base), LENGTH_S, SLIDE_S)


def run_count_window(spark: SparkSession, base: str) -> DataFrame:
    return count_window(numbered_events(events(spark, base)), 10)


def run_sliding_count_window(spark: SparkSession, base: str) -> DataFrame:
    return sliding_count_window(numbered_events(events(spark, base)), 10, 5)


def run_per_event_window(spark: SparkSession, base: str) -> DataFrame:
    return per_event_window(events(spark, base), 10)


_KEPT_EVENTS_SQL = (
    "SELECT DISTINCT event_id, ts, word, arrived_at FROM word_events WHERE ts IS NOT NULL AND word IS NOT NULL"
)

# DuckDB statement of tumbling_time_window: 50 s windows aligned to the epoch.
TUMBLING_TIME_WINDOW_SQL = f"""
WITH e AS ({_KEPT_EVENTS_SQL}),
w AS (SELECT word, (epoch_us(ts) // 50000000) * 50000000 AS s FROM e)
SELECT to_timestamp(s // 1000000) AS window_start, to_timestamp(s // 1000000 + 50) AS window_end, word, count(*) AS cnt
FROM w GROUP BY s, word
"""

# DuckDB statement of window_word_count: each row in its five 50 s windows sliding by 10 s.
WINDOW_WORD_COUNT_SQL = f"""
WITH e AS ({_KEPT_EVENTS_SQL}),
w AS (SELECT word, (epoch_us(ts) // 10000000 + 1 + unnest(range(5))) * 10 AS end_s FROM e)
SELECT to_timestamp(end_s - 50) AS window_start, to_timestamp(end_s) AS window_end, word, count(*) AS cnt
FROM w GROUP BY end_s, word
"""

# DuckDB statement of late_event_report: rows arriving at or after window end + 60 s.
LATE_EVENT_REPORT_SQL = f"""
WITH e AS ({_KEPT_EVENTS_SQL}),
w AS (SELECT word, arrived_at, (epoch_us(ts) // 10000000 + 1 + unnest(range(5))) * 10 AS end_s FROM e)
SELECT to_timestamp(end_s - 50) AS window_start, to_timestamp(end_s) AS window_end, word,
       count(*) FILTER (WHERE epoch_us(arrived_at) >= (end_s + 60) * 1000000) AS late, count(*) AS cnt
FROM w GROUP BY end_s, word
HAVING count(*) FILTER (WHERE epoch_us(arrived_at) >= (end_s + 60) * 1000000) > 0
"""


def run_approx_window_top_n(spark: SparkSession, base: str) -> DataFrame:
    """Approximate per-window top 3 from Misra-Gries summaries with eps = 0.001."""
    from rivulet.operators.sketches import approx_window_top_n

    return approx_window_top_n(events(spark, base), LENGTH_S, SLIDE_S, TOP_N, 0.001)


def run_window_apply(spark: SparkSession, base: str) -> DataFrame:
    """A user function over each window's current, new and expired rows."""
    from rivulet.operators.udfs import window_apply, window_summary

    schema = ("window_start timestamp, window_end timestamp, size long, new_rows long, expired_rows long, "
              "words long, top_word string")
    return window_apply(events(spark, base), window_summary, schema, [], LENGTH_S, SLIDE_S)


def run_window_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """User code that sums up each window from partial results."""
    from rivulet.operators.udfs import WORD_LENGTHS, window_aggregate

    return window_aggregate(events(spark, base).select("ts", "word"), WORD_LENGTHS, "size long, longest string, mean_length double",
                            LENGTH_S, SLIDE_S)
