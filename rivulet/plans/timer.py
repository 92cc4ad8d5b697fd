"""Batch tick jobs over the sentence stream, and the request/reply jobs.

The timer job interleaves sentences with a first stage's 5 s ticks, each
followed by its counter value, and a second stage's own 10 s ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators.requests import look_up, request_reply, request_transform, same_args, table_request_reply
from rivulet.operators.text import distinct_rows, word_count
from rivulet.operators.ticks import kept_rows, route_by_source, tick_override, tick_series, tick_timeline
from rivulet.sources.tables import read_table

DEFAULT_PERIOD_S = 5
SECOND_STAGE_S = 10


def sentences(spark: SparkSession, base: str) -> DataFrame:
    return kept_rows(read_table(spark, base, "sentence_rows"))


def run_tick_timeline(spark: SparkSession, base: str) -> DataFrame:
    return tick_timeline(sentences(spark, base), DEFAULT_PERIOD_S, SECOND_STAGE_S)


def run_tick_series(spark: SparkSession, base: str) -> DataFrame:
    return tick_series(sentences(spark, base), DEFAULT_PERIOD_S).select("tick_ts", "period_s", "rows_seen")


def run_tick_counter(spark: SparkSession, base: str) -> DataFrame:
    return tick_series(sentences(spark, base), DEFAULT_PERIOD_S).select("tick_ts", "num")


def run_tick_override(spark: SparkSession, base: str) -> DataFrame:
    return tick_override(sentences(spark, base), read_table(spark, base, "tick_periods"), DEFAULT_PERIOD_S)


def run_route_by_source(spark: SparkSession, base: str) -> DataFrame:
    return route_by_source(sentences(spark, base), DEFAULT_PERIOD_S)


def run_request_transform(spark: SparkSession, base: str) -> DataFrame:
    return request_transform(read_table(spark, base, "rpc_requests"))


def run_request_reply(spark: SparkSession, base: str) -> DataFrame:
    return request_reply(read_table(spark, base, "rpc_requests"))


def run_table_request_reply(spark: SparkSession, base: str) -> DataFrame:
    """Requests to 'test' are answered with a word's count, those to 'echo' with the number of equal ones."""
    counts = word_count(distinct_rows(read_table(spark, base, "word_rows"), "seq"))
    return table_request_reply(read_table(spark, base, "rpc_requests"), {"test": look_up(counts), "echo": same_args})


# DuckDB statement of request_reply: only function 'test' exactly answers, retries once.
REQUEST_REPLY_SQL = (
    "SELECT request_id, CASE WHEN function = 'test' AND args IS NOT NULL THEN args || '!!!!' END AS result "
    "FROM (SELECT DISTINCT request_id, function, args FROM rpc_requests)"
)

# DuckDB statement of request_transform: every row, retries included.
REQUEST_TRANSFORM_SQL = "SELECT request_id, args || '!!!!' AS result FROM rpc_requests"
