"""Ticks, request replies, person mapping, keyed cells and delimited records."""

import datetime as dt

from pyspark.sql import functions as F
from rivulet.operators.requests import request_reply, request_transform
from rivulet.operators.ticks import kept_rows, tick_override, tick_series, tick_timeline


def ts(s):
    return dt.datetime.fromtimestamp(s, dt.timezone.utc)


def sentences(spark, seconds):
    rows = [(i, ts(s), "我是小溪流 永远向前流") for i, s in enumerate(seconds)]
    return kept_rows(spark.createDataFrame(rows, "sentence_id long, ts timestamp, sentence string"))


def test_tick_series_and_counter(spark):
    ticks = tick_series(sentences(spark, range(1, 18)), 5, start_us=0)
    got = [(int(r.tick_ts.timestamp()), r.num, r.rows_seen) for r in ticks.orderBy("tick_ts").collect()]
    assert got == [(5, 1, 4), (10, 2, 5), (15, 3, 5)]


def test_ticks_through_a_gap(spark):
    ticks = tick_series(sentences(spark, [1, 2, 31]), 5)
    got = [(int(r.tick_ts.timestamp()), r.rows_seen) for r in ticks.orderBy("tick_ts").collect()]
    assert got == [(5, 2), (10, 0), (15, 0), (20, 0), (25, 0), (30, 0)]


def test_tick_timeline(spark):
    lines = [r.line for r in tick_timeline(sentences(spark, range(1, 18)), 5, 10).orderBy("line_no").collect()]
    assert len(lines) == 24
    assert lines[4:7] == ["__system5", "1", "我是小溪流 永远向前流"]
    assert lines[11:15] == ["__system5", "2", "===>__system10", "我是小溪流 永远向前流"]


def test_tick_override(spark):
    stages = spark.createDataFrame([("a", None), ("b", 10)], "stage string, period_s int")
    got = tick_override(sentences(spark, range(1, 18)), stages, 5)
    periods = {(r.stage, r.period_s) for r in got.collect()}
    assert periods == {("a", 5), ("b", 10)}
    assert got.where(F.col("stage") == "b").count() == 1


def test_requests(spark):
    reqs = spark.createDataFrame(
        [(1, "test", "word"), (2, "test", "word"), (2, "test", "word"), (3, "test", None), (4, "other", "word"),
         (5, "Test", "x"), (6, "test", "")],
        "request_id long, function string, args string",
    )
    got = {r.request_id: r.result for r in request_reply(reqs).collect()}
    assert got == {1: "word!!!!", 2: "word!!!!", 3: None, 4: None, 5: None, 6: "!!!!"}
    assert request_transform(reqs).count() == 7


def test_override_equals_one_series_per_stage(spark):
    import datetime as dt

    from rivulet.operators.ticks import tick_override, tick_series

    t = dt.datetime(2026, 3, 2, 0, 0, 3, 500_000)
    times = [t, t, t + dt.timedelta(seconds=6.5), t + dt.timedelta(seconds=7.4), t + dt.timedelta(minutes=3)]
    rows = spark.createDataFrame([(k, x) for k, x in enumerate(times)], "sentence_id long, ts timestamp")
    periods = {"a": 5, "b": None, "c": 7, "d": 3600}
    stages = spark.createDataFrame(list(periods.items()), "stage string, period_s int")
    got = sorted(map(tuple, tick_override(rows, stages).collect()))
    want = [(stage, r.period_s, r.tick_ts, r.num, r.rows_seen) for stage, p in periods.items() for r in tick_series(rows, p or 5).collect()]
    assert got == sorted(want) and len(got) > 80
    assert tick_override(rows.limit(0), stages).collect() == []
