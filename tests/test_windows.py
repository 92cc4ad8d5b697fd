"""Time and count windows, rankings and change sets on the small word stream of the examples."""

import collections
import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rivulet.operators.ordinal import with_ordinal
from rivulet.operators.windows import (
    count_window,
    cumulative_window_count,
    kept_events,
    late_event_report,
    numbered_events,
    per_event_window,
    sliding_count_window,
    sliding_time_window,
    window_changes,
    window_sizes,
    window_word_count,
)
from rivulet.plans.windows import window_top3_job

ROWS = [(1, "aa"), (2, "aa"), (3, "bb"), (4, "cc"), (10, "bb"), (11, "bb"), (25, "dd"), (55, "cc"), (56, "cc")]


def ts(s):
    return dt.datetime.fromtimestamp(s, dt.timezone.utc)


@pytest.fixture()
def events(spark):
    rows = [(i, ts(s), w, ts(s)) for i, (s, w) in enumerate(ROWS)]
    # odd rows: a repeated event, a null word and a null time
    rows += [(0, ts(1), "aa", ts(1)), (100, ts(5), None, ts(5)), (101, None, "zz", ts(6))]
    df = spark.createDataFrame(rows, "event_id long, ts timestamp, word string, arrived_at timestamp")
    return kept_events(df)


def secs(col):
    return F.unix_seconds(col)


def test_window_counts(events):
    counts = window_word_count(events, 50, 10).where(secs(F.col("window_end")) == 20)
    assert {r.word: r.cnt for r in counts.collect()} == {"bb": 3, "aa": 2, "cc": 1}


def test_tasks_bound_the_rows_sorted_at_once(spark):
    rows = spark.range(600).select((F.col("id") % 200).alias("event_id"), F.timestamp_seconds(F.col("id") % 200).alias("ts"),
                                   F.format_string("w%d", F.col("id") % 5).alias("word"))
    kept = kept_events(rows, tasks=23)
    running = cumulative_window_count(window_word_count(kept, 50, 10, 23), tasks=23)
    assert kept.rdd.getNumPartitions() == running.rdd.getNumPartitions() == 23
    assert sorted(kept.collect()) == sorted(kept_events(rows).collect())
    assert sorted(running.collect()) == sorted(cumulative_window_count(window_word_count(kept_events(rows), 50, 10)).collect())


def test_window_copies_stay_in_their_task(events):
    for length, slide in ((50, 10), (50, 50), (15, 10), (10, 30)):
        dealt = window_word_count(events, length, slide, tasks=37)
        assert dealt.rdd.getNumPartitions() == 37
        want = collections.Counter((end, w) for s, w in ROWS for end in range(s - s % slide - 100 * slide + length, s + length + 1, slide)
                                   if end - length <= s < end)
        for counts in (dealt, window_word_count(events, length, slide)):
            assert {(r.window_end.timestamp(), r.word): r.cnt for r in counts.collect()} == want


def test_late_rows(spark):
    rows = [(1, 12, "a", 13), (2, 12, "a", 80), (3, 12, "a", 95), (4, 19, "a", 5000), (5, 12, "b", 79), (6, 14, "a", None)]
    df = spark.createDataFrame([(i, ts(t), w, a and ts(a)) for i, t, w, a in rows], "event_id long, ts timestamp, word string, arrived_at timestamp")
    want = {(end, "a"): (sum(a is not None and a >= end + 60 for _, _, w, a in rows if w == "a"), 5) for end in range(20, 61, 10)}
    dealt = late_event_report(df, 50, 10, 60, tasks=37)
    assert dealt.rdd.getNumPartitions() == 37
    for report in (dealt, late_event_report(df, 50, 10, 60)):
        assert {(r.window_end.timestamp(), r.word): (r.late, r.cnt) for r in report.collect()} == want


def test_every_event_in_length_over_slide_windows(events):
    per_event = sliding_time_window(events, 50, 10).groupBy("event_id").count()
    assert {r["count"] for r in per_event.collect()} == {5}


def test_window_top3_job_reports(events):
    rows = {(int(r.window_end.timestamp()), r.kind): r.report for r in window_top3_job(events).collect()}
    assert rows[(20, "window")] == "bb:3 aa:2 cc:1"
    assert rows[(20, "cumulative")] == "aa:4 bb:4 cc:2"
    assert rows[(70, "window")] == "cc:2 dd:1"
    assert (110, "window") not in rows


def test_window_sizes_and_changes(events):
    sizes = {int(r.window_end.timestamp()): (r.size, r.new_rows, r.expired_rows) for r in window_sizes(events, 50, 10).collect()}
    assert [sizes[e][0] for e in range(10, 120, 10)] == [4, 6, 7, 7, 7, 5, 3, 2, 2, 2, 0]
    assert sizes[60][1:] == (2, 4)
    assert sizes[110][2] == 2
    changes = window_changes(events, 50, 10).groupBy("window_end", "change").count()
    got = {(int(r.window_end.timestamp()), r.change): r["count"] for r in changes.collect()}
    for e, (_, new, expired) in sizes.items():
        assert got.get((e, "new"), 0) == new
        assert got.get((e, "expired"), 0) == expired


def test_count_windows(events):
    numbered = numbered_events(events)
    cw = {(r.window_no, r.word): r.cnt for r in count_window(numbered, 4).collect()}
    assert cw == {(0, "aa"): 2, (0, "bb"): 1, (0, "cc"): 1, (1, "bb"): 2, (1, "cc"): 1, (1, "dd"): 1}
    sliding = {(r.fire_no, r.word): r.cnt for r in sliding_count_window(numbered, 4, 2).collect()}
    assert sliding[(2, "aa")] == 2
    assert sliding[(8, "dd")] == 1 and (9, "cc") not in sliding


def test_per_event_window(events):
    sizes = [r.size for r in per_event_window(events, 10).orderBy("ts", "event_id").collect()]
    assert sizes == [1, 2, 3, 4, 5, 5, 1, 1, 2]
    word_cnt = {r.event_id: r.word_cnt for r in per_event_window(events, 10).collect()}
    assert word_cnt[5] == 3 and word_cnt[8] == 2


def test_ordinal_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = [(i, rnd.choice(["a", "b", "c", None]), rnd.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, k string, v long").repartition(7)
    got = {r.id: r.o for r in with_ordinal(df, ["v", "id"], keys=["k"], name="o", partitions=5).collect()}
    for key in ["a", "b", "c", None]:
        ordered = sorted((v, i) for i, k, v in rows if k == key)
        for n, (_, i) in enumerate(ordered, start=1):
            assert got[i] == n


def test_approx_top_n_bounds_with_small_summaries(spark):
    import collections
    import random

    from rivulet.operators.sketches import approx_window_top_n

    rnd = random.Random(3)
    # one busy window: a few heavy words and a long tail, more distinct words than counters
    words = ["h1"] * 60 + ["h2"] * 45 + ["h3"] * 30 + [f"t{rnd.randint(0, 80)}" for _ in range(200)]
    rnd.shuffle(words)
    rows = [(i, ts(100 + (i % 9)), w, ts(100)) for i, w in enumerate(words)]
    df = spark.createDataFrame(rows, "event_id long, ts timestamp, word string, arrived_at timestamp").repartition(3)
    eps = 0.05
    got = approx_window_top_n(df, 50, 10, 3, eps).where(secs(F.col("window_end")) == 110).orderBy("rank").collect()
    exact = collections.Counter(words)
    n = len(words)
    c3 = sorted(exact.values(), reverse=True)[2]
    assert len(got) == 3
    for r in got:
        assert exact[r.word] - eps * n <= r.est <= exact[r.word]
        assert exact[r.word] >= c3 - 2 * eps * n
    returned = {r.word for r in got}
    assert all(w in returned for w, c in exact.items() if c > c3 + 2 * eps * n)


def test_window_apply_sees_current_new_and_expired_rows(events):
    from rivulet.operators.udfs import window_apply, window_summary

    schema = ("window_start timestamp, window_end timestamp, size long, new_rows long, expired_rows long, "
              "words long, top_word string")
    got = {int(r.window_end.timestamp()): (r.size, r.new_rows, r.expired_rows, r.top_word)
           for r in window_apply(events, window_summary, schema, [], 50, 10).collect()}
    want = {int(r.window_end.timestamp()): (r.size, r.new_rows, r.expired_rows) for r in window_sizes(events, 50, 10).collect()}
    assert {e: v[:3] for e, v in got.items()} == want
    assert got[20][3] == "bb" and got[110][0] == 0


def test_approx_summaries_cover_a_bounded_number_of_rows(monkeypatch):
    from rivulet.operators import sketches

    monkeypatch.setattr(sketches, "CHUNK_ROWS", 2)
    batches = iter([pd.DataFrame({"t_us": [k * 10_000_000], "word": ["a"]}) for k in range(5)])
    summaries = sketches._summarise(10, 10_000_000, 5, 3)(batches)
    assert next(summaries)["c"].sum() == 10 and len(list(batches)) == 3
