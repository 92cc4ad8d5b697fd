"""Live jobs that follow a clock or expire their state, against results worked out in plain Python."""

import datetime as dt
import random

import pandas as pd

from rivulet.operators.ticks import tick_timeline
from rivulet.sources.tables import SCHEMAS
from rivulet.streaming.bursts import bursts, follow_runs, runs_of, word_runs
from rivulet.streaming.common import WORD_GROUPS, file_stream, run_available, write_batch
from rivulet.streaming.timer import TimerLines, with_clock


def ts(s):
    return dt.datetime.fromtimestamp(s, dt.timezone.utc)


def add(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(path))


def test_ticks_follow_the_clock_through_silence_and_a_restart(spark, tmp_path):
    lines = TimerLines(str(tmp_path / "lines"))
    schema = SCHEMAS["sentence_rows"]

    def run(sentences, clock):
        add(spark, sentences, schema, tmp_path / "sentences")
        add(spark, [(ts(s),) for s in clock], "timestamp timestamp", tmp_path / "clock")
        run_available(with_clock(file_stream(spark, str(tmp_path / "sentences"), schema),
                                 file_stream(spark, str(tmp_path / "clock"), "timestamp timestamp")), str(tmp_path / "ck"), handler=lines)
        return [(int(r.ts.timestamp()), r.line) for r in lines.read(spark).orderBy("line_no").collect()]

    assert run([(1, ts(2), "a"), (1, ts(2), "a"), (2, None, "b")], [2, 4]) == [(2, "a")]
    silent = [(2, "a"), (5, "__system5"), (5, "1"), (10, "__system5"), (10, "2"), (10, "===>__system10")]
    assert run([], [10]) == silent
    assert run([], [9]) == silent  # an old reading repeats nothing
    got = run([(3, ts(12), None), (1, ts(2), "a")], [17])
    assert got == [*silent, (12, "null"), (15, "__system5"), (15, "3")]
    rows = spark.createDataFrame([(1, ts(2), "a"), (3, ts(12), None), (4, ts(17), "x")], schema)
    assert [r.line for r in tick_timeline(rows).orderBy("line_no").collect()] == [*[line for _, line in got], "x"]


def burst_stream(spark, tmp_path, parts, gap_s, idle_ms):
    """Feed ``parts`` of (event_id, second, word) one after the other, restarting the query each time."""
    schema = SCHEMAS["word_events"]
    for part in parts:
        add(spark, [(k, None if s is None else ts(s), w, ts(0)) for k, s, w in part], schema, tmp_path / "events")
        run_available(word_runs(file_stream(spark, str(tmp_path / "events"), schema), gap_s, 2, idle_ms), str(tmp_path / "ck"),
                      handler=lambda df, b: write_batch(df, str(tmp_path / "runs"), b), output_mode="update", idle_batches=False)
    return sorted((r.word, int(r.first_ts.timestamp()), int(r.last_ts.timestamp()), r.cnt)
                  for r in bursts(spark, str(tmp_path / "runs"), gap_s).collect())


def expected(rows, gap_s):
    out = []
    for word in {w for _, s, w in rows if s is not None and w is not None}:
        times = sorted(s for _, s, w in rows if w == word and s is not None)
        out += [(word, first, last, n) for _, first, last, n in runs_of(times, times, gap_s)]
    return sorted(out)


def test_late_rows_join_bursts(spark, tmp_path):
    parts = [[(1, 0, "a"), (2, 5, "a"), (3, None, "a"), (4, 7, None)], [(5, 30, "a"), (6, 100, "b")], [(7, 14, "a"), (8, 22, "a")]]
    assert burst_stream(spark, tmp_path, parts[:2], 10, 10**9) == [("a", 0, 5, 2), ("a", 30, 30, 1), ("b", 100, 100, 1)]
    assert burst_stream(spark, tmp_path, parts[2:], 10, 10**9) == [("a", 0, 30, 5), ("b", 100, 100, 1)]


def test_bursts_do_not_depend_on_arrival_or_expiry(spark, tmp_path):
    random.seed(4)
    rows = [(k, random.randrange(3000), random.choice("aaab")) for k in range(160)]
    # With an idle time of 1 ms the state has always expired when the next part arrives.
    assert burst_stream(spark, tmp_path, [rows[:60], rows[60:110], rows[110:]], 25, 1) == expected(rows, 25)


class HeldState:
    """A group's state that is kept in memory, with a clock set by hand."""

    exists, hasTimedOut, now = False, False, 0

    def getCurrentProcessingTimeMs(self):
        return self.now

    def setTimeoutDuration(self, ms):
        pass

    def update(self, value):
        self.exists, self.get = True, value


def test_words_share_states_and_expire_one_by_one(spark, tmp_path):
    rows = [(k, k // 3000 * 8, f"w{k % 3000}") for k in range(6000)]
    assert burst_stream(spark, tmp_path, [rows[:3000], rows[3000:]], 10, 10**9) == expected(rows, 10)
    assert 0 < spark.read.format("statestore").load(str(tmp_path / "ck")).count() <= WORD_GROUPS < 3000

    state, follow = HeldState(), follow_runs(10, 1000)
    for state.now, word in ((0, "silent"), (600, "busy"), (1200, "busy")):
        list(follow((0,), iter([pd.DataFrame({"word": [word], "part": [0], "us": [state.now], "event_id": [state.now]})]), state))
    assert state.get[0] == ["busy"]
