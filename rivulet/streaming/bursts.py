"""Bursts of words on a live stream, kept in state that expires once a word falls silent.

A burst is a run of a word's rows without a silence longer than ``gap_s``. The
state holds the run that each word is in. When a longer silence ends the run,
or the word has expired, the next row starts another one. Every run that a
micro-batch touches is written as it stands then.

Runs are pieces of bursts. ``bursts`` joins those that touch, so rows that
arrive late, however late, extend, start or join bursts. For the same reason the
rows of one word can be dealt to several tasks, each with runs of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from rivulet.operators.udfs import stateful_map
from rivulet.operators.windows import from_micros, micros
from rivulet.streaming.common import WORD_GROUPS, read_batches

GAP_S = 600
PARTS = 8  # tasks that may share the rows of a word
IDLE_MS = 3_600_000  # processing time after which the state of a silent word expires
RUNS = "word string, run long, first_us long, last_us long, cnt long"
HELD = ("words array<string>, parts array<long>, runs array<long>, first_us array<long>, last_us array<long>, cnts array<long>, "
        "until_ms array<long>")


def runs_of(times: Sequence[int], ids: Sequence[int], gap_us: int) -> list[tuple[int, int, int, int]]:
    """(id of the first row, first time, last time, rows) of each run of ``times``, which ascend."""
    cuts = [0, *(k for k in range(1, len(times)) if times[k] - times[k - 1] > gap_us), len(times)]
    return [(ids[a], times[a], times[b - 1], b - a) for a, b in zip(cuts, cuts[1:])]


def follow_runs(gap_s: int, idle_ms: int) -> Callable:
    """User code for ``stateful_map`` that keeps the latest run of each word of a group until ``idle_ms`` pass without a row."""
    gap_us = gap_s * 1_000_000

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:  # no word of the group had a row for so long
            state.remove()
            return
        now = state.getCurrentProcessingTimeMs()
        held = {(word, part): r for word, part, *r in zip(*state.get) if r[-1] > now} if state.exists else {}
        rows = sorted(row for pdf in batches for row in zip(*(pdf[c].tolist() for c in ("word", "part", "us", "event_id"))))
        grown = []
        for name, new in groupby(rows, key=itemgetter(0, 1)):
            _, _, times, ids = zip(*new)
            runs = runs_of(times, ids, gap_us)
            latest = runs[-1]
            if name in held:
                run, first, last, cnt, _ = held[name]
                near = [r for r in runs if r[1] <= last + gap_us and r[2] >= first - gap_us]
                known = run, min([first, *(r[1] for r in near)]), max([last, *(r[2] for r in near)]), cnt + sum(r[3] for r in near)
                runs = [r for r in runs if r not in near] + [known] * bool(near)
                latest = max([*runs, known], key=lambda r: r[2])
            held[name] = *latest, now + idle_ms
            grown += [(name[0], *r) for r in runs]
        state.update(tuple(map(list, zip(*((*name, *r) for name, r in held.items())))))
        state.setTimeoutDuration(idle_ms)
        yield pd.DataFrame(grown, columns=["word", "run", "first_us", "last_us", "cnt"])

    return follow


def word_runs(events: DataFrame, gap_s: int = GAP_S, parts: int = PARTS, idle_ms: int = IDLE_MS) -> DataFrame:
    """A stream of the runs in ``events`` (event_id, ts, word), one row each time a run has grown.

    Run the query in update mode. Events must be distinct.
    """
    rows = events.where("ts IS NOT NULL AND word IS NOT NULL").select(
        "word", F.pmod("event_id", F.lit(parts)).alias("part"), "event_id", micros(F.col("ts")).alias("us"))
    rows = rows.withColumn("word_group", F.pmod(F.hash("word", "part"), F.lit(WORD_GROUPS)))
    return stateful_map(rows, ["word_group"], follow_runs(gap_s, idle_ms), RUNS, HELD, timeout="ProcessingTimeTimeout")


def bursts(spark: SparkSession, folder: str, gap_s: int = GAP_S) -> DataFrame:
    """(word, first_ts, last_ts, cnt) of all runs stored by batch in ``folder``."""
    runs = read_batches(spark, folder, RUNS).groupBy("word", "run").agg(F.max(F.struct("cnt", "first_us", "last_us")).alias("r"))
    runs = runs.select("word", "r.*")
    before = Window.partitionBy("word").orderBy("first_us", "last_us").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("word").orderBy("first_us", "last_us", "starts").rowsBetween(Window.unboundedPreceding, 0)
    starts = F.coalesce(F.col("first_us") > F.max("last_us").over(before) + gap_s * 1_000_000, F.lit(True)).cast("int")
    return (runs.withColumn("starts", starts).withColumn("burst", F.sum("starts").over(so_far))
            .groupBy("word", "burst").agg(F.min("first_us").alias("first"), F.max("last_us").alias("last"), F.sum("cnt").alias("cnt"))
            .select("word", from_micros(F.col("first")).alias("first_ts"), from_micros(F.col("last")).alias("last_ts"), "cnt"))
