"""Extension points for user code: row functions and window functions.

``flat_map`` maps each row to zero or more rows with declared output fields;
``window_apply`` runs user code over the rows of each window and key;
``window_aggregate`` sums up windows of any size from partial results. All
run user Python in Arrow batches (``mapInPandas`` / ``applyInPandas``); the
grouping, windows and shuffles stay in Spark.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from math import gcd
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult

from rivulet.session import ship_package


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to every row (as a dict); each returned tuple is an output row of ``schema``."""
    ship_package(df.sparkSession)
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = pdf.astype(object).where(pdf.notna(), None)
            rows = [t for rec in pdf.to_dict("records") for t in fn(rec)]
            yield pd.DataFrame(rows, columns=names)

    return df.mapInPandas(run, out_schema)


def register_row_function(spark: SparkSession, name: str, fn: Callable[[dict, tuple[str, ...]], Iterable[tuple]], keys: list[str]) -> None:
    """Let SQL call ``fn`` on every row of a table: ``SELECT * FROM name(TABLE(rows), 'a', 'b')``.

    ``fn`` gets a row and the names given after the table. Its output has the
    columns ``keys`` of the table and then one text column for each name.
    """
    # Spark asks for the columns in a process that doesn't see added packages, so the code travels along.
    cloudpickle.register_pickle_by_value(sys.modules[fn.__module__])

    class RowFunction:
        @staticmethod
        def analyze(row: AnalyzeArgument, *names: AnalyzeArgument) -> AnalyzeResult:
            return AnalyzeResult(StructType([*[row.dataType[k] for k in keys], *[StructField(n.value, StringType()) for n in names]]))

        def eval(self, row: Row, *names: str) -> Iterable[tuple]:
            yield from fn(row.asDict(), names)

    RowFunction.__module__ = "__main__"
    spark.udtf.register(name, udtf(RowFunction))


def window_apply(
    events: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    keys: list[str],
    length_s: int = 50,
    slide_s: int = 10,
) -> DataFrame:
    """Run ``fn`` on the rows of every (window, keys) group.

    ``fn`` gets a pandas frame with columns window_start, window_end, the
    event columns and ``change``: 'current' and 'new' rows are in the window
    ('new' ones arrived in its last slide), 'expired' rows left it since the
    previous window. It returns a frame of ``schema``. Rows are hash
    partitioned by (window, keys) and sorted, and each task walks its groups
    in one pass: a group is handed to ``fn`` as soon as it is complete, so a
    task holds one group and one Arrow batch at a time, and Python is started
    once per task rather than once per group.
    """
    ship_package(events.sparkSession)
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names = [f.name for f in out_schema.fields]
    w = F.window("ts", f"{int(length_s)} seconds", f"{int(slide_s)} seconds")
    current = events.select(w.alias("w"), "*").select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *events.columns
    ).withColumn(
        "change",
        F.when(F.col("ts") >= F.col("window_end") - F.expr(f"INTERVAL {int(slide_s)} SECONDS"), F.lit("new")).otherwise(F.lit("current")),
    )
    # a row expires from the first window that starts after its slide
    slide_us, length_us = int(slide_s) * 1_000_000, int(length_s) * 1_000_000
    gone_start = (F.floor(F.unix_micros("ts") / slide_us) + 1) * slide_us
    expired = events.where(F.col("ts").isNotNull()).select(
        F.timestamp_micros(gone_start).alias("window_start"),
        F.timestamp_micros(gone_start + length_us).alias("window_end"),
        *events.columns,
    ).withColumn("change", F.lit("expired"))
    rows = current.unionByName(expired)
    group_cols = ["window_start", *keys]
    ordered = rows.repartition(*[F.col(c) for c in group_cols]).sortWithinPartitions(*group_cols)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = pdf.iloc[-1]
            tail = pd.Series(True, index=pdf.index)
            for c in group_cols:
                same = (pdf[c] == last[c]) | (pdf[c].isna() & pd.isna(last[c]))
                tail &= same
            done, carry = pdf[~tail], pdf[tail]
            if not done.empty:
                parts = [fn(g) for _, g in done.groupby(group_cols, sort=False, dropna=False)]
                yield pd.concat(parts, ignore_index=True)[names]
        if carry is not None and not carry.empty:
            yield fn(carry)[names]

    return ordered.mapInPandas(run, out_schema)


class Aggregation(NamedTuple):
    """User code that sums up rows: partial results can be merged in any order and must be picklable."""

    start: Callable[[], Any]
    add: Callable[[Any, dict], Any]  # partial result, row -> partial result
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], tuple]  # partial result -> output columns


PANES_AT_ONCE = 10_000  # partial results that a task holds before it hands them on


def window_aggregate(events: DataFrame, code: Aggregation, schema: str, length_s: int = 50, slide_s: int = 10) -> DataFrame:
    """(window_start, window_end, ...): ``code`` applied to every sliding window that holds a row of ``events``.

    Each task first sums up its own rows by pane, the stretch of time in which no
    window starts or ends. Only these partial results are shuffled and copied to
    their windows, so a large window is worked on by all tasks that hold its rows.
    """
    ship_package(events.sparkSession)
    pane_us = gcd(int(length_s), int(slide_s)) * 1_000_000
    columns = events.columns

    def sum_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        panes: dict[int, Any] = {}
        for pdf in batches:
            for pane, *values in zip(pdf["pane"].tolist(), *[pdf[c].tolist() for c in columns]):
                panes[pane] = code.add(panes[pane] if pane in panes else code.start(), dict(zip(columns, values)))
            if len(panes) >= PANES_AT_ONCE:
                yield frame(panes)
                panes = {}
        yield frame(panes)

    def frame(panes: dict[int, Any]) -> pd.DataFrame:
        return pd.DataFrame({"pane": pd.Series(panes.keys(), dtype="int64"), "partial": [pickle.dumps(p) for p in panes.values()]})

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, partial = None, None
        for pdf in batches:
            done = []
            for window, stored in zip(pdf["window_us"].tolist(), pdf["partial"]):
                new = pickle.loads(stored)
                if window == current:
                    partial = code.merge(partial, new)
                else:
                    if current is not None:
                        done.append((current, *code.finish(partial)))
                    current, partial = window, new
            yield pd.DataFrame(done, columns=names)
        if current is not None:
            yield pd.DataFrame([(current, *code.finish(partial))], columns=names)

    out_schema = StructType([StructField("window_us", LongType()), *StructType.fromDDL(schema).fields])
    names = out_schema.names
    us = F.unix_micros("ts")
    panes = events.where("ts IS NOT NULL").withColumn("pane", us - F.pmod(us, F.lit(pane_us))).mapInPandas(sum_up, "pane long, partial binary")
    slide_us, length_us = int(slide_s) * 1_000_000, int(length_s) * 1_000_000
    last = F.col("pane") - F.pmod(F.col("pane"), F.lit(slide_us))  # the last window that holds the pane
    starts = F.sequence(last, F.col("pane") + pane_us - length_us, F.lit(-slide_us))
    windows = panes.where(last >= F.col("pane") + pane_us - length_us).select(F.explode(starts).alias("window_us"), "partial")
    results = windows.repartition("window_us").sortWithinPartitions("window_us").mapInPandas(finish, out_schema)
    return results.select(F.timestamp_micros("window_us").alias("window_start"),
                          F.timestamp_micros(F.col("window_us") + length_us).alias("window_end"), *names[1:])


def longest_word(partial: tuple, word: str) -> str:
    """The longer of two words; of equally long ones the first by code points."""
    return word if partial[1] is None else min(partial[1], word, key=lambda w: (-len(w), w))


# Example aggregation: number of rows, the longest word and the mean length of the words.
WORD_LENGTHS = Aggregation(
    start=lambda: (0, None, 0),
    add=lambda p, row: (p[0] + 1, longest_word(p, row["word"]), p[2] + len(row["word"])),
    merge=lambda a, b: (a[0] + b[0], longest_word(a, b[1]), a[2] + b[2]),
    finish=lambda p: (p[0], p[1], p[2] / p[0]),
)


def tokens_of_args(rec: dict) -> Iterable[tuple]:
    """Example row function: one (request_id, pos, token) row per blank-separated token of args."""
    args = rec.get("args")
    if args is None:
        return []
    return [(rec["request_id"], i, tok) for i, tok in enumerate(args.split(), start=1)]


def window_summary(pdf: pd.DataFrame) -> pd.DataFrame:
    """Example window function: size, new and expired rows, distinct words and the top word."""
    inside = pdf[pdf["change"] != "expired"]
    counts = inside["word"].value_counts()
    top = counts[counts == counts.max()].sort_index().index[0] if len(counts) else None
    return pd.DataFrame(
        {
            "window_start": [pdf["window_start"].iloc[0]],
            "window_end": [pdf["window_end"].iloc[0]],
            "size": [len(inside)],
            "new_rows": [int((pdf["change"] == "new").sum())],
            "expired_rows": [int((pdf["change"] == "expired").sum())],
            "words": [int(counts.size)],
            "top_word": [top],
        }
    )


class KeyState:
    """The state of one key among others, used like Spark's ``GroupState``; clocks are those of the group."""

    hasTimedOut = False

    def __init__(self, value: tuple | None, group: GroupState):
        self.getOption, self.group = value, group

    @property
    def exists(self) -> bool:
        return self.getOption is not None

    @property
    def get(self) -> tuple:
        if self.getOption is None:
            raise ValueError("State is either not defined or has already been removed.")
        return self.getOption

    def update(self, value: tuple) -> None:
        self.getOption = tuple(value)

    def remove(self) -> None:
        self.getOption = None

    def getCurrentWatermarkMs(self) -> int:
        return self.group.getCurrentWatermarkMs()

    def getCurrentProcessingTimeMs(self) -> int:
        return self.group.getCurrentProcessingTimeMs()


def for_each_key(fn, keys: list[str], columns: list[str], out_names: list[str]):
    """A state function for groups of keys that calls ``fn`` for each key with new rows."""

    def update(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held: dict[tuple, tuple] = {}
        if state.exists:
            stored = state.get
            held = dict(zip(zip(*stored[:len(keys)]), zip(*stored[len(keys):])))
        rows: dict[tuple, list[pd.DataFrame]] = {}
        for pdf in batches:
            number = pdf.groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
            order = number.argsort(kind="stable")
            pdf, edges = pdf[columns].iloc[order], np.flatnonzero(np.diff(number[order], prepend=-1))
            firsts = pdf[keys].iloc[edges].astype(object)
            found = firsts.where(firsts.notna(), None).itertuples(index=False, name=None)
            for key, low, high in zip(found, edges, [*edges[1:], len(pdf)]):
                rows.setdefault(key, []).append(pdf.iloc[low:high])
        out = []
        for key, parts in rows.items():
            own = KeyState(held.pop(key, None), state)
            out += fn(key, iter(parts), own)
            if own.exists:
                held[key] = own.get
        if held:
            state.update(tuple(map(list, (*zip(*held), *zip(*held.values())))))
        elif state.exists:
            state.remove()
        if out:
            yield pd.DataFrame({name: np.concatenate([pdf[name].to_numpy() for pdf in out]) for name in out_names})

    return update


def stateful_map(stream: DataFrame, keys: list[str], fn, out_schema: str, state_schema: str,
                 mode: str = "update", timeout: str = "NoTimeout", groups: int | None = None) -> DataFrame:
    """Run user code with per-key state kept by Spark across micro-batches and restarts.

    ``fn(key, batches, state)`` follows ``applyInPandasWithState``: it reads
    and updates ``state`` and yields output frames of ``out_schema``. The
    state lives in the query's checkpoint, so a restart continues from it.

    Spark takes milliseconds to hand over each key. With many different keys, let them
    share ``groups`` states: ``fn`` is still called for each key, but Spark hands over
    groups. A task then holds a group's rows of one micro-batch; keys must be texts and
    can't time out.
    """
    ship_package(stream.sparkSession)
    if groups is None:
        return stream.groupBy(*keys).applyInPandasWithState(fn, out_schema, state_schema, mode, timeout)
    if timeout != "NoTimeout":
        raise ValueError("keys that share a state can't time out")
    if any(stream.schema[k].dataType != StringType() for k in keys):  # pandas would turn whole numbers beside nulls into floats
        raise ValueError("keys that share a state must be texts")
    fields = [*[stream.schema[k] for k in keys], *StructType.fromDDL(state_schema)]
    shared = StructType([StructField(f"c{k}", ArrayType(f.dataType)) for k, f in enumerate(fields)])
    update = for_each_key(fn, keys, stream.columns, StructType.fromDDL(out_schema).names)
    return stream.withColumn("key_group", F.pmod(F.hash(*keys), F.lit(groups))).groupBy("key_group").applyInPandasWithState(
        update, out_schema, shared, mode, timeout)


def running_counter(key: tuple, batches, state) -> Iterator[pd.DataFrame]:
    """Example stateful function: how many rows each key has seen so far."""
    seen = state.get[0] if state.exists else 0
    for pdf in batches:
        seen += len(pdf)
    state.update((seen,))
    yield pd.DataFrame({"word": [key[0]], "seen": [seen]})
