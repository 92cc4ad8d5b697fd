"""Approximate window rankings with bounded memory per window.

``approx_window_top_n`` keeps a Misra-Gries summary of at most k = ceil(1/eps)
counters per window. Each task summarises the rows it reads some hundred
thousand at a time, so its time and memory don't grow with the windows that it
has seen. Summaries are merged per window by adding counters and, when more than
k remain, subtracting the (k+1)-th largest value and dropping non-positive
counters. Summaries merged this way stay within eps * N below the exact count
of every word, N being the window's rows. A summary has k counters per window,
however many rows or distinct words the window holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.windows import from_micros
from rivulet.session import ship_package


CHUNK_ROWS = 500_000  # rows of a task that one set of summaries covers


def _summarise(k: int, slide_us: int, windows_per_row: int, n: int):
    """Summaries of every ``CHUNK_ROWS`` rows of a task: exact counts folded into at most k counters per window."""

    def reduce(frame: pd.DataFrame) -> pd.DataFrame:
        sizes = frame.groupby("e")["c"].transform("size")
        big = frame[sizes > k]
        if big.empty:
            return frame
        big = big.assign(r=big.groupby("e")["c"].rank(method="first", ascending=False))
        cut = big[big["r"] == k + 1].set_index("e")["c"]
        big = big.assign(c=(big["c"] - big["e"].map(cut)).clip(lower=0))
        return pd.concat([frame[sizes <= k], big[(big["c"] > 0) | (big["r"] <= n)].drop(columns="r")])

    def summary(held: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(held)
        first = (rows["t_us"] // slide_us + 1) * slide_us
        counts = pd.DataFrame({"e": first, "word": rows["word"]}).groupby(["e", "word"], sort=False).size().reset_index(name="c")
        copies = pd.concat([counts.assign(e=counts["e"] + j * slide_us) for j in range(windows_per_row)])
        return reduce(copies.groupby(["e", "word"], sort=False, as_index=False)["c"].sum())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for pdf in batches:
            held.append(pdf)
            size += len(pdf)
            if size >= CHUNK_ROWS:
                yield summary(held)
                held, size = [], 0
        if held:
            yield summary(held)

    return run


def approx_window_top_n(
    events: DataFrame, length_s: int = 50, slide_s: int = 10, n: int = 3, eps: float = 0.001
) -> DataFrame:
    """(window_start, window_end, rank, word, est): approximate top ``n`` words per window.

    est is never above the exact count and at most eps * N below it.
    """
    ship_package(events.sparkSession)
    k = math.ceil(1 / eps)
    slide_us = int(slide_s) * 1_000_000
    rows = events.select(F.unix_micros("ts").alias("t_us"), "word")
    schema = "e long, word string, c long"
    summaries = rows.mapInPandas(_summarise(k, slide_us, int(length_s // slide_s), n), schema)
    # merge: add the counters of all tasks, then subtract each window's
    # (k+1)-th largest counter and keep what stays positive, and n words at least
    summed = summaries.groupBy("e", "word").agg(F.sum("c").alias("c"))
    by_size = Window.partitionBy("e").orderBy(F.col("c").desc(), F.col("word").asc())
    ranked = summed.withColumn("r", F.row_number().over(by_size))
    cut = F.max(F.when(F.col("r") == k + 1, F.col("c"))).over(Window.partitionBy("e"))
    merged = ranked.withColumn("est", F.greatest(F.col("c") - F.coalesce(cut, F.lit(0)), F.lit(0))).where(
        (F.col("est") > 0) | (F.col("r") <= n))
    order = Window.partitionBy("e").orderBy(F.col("est").desc(), F.col("word").asc())
    return (
        merged.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select(
            from_micros(F.col("e") - int(length_s) * 1_000_000).alias("window_start"),
            from_micros(F.col("e")).alias("window_end"),
            F.col("rank").cast("int").alias("rank"),
            "word",
            "est",
        )
    )
