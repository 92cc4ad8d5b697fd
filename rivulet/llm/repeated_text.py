"""Removing text that repeats: every byte inside a 200-byte string that starts in two places.

Like a suffix sort by bucket-pointer refinement, this starts from buckets of
equal q-grams and refines them by the bucket identifiers of later offsets: the
identifier of a string of 2k bytes is made from those of its two halves, and
what was computed for shorter strings is used again for all longer ones.
Identifiers are fingerprints of the content, so any task can look one up
without a shared sorted array, and buckets with one member drop out early.

1. Each 200-byte window belongs to the bucket of its smallest 32-byte gram.
   Neighbouring windows with that gram in the same place form a run, and only
   runs are shuffled, about one for every 85 bytes. Grams that occur once end
   here.
2. Runs whose whole content repeats are repeats throughout.
3. Of other runs in one bucket, one for each different content is cut into
   groups of 16 windows, bucketed by the bytes that all of these share. What is
   still open is cut into single windows, whose identifiers decide.

Windows never cross documents, and repeats are judged on the input. Null counts
as empty; texts under 200 bytes are kept whole. Rows that repeat id and text
count as separate documents.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import discard, map_arrow, read_columns, saved

LENGTH = 200
GRAM = 32
GROUP = 16
_LEFT, _RIGHT, _HALF = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(32)

ROWS = "key long, base int, bucket long, context long, start int, end int"


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Identifiers of strings from the identifiers of two parts."""
    mixed = left * _LEFT + right * _RIGHT
    mixed ^= mixed >> _HALF
    return mixed


def identifiers(data: bytes) -> dict[int, np.ndarray]:
    """Identifiers of all strings of 32, 128 and 200 bytes by start; ``data`` has at least 200 bytes."""
    ids = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    found, size = {}, 1
    while size < 128:
        ids = joined(ids[:-size], ids[size:])
        size *= 2
        found[size] = ids
    return {GRAM: found[GRAM], 128: ids, LENGTH: joined(ids[:128 - LENGTH], ids[LENGTH - 128:])}


def smallest(ids: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        ids = np.minimum(ids[:-size], ids[size:])
        size *= 2
    return np.minimum(ids[:len(ids) - width + size], ids[width - size:]) if width > size else ids


def runs(data: bytes) -> tuple[np.ndarray, ...]:
    """(bucket, context, start, end) of all runs of windows whose first smallest gram is the same one.

    Equal windows have that gram at the same offset, so two of them are never in one run.
    """
    ids = identifiers(data)
    window, gram = ids[LENGTH], smallest(ids[GRAM], LENGTH - GRAM + 1)
    ends_here = (gram[1:] != gram[:-1]) | (ids[GRAM][:len(gram) - 1] == gram[:-1])
    start, end = bounds(ends_here)
    return gram[start], joined(window[start], window[end]) + (end - start).astype(np.uint64), start, end


def groups(data: bytes) -> tuple[np.ndarray, ...]:
    """The same for groups of up to 16 windows in the content of one run, counted from its gram."""
    ids = identifiers(data)
    window, half = ids[LENGTH], ids[128]
    gram = int(ids[GRAM][:LENGTH - GRAM + 1].argmin())
    shared = gram - (gram - np.arange(len(window))) // GROUP * GROUP  # where the bytes start that a whole group has
    start, end = bounds(shared[1:] != shared[:-1])
    first = shared[start]
    bucket = joined(half[first], half[first + LENGTH - GROUP + 1 - 128])
    return bucket, joined(window[start], window[end]) + (end - start).astype(np.uint64), start, end


def bounds(ends_here: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of the parts that end where ``ends_here`` is true, and at the very end."""
    ends = np.flatnonzero(ends_here)
    return np.concatenate([[0], ends + 1]), np.concatenate([ends, [len(ends_here)]])


def windows(data: bytes) -> tuple[np.ndarray, ...]:
    """The same for single windows."""
    window = identifiers(data)[LENGTH]
    at = np.arange(len(window))
    return window, window, at, at


def cut(texts: DataFrame, into) -> DataFrame:
    """Rows for the parts that ``into`` finds in each of ``texts`` (key, base, data)."""

    def each(batches):
        for batch in batches:
            found = []
            for key, base, data in zip(*(c.to_pylist() for c in batch.columns)):
                if len(data) >= LENGTH:
                    bucket, context, start, end = into(data)
                    n = len(bucket)
                    found.append((np.full(n, key), np.full(n, base, np.int32), bucket.view(np.int64), context.view(np.int64),
                                  (start + base).astype(np.int32), (end + base).astype(np.int32)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 names=["key", "base", "bucket", "context", "start", "end"])

    return map_arrow(texts.select("key", "base", "data"), each, ROWS)


def refine(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parts (key, start, end) whose whole content repeats, and one part for each content still to be cut."""
    rows = saved(rows, "repeat-rows")
    buckets = saved(rows.groupBy("bucket").agg(F.count("*").alias("n"), (F.min("context") != F.max("context")).alias("open"))
                    .where("n > 1").select("bucket", "open"), "repeat-buckets")
    hits = saved(rows.join(buckets, "bucket"), "repeat-hits")
    discard(rows)
    contents = saved(hits.groupBy("bucket", "context").agg(
        F.count("*").alias("n"), F.first("open").alias("open"), F.min(F.struct("key", "base", "start", "end")).alias("one")),
        "repeat-contents")
    repeated = hits.join(contents.where("n > 1").select("bucket", "context"), ["bucket", "context"])
    return repeated.select("key", "start", "end"), contents.where("open").select("one.*")


def pieces(texts: DataFrame, parts: DataFrame) -> DataFrame:
    """The content of ``parts`` (key, base, start, end) as texts of their own."""
    data = F.substring(F.col("data"), F.col("start") - F.col("base") + 1, F.col("end") - F.col("start") + LENGTH)
    return saved(parts.join(texts, ["key", "base"]).select("key", F.col("start").alias("base"), data.alias("data")), "repeat-pieces")


def repeated_parts(texts: DataFrame) -> DataFrame:
    """(key, start, end): first and last start of windows that occur elsewhere, in overlapping parts."""
    whole, still_open = refine(cut(texts, runs))
    texts = pieces(texts, still_open)
    grouped, still_open = refine(cut(texts, groups))
    single, _ = refine(cut(pieces(texts, still_open), windows))
    return reduce(DataFrame.unionByName, [whole, grouped, single])


def remaining(data: bytes, parts: list[tuple[int, int]] | None) -> tuple[int, int, bytes]:
    """Removed bytes, removed runs and what is left of ``data``."""
    kept, removed, count, reached = [], 0, 0, 0
    covered = -1
    for start, end in sorted((p[0], p[1] + LENGTH) for p in parts or ()):
        if start > covered:
            kept.append(data[reached:start])
            removed -= start
            count += 1
        else:
            removed -= covered
            end = max(end, covered)
        removed += end
        covered = reached = end
    return removed, count, b"".join([*kept, data[reached:]])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for every row of ``docs`` (doc_id, text); ``kept`` holds UTF-8 bytes."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("key"),
                        F.lit(0).alias("base"), data.alias("data"))
    parts = saved(repeated_parts(texts.drop("doc_id")), "repeat-parts")
    # A part may be listed for several reasons, but never more often than the document has windows.
    by_key = parts.distinct().groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("parts"))

    def each(batches):
        for batch in batches:
            doc_ids, texts, parts = (c.to_pylist() for c in batch.columns)
            left = [remaining(t, [(p["start"], p["end"]) for p in found or ()]) for t, found in zip(texts, parts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array([x[2] for x in left], pa.binary()), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([x[0] for x in left], pa.int64()), pa.array([x[1] for x in left], pa.int64())],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return map_arrow(texts.join(by_key, "key", "left").select("doc_id", "data", "parts"), each,
                     "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def run_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats, and a digest of the bytes that stay."""
    return remove_repeats(read_columns(spark, folder, "documents", "doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
