"""Near-duplicates by SimHash fingerprints that differ in at most two bits.

A fingerprint is cut into segments of 23, 23 and 18 bits. When two
fingerprints differ in at most two bits, some segment is equal and another one
differs in at most one bit. The perfect Golay code of length 23 turns "at most
one bit apart" into an equality: two such segments always share a codeword
within distance four, and a segment has at most six of those. A key is one
equal segment and one codeword of another segment; fingerprints that share a
key are compared bit by bit.

Documents with equal fingerprints are joined once, as one node, so copies are
never paired with each other. Words are separated by ASCII white space, and
A-Z is lower-cased. Texts with fewer words than a shingle are one shingle; a
text without words (null, empty or blank) has fingerprint zero, which links
like any other. Shingles count as often as they occur.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import map_arrow, read_columns, saved
from rivulet.llm.components import connected_components

SHINGLE_WORDS = 3
HASH_SEED = 42
# The key families below are complete for this distance.
MAX_BITS = 2
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the binary Golay code of length 23.
GOLAY_POLYNOMIAL = 0b101011100011
# (segment that is equal, segment that may differ in one bit); segments are numbered from the lowest bits.
KEY_FAMILIES = [(0, 1), (1, 0), (2, 0), (2, 1)]
SEGMENTS = [(0, 23), (23, 23), (46, 18)]
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text: a bit is set when it is set in over half of the shingle hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
        n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for k in range(0, n, HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[k:k + HASHES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) with the fingerprint as a signed 64-bit number."""

    def each(batches):
        for batch in batches:
            fps = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], names=["doc_id", "fp"])

    return map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), each, "doc_id long, fp long")


def golay_syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the generator polynomial."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY_POLYNOMIAL << bit - 11), rest)
    return rest


@lru_cache(maxsize=1)
def near_patterns() -> np.ndarray:
    """For each syndrome the error patterns of up to four bits that have it, -1 where there are fewer than six."""
    table = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, np.int64)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        for pattern, syndrome in zip(patterns.tolist(), golay_syndrome(patterns).tolist()):
            table[syndrome, used[syndrome]] = pattern
            used[syndrome] += 1
    return table


def near_codewords(segments: np.ndarray) -> np.ndarray:
    """Indices of the codewords within four bits of each 23-bit segment, six columns, -1 for none."""
    patterns = near_patterns()[golay_syndrome(segments)]
    return np.where(patterns < 0, -1, (segments[:, None] ^ patterns) >> 11)


def join_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (position in ``fps``, key) pairs."""
    parts = [(fps.view(np.uint64) >> np.uint64(low)).astype(np.int64) & (1 << size) - 1 for low, size in SEGMENTS]
    codewords = [near_codewords(parts[0]), near_codewords(parts[1])]
    rows, keys = [], []
    for family, (equal, near) in enumerate(KEY_FAMILIES):
        at, column = np.nonzero(codewords[near] >= 0)
        rows.append(at)
        keys.append(family << 40 | parts[equal][at] << 12 | codewords[near][at, column])
    return np.concatenate(rows), np.concatenate(keys)


def links(nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes (node, fp) whose fingerprints differ in at most two bits."""

    def each(batches):
        for batch in batches:
            node, fp = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            rows, keys = join_keys(fp)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(node[rows]), pa.array(fp[rows])],
                                             names=["key", "node", "fp"])

    keyed = saved(map_arrow(nodes.select("node", "fp"), each, "key long, node long, fp long"), "simhash-keys")
    left, right = keyed.alias("l"), keyed.alias("r")
    near = (F.col("l.key") == F.col("r.key")) & (F.col("l.node") < F.col("r.node")) & (
        F.bit_count(F.col("l.fp").bitwiseXOR(F.col("r.fp"))) <= MAX_BITS)
    return left.join(right, near).select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): fingerprint in hex and component_id.

    component_id is the smallest doc_id that can be reached over links, the
    document's own included. Rows without a doc_id take part but never name a group.
    """
    fps = saved(fingerprints(docs, shingle_words), "simhash")
    nodes = saved(fps.groupBy("fp").agg(F.min("doc_id").alias("node"), F.count("*").alias("n")), "simhash-nodes")
    groups = connected_components(links(nodes.where("node IS NOT NULL")))
    named = saved(nodes.join(groups, "node", "left").select("fp", "n", F.coalesce("component", "node").alias("component_id")),
                  "simhash-groups")
    # Fingerprints with very many documents meet them by broadcast; there are at most a thousand of those.
    hot = F.broadcast(named.where(F.col("n") * 1000 >= max(fps.count(), 1)).drop("n"))
    rare = fps.join(hot, "fp", "left_anti").join(named.drop("n"), "fp")
    return fps.join(hot, "fp").unionByName(rare).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def run_simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near-duplicates."""
    return near_duplicate_groups(read_columns(spark, folder, "documents", "doc_id", "text"))
