"""Token counts of a corpus for every context limit, from one exact histogram.

Documents are encoded whole with a byte-level BPE vocabulary and only counted:
the histogram has one row per encoded length. Suffix sums over it answer, for
any limit, how many documents are longer and how many tokens remain when each
document is cut at the limit. Null and empty texts have length 0.
"""

from __future__ import annotations

import base64
import os
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import map_arrow, read_columns, saved

# How byte-level BPE vocabularies of this family cut text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Lengths per block of the suffix sums.
BLOCK = 4096
# Characters encoded in one call; longer texts are cut where a new word starts.
PIECE = 1_000_000


def read_ranks(path: str) -> bytes:
    """The vocabulary file (one base64 token and its rank per line), a few MB."""
    with open(path, "rb") as f:
        return f.read()


def length_histogram(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(length, n_docs): how many texts of ``docs`` have each encoded length."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, shared.value.splitlines())}
        encoding = tiktoken.Encoding("counts", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        lengths = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                lengths[encoded_length(encoding, text or "")] += 1
        yield pa.RecordBatch.from_pydict({"length": pa.array(list(lengths), pa.int64()),
                                          "n": pa.array(list(lengths.values()), pa.int64())})

    return map_arrow(docs.select("text"), count, "length long, n long").groupBy("length").agg(F.sum("n").alias("n_docs"))


def encoded_length(encoding, text: str) -> int:
    """Tokens of the whole text. Long texts are cut before a space that follows a letter, where no token spans."""
    total, start = 0, 0
    while len(text) - start > PIECE:
        cut = start + PIECE
        while cut < len(text) and not (text[cut] == " " and text[cut - 1].isalpha() and text[cut + 1:cut + 2].isalpha()):
            cut += 1
        total += len(encoding.encode_ordinary(text[start:cut]))
        start = cut
    return total + len(encoding.encode_ordinary(text[start:]))


def context_totals(histogram: DataFrame) -> DataFrame:
    """Add to each length of the histogram what a context limit of that length means.

    n_longer: documents above the limit; truncated_tokens: tokens left when
    every document is cut at the limit; share_within: part of the documents
    that fit, so its first row at or above q is the q-quantile of the lengths.
    Sums run within blocks of lengths and then over the few block totals.
    """
    h = histogram.withColumn("block", F.floor(F.col("length") / BLOCK)).withColumn("tokens", F.col("length") * F.col("n_docs"))
    blocks = h.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum("tokens").alias("block_tokens"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_docs").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("block_tokens").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("block_docs").over(everything).alias("all_docs"),
        F.sum("block_tokens").over(everything).alias("all_tokens"),
    )
    later = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.coalesce(F.sum("n_docs").over(later), F.lit(0)) + F.col("docs_above")
    tokens_longer = F.coalesce(F.sum("tokens").over(later), F.lit(0)) + F.col("tokens_above")
    return (
        h.join(blocks, "block")
        .withColumn("n_longer", longer)
        .withColumn("truncated_tokens", F.col("all_tokens") - tokens_longer + F.col("length") * F.col("n_longer"))
        .select("length", "n_docs", "n_longer", "truncated_tokens", F.col("all_tokens").alias("total_tokens"),
                (1 - F.col("n_longer") / F.col("all_docs")).alias("share_within"))
    )


def run_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token totals of all documents for every context limit that is some document's length."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    histogram = length_histogram(read_columns(spark, folder, "documents", "text"), read_ranks(vocabulary))
    return context_totals(saved(histogram, "token-lengths"))
