"""Training documents that contain test items, exact or edited.

Word 3-grams of the test items are the seeds: with a fifth of its words
replaced, an item of six or more words still has three in a row. Where a seed
joins a document to an item, and enough of the item's words occur in the
document, a Smith-Waterman alignment of words scores the pair; it is reported
when at least 0.8 of the item's words align. No seed is left out for being
frequent: an item that leaked into very many documents, whole or edited, is
found in each of them.

Items are taken in blocks of bounded size, each broadcast to one pass over the
documents. Null or empty texts match nothing, and neither do items with fewer
than five words. Repeated items are each reported. Without items or documents
the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.alignment import Passages, split_words
from rivulet.llm.common import map_arrow, read_columns

SEED_WORDS = 3
LEAST_WORDS = 5  # of an item
MIN_SIMILARITY = 0.8
# Words of test items in one broadcast block.
BLOCK_WORDS = 1_000_000

MATCHES = "doc_id long, item_id long, similarity double, start_word long, end_word long"


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int, list[str]]]]:
    """The test items (item_id, text) as lists of bounded size, read one after the other."""
    block, size = [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        words = split_words(text)
        if size and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((item_id, words))
        size += len(words)
    if block:
        yield block


def match_block(docs: DataFrame, block: list[tuple[int, list[str]]]) -> DataFrame:
    """Matches between all documents and one block of items."""
    passages = Passages([(item_id, words) for item_id, words in block if len(words) >= LEAST_WORDS], SEED_WORDS)
    shared = docs.sparkSession.sparkContext.broadcast(passages)

    def aligned(batches):
        for batch in batches:
            rows = [(doc_id, item_id, similarity, span.start, span.end)
                    for doc_id, text in zip(*(c.to_pylist() for c in batch.columns))
                    for item_id, similarity, span in shared.value.find(split_words(text), MIN_SIMILARITY)]
            if rows:
                types = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["doc_id", "item_id", "similarity", "start_word", "end_word"])

    return map_arrow(docs, aligned, MATCHES)


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents (doc_id, text) contain test items (item_id, text): one row per place."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = [match_block(docs, block) for block in item_blocks(items)]
    return reduce(DataFrame.unionByName, found, docs.sparkSession.createDataFrame([], MATCHES))


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """All places where documents contain benchmark items."""
    return contaminated(read_columns(spark, folder, "documents", "doc_id", "text"),
                        read_columns(spark, folder, "benchmark", "item_id", "text"))
