"""Pages to paragraphs, paragraphs to words, words to counts and ranks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import clean_paragraph, is_han, paragraph_pieces, stretches
from rivulet.operators.ordinal import with_ordinal
from rivulet.session import ship_package, spread

# Characters of dictionary words in one broadcast block.
BLOCK_CHARS = 2_000_000


def paragraph_extract(pages: DataFrame) -> DataFrame:
    """One row per non-empty paragraph: (page_id, pos, str).

    Script and style elements and comments are removed, then the text after
    the k-th ``<p>`` start tag up to its end is paragraph k. Empty paragraphs
    keep their number but give no row.
    """
    pieces = spread(pages.where(F.col("html").isNotNull()).select("page_id", "html")).select(
        "page_id", F.posexplode(paragraph_pieces(F.col("html"))).alias("pos", "piece")
    )
    return (
        pieces.where(F.col("pos") >= 1)
        .select("page_id", F.col("pos").cast("int").alias("pos"), clean_paragraph(F.col("piece")).alias("str"))
        .where(F.col("str") != "")
    )


def dictionary_blocks(dictionary: DataFrame | None) -> Iterator[frozenset[str]]:
    """The trimmed dictionary words of two or more characters, in sets of bounded size; at least one set."""
    block, size = set(), 0
    if dictionary is not None:
        words = dictionary.select(F.trim(F.col("word")).alias("word")).where(F.char_length("word") >= 2).distinct()
        for (word,) in words.toLocalIterator():
            if size + len(word) > BLOCK_CHARS and block:
                yield frozenset(block)
                block, size = set(), 0
            block.add(word)
            size += len(word)
    yield frozenset(block)


def longest_matches(text: str, words: frozenset[str], sizes: list[int], known: list[int]) -> list[int]:
    """For every place of ``text`` the length of the longest word that starts there, ``known`` at least."""
    return [next((n for n in sizes if n > least and text[at:at + n] in words), least) for at, least in enumerate(known)]


def cut(text: str, lengths: list[int]) -> Iterator[str]:
    """``text`` in pieces, each as long as ``lengths`` says at its start."""
    at = 0
    while at < len(text):
        yield text[at:at + lengths[at]]
        at += lengths[at]


def segment_words(paragraphs: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """Split paragraph text into lower-case words: (page_id, pos, word_pos, word).

    Text is lower-cased and cut into maximal letter/digit runs; Han stretches
    inside a run are split by forward longest match against ``dictionary``
    (column ``word``, trimmed), falling back to one character; other stretches
    are words as they stand.

    A paragraph stays in one row until its words are numbered, so nothing is
    shuffled. The dictionary is broadcast in blocks of bounded size. Each block
    notes the longest match at every place, and the last one cuts the text.
    """
    spark = paragraphs.sparkSession
    ship_package(spark)
    rows = paragraphs.select("page_id", "pos", stretches(F.col("str")).alias("words")).select(
        "page_id", "pos", "words", F.transform("words", is_han).alias("han"),
        F.lit(None).cast("array<array<int>>").alias("lengths"))
    blocks = list(dictionary_blocks(dictionary))
    for number, block in enumerate(blocks, start=1):
        rows = rows.mapInArrow(block_splitter(spark.sparkContext.broadcast(block), number == len(blocks)), rows.schema)
    return rows.select("page_id", "pos", F.posexplode("words").alias("at", "word")).select(
        "page_id", "pos", (F.col("at") + 1).cast("int").alias("word_pos"), "word")


def block_splitter(block: Broadcast, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Matches the Han stretches with one block of the dictionary and, if it is the last, cuts them."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = sorted({len(w) for w in block.value}, reverse=True)
        for batch in batches:
            texts, han, lengths = (batch.column(c).to_pylist() for c in ("words", "han", "lengths"))
            for k, (parts, kinds) in enumerate(zip(texts, han)):
                known = lengths[k] or [[1] * len(part) if kind else [] for part, kind in zip(parts, kinds)]
                known = [longest_matches(part, block.value, sizes, least) for part, least in zip(parts, known)]
                if last:
                    texts[k] = [w for part, n in zip(parts, known) for w in (cut(part, n) if n else [part])]
                lengths[k] = None if last else known
            columns = {"words": pa.array(texts, pa.list_(pa.string())), "lengths": pa.array(lengths, pa.list_(pa.list_(pa.int32())))}
            yield pa.RecordBatch.from_arrays([columns.get(c, batch.column(c)) for c in batch.schema.names], names=batch.schema.names)

    return each


def stopword_filter(words: DataFrame, stop_words: DataFrame | None) -> DataFrame:
    """Drop words equal to a stop word (entries trimmed and lower-cased)."""
    if stop_words is None:
        return words
    stop = stop_words.select(F.lower(F.trim(F.col("word"))).alias("word")).where(F.col("word").isNotNull()).distinct()
    return words.join(stop, "word", "left_anti").select(*words.columns)


def word_pairs(words: DataFrame) -> DataFrame:
    """The (word, 1) tuple of every word occurrence, without aggregating."""
    return words.select("page_id", "pos", "word_pos", "word", F.lit(1).cast("int").alias("count"))


def word_count(seg: DataFrame) -> DataFrame:
    """``select word, count(word) from seg group by word``: counts rows, not the count column."""
    return seg.groupBy("word").agg(F.count("word").alias("cnt"))


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``; rows sharing it are exact copies."""
    return df.dropDuplicates([key])


def rank_by_count(counts: DataFrame, n: int | None = None) -> DataFrame:
    """(rank, word, cnt): cnt descending, then word by code point, null word last."""
    order = [F.col("cnt").desc(), F.col("word").asc_nulls_last()]
    if n is not None:
        top = counts.orderBy(*order).limit(n)
        return top.select(
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "cnt"
        )
    ranked = with_ordinal(counts, order, name="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "cnt")
