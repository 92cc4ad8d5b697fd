"""Batch word jobs over the crawl snapshot, the URL topic and the stored word tuples.

Each ``run_*`` function takes a session and the folder holding the input
tables and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.text import (
    distinct_rows,
    paragraph_extract,
    rank_by_count,
    segment_words,
    stopword_filter,
    word_count,
    word_pairs,
)
from rivulet.operators.udfs import register_row_function
from rivulet.sources.crawl import fetch_failures, fetch_results, latest_fetch, page_fetch
from rivulet.sources.tables import read_table
from rivulet.sources.topic import decode_urls, url_parameters


def good_pages(spark: SparkSession, base: str) -> DataFrame:
    """Crawl rows that fetched a page: status 200 with a body; recrawls included."""
    crawl = read_table(spark, base, "crawl_pages")
    return crawl.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def page_word_count(pages: DataFrame, dictionary: DataFrame | None) -> DataFrame:
    """(word, cnt) over the paragraphs of ``pages``, segmented with ``dictionary``."""
    words = segment_words(paragraph_extract(pages), dictionary)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def run_page_word_count(spark: SparkSession, base: str) -> DataFrame:
    return page_word_count(good_pages(spark, base), read_table(spark, base, "seg_dictionary"))


def run_paragraph_extract(spark: SparkSession, base: str) -> DataFrame:
    return paragraph_extract(read_table(spark, base, "crawl_pages"))


def page_words(spark: SparkSession, base: str) -> DataFrame:
    paragraphs = paragraph_extract(read_table(spark, base, "crawl_pages"))
    return segment_words(paragraphs, read_table(spark, base, "seg_dictionary"))


def run_segment_words(spark: SparkSession, base: str) -> DataFrame:
    return page_words(spark, base)


def run_stopword_filter(spark: SparkSession, base: str) -> DataFrame:
    return stopword_filter(page_words(spark, base), read_table(spark, base, "stop_words"))


def run_word_pairs(spark: SparkSession, base: str) -> DataFrame:
    return word_pairs(run_stopword_filter(spark, base))


def stored_seg(spark: SparkSession, base: str) -> DataFrame:
    """The stored word tuples, one per distinct seq."""
    return distinct_rows(read_table(spark, base, "word_rows"), "seq")


def run_word_count(spark: SparkSession, base: str) -> DataFrame:
    return word_count(stored_seg(spark, base))


def run_rank_by_count(spark: SparkSession, base: str) -> DataFrame:
    return rank_by_count(word_count(stored_seg(spark, base)))


def messages(spark: SparkSession, base: str) -> DataFrame:
    """The URL topic as a table, one row per distinct msg_offset."""
    return distinct_rows(read_table(spark, base, "url_messages"), "msg_offset")


def run_decode_urls(spark: SparkSession, base: str) -> DataFrame:
    return decode_urls(messages(spark, base)).drop("value")


def run_sql_url_parameters(spark: SparkSession, base: str) -> DataFrame:
    """The parameters ref and page of every requested URL, by a SQL statement that calls a row function."""
    register_row_function(spark, "url_parameters", url_parameters, ["msg_offset"])
    urls = decode_urls(messages(spark, base)).where("status = 'ok'").select("msg_offset", "url")
    return spark.sql("SELECT * FROM url_parameters(TABLE({urls}), 'ref', 'page')", urls=urls)


def _results(spark: SparkSession, base: str) -> DataFrame:
    return fetch_results(decode_urls(messages(spark, base)), latest_fetch(read_table(spark, base, "crawl_pages")))


def run_page_fetch(spark: SparkSession, base: str) -> DataFrame:
    return page_fetch(_results(spark, base))


def run_fetch_failures(spark: SparkSession, base: str) -> DataFrame:
    return fetch_failures(_results(spark, base))


# DuckDB statement of word_count over the word_rows table: rows, not the count column.
WORD_COUNT_SQL = "SELECT word, count(word) AS cnt FROM (SELECT DISTINCT seq, word, count FROM word_rows) GROUP BY word"

# DuckDB statement of rank_by_count: cnt descending, word by code point, null word last.
RANK_BY_COUNT_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word ASC NULLS LAST) AS INTEGER) AS rank, word, cnt "
    f"FROM ({WORD_COUNT_SQL})"
)
