"""Explicit schemas of the input tables and a reader that enforces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, StructType] = {
    # word stream read by the window and ranking jobs
    "word_events": _schema(
        ("event_id", LongType()), ("ts", TimestampType()), ("word", StringType()),
        ("arrived_at", TimestampType()),
    ),
    # crawl snapshot that stands in for fetching a URL
    "crawl_pages": _schema(
        ("page_id", LongType()), ("url", StringType()), ("fetched_at", TimestampType()),
        ("http_status", IntegerType()), ("html", StringType()),
    ),
    # topic messages, one URL per message
    "url_messages": _schema(
        ("msg_offset", LongType()), ("topic_partition", IntegerType()),
        ("value", BinaryType()), ("produced_at", TimestampType()),
    ),
    # people emitted for table ingest
    "person_rows": _schema(
        ("msg_id", LongType()), ("id", IntegerType()), ("name", StringType()),
        ("sex", StringType()), ("age", StringType()), ("emitted_at", TimestampType()),
    ),
    # sentences interleaved with ticks
    "sentence_rows": _schema(
        ("sentence_id", LongType()), ("ts", TimestampType()), ("sentence", StringType()),
    ),
    # requests to a named function
    "rpc_requests": _schema(
        ("request_id", LongType()), ("function", StringType()), ("args", StringType()),
        ("requested_at", TimestampType()),
    ),
    # (word, 1) tuples as the segmenter emits them
    "word_rows": _schema(("seq", LongType()), ("word", StringType()), ("count", IntegerType())),
    # current contents of the keyed word table
    "kv_cells": _schema(
        ("row_key", StringType()), ("family", StringType()), ("qualifier", StringType()),
        ("value", StringType()), ("version", LongType()),
    ),
    "seg_dictionary": _schema(("word", StringType()), ("freq", LongType())),
    "stop_words": _schema(("word", StringType()), ("lang", StringType())),
    "tick_periods": _schema(("stage", StringType()), ("period_s", IntegerType())),
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")
