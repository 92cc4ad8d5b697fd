"""Batch jobs that map tuples to table rows and read the keyed word table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators.records import current_cells, keyed_snapshot, record_mapping, wide_column_cells
from rivulet.operators.text import distinct_rows
from rivulet.sources.tables import read_table


def run_record_mapping(spark: SparkSession, base: str) -> DataFrame:
    return record_mapping(distinct_rows(read_table(spark, base, "person_rows"), "msg_id"))


def run_wide_column_cells(spark: SparkSession, base: str) -> DataFrame:
    return wide_column_cells(distinct_rows(read_table(spark, base, "word_rows"), "seq"))


def run_keyed_snapshot_read(spark: SparkSession, base: str) -> DataFrame:
    cells = read_table(spark, base, "kv_cells")
    return keyed_snapshot(current_cells(cells, ["version"]))


# DuckDB statement of record_mapping: age is an optionally signed ASCII integer that fits 32 bits.
RECORD_MAPPING_SQL = """
SELECT msg_id, id, name, sex,
       CASE WHEN regexp_full_match(trim(age, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(age, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END AS age
FROM (SELECT DISTINCT msg_id, id, name, sex, age FROM person_rows)
"""

# DuckDB statement of wide_column_cells: two cells per tuple with a word.
WIDE_COLUMN_CELLS_SQL = """
WITH t AS (SELECT DISTINCT seq, word, count FROM word_rows WHERE word IS NOT NULL)
SELECT seq, word AS row_key, 'cf' AS family, 'word' AS qualifier, word AS value FROM t
UNION ALL
SELECT seq, word AS row_key, 'cf' AS family, 'count' AS qualifier, CAST(count AS VARCHAR) AS value FROM t
"""

# DuckDB statement of keyed_snapshot_read: latest version per cell, pivoted per row key.
KEYED_SNAPSHOT_READ_SQL = """
WITH ranked AS (
  SELECT row_key, family, qualifier, value,
         row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS r
  FROM kv_cells)
SELECT row_key,
       max(CASE WHEN family = 'cf' AND qualifier = 'word' THEN value END) AS word,
       max(CASE WHEN family = 'cf' AND qualifier = 'count' THEN value END) AS count
FROM ranked WHERE r = 1 GROUP BY row_key
"""


def run_flat_map(spark: SparkSession, base: str) -> DataFrame:
    """Requests split into tokens by a user row function."""
    from rivulet.operators.udfs import flat_map, tokens_of_args

    return flat_map(read_table(spark, base, "rpc_requests"), tokens_of_args, "request_id long, pos int, token string")
