"""Stream jobs on small files written by the test: results across stops, restarts and copies."""

import collections
import datetime as dt

import pandas as pd
from pyspark.sql.types import StructType

from rivulet.operators.udfs import stateful_map
from rivulet.streaming.common import file_stream, run_available

ROWS = [(1, "aa"), (2, "aa"), (3, "bb"), (4, "cc"), (10, "bb"), (11, "bb"), (25, "dd"), (55, "cc"), (56, "cc")]


def ts(s):
    return dt.datetime.fromtimestamp(s, dt.timezone.utc)


def write_file(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def event_rows(pairs, start_id=0, lag=0):
    return [(start_id + i, ts(s), w, ts(s + lag)) for i, (s, w) in enumerate(pairs)]


def test_keys_that_share_a_state(spark, tmp_path):
    def last_rows(key, batches, state):
        """Counts rows of each key; "bye" forgets it."""
        seen, words = state.get[0] if state.exists else 0, []
        for pdf in batches:
            words += pdf["word"].tolist()
        if "bye" in words:
            state.remove()
        else:
            state.update((seen + len(words),))
        yield pd.DataFrame({"user": [key[0]], "room": [key[1]], "seen": [seen + len(words)]})

    schema = StructType.fromDDL("user string, room string, word string")
    got = []
    for rows in ([("a", "1", "x"), ("a", "1", "y"), ("a", "2", "x"), (None, "1", "x"), ("b", None, "x")],
                 [("a", "1", "bye"), (None, "1", "x"), ("c", "7", "x"), ("b", None, "y")], [("a", "1", "x"), ("a", "2", "x")]):
        write_file(spark, rows, schema, f"{tmp_path}/in")
        stream = stateful_map(file_stream(spark, f"{tmp_path}/in", schema), ["user", "room"], last_rows,
                              "user string, room string, seen long", "seen long", groups=2)
        run_available(stream, f"{tmp_path}/ck", handler=lambda df, _: got.append(set(map(tuple, df.collect()))), output_mode="update")
    assert [b for b in got if b] == [{("a", "1", 2), ("a", "2", 1), (None, "1", 1), ("b", None, 1)},
                                     {("a", "1", 3), (None, "1", 2), ("c", "7", 1), ("b", None, 2)}, {("a", "1", 1), ("a", "2", 2)}]
