"""Functions over request tables, and row functions called from SQL. All rows are made up."""

import pytest

from rivulet.operators.requests import look_up, same_args, table_request_reply


def test_every_caller_gets_one_reply(spark):
    counts = spark.createDataFrame([("a", 3), ("b ", 1), (None, 0)], "word string, cnt long")
    rows = [(1, "test", "a"), (1, "test", "a"), (2, "test", "b"), (3, "test", "b "), (4, "test", None), (5, "echo", "x"), (6, "echo", "x"),
            (6, "echo", "x"), (7, "echo", None), (8, "echo", "X"), (9, None, "a"), (10, "Test", "a"), (11, "other", "a")]
    requests = spark.createDataFrame(rows, "request_id long, function string, args string")
    got = sorted(map(tuple, table_request_reply(requests, {"test": look_up(counts), "echo": same_args}).collect()))
    answers = {1: "3", 3: "1", 5: "2", 6: "2", 8: "1"}
    assert got == [(k, answers.get(k)) for k in range(1, 12)]
    assert {r.result for r in table_request_reply(requests, {}).collect()} == {None}
    assert table_request_reply(requests.limit(0), {"echo": same_args}).count() == 0
