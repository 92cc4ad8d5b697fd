"""Window aggregation from partial results against one pass over whole windows."""

import datetime as dt
import random

import pytest

from rivulet.operators import udfs
from rivulet.operators.udfs import WORD_LENGTHS, window_aggregate


@pytest.mark.parametrize("length, slide, partitions", [(50, 10, 5), (30, 30, 1), (50, 20, 3)])
def test_equals_a_pass_over_the_whole_window(spark, monkeypatch, length, slide, partitions):
    monkeypatch.setattr(udfs, "PANES_AT_ONCE", 3)
    random.seed(length)
    rows = [(random.randrange(-100, 300), random.choice(["a", "bb", "cc", "é", "", "dd "])) for _ in range(300)]
    events = spark.createDataFrame([(dt.datetime.fromtimestamp(s, dt.timezone.utc), w) for s, w in rows] + [(None, "x")],
                                   "ts timestamp, word string").repartition(partitions)
    want = []
    for start in range(-200 // slide * slide, 400, slide):
        words = [w for s, w in rows if start <= s < start + length]
        if words:
            want.append((start, start + length, len(words), min(words, key=lambda w: (-len(w), w)), sum(map(len, words)) / len(words)))
    got = window_aggregate(events, WORD_LENGTHS, "size long, longest string, mean_length double", length, slide).collect()
    assert sorted((int(r[0].timestamp()), int(r[1].timestamp()), *r[2:]) for r in got) == want


def test_no_rows(spark):
    events = spark.createDataFrame([], "ts timestamp, word string")
    assert window_aggregate(events, WORD_LENGTHS, "size long, longest string, mean_length double").count() == 0
