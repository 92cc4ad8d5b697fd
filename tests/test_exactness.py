"""Small built rows for numbering, CSV round trips, references and approximate rankings."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from rivulet.functions.text import decode_char_refs
from rivulet.operators.ordinal import with_ordinal
from rivulet.operators.sketches import approx_window_top_n
from rivulet.operators.windows import window_word_count


def test_numbering_keeps_large_nullable_integers(spark):
    big = 2**53 + 1
    df = spark.createDataFrame([(1, big, "a"), (2, None, "a"), (3, big + 2, None)], "id long, x long, k string")
    for keys in ((), ("k",)):
        rows = {r.id: (r.x, r.ordinal) for r in with_ordinal(df, ["id"], keys=keys).collect()}
        assert [rows[i][0] for i in (1, 2, 3)] == [big, None, big + 2]
        assert [rows[i][1] for i in (1, 2, 3)] == ([1, 2, 1] if keys else [1, 2, 3])


def test_references_are_decoded_once(spark):
    df = spark.createDataFrame([("&#38;#65; &#65; &#x26;lt;",)], "t string")
    assert df.select(decode_char_refs(F.col("t"))).first()[0] == "&#65; A &lt;"


def test_approximate_ranking_never_runs_out_of_words(spark):
    start = datetime(2026, 1, 1)
    df = spark.createDataFrame([(start, w) for w in "abcdef"], "ts timestamp, word string")
    rows = approx_window_top_n(df, 50, 10, 3, eps=0.34).groupBy("window_start").count().collect()
    assert len(rows) == 5 and all(r["count"] == 3 for r in rows)


def test_window_counts_when_slide_does_not_divide_length(spark):
    start = datetime(2026, 1, 1)
    times = [start + timedelta(seconds=s) for s in (0, 3, 9, 14, 14, 31)]
    df = spark.createDataFrame([(t, "w") for t in times], "ts timestamp, word string")
    got = {r.window_start: r.cnt for r in window_word_count(df, 15, 10).collect()}
    starts = [start + timedelta(seconds=10 * k) for k in range(-2, 5)]
    want = {s: sum(s <= t < s + timedelta(seconds=15) for t in times) for s in starts}
    assert got == {s: n for s, n in want.items() if n}
