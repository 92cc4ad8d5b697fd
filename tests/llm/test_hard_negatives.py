"""Hard negatives against a plain search over all pairs of small random rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import hard_negatives
from rivulet.llm.hard_negatives import mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score double, rank int"


def expected(rows):
    """All (anchor, positive, rank, negative, positive score, negative score) for anchors whose id 10 divides."""
    rows = {r[0]: r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None
            and all(x is not None and math.isfinite(x) for x in r[1])}

    def score(a, b):
        return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(rows[a][1], rows[b][1]))

    out = []
    for a in (k for k in rows if k % 10 == 0):
        ranked = sorted((k for k in rows if k != a), key=lambda k: (-score(a, k), k))
        for p in [k for k in ranked if rows[k][2] == rows[a][2]][:5]:
            fit = [k for k in ranked if rows[k][2] != rows[a][2] and 80 * score(a, p) <= 100 * score(a, k) <= 100 * score(a, p)]
            out += [(a, p, n + 1, k, score(a, p), score(a, k)) for n, k in enumerate(fit[:5])]
    return sorted(out)


def mined(spark, rows):
    df = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    return sorted(tuple(r) for r in mine_negatives(df, F.col("vec_id") % 10 == 0).collect())


def test_matches_a_search_over_all_pairs(spark, monkeypatch):
    random.seed(3)
    centres = [[random.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(k, [round(64 * (x + random.gauss(0, 0.3))) / 64 for x in random.choice(centres)], random.randrange(3)) for k in range(400)]
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 25)
    assert mined(spark, rows) == expected(rows) != []


@pytest.mark.parametrize("size, step", [(7, 2), (64, 512)])
def test_walk_in_small_steps(size, step, monkeypatch):
    monkeypatch.setattr(hard_negatives, "STEP", step)
    monkeypatch.setattr(hard_negatives, "ANCHORS_IN_CLUSTER", size)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 9, (200, 5)).astype(float)
    ids, labels, n = np.arange(200), rng.integers(0, 2, 200), 50
    anchors = hard_negatives.Anchors(ids[:n], labels[:n], vectors[:n], hard_negatives.clustered(vectors[:n]))
    search = hard_negatives.Search(anchors, hard_negatives.Slots(np.arange(n), np.full(n, -np.inf), np.full(n, np.inf)), True, 4)
    for part in np.split(np.arange(200), 4):
        search.add(ids[part], labels[part], vectors[part])
    for a in range(n):
        scores = vectors @ vectors[a]
        best = [k for k in np.lexsort((ids, -scores)) if labels[k] == labels[a] and k != a][:4]
        assert list(search.vec_id[a]) == best


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (1, [1.0], 1), (2, [1.0, 0.5, 9.0], 2), (3, [0.9, 0.1], 2), (4, None, 2), (5, [1.0, None], 2),
            (6, [nan, 1.0], 2), (7, [inf, 1.0], 2), (8, [1.0, 0.0], None), (None, [1.0, 0.0], 2), (9, [], 2), (10, [0.0, 0.0], 2),
            (20, [-1.0, 0.0], 7)]
    assert mined(spark, rows) == expected(rows)
    assert mined(spark, rows * 2) == expected(rows)


def test_no_rows(spark):
    assert mined(spark, []) == [] and mined(spark, [(1, [1.0], 1)]) == [] and mined(spark, [(10, [], 1)]) == []
