"""The manifest against a tree that is built in plain Python from small rows."""

import hashlib

import pytest

from pyspark.sql import functions as F

from rivulet.llm.merkle_manifest import LEAF_COLUMNS, verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, place long, other int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes, siblings):
    """Root of (digest, leaves) pairs; every leaf collects the others of its runs."""
    while len(nodes) > 1:
        runs = [nodes[k:k + 16] for k in range(0, len(nodes), 16)]
        for run in runs:
            for k, (_, leaves) in enumerate(run):
                for name in leaves:
                    siblings[name] += [d for j, (d, _) in enumerate(run) if j != k]
        nodes = [(h(*[d for d, _ in run]), [name for _, leaves in run for name in leaves]) for run in runs]
    return nodes[0]


def expected(rows):
    """{row number: (leaf, subroot, root, proof)}"""
    siblings, subroots, tops = {k: [] for k in range(len(rows))}, {}, []
    for source in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        mine = sorted((k for k in siblings if rows[k][1] == source), key=lambda k: (rows[k][0] is not None, rows[k][0] or 0, leaf(rows[k])))
        tops.append(tree([(leaf(rows[k]), [k]) for k in mine], siblings))
        subroots |= dict.fromkeys(mine, tops[-1][0])
    root = tree(tops, siblings)[0]
    return [(leaf(r), subroots[k], root, h(*siblings[k])) for k, r in enumerate(rows)]


@pytest.mark.parametrize("sizes", [[1], [16, 17], [1] * 18 + [40, 300]])
def test_every_document_is_proved(spark, sizes):
    rows = [(s * 1000 + k, f"s{s}" if s else None, "de", k, f"Text {k} é") for s, n in enumerate(sizes) for k in range(n)]
    docs = spark.createDataFrame([(*r, "x", 7, 1) for r in rows], SCHEMA)
    got = verify_documents(docs).orderBy("doc_id").collect()
    assert [(r.leaf, r.subroot, r.root, r.proof_sha256) for r in got] == expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_odd_rows_and_changed_texts(spark):
    rows = [(1, "a", None, None, None), (1, "a", None, None, ""), (2, "a", "en", 5, "Hello"), (2, "a", "en", 5, "Hello"),
            (None, "a", "en", 1, "x"), (3, "", "en", 2, "é\n"), (4, None, None, 0, "long " * 200_000)]
    docs = spark.createDataFrame([(*r, None, None, k) for k, r in enumerate(rows)], SCHEMA).withColumn(
        "came_back", F.when(F.col("text") == "Hello", F.lower("text")).otherwise(F.col("text")))
    got = verify_documents(docs, "came_back").collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == sorted(expected(rows))
    assert {r.doc_id for r in got if not r.verified} == {2}


def test_no_documents(spark):
    assert verify_documents(spark.createDataFrame([], SCHEMA).select(*LEAF_COLUMNS)).count() == 0
