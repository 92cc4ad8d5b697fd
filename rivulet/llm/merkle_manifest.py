"""A manifest of documents as a tree of digests, with a proof for every document.

Every document has a leaf digest over its columns. The leaves of a source stand
in order of doc_id; runs of ``FAN_OUT`` neighbours are hashed together, level by
level, until one digest is left for the source. The digests of the sources are
joined in the same way to the root. The manifest stores what each digest was
made of, keyed by the digest itself.

A proof is found from the root downwards: the digits of a leaf's rank choose a
child at every level, and the children not chosen are its siblings. Leaves that
share a node share the walk to it, so no node is looked up twice. Hashing a
document with its siblings, from the leaf upwards, must give the root again.

Columns may be null, which differs from empty. Rows that repeat a doc_id stand in
order of their digests, null ids come first, and each row has its own leaf. No
documents give no rows. Other columns of the input are left out.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import saved
from rivulet.operators.ordinal import with_ordinal

DIGIT_BITS = 4
FAN_OUT = 1 << DIGIT_BITS
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


class Tree(NamedTuple):
    """``records`` (digest, children) of all inner nodes and ``tops`` (part, height, digest), one row per part."""

    records: DataFrame
    tops: DataFrame


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its length in front, so that no two rows look alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]), 256)


def part_of(source: Column) -> Column:
    """The source as a text that is never null and sorts like it, null first."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("-"))


def ancestor(place: Column, levels: int) -> Column:
    """Rank of the node that lies ``levels`` above the node of rank ``place``."""
    return F.shiftright(place, DIGIT_BITS * levels)


def build_tree(leaves: DataFrame, name: str) -> Tree:
    """Hash ``leaves`` (part, place, digest; places count from 0 in every part) to one digest per part."""
    level, height, records, tops = leaves, 0, [], []
    while True:
        children = F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"]
        runs = saved(level.groupBy("part", ancestor(F.col("place"), 1).alias("up")).agg(children.alias("children"))
                     .select("part", F.col("up").alias("place"), F.sha2(F.array_join("children", ""), 256).alias("digest"), "children"),
                     f"{name}-level")
        alone = (F.col("place") == 0) & (F.size("children") == 1)  # then the child was the only node of its part
        tops.append(runs.where(alone).select("part", F.lit(height).alias("height"), F.col("children")[0].alias("digest")))
        level, height = runs.where(~alone), height + 1
        records.append(level.select("digest", "children"))
        if level.isEmpty():
            return Tree(reduce(DataFrame.unionByName, records).dropDuplicates(["digest"]), reduce(DataFrame.unionByName, tops))


def descend(tree: Tree, starts: DataFrame, wanted: DataFrame, name: str) -> DataFrame:
    """Walk from the top of each part to the runs that hold the ``wanted`` leaves (part, place).

    ``starts`` (part, height, digest, path) are the tops with the path that led
    there. Returns (part, run, children, top, path), the path from the root
    down; a part with a single leaf has no children.
    """
    wanted = saved(wanted.select("part", ancestor(F.col("place"), 1).alias("run")).distinct(), f"{name}-wanted")
    starts = saved(starts.select("part", F.lit(0).cast("long").alias("place"), "height", "digest", F.col("digest").alias("top"), "path"),
                   f"{name}-starts")
    at = starts.limit(0).drop("height")
    for height in range(starts.agg(F.max("height")).first()[0] or 0, 1, -1):
        at = at.unionByName(starts.where(F.col("height") == height).drop("height")).join(tree.records, "digest")
        chosen = wanted.select("part", ancestor(F.col("run"), height - 2).alias("place")).distinct()
        at = saved(
            at.select("part", "place", "top", "path", "children", F.posexplode("children").alias("digit", "digest"))
            .select("part", (F.col("place") * FAN_OUT + F.col("digit")).alias("place"), "digest", "top",
                    F.concat("path", F.array(segment(F.col("children"), F.col("digit")))).alias("path"))
            .join(chosen, ["part", "place"], "left_semi"), f"{name}-nodes")
    runs = at.unionByName(starts.where("height <= 1").drop("height"))
    return runs.join(tree.records, "digest", "left").select("part", F.col("place").alias("run"), "children", "top", "path")


def segment(children: Column, digit: Column) -> Column:
    """One step of a path: the child taken and the digests of the others."""
    others = F.concat(F.slice(children, 1, digit), F.slice(children, digit + 2, FAN_OUT))
    return F.struct(digit.cast("int").alias("digit"), others.alias("siblings"))


PATH = "array<struct<digit:int,siblings:array<string>>>"


def proofs(tree: Tree, starts: DataFrame, requests: DataFrame, name: str) -> DataFrame:
    """``requests`` (part, place, ...) with the ``top`` of their part and ``steps``, the path from the leaf to the root."""
    runs = descend(tree, starts, requests, name)
    digit = F.pmod("place", F.lit(FAN_OUT)).cast("int")
    own = F.when(F.col("children").isNull(), F.array().cast(PATH)).otherwise(F.array(segment(F.col("children"), digit)))
    return (requests.withColumn("run", ancestor(F.col("place"), 1)).join(runs, ["part", "run"])
            .select(*requests.columns, "top", F.concat(own, F.reverse("path")).alias("steps")))


def folded(leaf: Column, steps: Column) -> Column:
    """The root that ``leaf`` gives when it is hashed with its siblings, step by step."""
    def up(digest: Column, step: Column) -> Column:
        left, right = F.slice(step["siblings"], 1, step["digit"]), F.slice(step["siblings"], step["digit"] + 1, FAN_OUT)
        return F.sha2(F.concat(F.array_join(left, ""), digest, F.array_join(right, "")), 256)

    return F.aggregate(steps, leaf, up)


def verify_documents(docs: DataFrame, received_text: str = "text") -> DataFrame:
    """One row per document of ``docs`` (the columns of ``LEAF_COLUMNS``) with its place in the manifest.

    ``received_text`` names the column with the text as it came back from where it
    was kept. ``verified`` tells whether the document, with that text, still
    leads to the root. ``proof_sha256`` is the digest of all its siblings.
    """
    received = [F.col(received_text if c == "text" else c) for c in LEAF_COLUMNS]
    leaves = saved(docs.select(
        "doc_id", part_of(F.col("source")).alias("part"), leaf_digest(*[F.col(c) for c in LEAF_COLUMNS]).alias("leaf"),
        leaf_digest(*received).alias("received")), "leaves")
    leaves = saved(with_ordinal(leaves, ["doc_id", "leaf", "received"], ["part"], name="place").withColumn("place", F.col("place") - 1),
                   "placed-leaves")
    sources = build_tree(leaves.select("part", "place", F.col("leaf").alias("digest")), "source")

    # The digests of the sources are the leaves of one more tree, whose only part is "".
    ranked = saved(with_ordinal(sources.tops, ["part"]).select(
        F.lit("").alias("part"), (F.col("ordinal") - 1).alias("place"), "digest", F.struct("part", "height", "digest").alias("source")),
        "ranked-sources")
    whole = build_tree(ranked.select("part", "place", "digest"), "top")
    root = whole.tops.withColumn("path", F.array().cast(PATH))
    starts = proofs(whole, root, ranked, "top").select("source.*", F.reverse("steps").alias("path"))

    found = root.first()
    return proofs(sources, starts, leaves, "leaf").select(
        "doc_id", "leaf", F.col("top").alias("subroot"), F.lit(found and found.digest).cast("string").alias("root"),
        F.sha2(F.array_join(F.flatten(F.transform("steps", lambda s: s["siblings"])), ""), 256).alias("proof_sha256"),
        folded(F.col("received"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
