"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

The score of two rows is the inner product of their vectors, whose components
become whole numbers first. An anchor's positives are its best rows of the same
label. The negatives of a positive are the best rows of other labels that score
at most as high as the positive and at least ``LEAST_SHARE`` percent of that.

Anchors are clustered by direction. For a cluster, every block of rows is sorted
once by the highest inner product that any member could reach, given the
cluster's width. All members walk down that list, and each stops when nothing
further down can enter its results. So the results are exact.

Anchors are taken ``ANCHORS_AT_ONCE`` at a time, which bounds what is broadcast;
every such part is held against all rows. A task returns only the best rows of
its share for each anchor.

Rows with a null id, label or vector, or with a component that is null or not
finite, take no part. A vector shorter than others counts as if it ended in
zeros. Rows that repeat an id and a score count once; of anchors that repeat an
id, the one with the smallest label and vector counts. Scores are exact up to
2^53. No anchors, or no positives, give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import map_arrow, saved
from rivulet.operators.ordinal import with_ordinal

SCALE = 256
POSITIVES = NEGATIVES = 5
LEAST_SHARE = 80
ANCHORS_AT_ONCE = 20_000
ANCHORS_IN_CLUSTER = 128
ROWS_IN_BLOCK = 16_384
STEP = 512  # list entries that the members of a cluster look at together
MEMBERS_AT_ONCE = 1000
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Cluster(NamedTuple):
    """Anchors of similar direction: row numbers, unit centre and the widest angle from it."""

    members: np.ndarray
    centre: np.ndarray
    width: float


class Anchors(NamedTuple):
    """One part of the anchors, by ascending id."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    clusters: list[Cluster]


class Slots(NamedTuple):
    """What is searched: for anchor number ``anchor``, the best rows that score within [floor, ceiling]."""

    anchor: np.ndarray
    floor: np.ndarray
    ceiling: np.ndarray


def whole_numbers(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` whole numbers, longer ones cut and shorter ones filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy()) if len(vectors) else np.zeros(0, int)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    out = np.zeros((len(lengths), width))
    if (lengths == width).all():
        out[:] = values.reshape(-1, width) if width else 0
    else:
        for k, end in enumerate(np.cumsum(lengths)):
            n = min(width, lengths[k])
            out[k, :n] = values[end - lengths[k]:end - lengths[k] + n]
    return np.floor(SCALE * out)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def angles(directions: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ centre, -1, 1))


def clustered(vectors: np.ndarray, rounds: int = 5) -> list[Cluster]:
    """Group vectors by direction, about ``ANCHORS_IN_CLUSTER`` to a cluster."""
    directions = unit(vectors)
    centres = directions[::ANCHORS_IN_CLUSTER]
    for _ in range(rounds):
        nearest = (directions @ centres.T).argmax(1)
        centres = unit(np.stack([directions[nearest == c].sum(0) if (nearest == c).any() else centres[c] for c in range(len(centres))]))
    nearest = (directions @ centres.T).argmax(1)
    groups = [(np.flatnonzero(nearest == c), centre) for c, centre in enumerate(centres)]
    return [Cluster(part, centre, angles(directions[part], centre).max()) for members, centre in groups
            for part in np.split(members, range(MEMBERS_AT_ONCE, len(members), MEMBERS_AT_ONCE)) if len(part)]


class Search:
    """The best ``keep`` rows of every slot over all blocks seen so far."""

    def __init__(self, anchors: Anchors, slots: Slots, same_label: bool, keep: int):
        self.anchors, self.slots, self.same_label, self.keep = anchors, slots, same_label, keep
        self.lengths = np.linalg.norm(anchors.vectors, axis=1)
        self.of_cluster = [np.flatnonzero(np.isin(slots.anchor, c.members)) for c in anchors.clusters]
        self.score = np.full((len(slots.anchor), keep), -np.inf)
        self.vec_id = np.zeros((len(slots.anchor), keep), np.int64)

    def needed(self, slots: np.ndarray) -> np.ndarray:
        """The least score that can still change a slot."""
        return np.maximum(self.score[slots, -1], self.slots.floor[slots])

    def enter(self, slot: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        """Add finds and keep the best of each slot; equal scores go by the smaller id."""
        touched = np.unique(slot)
        slot = np.concatenate([np.repeat(touched, self.keep), slot])
        score = np.concatenate([self.score[touched].ravel(), score])
        vec_id = np.concatenate([self.vec_id[touched].ravel(), vec_id])
        order = np.lexsort((vec_id, -score, slot))
        slot, score, vec_id = slot[order], score[order], vec_id[order]
        new = np.isfinite(score)
        new[1:] &= (slot[1:] != slot[:-1]) | (score[1:] != score[:-1]) | (vec_id[1:] != vec_id[:-1])
        slot, score, vec_id = slot[new], score[new], vec_id[new]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        best = rank < self.keep
        self.score[slot[best], rank[best]], self.vec_id[slot[best], rank[best]] = score[best], vec_id[best]

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Hold one block of rows against all anchors."""
        lengths, directions = np.linalg.norm(vectors, axis=1), unit(vectors)
        for cluster, slots in zip(self.anchors.clusters, self.of_cluster):
            # No member scores more with a row than its own length times the row's reach.
            reach = lengths * np.maximum(0, np.cos(np.maximum(0, angles(directions, cluster.centre) - cluster.width)))
            order = np.argsort(-reach)
            reach = reach * (1 + 1e-9) + 1e-6  # more than any rounding error
            for start in range(0, len(order), STEP):
                here = order[start:start + STEP]
                slots = slots[reach[here[0]] * self.lengths[self.slots.anchor[slots]] + 1e-6 >= self.needed(slots)]
                if not len(slots):
                    break
                members, row = np.unique(self.slots.anchor[slots], return_inverse=True)
                scores = self.anchors.vectors[members] @ vectors[here].T
                same = self.anchors.labels[members][:, None] == labels[here]
                scores[(same != self.same_label) | (self.anchors.ids[members][:, None] == ids[here])] = np.nan
                scores = scores[row]
                slot, at = np.nonzero((scores >= self.needed(slots)[:, None]) & (scores <= self.slots.ceiling[slots][:, None]))
                if len(slot):
                    self.enter(slots[slot], scores[slot, at], ids[here][at])

    def found(self) -> pa.RecordBatch:
        slot, rank = np.nonzero(np.isfinite(self.score))
        ceiling = np.minimum(self.slots.ceiling[slot], 2.0 ** 62)
        columns = self.anchors.ids[self.slots.anchor[slot]], ceiling, self.vec_id[slot, rank], self.score[slot, rank]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["anchor_id", "ceiling", "vec_id", "score"])


def search(rows: DataFrame, anchors: Anchors, slots: Slots, same_label: bool, keep: int) -> DataFrame:
    """The best ``keep`` of all ``rows`` (vec_id, label, vector) for every slot: (anchor_id, ceiling, vec_id, score, rank)."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, slots))

    def each(batches):
        search = Search(*shared.value, same_label, keep)
        for block in blocks(batches):
            search.add(block.column("vec_id").to_numpy(), block.column("label").to_numpy(),
                       whole_numbers(block.column("vector").combine_chunks(), shared.value[0].vectors.shape[1]))
        yield search.found()

    found = map_arrow(rows, each, "anchor_id long, ceiling long, vec_id long, score long").distinct()
    order = Window.partitionBy("anchor_id", "ceiling").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in larger blocks, so that one sorted list serves more of them."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= ROWS_IN_BLOCK:
            yield pa.Table.from_batches(waiting)
            waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def read_anchors(rows: DataFrame) -> Anchors:
    """Bring one part of the anchors (at most ``ANCHORS_AT_ONCE``) to the driver and cluster them."""
    part = rows.orderBy("vec_id").toArrow()
    vectors = part.column("vector").combine_chunks()
    vectors = whole_numbers(vectors, int(np.diff(vectors.offsets.to_numpy()).max()))
    return Anchors(part.column("vec_id").to_numpy(), part.column("label").to_numpy(), vectors, clustered(vectors))


def mine_part(rows: DataFrame, anchors: Anchors, positives: int, negatives: int, least_share: int) -> DataFrame:
    """The negatives of one part of the anchors."""
    n = len(anchors.ids)
    everything = Slots(np.arange(n), np.full(n, -np.inf), np.full(n, np.inf))
    good = saved(search(rows, anchors, everything, True, positives).select("anchor_id", F.col("vec_id").alias("positive_id"), "score"),
                 "positives")
    levels = good.select("anchor_id", "score").distinct().toArrow()  # at most ``positives`` for each anchor of this part
    score = levels.column("score").to_numpy()
    slots = Slots(np.searchsorted(anchors.ids, levels.column("anchor_id").to_numpy()), np.ceil(least_share * score / 100), score.astype(float))
    hard = search(rows, anchors, slots, False, negatives)
    return saved(good.join(hard.withColumnRenamed("score", "negative_score"), (good.anchor_id == hard.anchor_id) & (good.score == hard.ceiling))
                 .select(good.anchor_id, "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                         good.score.alias("positive_score"), "negative_score"), "negatives")


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_share: int = LEAST_SHARE) -> DataFrame:
    """Hard negatives for every anchor and positive among ``vectors`` (vec_id, embedding, label).

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score); rank counts from 1 among the negatives of a positive.
    """
    rows = vectors.where(is_anchor.isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    anchors = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    anchors = saved(with_ordinal(anchors, ["vec_id"]), "anchors")
    rows = rows.drop("is_anchor")
    parts = [mine_part(rows, read_anchors(anchors.where(F.col("ordinal").between(first, first + ANCHORS_AT_ONCE - 1)).drop("ordinal")),
                       positives, negatives, least_share)
             for first in range(1, anchors.count() + 1, ANCHORS_AT_ONCE)]
    return reduce(DataFrame.unionByName, parts) if parts else vectors.sparkSession.createDataFrame([], RESULT)
