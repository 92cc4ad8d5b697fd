"""Probabilities of words by logistic mixing of bit predictors.

A word is spelled as its bytes and a closing space, each byte as eight bits. The
first byte is its opening, which depends on the word before it; the rest is its
tail, which depends on the opening. So tails are worked out once for each
different word, and openings once for each word before.

Six predictors see the bits before: the last one to four bytes, the whole word so
far, and the word before (for openings) or the last six bytes (for tails). Each
keeps how often a 0 and a 1 followed its context, in a table of fixed size
addressed by a hash. Their predictions are added as log-odds with weights; a gate
that tells how well the last two contexts are known chooses the set of weights. A
last table refines the mixed probability to what was seen in such cases.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from functools import cached_property
from typing import NamedTuple

import numpy as np

# Table sizes as powers of two, one for each predictor.
TABLE_BITS = (17, 18, 19, 20, 20, 20)
INPUTS = len(TABLE_BITS) + 1
PREFIX_STEPS, PAIR_STEPS = np.array([1, 2, 3, 5, 9, 33, 257]), np.array([1, 4, 32])
GATES = (len(PREFIX_STEPS) + 1) * (len(PAIR_STEPS) + 1)
CELLS = 48  # of the refining table, over log-odds from -12 to 12
AT_ONCE = 1 << 14  # bytes
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Spelled(NamedTuple):
    """Different bytes to predict, each with its hashed contexts, and where words hold them.

    Equal bytes in equal contexts are one entry; the k-th use of an entry is
    ``entry[k]`` in word ``owner[k]``.
    """

    data: np.ndarray
    contexts: list[np.ndarray]
    entry: np.ndarray
    owner: np.ndarray

    def parts(self, *values: np.ndarray) -> Iterator[tuple]:
        """(data, contexts, values) of a bounded number of entries at once."""
        for k in range(0, len(self.data), AT_ONCE):
            own = slice(k, k + AT_ONCE)
            yield self.data[own], [c[own] for c in self.contexts], *(v[own] for v in values)

    def weights(self, times: np.ndarray) -> np.ndarray:
        """How often each entry occurs when its words occur ``times`` often."""
        return np.bincount(self.entry, times[self.owner].astype(float), len(self.data))


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x.astype(float), -20, 20)))


def openings(first: np.ndarray, before: np.ndarray) -> Spelled:
    """First bytes of words after words with the hashes ``before``."""
    start, own = np.zeros(len(first), np.uint64), np.arange(len(first))
    return Spelled(first.astype(np.uint8), [*[start] * (len(TABLE_BITS) - 1), (before + np.uint64(1)) * _A], own, own)


def tails(words: list[bytes]) -> Spelled:
    """What follows the first byte of each word, up to the closing space."""
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(words)), lengths)
    offset = np.arange(len(data)) - starts[owner]
    # The bytes of a word so far, each hashed with its place, add up to a hash of them all.
    place = (offset.astype(np.uint64) + np.uint64(1)) * _A
    hashed = (place ^ data) * _B
    hashed ^= hashed >> np.uint64(29)
    summed = np.concatenate([[np.uint64(0)], np.cumsum(hashed * _A)])
    prefix = summed[:-1] - summed[starts][owner]

    rest = np.flatnonzero(offset > 0)
    _, first, entry = np.unique((prefix[rest] ^ data[rest] * _B) * _A, return_index=True, return_inverse=True)
    at = rest[first]
    contexts, mixed = [], np.zeros(len(at), np.uint64)
    for back in range(1, 7):
        mixed = (mixed + np.where(offset[at] < back, 0, data[at - back]).astype(np.uint64) + np.uint64(1)) * _A
        contexts.append(mixed)
    return Spelled(data[at], [*contexts[:4], prefix[at] * _A, contexts[5]], entry, owner[rest])


def steps(data: np.ndarray, contexts: list[np.ndarray]):
    """(table places of every context, next bit) for the eight bits of every byte.

    The places of four bits in a row lie next to each other, so that they are fetched from memory together.
    """
    before = np.ones(len(data), np.uint64)
    for half in (data >> 4, data & 15):
        near = [(((c ^ before * _B) * _A) >> np.uint64(64 - bits)).astype(np.int64) for c, bits in zip(contexts, TABLE_BITS)]
        for shift in range(3, -1, -1):
            node = ((half | 16) >> (shift + 1)).astype(np.int64)
            yield [place ^ node for place in near], half >> shift & 1
        before = half.astype(np.uint64) | np.uint64(16)


def log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-odds of a 1 after so many zeros and ones, in single precision."""
    return np.log((ones + np.float32(0.02)) / (zeros + np.float32(0.02)), dtype=np.float32)


def empty_tables() -> list[np.ndarray]:
    return [np.zeros(2 << bits) for bits in TABLE_BITS]


def count(tables: list[np.ndarray], spelled: Spelled, times: np.ndarray) -> None:
    """Add words, each seen ``times`` often, to the tables."""
    for data, contexts, weight in spelled.parts(spelled.weights(times)):
        for places, bit in steps(data, contexts):
            for table, slot in zip(tables, places):
                np.add.at(table, 2 * slot + bit, weight)


class ContextMixer:
    """Tables with the weights that mix them.

    ``state`` gathers what mixing learns: for every gate the curvature and the
    curvature times the weights, and for the refining table hits and cases.
    States of several tasks are added up.
    """

    STATE = GATES * (INPUTS * INPUTS + INPUTS + 2 * CELLS)

    def __init__(self, tables: list[np.ndarray], state: np.ndarray | None = None):
        self.tables = tables
        state = np.zeros(self.STATE) if state is None else state
        a, b, c = GATES * INPUTS ** 2, GATES * INPUTS * (INPUTS + 1), GATES * (INPUTS * (INPUTS + 1) + CELLS)
        self.curvature = state[:a].reshape(GATES, INPUTS, INPUTS) + np.eye(INPUTS)
        start = np.array([0.05, 0.1, 0.15, 0.2, 0.3, 0.3, 0.0])
        self.weights = np.linalg.solve(self.curvature, (state[a:b].reshape(GATES, INPUTS) + start)[..., None])[..., 0]
        self.start = start
        self.hits, self.cases = state[b:c].reshape(GATES, CELLS).copy(), state[c:].reshape(GATES, CELLS).copy()

    @cached_property
    def odds(self) -> list[np.ndarray]:
        return [log_odds(t[::2], t[1::2]) for t in self.tables]

    @cached_property
    def known(self) -> list[np.ndarray]:
        return [t[::2] + t[1::2] for t in self.tables[4:]]

    def predictor(self) -> ContextMixer:
        """The same mixer without the counts, which only learning needs."""
        light = copy(self)
        light.odds, light.known, light.tables = self.odds, self.known, []
        return light

    def state(self) -> np.ndarray:
        moment = np.einsum("gij,gj->gi", self.curvature, self.weights) - self.start
        return np.concatenate([x.ravel() for x in (self.curvature - np.eye(INPUTS), moment, self.hits, self.cases)])

    def inputs(self, places: list[np.ndarray], seen: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of a 1 from every predictor, and the gate. ``seen`` bits are first taken out of the tables once."""
        x = np.ones((INPUTS, len(places[0])), np.float32)
        if seen is None:
            for k, (odds, slot) in enumerate(zip(self.odds, places)):
                x[k] = odds[slot]
            prefix, last = (known[slot] for known, slot in zip(self.known, places[4:]))
        else:
            set_, unset = seen.astype(np.float32), 1 - seen.astype(np.float32)
            for k, (table, slot) in enumerate(zip(self.tables, places)):
                both = table.view(np.int64)[slot].view(np.float32)  # the counts of 0 and 1 lie side by side
                zeros, ones = np.maximum(both[::2] - unset, 0), np.maximum(both[1::2] - set_, 0)
                x[k] = log_odds(zeros, ones)
                prefix, last = (zeros + ones, None) if k == 4 else (prefix, zeros + ones) if k == 5 else (None, None)
        gate = np.searchsorted(PREFIX_STEPS, prefix, side="right") * (len(PAIR_STEPS) + 1)
        return x, gate + np.searchsorted(PAIR_STEPS, last, side="right")

    def learn(self, spelled: Spelled, times: np.ndarray) -> None:
        """Predict each byte as if it had been seen once less, then improve weights and the refining table."""
        for data, contexts, weight in spelled.parts(spelled.weights(times)):
            for places, bit in steps(data, contexts):
                x, gate = self.inputs(places, bit)
                mixed = np.einsum("in,in->n", x, self.weights.T.astype(np.float32)[:, gate])
                p = squash(mixed)
                cell = gate * CELLS + self.cell(mixed)
                self.hits += np.bincount(cell, weight * bit, self.hits.size).reshape(self.hits.shape)
                self.cases += np.bincount(cell, weight, self.cases.size).reshape(self.cases.shape)
                order = np.argsort(gate.astype(np.uint8), kind="stable")
                edges = np.concatenate([[0], np.cumsum(np.bincount(gate, minlength=GATES))])
                x = x[:, order]
                curved = x * (weight * np.maximum(p * (1 - p), 1e-4))[order].astype(np.float32)
                missed = (weight * (bit - p))[order]
                for g in np.flatnonzero(np.diff(edges)):
                    own = slice(edges[g], edges[g + 1])
                    self.curvature[g] += x[:, own] @ curved[:, own].T
                    self.weights[g] += np.linalg.solve(self.curvature[g], x[:, own] @ missed[own])

    @staticmethod
    def cell(mixed: np.ndarray) -> np.ndarray:
        return np.clip((mixed + 12) * (CELLS / 24), 0, CELLS - 1).astype(np.int64)

    def log10(self, spelled: Spelled, n: int) -> np.ndarray:
        """log10 of the probability of the bytes of each of ``n`` words."""
        logs, weights = [np.zeros(0)], self.weights.T.astype(np.float32)
        share = (self.hits / np.maximum(self.cases, 1), self.cases / (self.cases + 50))  # what was seen, and how far to trust it
        for data, contexts in spelled.parts():
            total = np.zeros(len(data))
            for places, bit in steps(data, contexts):
                x, gate = self.inputs(places, None)
                mixed = np.einsum("in,in->n", x, weights[:, gate])
                p, cell = squash(mixed), gate * CELLS + self.cell(mixed)
                seen, trust = (s.ravel()[cell] for s in share)
                p += trust * (seen - p) / 2
                total += np.log10(np.where(bit, p, 1 - p))
            logs.append(total)
        return np.bincount(spelled.owner, np.concatenate(logs)[spelled.entry], n)
