"""Finding known passages in documents: word n-gram seeds and banded local alignment."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

WORD = re.compile(r"\w+")
MATCH, MISMATCH, GAP = 2, -1, 1
# Cells of an alignment table; seeds of a long passage that spread further are aligned in several bands.
MOST_CELLS = 15_000_000


class Span(NamedTuple):
    """An alignment: equal words, score, and the word ranges [start, end) in passage and document."""

    matches: int
    score: int
    passage_start: int
    passage_end: int
    start: int
    end: int


def split_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def ngrams(words: list[str], n: int) -> Iterable[tuple[str, ...]]:
    return zip(*(words[k:] for k in range(n)))


def align(passage: np.ndarray, document: np.ndarray, low: int, high: int) -> Span:
    """Best Smith-Waterman alignment on the diagonals (document minus passage position) low to high."""
    width, n = high - low + 1, len(document)
    ramp = np.arange(width) * GAP
    table = np.zeros((len(passage) + 1, width + 1), np.int32)
    padded = np.full(len(passage) + width, -1, document.dtype)
    first, last = max(low, 0), min(n, low + len(padded))
    padded[first - low:last - low] = document[first:last]
    for i, word in enumerate(passage):
        above = table[i]
        equal = padded[i:i + width] == word
        best = np.maximum(above[:width] + np.where(equal, MATCH, MISMATCH), above[1:] - GAP)
        table[i + 1, :width] = np.maximum.accumulate(np.maximum(best, 0) + ramp) - ramp
    i, k = np.unravel_index(int(table.argmax()), table.shape)
    score, end_i, end_k, matches = int(table[i, k]), i, k, 0
    while i > 0 and table[i, k] > 0:
        equal = padded[i - 1 + k] == passage[i - 1]
        if table[i, k] == table[i - 1, k] + (MATCH if equal else MISMATCH):
            matches += bool(equal)
            i -= 1
        elif table[i, k] == table[i - 1, k + 1] - GAP:
            i, k = i - 1, k + 1
        else:
            k -= 1
    return Span(matches, score, int(i), int(end_i), int(i + k + low), int(end_i + end_k + low))


class Passages:
    """Known passages with an inverted index from seeds (word n-grams) to their places."""

    def __init__(self, passages: list[tuple[object, list[str]]], n: int):
        self.n = n
        self.passages = passages
        self.index: dict[tuple[str, ...], list[tuple[int, int]]] = {}
        for p, (_, words) in enumerate(passages):
            for at, seed in enumerate(ngrams(words, n)):
                self.index.setdefault(seed, []).append((p, at))
        self.seeds = frozenset(self.index)

    def keep(self, wanted: Iterable[tuple[int, tuple[str, ...]]]) -> None:
        """Leave only the (passage, seed) pairs of ``wanted`` in the index."""
        chosen = set(wanted)
        pruned = {s: [x for x in places if (x[0], s) in chosen] for s, places in self.index.items()}
        self.index = {s: places for s, places in pruned.items() if places}
        self.seeds = frozenset(self.index)

    def seeds_in(self, words: list[str]) -> frozenset[tuple[str, ...]]:
        return self.seeds.intersection(ngrams(words, self.n))

    def find(self, words: list[str], share: float) -> list[tuple[object, float, Span]]:
        """(passage id, covered share, span) wherever at least ``share`` of a passage's words align."""
        found = self.seeds_in(words)
        present = set(words) if found else ()
        # No more words can align than occur in the document at all.
        near = {p for seed in found for p, _ in self.index[seed]}
        near = {p for p in near if sum(map(present.__contains__, self.passages[p][1])) >= share * len(self.passages[p][1])}
        if not near:
            return []
        diagonals: dict[int, set[int]] = {}
        for at, seed in enumerate(ngrams(words, self.n)):
            if seed in found:
                for p, place in self.index[seed]:
                    if p in near:
                        diagonals.setdefault(p, set()).add(at - place)
        numbers = {w: k for k, w in enumerate(dict.fromkeys(words))}
        document = np.fromiter((numbers[w] for w in words), np.int64, len(words))
        out = []
        for p, places in diagonals.items():
            name, own = self.passages[p]
            passage = np.fromiter((numbers.get(w, -2) for w in own), np.int64, len(own))
            slack = 2 + int(len(own) * (1 - share))
            ordered = sorted(places)
            start, left = ordered[0], document
            for here, later in zip(ordered, [*ordered[1:], None]):
                if later is None or later - here > slack or (later - start) * len(own) > MOST_CELLS:
                    around = slice(max(start - slack, 0), here + slack + len(own))
                    while np.isin(passage, left[around]).sum() >= share * len(own):
                        span = align(passage, left, start - slack, here + slack)
                        if span.matches < share * len(own):
                            break
                        out.append((name, span.matches / len(own), span))
                        left = left.copy()  # the passage may stand there once more
                        left[span.start:span.end] = -1
                    start = later
        return out
