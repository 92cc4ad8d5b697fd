"""Licence notices in documents, whole or edited, with their place and coverage.

Templates are cut into word 3-grams and winnowed: of every three neighbouring
3-grams the one with the smallest hash is a fingerprint, so any five words in a
row hold one. Of notices too short for that, every word 2-gram is a fingerprint.
An inverted index from fingerprints to templates picks the candidates of a
document, and a banded alignment of words tells which part of the template is
there. A match needs 0.8 of the template's words, and those that name the
licence or its version (in <<>> in the template) must be among them. Of
overlapping matches in a document the one with the best score is kept, then the
longer template, then the first one.

Null and empty texts, and documents without a notice, give no rows.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.alignment import Passages, ngrams, split_words
from rivulet.llm.common import map_arrow, read_columns
from rivulet.llm.license_templates import all_templates

GRAM_WORDS = 3
WINDOW = 3
# Templates of fewer words are indexed by all their grams of SHORT_GRAM_WORDS.
SHORT_TEMPLATE, SHORT_GRAM_WORDS = 60, 2
MIN_COVERAGE = 0.8
NAMED = re.compile("<<(.+?)>>", re.DOTALL)


class Templates(NamedTuple):
    """Indexes of the short and the long templates, and by template number the phrases that a notice must hold."""

    indexes: list[Passages]
    named: list[list[str]]


def winnow(words: list[str], n: int = GRAM_WORDS, window: int = WINDOW) -> set[tuple[str, ...]]:
    """The n-gram with the smallest hash of every ``window`` neighbouring ones."""
    grams = list(ngrams(words, n))
    ranked = [(zlib.crc32(" ".join(g).encode()), g) for g in grams]
    return {min(ranked[k:k + window])[1] for k in range(max(1, len(ranked) - window + 1))} if grams else set()


def template_index(templates: list[tuple[str, str]]) -> Templates:
    passages = [((name, k), split_words(text)) for k, (name, text) in enumerate(templates)]
    short = Passages([p for p in passages if len(p[1]) < SHORT_TEMPLATE], SHORT_GRAM_WORDS)
    long = Passages([p for p in passages if len(p[1]) >= SHORT_TEMPLATE], GRAM_WORDS)
    long.keep((p, gram) for p, (_, words) in enumerate(long.passages) for gram in winnow(words))
    return Templates([short, long], [[phrase(split_words(n)) for n in NAMED.findall(text)] for _, text in templates])


def phrase(words: list[str]) -> str:
    return f" {' '.join(words)} "


def notices(templates: Templates, words: list[str]) -> list[tuple[str, int, float, int, int]]:
    """(licence, template number, coverage, first word, end word) of the best matches that don't overlap."""
    found = [x for index in templates.indexes for x in index.find(words, MIN_COVERAGE)]
    found = [x for x in found if all(n in phrase(words[x[2].start:x[2].end]) for n in templates.named[x[0][1]])]
    found.sort(key=lambda x: (-x[2].score, -x[1], x[0][1]))
    kept = []
    for (name, number), coverage, span in found:
        if all(span.end <= k[3] or span.start >= k[4] for k in kept):
            kept.append((name, number, coverage, span.start, span.end))
    return sorted(kept, key=lambda k: k[3])


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per licence notice found in ``docs`` (doc_id, text).

    ``templates`` are (licence, text) pairs; those of this package if not given.
    """
    shared = docs.sparkSession.sparkContext.broadcast(template_index(all_templates() if templates is None else templates))

    def each(batches):
        for batch in batches:
            rows = [(doc_id, *notice) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns))
                    for notice in notices(shared.value, split_words(text))]
            if rows:
                types = (pa.int64(), pa.string(), pa.int32(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                    names=["doc_id", "license", "template", "coverage", "start_word", "end_word"])

    return map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), each,
                     "doc_id long, license string, template int, coverage double, start_word long, end_word long")


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return scan_licenses(read_columns(spark, folder, "documents", "doc_id", "text"))
