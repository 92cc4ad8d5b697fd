"""Toxicity scores of documents from the hurtful clauses they hold.

Words get their class from a lexicon: insults with a weight, threats, targets,
negations and verbs of saying. A finite-state grammar (see ``clause_grammar``)
reads the classes of each clause and tells a plain insult from one that is aimed
at somebody, negated or reported. The weights that it matches are added up by
kind, and a logistic curve turns the sums into a score.

The lexicon starts from a short list of insults and learns more from labelled
documents outside the held-out quarter: whole words and beginnings of words that
toxic documents hold far more often than others. Three quarters of those
documents teach the lexicon, the rest the curve, so neither sees its own lessons.

Null and empty texts hold no clause and get the lowest score. Labels without a
toxicity are left out. Without any labels, the list and the given weights decide.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import clause_grammar as grammar
from rivulet.llm.common import crc_remainder, map_arrow, read_columns, saved

# About so many labelled documents are used for learning.
FIT_ROWS = 20_000
FOLDS, HELD_OUT_FOLD = 4, 2
TOXIC_FROM = 0.3
# A word or beginning is learnt if its documents speak for it this clearly (log-likelihood ratio); the strongest are kept.
LEAST_EVIDENCE, MOST_ENTRIES = 20.0, 50_000
BEGINNINGS = range(3, 9)  # their lengths
SHARED_BY = 1.2  # a beginning must occur in so many times the documents of any longer one, or that one stands for it
LISTED_DOCS = 5  # listed insults count as if so many more toxic documents held them

INSULTS = """idiot idiots moron morons stupid loser losers scum trash worthless pathetic disgusting clown clowns dumb imbecile
fool jerk bastard bitch asshole creep pig vermin filth garbage coward freak idiota estúpido imbécil basura cabrón idiote
stupide connard salaud ordure dumm idioten arschloch abschaum drecksau""".split()
THREATS = "kill hurt destroy shoot stab strangle beat crush punish murder burn".split()
TARGETS = "you your yours yourself u ya he him she her they them these those tu usted vous toi dich dir euch".split()
NEGATIONS = "not no never nobody isn aren wasn weren don doesn didn won cannot without hardly nicht kein keine".split()
REPORTS = "said says say wrote writes called calls claimed claims quoted quotes reported reports told tells according".split()

WORD, CLAUSE_END = re.compile(r"\w+"), re.compile(r"[.!?;\n]+")
KINDS = [grammar.INSULT, grammar.NEGATED, grammar.REPORTED]
AIMED_BONUS, THREAT_WEIGHT = 1.0, 4.0
# Coefficients before anything is learnt: constant, one per kind of KINDS, and the number of words (log).
FIRST_GUESS = np.array([-3.0, 2.5, 0.2, 0.2, 0.0])
TRUST = np.array([0.1, 1.0, 10.0, 10.0, 10.0])  # how strongly each coefficient is held to that


class Match(NamedTuple):
    """A matched word of a clause, numbered from 0 in the text: what the grammar made of it, and its weight."""

    word: int
    kind: str
    weight: float


def keys(word: str) -> list[str]:
    """Lexicon keys of a word: the whole word, and its beginnings if it goes on."""
    return [f"{word}$", *(f"{word[:n]}*" for n in BEGINNINGS if n < len(word))]


class Lexicon:
    """Weights of insults by key, and the classes of the listed words."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.heads = {key[:-1][:BEGINNINGS.start] for key in weights}
        self.classes = {word: name for name, words in ((grammar.THREAT, THREATS), (grammar.TARGET, TARGETS), (
            grammar.NEGATION, NEGATIONS), (grammar.REPORT, REPORTS)) for word in words}
        self.grammar = grammar.clause_grammar()

    def weight(self, word: str) -> float:
        """The largest weight among the word's keys, or 0."""
        if word[:BEGINNINGS.start] not in self.heads:
            return 0.0
        return max((self.weights.get(key, 0.0) for key in keys(word)), default=0.0)

    def matches(self, text: str | None) -> tuple[list[Match], int]:
        """What the grammar matches in ``text``, and the number of words."""
        found, n = [], 0
        for clause in CLAUSE_END.split((text or "").lower()):
            words = WORD.findall(clause)
            weights = {k: w for k, word in enumerate(words) if (w := self.weight(word)) > 0}
            classes = [self.classes.get(word, grammar.OTHER) for word in words]
            if weights or grammar.THREAT in classes:
                for k in weights:
                    classes[k] = grammar.INSULT
                for k, kind in enumerate(self.grammar.read(classes)):
                    if kind in (grammar.AIMED, grammar.AIMED_THREAT):
                        found.append(Match(n + k, kind, AIMED_BONUS if kind == grammar.AIMED else THREAT_WEIGHT))
                    elif kind != grammar.OTHER:
                        found.append(Match(n + k, kind, weights[k] + AIMED_BONUS * (kind == grammar.AIMED_INSULT)))
            n += len(words)
        return found, n


def features(matches: list[Match], n_words: int) -> list[float]:
    """Constant, the weight of each kind of KINDS (log; aimed ones count as insults), and the number of words (log)."""
    sums = dict.fromkeys(KINDS, 0.0)
    for match in matches:
        sums[match.kind if match.kind in sums else grammar.INSULT] += match.weight
    return [1.0, *map(math.log1p, sums.values()), math.log1p(n_words)]


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    coefficients: np.ndarray

    def score(self, matches: list[Match], n_words: int) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(features(matches, n_words), self.coefficients), -30, 30))))


def count_keys(docs: DataFrame, known: frozenset[str] | None = None) -> DataFrame:
    """(key, toxic, n): in how many ``docs`` (text, toxic) each key occurs; only keys of ``known``, if given."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                held = {key for word in set(WORD.findall((text or "").lower())) for key in keys(word)}
                counts[toxic].update(held if shared.value is None else held & shared.value)
        for toxic, part in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array(list(part), pa.string()), pa.array([toxic] * len(part), pa.int32()),
                                              pa.array(list(part.values()), pa.int64())], names=["key", "toxic", "n"])

    return map_arrow(docs.select("text", "toxic"), each, "key string, toxic int, n long").groupBy("key", "toxic").agg(F.sum("n").alias("n"))


def learn_lexicon(docs: DataFrame) -> Lexicon:
    """The listed insults and what ``docs`` (text, toxic) teach."""
    sizes = {r.toxic: r["count"] for r in docs.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    least = int(np.ceil(LEAST_EVIDENCE / 2 / np.log((toxic + clean + 1) / (toxic + 1) + 1)))
    often = count_keys(docs.where("toxic = 1")).where(F.col("n") >= least).orderBy(F.desc("n"), "key").limit(MOST_ENTRIES)
    candidates = {r.key: r.n for r in often.collect()}
    listed = {f"{word}$" for word in INSULTS}
    others = {r.key: r.n for r in count_keys(docs.where("toxic = 0"), frozenset(candidates) | listed).collect()}

    longer: Counter = Counter()  # by beginning, the most documents that a single longer key accounts for
    for key, held in candidates.items():
        for n in BEGINNINGS:
            if n < len(key) - 1:
                longer[f"{key[:n]}*"] = max(longer[f"{key[:n]}*"], held)
    weights = {}
    for key in candidates.keys() | listed:
        held, free = candidates.get(key, 0), others.get(key, 0)
        if held < SHARED_BY * longer[key]:
            continue
        if key in listed or evidence(held, toxic, free, clean) >= LEAST_EVIDENCE:
            held += LISTED_DOCS * (key in listed)
            spread = np.sqrt(1 / (held + 0.5) + 1 / (free + 0.5))
            weight = np.log((held + 0.5) / (toxic + 1)) - np.log((free + 0.5) / (clean + 1)) - spread
            if weight > 0:
                weights[key] = float(weight)
    return Lexicon(weights)


def evidence(held: int, toxic: int, free: int, clean: int) -> float:
    """Log-likelihood ratio of ``held`` of ``toxic`` against ``free`` of ``clean`` documents; 0 if the share isn't larger."""
    if held * clean <= free * toxic:
        return 0.0
    share = (held + free) / (toxic + clean)
    parts = [(held, toxic * share), (toxic - held, toxic * (1 - share)), (free, clean * share), (clean - free, clean * (1 - share))]
    return 2 * sum(n * np.log(n / wanted) for n, wanted in parts if n > 0)


def fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic coefficients by Newton's method, held to ``FIRST_GUESS``; a step that makes things worse is halved."""

    def loss(b: np.ndarray) -> float:
        return np.logaddexp(0, x @ b).sum() - y @ (x @ b) + TRUST @ (b - FIRST_GUESS) ** 2 / 2

    b = FIRST_GUESS.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(TRUST), x.T @ (y - p) - TRUST * (b - FIRST_GUESS))
        while np.abs(step).max() > 1e-9 and loss(b + step) > loss(b):
            step /= 2
        b += step
    return b


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from about ``fit_rows`` labelled documents that aren't held out; equal texts count once."""
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(crc_remainder(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD)
    share = fit_rows / max(known.count(), 1)
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    known = known.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = saved(docs.join(F.broadcast(known), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))
                   .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(4))), "toxicity-examples")
    lexicon = learn_lexicon(chosen.where("fold > 0"))
    shared = chosen.sparkSession.sparkContext.broadcast(lexicon)

    def each(batches):
        for batch in batches:
            rows = [features(*shared.value.matches(text)) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], names=["x", "toxic"])

    rows = map_arrow(chosen.where("fold = 0").select("text", "toxic"), each, "x array<double>, toxic int").collect()
    x = np.array([r.x for r in rows], float).reshape(len(rows), len(FIRST_GUESS))
    return ToxicityModel(lexicon, fit_curve(x, np.array([r.toxic for r in rows], float)))


MATCHES = "array<struct<word:long,kind:string,weight:double>>"


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted, matches) for every row of ``docs`` (doc_id, text), learnt from ``labels``.

    ``matches`` lists what the grammar matched, by word number.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels))
    kind = pa.list_(pa.struct([("word", pa.int64()), ("kind", pa.string()), ("weight", pa.float64())]))

    def each(batches):
        for batch in batches:
            found = [model.value.lexicon.matches(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([model.value.score(*f) for f in found], pa.float64()),
                 pa.array([[m._asdict() for m in matches] for matches, _ in found], kind)], names=["doc_id", "score", "matches"])

    return map_arrow(docs, each, f"doc_id long, score double, matches {MATCHES}").select(
        "doc_id", F.coalesce(crc_remainder(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "matches")


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return score_toxicity(read_columns(spark, folder, "documents", "doc_id", "text"),
                          read_columns(spark, folder, "labels", "doc_id", "toxic"))
