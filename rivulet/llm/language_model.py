"""Log probabilities of documents under a context-mixing model of their words.

A text is its words, lower-cased in A-Z and cut at ASCII white space, and one
end token. The model (see ``context_mixing``) spells every word bit by bit, its
opening given the word before it, so words it has never seen get a probability
too and the order of words counts. It learns from all documents outside the held-out
seventh. Among words with the same opening, those that the document has had before
become likelier. Next to the score stands that of a unigram count model with add-one
smoothing.

A first pass over the texts finds frequent words and counts which opening follows
which word before, by classes of words before. A second one turns the texts into packed
blocks: which word, by document and how often, sorted into buckets by a hash of the
word. A bucket has all places of its words, so each different word is counted, learnt
and spelled once, and every document gets its share. The number of buckets follows the
size of the texts. The few thousand most frequent words would fill some buckets alone;
they stay with their documents, and their counts are broadcast.

Tasks that learn count hashed contexts in tables of fixed size, and only these tables
are added up and shared.

Null and empty texts consist of the end token. Rows that repeat a doc_id are
scored one by one.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import ROWS_AT_ONCE, crc_remainder, map_arrow, read_columns, saved, small_batches
from rivulet.llm.context_mixing import ContextMixer, count, empty_tables, openings, tails

FOLDS, HELD_OUT_FOLD = 7, 2
# At most so many words are treated as frequent; a word that takes this part of the tokens always is.
FREQUENT = 4096
# Weight of the model against the document so far, in words with the same opening.
MODEL_WEIGHT = 100.0
# Words before an opening are told apart by so many classes.
CLASSES = 1 << 13
# Bytes of text for each bucket of words.
BUCKET_BYTES = 8 << 20
BLOCK_DOCS = ROWS_AT_ONCE // 2  # documents packed together
PART = 1 << 14  # table entries in one row when tables are added up
LEARN_BYTES = 4 << 20  # different words for each task that learns
TAILS_AT_ONCE = 30_000
ADDED_FIRST = 64  # groups of tasks whose tables are added up before the rest
DOCUMENTS, FREQUENT_WORDS = -2, -1  # in place of a bucket

BLOCKS = "block long, bucket int, held_out boolean, row array<long>, word array<int>, n array<int>, words binary, doc_id array<long>, score array<double>"
VOCABULARY = "words binary, n array<long>"
PARTS = "part int, tasks int, counts binary"


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), b""]


def is_held_out() -> Column:
    """Whether a document is kept out of training."""
    return F.coalesce(crc_remainder(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD, F.lit(False))


def numbered(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different tokens of some texts, the running tokens as numbers of these, and how many each text has."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    found = pc.ascii_split_whitespace(texts)
    lengths = np.where(pc.binary_length(texts).to_numpy() > 0, pc.list_value_length(found).to_numpy(), 0).astype(np.int64)
    words = found.flatten()
    coded = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()
    names = [*coded.dictionary.cast(pa.binary()).to_pylist(), b""]
    return names, np.insert(coded.indices.to_numpy().astype(np.int64), np.cumsum(lengths), len(names) - 1), lengths + 1


def opening_codes(names: list[bytes], word: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Class of the word before and first byte, for each running token; a text begins as if after an end token."""
    first = np.fromiter(((w or b" ")[0] for w in names), np.int64, len(names))
    return (hashes % CLASSES)[np.concatenate([[len(names) - 1], word[:-1]])] * 256 + first[word]


def hashed(names: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, names), np.int64, len(names))


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(k, BLOCK_DOCS) for batch in batches for k in range(0, len(batch), BLOCK_DOCS))


def survey(docs: DataFrame, tasks: int) -> tuple[list[bytes], np.ndarray]:
    """Frequent words, and how often each opening code occurs in training and in held-out texts.

    A word is frequent that takes a large part of the tokens anywhere; a word frequent over all is so in some task.
    """

    def each(batches):
        seen, total, drop_at = Counter(), 0, 1 << 17
        codes = np.zeros(2 * CLASSES * 256)
        for batch in blocks_of(batches):
            names, word, lengths = numbered(batch.column(1))
            seen.update(dict(zip(names, np.bincount(word, minlength=len(names)).tolist())))
            total += len(word)
            if len(seen) > drop_at:  # a word this rare so far can lose a tenth of the least count here
                seen = Counter({w: n for w, n in seen.items() if n > total / FREQUENT / 10})
            held = np.repeat(np.array(batch.column(0).to_pylist(), bool), lengths)
            code, n = np.unique(opening_codes(names, word, hashed(names)) + held * (CLASSES * 256), return_counts=True)
            codes[code] += n
        least = total / FREQUENT * 0.9
        found = {w: n for w, n in seen.items() if n >= least}
        nothing = {"part": pa.nulls(len(found), pa.int32()), "tasks": pa.nulls(len(found), pa.int32()), "counts": pa.nulls(len(found), pa.binary())}
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(found), pa.binary()), "n": pa.array(list(found.values()), pa.int64())} | nothing)
        for part in in_parts(codes):
            yield pa.RecordBatch.from_pydict({"word": pa.nulls(1, pa.binary()), "n": pa.nulls(1, pa.int64())} | dict(zip(part.schema.names, part.columns)))

    found = saved(map_arrow(docs.select(is_held_out().alias("held_out"), "text"), each, f"word binary, n long, {PARTS}"), "word-survey")
    top = found.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT)
    codes = added_up(found.where("part IS NOT NULL").select("part", "tasks", "counts"), tasks, 2 * CLASSES * 256)
    return [bytes(r.word) for r in top.collect()], codes.reshape(2, -1)


def opening_scores(codes: np.ndarray) -> np.ndarray:
    """log10 probability of every opening code that occurs, learnt from its occurrences in training."""
    scores, tables = np.zeros(codes.shape[1]), empty_tables()
    known, used = np.flatnonzero(codes[0]), np.flatnonzero(codes.sum(axis=0))
    spelled = openings(known % 256, (known // 256).astype(np.uint64))
    count(tables, spelled, codes[0][known])
    mixer = ContextMixer([t.astype(np.float32) for t in tables])
    mixer.learn(spelled, codes[0][known])
    mixer = ContextMixer(mixer.tables, mixer.state())
    scores[used] = mixer.log10(openings(used % 256, (used // 256).astype(np.uint64)), len(used))
    return scores.astype(np.float32)


def repeated(logs: np.ndarray, n: np.ndarray) -> np.ndarray:
    """What ``n`` uses of a word in a document add to its score, if the word's tail has the log10 probability ``logs``.

    Each use counts the ones before it. The other part, how many words with this opening there
    were before, depends on the document alone (see ``opened``).
    """
    again = np.repeat(np.arange(len(n)), n - 1)
    before = np.arange(len(again)) - np.repeat(np.cumsum(n - 1) - (n - 1), n - 1) + 1
    more = np.log10(MODEL_WEIGHT * 10.0 ** np.maximum(logs[again], -300) + before)
    return np.log10(MODEL_WEIGHT) + logs + np.bincount(again, more, len(n))


def opened(code: np.ndarray, doc: np.ndarray, docs: int, scores: np.ndarray) -> np.ndarray:
    """The score of each document's openings, less the weight of its words so far with the same opening."""
    own, n = np.unique(doc * 256 + code % 256, return_counts=True)
    weight = np.concatenate([[0], np.cumsum(np.log10(MODEL_WEIGHT + np.arange(n.max())))])
    return np.bincount(doc, scores[code], docs) - np.bincount(own // 256, weight[n], docs)


def word_blocks(docs: DataFrame, frequent: list[bytes], buckets: int, scores: np.ndarray) -> DataFrame:
    """The documents as packed rows: places of words by bucket, of frequent words, and the documents with the scores of their openings."""
    shared = docs.sparkSession.sparkContext.broadcast({w: k for k, w in enumerate(frequent)})
    opening = docs.sparkSession.sparkContext.broadcast(scores)

    def each(batches):
        row = TaskContext.get().partitionId() << 33
        for batch in blocks_of(batches):
            if not len(batch):
                continue
            doc_ids, held_out = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), bool)
            names, word, lengths = numbered(batch.column(2))
            hashes, doc = hashed(names), np.repeat(np.arange(len(lengths)), lengths)
            scores = opened(opening_codes(names, word, hashes), doc, len(lengths), opening.value)
            own, n = np.unique(doc * len(names) + word, return_counts=True)
            at, word = np.divmod(own, len(names))
            n, lengths = n.astype(np.int32), lengths.astype(np.int32)
            often = np.fromiter((shared.value.get(w, -1) for w in names), np.int32, len(names))
            bucket = hashes % buckets
            place = np.where(often[word] >= 0, FREQUENT_WORDS, bucket[word])
            out = []
            for held in (False, True):
                of = np.flatnonzero(held_out == held)
                out.append((DOCUMENTS, held, of + row, None, lengths[of], None, [doc_ids[k] for k in of], scores[of]))
                mine = np.flatnonzero(held_out[at] == held)
                mine = mine[np.argsort(place[mine], kind="stable")]
                for part in np.split(mine, np.flatnonzero(np.diff(place[mine])) + 1):
                    if not len(part):
                        continue
                    b = int(place[part[0]])
                    if b == FREQUENT_WORDS:
                        local, spelled = often[word[part]], None
                    else:
                        used, local = np.unique(word[part], return_inverse=True)
                        spelled = b" ".join([names[w] for w in used])
                    out.append((b, held, at[part].astype(np.int64) + row, local.astype(np.int32), n[part], spelled, None, None))
            first, row = row, row + len(lengths)
            out = [(first, *o) for o in out]
            types = [pa.int64(), pa.int32(), pa.bool_(), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 2, pa.binary(), pa.list_(pa.int64()), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                             names=["block", "bucket", "held_out", "row", "word", "n", "words", "doc_id", "score"])

    return map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), is_held_out().alias("held_out"), "text"), each, BLOCKS)


def counted(table: pa.Table) -> tuple[dict[bytes, int], list[np.ndarray]]:
    """Training counts of a bucket's words, and for each block the numbers of its words in that dictionary."""
    counts: dict[bytes, int] = {}
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    local, total = [], np.zeros(1 << 10)
    for words, word, n, held in zip(*(table.column(c) for c in ("words", "word", "n", "held_out"))):
        names = words.as_py().split(b" ")
        at = np.fromiter(map(numbers.__getitem__, names), np.int64, len(names))
        local.append(at[word.values.to_numpy()])
        if len(numbers) > len(total):
            total = np.concatenate([total, np.zeros(max(len(total), len(numbers)))])
        if not held.as_py():
            total[:len(numbers)] += np.bincount(local[-1], n.values.to_numpy(), len(numbers))
    counts = dict(zip(numbers, total.astype(np.int64).tolist()))
    return counts, local


def vocabulary(blocks: DataFrame) -> DataFrame:
    """Words of the training texts with their counts, in packed rows (words, n); frequent words are not among them."""

    def each(table: pa.Table) -> pa.Table:
        known = sorted((w, n) for w, n in counted(table)[0].items() if n)
        parts = [known[k:k + TAILS_AT_ONCE] for k in range(0, len(known), TAILS_AT_ONCE)]
        return pa.table({"words": pa.array([b" ".join([w for w, _ in p]) for p in parts], pa.binary()),
                         "n": pa.array([[n for _, n in p] for p in parts], pa.list_(pa.int64()))})

    training = blocks.where("bucket >= 0 AND NOT held_out").select("bucket", "held_out", "word", "n", "words")
    return training.groupBy("bucket").applyInArrow(each, VOCABULARY)


def tail_scores(mixer: ContextMixer, words: list[bytes]) -> np.ndarray:
    """log10 probability of what follows the first byte of each word."""
    parts = [words[k:k + TAILS_AT_ONCE] for k in range(0, len(words), TAILS_AT_ONCE)]
    return np.concatenate([np.zeros(0), *(mixer.log10(tails(part), len(part)) for part in parts)])


def spelled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The tails of packed words, with the counts of the words."""
    for batch in batches:
        for words, n in zip(*batch.columns):
            yield tails(words.as_py().split(b" ")), n.values.to_numpy()


def in_parts(whole: np.ndarray, start: int = 0) -> Iterator[pa.RecordBatch]:
    """The counts of a task, which stand at ``start`` among all its counts, to be added up part by part."""
    group = TaskContext.get().partitionId() % ADDED_FIRST
    for k in range(0, len(whole), PART):
        counts = whole[k:k + PART]
        if counts.any():  # most counts are small
            counts = counts.astype(np.uint16 if counts.max() < 1 << 16 else np.float32)
            yield pa.RecordBatch.from_pydict({"part": pa.array([(start + k) // PART], pa.int32()), "tasks": pa.array([group], pa.int32()),
                                              "counts": pa.array([counts.tobytes()], pa.binary())})


def added_up(parts: DataFrame, tasks: int, size: int) -> np.ndarray:
    """The sum of the ``size`` counts that each of about so many tasks gives."""

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(PART)
        for counts in table.column("counts"):
            total += unpacked(counts.as_py())
        return table.slice(0, 1).select(["part", "tasks"]).append_column("counts", pa.array([total.astype(np.float32).tobytes()], pa.binary()))

    if tasks > ADDED_FIRST:
        parts = parts.groupBy("part", "tasks").applyInArrow(add, PARTS)
    whole = np.zeros(size)
    with small_batches(parts.sparkSession):
        for r in parts.groupBy("part").applyInArrow(add, PARTS).collect():
            whole[r.part * PART:(r.part + 1) * PART] = unpacked(r.counts)
    return whole


def fit_tables(words: DataFrame, tasks: int) -> list[np.ndarray]:
    """The predictors' tables over all training words: one set per task, added up part by part."""

    def each(batches):
        tables = empty_tables()
        for found, times in spelled_words(batches):
            count(tables, found, times)
        for table, end in zip(tables, ends.tolist()):
            yield from in_parts(table, end - len(table))

    ends = np.cumsum([len(t) for t in empty_tables()])
    whole = added_up(map_arrow(words, each, PARTS), tasks, int(ends[-1]))
    return [t.astype(np.float32) for t in np.split(whole, ends[:-1])]


def unpacked(counts: bytes) -> np.ndarray:
    """A part of the tables, stored with two or four bytes for each count."""
    return np.frombuffer(counts, np.uint16 if len(counts) == 2 * PART else np.float32)


def fit_mixer(words: DataFrame, tasks: int) -> ContextMixer:
    """The model: tables first, then weights and refinements, learnt by every task from its words and added up."""
    tables = fit_tables(words, tasks)
    shared = words.sparkSession.sparkContext.broadcast(tables)

    def each(batches):
        mixer = ContextMixer(shared.value)
        for found, times in spelled_words(batches):
            mixer.learn(found, times)
        yield pa.RecordBatch.from_arrays([pa.array(range(mixer.STATE), pa.int32()), pa.array(mixer.state())], names=["k", "value"])

    state = np.zeros(ContextMixer.STATE)
    with small_batches(words.sparkSession):
        learnt = map_arrow(words, each, "k int, value double").groupBy("k").agg(F.sum("value")).collect()
    for k, value in learnt:
        state[k] = value
    return ContextMixer(tables, state)


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) with its score and that of the unigram model.

    score and base_score are log10 probabilities of the whole text; n_known are
    tokens that occur in the train_tokens training tokens.
    """
    sc = docs.sparkSession.sparkContext
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    frequent, codes = survey(docs, buckets)
    blocks = saved(word_blocks(docs, frequent, buckets, opening_scores(codes)), "word-blocks")

    training = blocks.where("NOT held_out")
    n_train = training.where(F.col("bucket") == DOCUMENTS).agg(
        F.sum(F.aggregate("n", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    times = np.zeros(len(frequent), np.int64)

    def frequent_counts(batches):
        total = np.zeros(len(frequent))
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), batch.column(1).flatten().to_numpy(), len(frequent))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], names=["k", "n"])

    rows = training.where(F.col("bucket") == FREQUENT_WORDS).select("word", "n")
    for k, n in map_arrow(rows, frequent_counts, "k int, n double").groupBy("k").agg(F.sum("n")).collect():
        times[k] = n

    often_used = docs.sparkSession.createDataFrame([(b" ".join(frequent), times.tolist())] if frequent else [], VOCABULARY)
    words = saved(vocabulary(blocks).unionByName(often_used), "vocabulary")
    distinct, length = words.agg(F.sum(F.size(F.filter("n", lambda n: n > 0))), F.sum(F.octet_length("words"))).first()
    distinct, tasks = distinct or 0, 1 + (length or 0) // LEARN_BYTES  # each hands over a set of tables
    mixer = fit_mixer(words.coalesce(tasks), tasks)
    model, often = sc.broadcast(mixer.predictor()), sc.broadcast((times, tail_scores(mixer, frequent)))

    def shares(block: tuple, word: np.ndarray, times: np.ndarray, tail: np.ndarray) -> list[np.ndarray]:
        """What the words of a block (row, n; sorted by row) add to each document."""
        row, n = (c.values.to_numpy() for c in block)
        at = np.flatnonzero(np.diff(row, prepend=-1))
        parts = n * (times[word] > 0), n * np.log10(times[word] + 1), repeated(tail[word], n)
        return [row[at], *(np.add.reduceat(x, at) for x in parts)]

    def packed(block: list[int], parts: list) -> dict:
        """One row for each block, so that the rows don't multiply with the buckets."""
        columns = zip(*parts) if parts else [[]] * 4
        kinds = {"row": pa.int64(), "n_known": pa.int64(), "logs": pa.float64(), "score": pa.float64()}
        return {"block": pa.array(block, pa.int64())} | {
            name: pa.array([x.astype(kind.to_pandas_dtype()) for x in c], pa.list_(kind)) for (name, kind), c in zip(kinds.items(), columns)}

    def bucket_shares(table: pa.Table) -> pa.Table:
        counts, local = counted(table)
        times, tail = np.fromiter(counts.values(), np.int64, len(counts)), tail_scores(model.value, list(counts))
        blocks = zip(*(table.column(c) for c in ("row", "n")))
        return pa.table(packed(table.column("block").to_pylist(), [shares(block, word, times, tail) for block, word in zip(blocks, local)]))

    def frequent_shares(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict(packed(
                batch.column(0).to_pylist(), [shares(block, word.values.to_numpy(), *often.value) for *block, word in zip(*batch.columns[1:])]))

    size_of_vocabulary = math.log10(n_train + distinct + 1)

    def totals(table: pa.Table) -> pa.Table:
        """The documents of a block with the sums of their shares."""
        own = table.filter(pc.is_valid(table.column("doc_id")))
        row, n_tokens = (pc.list_flatten(own.column(c)).to_numpy() for c in ("row", "n"))
        order = np.argsort(row)
        at = order[np.searchsorted(row[order], pc.list_flatten(table.column("row")).to_numpy())]
        shared = table.filter(pc.is_valid(table.column("n_known")))
        part = order[np.searchsorted(row[order], pc.list_flatten(shared.column("row")).to_numpy())]
        n_known, logs = (np.bincount(part, pc.list_flatten(shared.column(c)).to_numpy(), len(row)) for c in ("n_known", "logs"))
        held_out = np.repeat(own.column("held_out").to_numpy(), pc.list_value_length(own.column("doc_id")).to_numpy())
        return pa.table({
            "doc_id": pc.list_flatten(own.column("doc_id")), "held_out": pa.array(held_out.astype(bool)), "n_tokens": n_tokens.astype(np.int64),
            "n_known": n_known.astype(np.int64), "train_tokens": np.full(len(row), n_train, np.int64), "base_score": logs - n_tokens * size_of_vocabulary,
            "score": np.bincount(at, pc.list_flatten(table.column("score")).to_numpy(), len(row))})

    share = "block long, row array<long>, n_known array<long>, logs array<double>, score array<double>"
    by_word = blocks.where("bucket >= 0").groupBy("bucket").applyInArrow(bucket_shares, share).unionByName(
        map_arrow(blocks.where(F.col("bucket") == FREQUENT_WORDS).select("block", "row", "n", "word"), frequent_shares, share))
    documents = blocks.where(F.col("bucket") == DOCUMENTS).select("block", "held_out", "row", "doc_id", "n", "score")
    return documents.unionByName(by_word, allowMissingColumns=True).groupBy("block").applyInArrow(
        totals, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents."""
    return score_documents(read_columns(spark, folder, "documents", "doc_id", "text"))
