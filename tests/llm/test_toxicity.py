"""Toxicity scores. The hurtful sentences are made up for these tests."""

import random
import zlib

import pytest

from rivulet.llm.toxicity import FIRST_GUESS, Lexicon, ToxicityModel, learn_lexicon, score_toxicity

SYLLABLES = "ba de fi go lu ma ne pi ro su ta ve".split()


def model():
    return ToxicityModel(Lexicon({"idiot$": 3.0, "gromb*": 2.0}), FIRST_GUESS)


@pytest.mark.parametrize("text, kinds", [
    ("You are an idiot", ["aimed insult"]),
    ("The idiot left. You stayed", ["insult"]),
    ("Idiot, shame on you", ["insult", "aimed"]),
    ("He is not an idiot", ["negated"]),
    ("She said that he is an idiot", ["reported"]),
    ("I will hurt you", ["aimed threat"]),
    ("I will not hurt you", []),
    ("They kill time", []),
    ("Grombus gromb", ["insult"]),
    ("", []), (None, []), ("?! \n", []),
])
def test_clauses(text, kinds):
    matches, _ = model().lexicon.matches(text)
    assert [m.kind for m in matches] == kinds


def test_light_of_an_insult_changes_the_score():
    scores = [model().score(*model().lexicon.matches(t)) for t in
              ("you are an idiot", "an idiot came by", "you are not an idiot", "a quiet day")]
    assert scores[0] > scores[1] > 0.3 > scores[2] > scores[3] > 0


def prose(rng, words=40):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def test_learns_unknown_insults_and_leaves_clean_texts_alone(spark):
    rng = random.Random(7)
    rows = [(k, f"{prose(rng)} gromb{rng.choice(SYLLABLES)} {prose(rng)}" if k % 5 == 0 else prose(rng, 80)) for k in range(1500)]
    docs = spark.createDataFrame([*rows, (2000, None), (2001, ""), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(1500)] + [(2000, None), (None, 1)], "doc_id long, toxic int")
    got = score_toxicity(docs, labels).collect()
    assert len(got) == len(rows) + 3
    for r in got:
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
    held = [r for r in got if r.held_out and r.doc_id < 1500]
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in held) >= 0.98 * len(held)
    assert not any(r.predicted for r in got if r.doc_id is None or r.doc_id >= 2000)


def test_the_common_beginning_is_learnt_not_a_shorter_one(spark):
    rng = random.Random(8)
    rows = [(f"{prose(rng)} gromb{rng.choice(SYLLABLES)}", 1) for _ in range(100)] + [(prose(rng), 0) for _ in range(400)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert "gromb*" in lexicon.weights and "gro*" not in lexicon.weights


def test_without_labels_and_without_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int, text string")
    docs = spark.createDataFrame([(1, "You are an idiot.", 5.0), (1, "You are an idiot.", 5.0), (2, "Good day. " * 100_000, 1.0)],
                                 "doc_id long, text string, score double")
    assert sorted((r.doc_id, r.predicted) for r in score_toxicity(docs, labels).collect()) == [(1, 1), (1, 1), (2, 0)]
    assert score_toxicity(docs.limit(0), labels).count() == 0
