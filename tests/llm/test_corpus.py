"""Corpus operators against plain Python on small rows. All texts are made up for these tests."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from rivulet.llm.alignment import split_words
from rivulet.llm.decontamination import contaminated
from rivulet.llm.exact_dedup import deduplicate, new_index
from rivulet.llm.html_text import main_text
from rivulet.llm.language_model import numbered, score_documents, tokens, vocabulary, word_blocks
from rivulet.llm.license_scan import notices, scan_licenses, template_index
from rivulet.llm.license_templates import all_templates
from rivulet.llm.piece_encoding import encode_pieces, read_model
from rivulet.llm.quality import score_quality
from rivulet.llm.repeated_text import remove_repeats
from rivulet.llm.simhash_dedup import fingerprint, join_keys, near_duplicate_groups
from rivulet.llm.token_counts import context_totals, length_histogram, read_ranks

WORDS = "river stone lamp quiet orange seven window carpet north anchor pepper violin".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n).tolist())


SHARED = prose(1, 60)
TEXTS = [
    None, "", " \t ", "one", "One two", prose(2, 400), prose(2, 400).replace(" ", "  "), prose(3, 90) + " " + SHARED,
    SHARED + "\n" + prose(4, 80), SHARED, SHARED, "na " * 300, "é▁日本 🙂 " * 40, "x" * 5000, prose(2, 400) + " end",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "src", "clash") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, digest string").repartition(3)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_copies(spark, docs):
    index = new_index(spark)
    got = by_id(deduplicate(docs, index))
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    for k, text in enumerate(plain):
        same = [j for j, other in enumerate(plain) if other == text]
        assert (got[k].keep_id, got[k].group_size, got[k].kept) == (same[0], len(same), same[0] == k)
        assert got[k].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    later = spark.createDataFrame([(100, SHARED), (101, "new")], "doc_id long, text string")
    assert {r.doc_id: r.keep_id for r in deduplicate(later, index).collect()} == {100: TEXTS.index(SHARED), 101: 101}


def test_near_copies(docs):
    got = by_id(near_duplicate_groups(docs))
    fps = [fingerprint(t) for t in TEXTS]
    group = list(range(len(fps)))
    for _ in fps:
        for a, b in combinations(range(len(fps)), 2):
            if (fps[a] ^ fps[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    assert [(got[k].fingerprint, got[k].component_id) for k in range(len(fps))] == [(f"{f:016x}", g) for f, g in zip(fps, group)]


def test_fingerprints_two_bits_apart_share_a_key():
    rng = np.random.default_rng(5)
    for fp in rng.integers(0, 2**63, 20, dtype=np.uint64).tolist():
        near = [fp] + [fp ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 64, (50, 2))]
        rows, keys = join_keys(np.array(near, np.uint64))
        own = set(keys[rows == 0].tolist())
        assert all(own & set(keys[rows == k].tolist()) for k in range(len(near)))


def test_repeated_bytes(docs):
    got = by_id(remove_repeats(docs))
    data = [(t or "").encode() for t in TEXTS]
    seen = Counter(d[p:p + 200] for d in data for p in range(len(d) - 199))
    for k, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for p in range(len(d) - 199):
            if seen[d[p:p + 200]] > 1:
                gone[p:p + 200] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = int(np.count_nonzero(gone[:-1] & ~gone[1:]))
        assert (bytes(got[k].kept), got[k].n_bytes, got[k].n_removed, got[k].n_spans) == (kept, len(d), len(d) - len(kept), spans)


def test_test_items_whole_and_edited(spark):
    item = prose(7, 40)
    edited = item.split()
    edited[12], edited[25] = "changed", "words"
    rows = [(1, prose(8, 50) + " " + item.upper()), (2, " ".join(edited)), (3, prose(9, 500)), (4, None), (5, "")]
    found = contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                         spark.createDataFrame([(9, item), (10, None), (11, "too short")], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in found) == [(1, 9, 1.0), (2, 9, 0.95)]


def test_edited_item_in_many_documents(spark):
    item = [f"word{k}" for k in range(40)]
    edited = [f"other{k}" if k in (7, 15, 23, 31) else w for k, w in enumerate(item)]
    docs = spark.createDataFrame([(k, f"{prose(k, 30)} {' '.join(edited)}") for k in range(50)], "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.similarity) for r in found) == [(k, 0.9) for k in range(50)]


def test_item_with_every_fifth_word_replaced(spark):
    item = [f"word{k}" for k in range(16)]
    edited = " ".join("other" if k in (4, 9, 14) else w for k, w in enumerate(item))
    docs = spark.createDataFrame([(1, edited), (2, f"{edited} {prose(1, 9)} {edited}")], "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.similarity, r.start_word) for r in found) == [(1, 13 / 16, 0), (2, 13 / 16, 0), (2, 13 / 16, 25)]


def test_licence_notices(spark):
    rows = [(1, "Text. Released under the MIT License. More."), (2, "Licensed under CC BY-NC 4.0."), (3, "no licence"), (4, None)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.coverage, r.start_word) for r in found) == [(1, "MIT", 1.0, 1), (2, "CC-BY-NC-4.0", 1.0, 0)]


def test_every_licence_is_told_from_the_others():
    index = template_index(all_templates())
    for name, text in all_templates():
        assert [n[:1] + n[2:3] for n in notices(index, split_words(text))] == [(name, 1.0)]
    header = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General
    Public License as published by the Free Software Foundation; either version {} of the License, or any later version."""
    for kind, version, name in (("", "2", "GPL-2.0"), ("Lesser ", "2.1", "LGPL-2.1"), ("Affero ", "3", "AGPL-3.0")):
        assert [n[0] for n in notices(index, split_words(header.format(kind, version)))] == [name]


def test_short_notices_need_the_name_of_the_licence():
    index = template_index(all_templates())
    for text, names in [("Licensed under the BSD License", []), ("Licensed under the Apache License", []),
                        ("Released under MIT License", ["MIT"]), ("Licensed under the BSD License. Licensed under the MIT License.", ["MIT"]),
                        ("Licensed under the Apache License 2.0", ["Apache-2.0"]), ("Licensed under CC BY-SA 3.0", [])]:
        assert [n[0] for n in notices(index, split_words(text))] == names


def test_page_text():
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><a href=x>Home</a></nav>
    <div class="sidebar">Other news, and more.</div><article><h1>A  title</h1><p>First &amp; <b>long</b> sentence, with
    words.<p>Second.</p><script>var x = "<p>no</p>";</script><form>Name</form></article>
    <section class="comments"><p>Reader says, well, no.</p></section><footer>&copy; Us.</footer></body></html>"""
    assert main_text(page) == "A title First & long sentence, with words. Second."
    assert [main_text(t) for t in (None, "", "<p>", "just text")] == ["", "", "", "just text"]


@pytest.mark.parametrize("open_tag, close_tag", [("<div>", "</div>"), ("<section>", "</section>"), ("<td>", "</td>")])
def test_page_text_in_sibling_sections(open_tag, close_tag):
    first, second = (f"{prose(k, n)}, {prose(k + 1, n)}." for k, n in ((20, 50), (30, 33)))
    parts = "".join(f"{open_tag}<p>{text}</p>{close_tag}" for text in (first, second))
    page = f"<body><nav>Home</nav>{f'<table><tr>{parts}</tr></table>' if 'td' in open_tag else parts}<footer>Us</footer></body>"
    assert main_text(page) == f"{first} {second}"


def test_pieces_match_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    got = by_id(encode_pieces(docs, read_model()))
    for k, text in enumerate(TEXTS):
        assert got[k].ids == library.encode(text or "")
        assert got[k].round_trip == ("▁" not in (text or ""))


def test_token_totals(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    histogram = length_histogram(docs, read_ranks(path))
    lengths = [r.length for r in histogram.collect() for _ in range(r.n_docs)]
    assert len(lengths) == len(TEXTS) and min(lengths) == 0
    for r in context_totals(histogram).collect():
        assert r.truncated_tokens == sum(min(n, r.length) for n in lengths)
        assert r.n_longer == sum(n > r.length for n in lengths) and r.total_tokens == sum(lengths)


def test_scores_of_the_language_model(docs):
    got = by_id(score_documents(docs))
    held = [zlib.crc32(str(k).encode()) % 7 == 2 for k in range(len(TEXTS))]
    counts = Counter(w for t, h in zip(TEXTS, held) if not h for w in tokens(t))
    total = sum(counts.values())
    for k, text in enumerate(TEXTS):
        words = tokens(text)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert got[k].base_score == pytest.approx(base) and got[k].held_out == held[k] and got[k].train_tokens == total
        assert (got[k].n_tokens, got[k].n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert math.isfinite(got[k].score) and got[k].score < 0


def test_numbered_tokens():
    texts = [None, "", " \t\n", "One  oNE\x0btwo\x0c", "\x00 Ä ä\u00a0b \u2003 end\r\n", "one"]
    names, word, lengths = numbered(pa.array(texts, pa.string()))
    found = [[names[w] for w in part] for part in np.split(word, np.cumsum(lengths)[:-1])]
    assert found == [tokens(text) for text in texts] and len(set(names)) == len(names)


def test_language_model_learns_each_word_once(spark):
    # Words made up for the test: every document has all of them, so tasks would each learn them again.
    texts = [(k, " ".join(f"word{j}" for j in range(200))) for k in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(6)
    blocks = word_blocks(docs, [b""], 3, np.zeros(1 << 21, np.float32))
    words = [w for r in vocabulary(blocks).collect() for w in zip(bytes(r.words).split(b" "), r.n)]
    training = sum(zlib.crc32(str(k).encode()) % 7 != 2 for k in range(60))
    assert sorted(words) == sorted((f"word{j}".encode(), training) for j in range(200))


def test_order_of_words_counts_in_the_language_model(spark):
    held = [k for k in range(100) if zlib.crc32(str(k).encode()) % 7 == 2][:2]
    texts = {k: " ".join(WORDS * 3) for k in range(100)} | {held[1]: " ".join(WORDS[::-1] * 3)}
    got = by_id(score_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert got[held[0]].base_score == pytest.approx(got[held[1]].base_score)
    assert got[held[0]].score > got[held[1]].score + 5


def test_quality_on_held_out_rows(spark):
    rows = [(k, prose(k, 80) if k % 2 else "Buy!! " * 60 + str(k)) for k in range(400)] + [(1000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(400)] + [(7, None)], "doc_id long, quality int")
    got = [r for r in score_quality(docs, labels).collect() if r.held_out and r.doc_id < 400]
    assert sum(r.predicted == r.doc_id % 2 for r in got) >= 0.95 * len(got) > 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    for df in (deduplicate(docs, new_index(spark)), near_duplicate_groups(docs), remove_repeats(docs), contaminated(docs, items),
               scan_licenses(docs), encode_pieces(docs, read_model()), score_quality(docs, labels), score_documents(docs)):
        assert df.count() == 0
