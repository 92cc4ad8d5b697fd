"""Paragraph extraction, segmentation, stop words and word counts on small built rows."""

from rivulet.operators.text import paragraph_extract, rank_by_count, segment_words, stopword_filter, word_count


def paragraphs(spark, html):
    pages = spark.createDataFrame([(1, h) for h in [html]], "page_id long, html string")
    return [(r.pos, r.str) for r in paragraph_extract(pages).orderBy("pos").collect()]


def test_paragraph_rules(spark):
    assert paragraphs(spark, "<p>aa <b>bb</b></p><p>cc</p>") == [(1, "aa bb"), (2, "cc")]
    assert paragraphs(spark, "<p><b>aa<br><p>bb</p>") == [(1, "aa"), (2, "bb")]
    assert paragraphs(spark, '<script>var t="<p>x</p>";</script><!-- <p>y</p> --><p>aa</p>') == [(1, "aa")]
    assert paragraphs(spark, '<p></p><p> </p><P class="k">aa\n  bb</P>') == [(3, "aa bb")]
    assert paragraphs(spark, "<p>a &amp;amp; b&quot;</p>") == [(1, 'a &amp; b"')]
    assert paragraphs(spark, "<p>aa<br>bb<div>cc</div>") == [(1, "aa bb")]
    assert paragraphs(spark, "<div>aa</div><pre>bb</pre>") == []
    assert paragraphs(spark, "<p>x&#65;&#x4E2D;&nbsp;y&middot;&copy;</p>") == [(1, "xA中 y·©")]


def test_null_html_gives_no_rows(spark):
    pages = spark.createDataFrame([(1, None)], "page_id long, html string")
    assert paragraph_extract(pages).count() == 0


DICTIONARY = ["小溪", "小溪流", "永远", "向前", "研究", "研究生", "生命", "起源"]


def segment(spark, text, stop=None):
    paras = spark.createDataFrame([(1, 1, text)], "page_id long, pos int, str string")
    dictionary = spark.createDataFrame([(w, None) for w in DICTIONARY], "word string, freq long")
    words = segment_words(paras, dictionary)
    if stop is not None:
        words = stopword_filter(words, spark.createDataFrame([(w, "zh") for w in stop], "word string, lang string"))
    return [r.word for r in words.orderBy("word_pos").collect()]


def test_forward_longest_match(spark):
    assert segment(spark, "我是小溪流 永远向前流") == ["我", "是", "小溪流", "永远", "向前", "流"]
    assert segment(spark, "研究生命起源") == ["研究生", "命", "起源"]
    assert segment(spark, "我是小溪流 永远向前流", stop=["我", " 是 "]) == ["小溪流", "永远", "向前", "流"]
    assert segment(spark, "") == []


def test_mixed_runs_and_case(spark):
    # a Latin stretch, a Han stretch and digits inside one run, then a combining mark ends a run
    assert segment(spark, "ABC研究生命x1 Éáb") == ["abc", "研究生", "命", "x1", "éa", "b"]


def test_segments_concatenate_back(spark):
    text = "起源研究生命研究生起源小溪流小溪"
    assert "".join(segment(spark, text)) == text


def test_word_count_and_rank(spark):
    seg = spark.createDataFrame([(1, "aa", 1), (2, "bb", None), (3, "aa", 1), (4, None, 1)], "seq long, word string, count int")
    counts = {r.word: r.cnt for r in word_count(seg).collect()}
    assert counts == {"aa": 2, "bb": 1, None: 0}
    ranked = [(r.rank, r.word, r.cnt) for r in rank_by_count(word_count(seg)).orderBy("rank").collect()]
    assert ranked == [(1, "aa", 2), (2, "bb", 1), (3, None, 0)]
    top = [(r.rank, r.word) for r in rank_by_count(word_count(seg), n=1).collect()]
    assert top == [(1, "aa")]


def test_dictionary_in_many_blocks_and_long_stretches(spark, monkeypatch):
    from rivulet.operators import text as operator

    monkeypatch.setattr(operator, "BLOCK_CHARS", 3)
    assert segment(spark, "我是小溪流 研究生命abc起源") == ["我", "是", "小溪流", "研究生", "命", "abc", "起源"]
    monkeypatch.undo()
    assert segment(spark, "研究生命" * 20_000) == ["研究生", "命"] * 20_000
