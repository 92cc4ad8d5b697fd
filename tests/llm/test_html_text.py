"""Page text on layouts whose names or wrappers look like what is left out."""

import time

import pytest

from rivulet.llm.html_text import extract_text, main_text

TEXT = "A long sentence, with several words. And another one, too; it goes on and on."


@pytest.mark.parametrize("page", [
    '<body class="page has-sidebar"><p>{}</p></body>',
    '<body><nav>Home</nav><div class="content no-ads"><p>{}</p></div></body>',
    '<body><nav>Home</nav><article class="post social"><p>{}</p></article></body>',
    "<body><form><nav>Home</nav><div><p>{}</p></div></form></body>",
    '<article><svg /><p>{}</p></article><footer>Us.</footer>',
    '<article><p class="related-work">{}</p><div class="related-posts">More, news.</div></article>',
    '<div id="wrapper" class="widget"><p>{}</p></div><div class="site-footer">Us.</div>',
])
def test_the_article_stays(page):
    assert main_text(page.format(TEXT)) == TEXT


def test_comments_go_even_if_they_hold_most_of_the_text():
    page = f'<div><p>{TEXT}</p></div><section class="comments">{f"<p>{TEXT} I say so.</p>" * 5}</section>'
    assert main_text(page) == TEXT


@pytest.mark.parametrize("part", ["<b>x</b> ", "<div>x ", "<table><tr><td>x ", "<p>x <svg/>"])
def test_very_many_elements(part):
    start = time.process_time()
    assert main_text("<p>" + part * 50_000).count("x") == 50_000
    assert time.process_time() - start < 20  # a few seconds; minutes if time grew with the square


def test_no_pages_and_other_columns(spark):
    rows = [(1, "u", f"<p>{TEXT}</p>", "t", 5), (1, "u", f"<p>{TEXT}</p>", "t", 5), (None, None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars long")
    got = [tuple(r) for r in extract_text(pages).collect()]
    assert sorted(got, key=str) == sorted([(1, "u", TEXT, len(TEXT))] * 2 + [(None, None, "", 0)], key=str)
    assert extract_text(pages.limit(0)).count() == 0
