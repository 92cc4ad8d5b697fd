"""Main text of web pages by tag-path ratios.

Text blocks that share a root-to-leaf tag path tend to have the same role. For
each path of a page the mean text length and the mean number of punctuation
marks per block are taken. Read in page order, both ratios are smoothed, fused
by multiplication and compared with a threshold; blocks above it are content.
The article is the article or main element around most of that content. On
pages without one it is the smallest section around all of that content, so that
text in sibling sections stays. Short headings and paragraphs inside it are kept
too. Navigation, headers, footers, sidebars, notices, adverts, forms,
scripts, styles and comment threads are left out, by element and by the names
in class, id and role. An element that is marked so but holds most of the page's
text is a wrapper and stays, unless it holds comments.

White space inside a block becomes one space, and blocks are joined by one
space in page order. Null and empty pages, and pages without text, give "".
Text outside any markup counts as an article. Time and memory grow in proportion
to the page, also with very many or unclosed elements.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import map_arrow, read_columns

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span
strike strong sub sup time tt u var wbr""".split())
# Elements that an opening tag of the same group closes, up to the nearest element that holds the group.
CLOSES = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
          "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
HIDDEN = frozenset("head script style noscript template svg math iframe object video audio canvas".split())
BOILERPLATE = frozenset("nav footer aside form button select textarea dialog menu".split())
REGIONS = frozenset("article main section div td body html".split())
# Parts of the names in class, id or role that mark what is not the article, such as the last one of "site-footer".
ROLES = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter
notice notices popup promo promotion share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
# Names that do so only as a whole.
NAMES = frozenset("""byline-share related related-articles related-content related-links related-news related-posts
related-stories respond""".split())
# With one of these, a name says how a page is laid out ("has-sidebar").
LAYOUT = frozenset("disable enable has hide is no not show toggle with without".split())
COMMENTS = frozenset("comment comments disqus respond".split())
# The only marks that count for elements that hold articles.
NOT_ARTICLES = COMMENTS | frozenset("ad ads advert advertisement promo related sponsored".split())
PUNCTUATION = re.compile(r"[.,;:!?…。、，；：！？]")
SMOOTHING = np.array([0.06, 0.24, 0.4, 0.24, 0.06])  # a Gaussian over five blocks
THRESHOLD = 0.5  # standard deviations of the fused ratio


def roles(tag: str, attrs: list) -> set[str]:
    """The marks of an element that say it isn't part of the article."""
    found = set()
    for name, value in attrs:
        value = (value or "").lower()
        if name in ("class", "id", "role"):
            for mark in value.split():
                parts = set(re.split(r"[^a-z]+", mark))
                found |= {mark} & NAMES or (ROLES & parts if LAYOUT.isdisjoint(parts) else set())
        elif name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            found.add("ad")
    return found & NOT_ARTICLES if tag in ("article", "main", "body", "html") else found


class Page(HTMLParser):
    """The elements of a page, parents before children, and its text blocks (element, text).

    Of each element it knows the parent, the tag, a number for its tag path, and
    whether it is marked as no part of the article, or as comments.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.paths, self.marked, self.comments = [0], [""], [0], [False], [False]
        self.numbers: dict[tuple[int, str], int] = {}
        self.blocks: list[tuple[int, str]] = []
        self.stack, self.open = [0], Counter()
        self.text: list[str] = []
        self.block_element = -1
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((self.block_element, text))
        self.text, self.block_element = [], -1

    def cut(self, depth: int) -> None:
        """Close the open elements from ``depth`` on."""
        self.open.subtract(self.tags[e] for e in self.stack[depth:])
        del self.stack[depth:]

    def close_up_to(self, tags: str, within: str = "") -> None:
        """Close the nearest open element of ``tags`` unless one of ``within`` is met first."""
        tags, within = tags.split(), within.split()
        if any(self.open[tag] for tag in tags):
            for depth in range(len(self.stack) - 1, 0, -1):
                tag = self.tags[self.stack[depth]]
                if tag in tags:
                    return self.cut(depth)
                if tag in within:
                    return None
        return None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.end_block()
            self.close_up_to("p", "button table td th")
        if tag in CLOSES:
            self.close_up_to(*CLOSES[tag])
        if tag in VOID:
            return
        here, marks = self.stack[-1], roles(tag, attrs)
        self.parents.append(here)
        self.tags.append(tag)
        self.paths.append(self.numbers.setdefault((self.paths[here], tag), len(self.numbers) + 1))
        self.marked.append(tag in BOILERPLATE or tag in HIDDEN or bool(marks))
        self.comments.append(not COMMENTS.isdisjoint(marks))
        self.stack.append(len(self.tags) - 1)
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.cut(len(self.stack) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.close_up_to(tag)

    def handle_data(self, data: str) -> None:
        here = self.stack[-1]
        if self.tags[here] in HIDDEN:
            return
        if self.block_element < 0 and data.strip():
            while self.tags[here] in INLINE:
                here = self.parents[here]
            self.block_element = here
        self.text.append(data)

    def below(self, chosen: list[bool]) -> list[bool]:
        """Whether each element is or lies in a chosen one."""
        out = [chosen[0]]
        for e in range(1, len(chosen)):
            out.append(chosen[e] or out[self.parents[e]])
        return out

    def sums(self, values: Iterable[tuple[int, int]]) -> list[int]:
        """Values of elements, added up over everything inside each element."""
        out = [0] * len(self.tags)
        for e, value in values:
            out[e] += value
        for e in range(len(out) - 1, 0, -1):
            out[self.parents[e]] += out[e]
        return out


def content_scores(paths: list[int], texts: list[str]) -> np.ndarray:
    """Fused, smoothed tag-path ratios of the blocks, less the threshold."""
    _, path = np.unique(paths, return_inverse=True)
    blocks = np.bincount(path)
    fused = np.ones(len(texts))
    for measure in (np.array([len(t) for t in texts]), np.array([1 + len(PUNCTUATION.findall(t)) for t in texts])):
        ratio = (np.bincount(path, measure) / blocks)[path]
        fused *= np.convolve(np.pad(ratio, 2, mode="edge"), SMOOTHING, mode="valid")
    return fused - min(THRESHOLD * fused.std(), fused.max() / 2)


def main_text(html: str | None) -> str:
    """The article of one page."""
    page = Page(html or "")
    elements = range(len(page.tags))
    article_tags = [tag in ("article", "main") for tag in page.tags]
    length = page.sums((e, len(text)) for e, text in page.blocks)
    marks = page.sums((e, len(PUNCTUATION.findall(text))) for e, text in page.blocks)
    articles = page.sums((e, 1) for e in elements if article_tags[e] and not page.marked[e])
    # A marked element stays if it wraps an article, or most of the text and its sentences.
    wraps = [articles[e] > 0 or not page.comments[e] and 2 * length[e] > length[0] and 2 * marks[e] > marks[0] for e in elements]
    gone = page.below([page.marked[e] and (page.tags[e] in HIDDEN or not wraps[e]) for e in elements])
    in_region, in_header = page.below(article_tags), page.below([tag == "header" for tag in page.tags])
    kept = [(e, text) for e, text in page.blocks if not gone[e] and (in_region[e] or not in_header[e])]
    if not kept:
        return ""
    scores = content_scores([page.paths[e] for e, _ in kept], [text for _, text in kept])
    weight = page.sums((e, len(text)) for (e, text), score in zip(kept, scores) if score > 0)
    best = max((e for e in elements if weight[e] * 2 > weight[0]), default=0)  # the innermost: children come later
    shared = max(e for e in elements if weight[e] == weight[0])  # the innermost around all content blocks
    article = next((e for tag in ("article", "main") for e in around(page, best) if page.tags[e] == tag), None)
    if article is None:
        article = next((e for e in around(page, shared) if page.tags[e] in REGIONS), 0)
    inside = page.below([e == article for e in elements])
    return " ".join(text for e, text in kept if inside[e])


def around(page: Page, element: int) -> Iterator[int]:
    """The element and those that it lies in, innermost first."""
    while element:
        yield element
        element = page.parents[element]


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html)."""

    def each(batches):
        for batch in batches:
            texts = [main_text(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return map_arrow(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html"), each,
                     "page_id long, url string, text string, n_chars long")


def run_html_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_columns(spark, folder, "pages", "page_id", "url", "html"))
