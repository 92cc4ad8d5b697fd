"""Jobs on the odd tables (nulls, copies, repeated keys) against plain-Python versions."""

import collections
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from brute import (
    count_windows, paragraphs, per_event, segment, sliding_count_windows,
)
from rivulet.plans import windows, words


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def table(base, name, cols="*", where=""):
    return duckdb.execute(f"SELECT {cols} FROM '{base}/{name}.parquet' {where}").df()


def dictionary(base):
    d = {w.strip() for w in table(base, "seg_dictionary").word if w and len(w.strip()) >= 2}
    return d, max(map(len, d))


def test_paragraphs_and_words(spark, odd):
    crawl = table(odd, "crawl_pages")
    want = {(int(p), k, t) for p, h in zip(crawl.page_id, crawl.html) if h is not None for k, t in paragraphs(h)}
    got = {(r.page_id, r.pos, r.str) for r in words.run_paragraph_extract(spark, odd).collect()}
    assert got == want
    d, longest = dictionary(odd)
    want_words = {(p, k, i, w) for p, k, t in want for i, w in enumerate(segment(t, d, longest), start=1)}
    got_words = {(r.page_id, r.pos, r.word_pos, r.word) for r in words.run_segment_words(spark, odd).collect()}
    assert got_words == want_words


def test_count_and_per_event_windows(spark, odd):
    ev = table(odd, "word_events", "DISTINCT event_id, ts, word",
               "WHERE ts IS NOT NULL AND word IS NOT NULL ORDER BY ts, event_id")
    ws = list(ev.word)
    assert {(r.window_no, r.word): r.cnt for r in windows.run_count_window(spark, odd).collect()} == count_windows(ws, 10)
    got_sliding = {(r.fire_no, r.word): r.cnt for r in windows.run_sliding_count_window(spark, odd).collect()}
    assert got_sliding == sliding_count_windows(ws, 10, 5)
    ts_us = np.array([int(x.value // 1000) for x in ev.ts])
    want = dict(zip(ev.event_id.astype(int), per_event(ts_us, ws, 10_000_000)))
    got = {r.event_id: (r.size, r.word_cnt) for r in windows.run_per_event_window(spark, odd).collect()}
    assert got == want
