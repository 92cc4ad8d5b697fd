"""Keywords, search and new words against plain Python; live fetches and Kafka records on small rows."""

import collections
import datetime as dt
import math
import re
import time

import pyarrow as pa
from brute import paragraphs, segment
from rivulet.sources.live import live_page_fetch

PAGES = {1: "<p>aa bb aa</p><p>cc 小溪流水 dd</p>", 2: "<p>aa bb</p>", 3: "<p>AA ee 流水小溪流水</p>", 4: "<p> </p>", 5: None, 6: "<p>bb ff ff</p>"}
WORDS = {"小溪", "流水"}


def counts():
    found = {p: collections.Counter(w for _, t in paragraphs(h or "") for w in segment(t, WORDS, 2)) for p, h in PAGES.items()}
    return {p: c for p, c in found.items() if c}


def test_live_fetch_goes_on(spark):
    def fetch(url):  # answers made up for the test
        if url == "hangs":
            time.sleep(30)
        if url == "fails":
            raise OSError(url)
        return {"gone": None, "empty": (200, None), "moved": (301, "x")}.get(url, (200, "né"))

    urls = ["a", "hangs", "fails", "gone", "empty", "moved", "a", None]
    decoded = spark.createDataFrame([(k, u, "ok" if u else "bad_url") for k, u in enumerate(urls)], "msg_offset long, url string, status string")
    got = {r.msg_offset: (r.status, r.chars) for r in live_page_fetch(decoded, fetch, timeout_s=3).collect()}
    error = ("fetch_error", None)
    assert got == {0: ("ok", 2), 1: error, 2: error, 3: ("not_found", None), 4: error, 5: error, 6: ("ok", 2)}
