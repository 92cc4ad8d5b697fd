"""Plain-Python versions of the text and window rules, used as brute-force references.

Paragraphs come from the standard library's HTML parser with the same closing
rules; segmentation, URL decoding and windows are direct loops.
"""

import collections
import html.parser
import re

import numpy as np
import pandas as pd
import regex

BLOCK = {"div","article","footer","nav","ul","ol","li","h1","h2","h3","h4","h5","h6","body"}
NAMED = {"quot": '"', "lt": "<", "gt": ">", "nbsp": " ", "middot": "·", "copy": "©"}

class P(html.parser.HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.paras = []  # list of list of pieces or None
        self.cur = None
        self.hidden = None
    def close_p(self):
        self.cur = None
    def handle_starttag(self, tag, attrs):
        if self.hidden: return
        if tag in ("script", "style"):
            self.hidden = tag; return
        if tag == "p":
            self.cur = []; self.paras.append(self.cur); return
        if tag in BLOCK: self.close_p(); return
        if tag == "br" and self.cur is not None: self.cur.append(" ")
    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
    def handle_endtag(self, tag):
        if self.hidden:
            if tag == self.hidden: self.hidden = None
            return
        if tag == "p" or tag in BLOCK: self.close_p()
    def handle_data(self, data):
        if self.hidden is None and self.cur is not None: self.cur.append(data)
    def handle_entityref(self, name):
        if self.hidden is None and self.cur is not None:
            self.cur.append("\x00AMP\x00" if name == "amp" else NAMED.get(name, "&" + name + ";"))
    def handle_charref(self, name):
        if self.hidden is None and self.cur is not None:
            try:
                cp = int(name[1:], 16) if name[:1] in "xX" else int(name)
                self.cur.append(chr(cp))
            except Exception:
                self.cur.append("&#" + name + ";")

def paragraphs(h):
    p = P(); p.feed(h); p.close()
    out = []
    for k, pieces in enumerate(p.paras, start=1):
        t = "".join(pieces).replace("\x00AMP\x00", "&")
        t = " ".join(t.split())
        if t: out.append((k, t))
    return out

STRETCH = regex.compile(r"[\p{Han}&&[\p{L}\p{N}]]+|[[\p{L}\p{N}]--\p{Han}]+", regex.V1)
def segment(text, dictionary, maxlen):
    out = []
    for s in STRETCH.findall(text.lower()):
        if regex.fullmatch(r"\p{Han}+", s):
            i = 0
            while i < len(s):
                L = 1
                for l in range(min(maxlen, len(s) - i), 1, -1):
                    if s[i:i+l] in dictionary: L = l; break
                out.append(s[i:i+L]); i += L
        else:
            out.append(s)
    return out


_URL = re.compile(r"^(https?)://([^/?#]+)(.*)$", re.I | re.S)


def decode_url(v):
    if v is None or (not isinstance(v, (bytes, bytearray, memoryview)) and pd.isna(v)):
        return None
    try:
        t = bytes(v).decode("utf-8")
    except UnicodeDecodeError:
        return None
    t = t.strip("".join(chr(i) for i in range(0x21)))
    m = _URL.match(t)
    if not m:
        return None
    return m.group(1).lower() + "://" + m.group(2).lower() + m.group(3).split("#", 1)[0]


def latest_fetches(crawl):
    best = {}
    for r in crawl.itertuples():
        k = (r.fetched_at, r.page_id)
        if r.url not in best or k > best[r.url][0]:
            best[r.url] = (k, r)
    return {u: r for u, (_, r) in best.items()}


def count_windows(words, n):
    out = collections.Counter()
    for i, w in enumerate(words):
        if i // n < len(words) // n:
            out[(i // n, w)] += 1
    return dict(out)


def sliding_count_windows(words, n, s):
    out = collections.Counter()
    for j in range(s, len(words) + 1, s):
        for w in words[max(0, j - n):j]:
            out[(j, w)] += 1
    return dict(out)


def per_event(ts_us, words, length_us):
    by_word = collections.defaultdict(list)
    lo = np.searchsorted(ts_us, ts_us - length_us, side="right")
    out = []
    for i, w in enumerate(words):
        by_word[w].append(ts_us[i])
        mine = np.array(by_word[w])
        out.append((int(i - lo[i] + 1), int((mine > ts_us[i] - length_us).sum())))
    return out
