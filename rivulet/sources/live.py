"""Fetching pages live, through a fetch function that the caller gives."""

from __future__ import annotations

import queue
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import ship_package, work_root

FETCH_TIMEOUT_S = 10.0
AT_ONCE = 32  # fetches that one task waits for at the same time

# Gives the HTTP status and the body, or None if no such page exists.
Fetch = Callable[[object], tuple[int, str | None] | None]


def fetch_one(fetch: Fetch, request: object, timeout_s: float) -> tuple[str, int | None]:
    """(status, length of the body in characters) of one fetch, given up after ``timeout_s``."""
    answers: queue.SimpleQueue = queue.SimpleQueue()

    def ask() -> None:
        try:
            answers.put(fetch(request))
        except Exception:  # whatever goes wrong concerns this page alone
            answers.put((0, None))

    threading.Thread(target=ask, daemon=True).start()
    try:
        answer = answers.get(timeout=timeout_s)
    except queue.Empty:
        return "fetch_error", None
    if answer is None:
        return "not_found", None
    code, body = answer
    return ("ok", len(body)) if code == 200 and body is not None else ("fetch_error", None)


def live_page_fetch(decoded: DataFrame, fetch: Fetch, timeout_s: float = FETCH_TIMEOUT_S, request: str = "url") -> DataFrame:
    """(msg_offset, url, status, chars) for every message whose URL decoded.

    ``fetch`` gets the value of column ``request``: the URL, or more where a
    fetch needs more. Each URL is fetched once. status is 'ok', 'not_found' or
    'fetch_error'; failures and fetches without an answer change no other row.
    Outcomes are checkpointed, so that later steps don't fetch again.
    """
    ship_package(decoded.sparkSession)
    work_root(decoded.sparkSession)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(AT_ONCE) as pool:
            for batch in batches:
                found = list(pool.map(lambda r: fetch_one(fetch, r, timeout_s), batch.column("request").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("url"), pa.array([s for s, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())],
                    names=["url", "status", "chars"])

    good = decoded.where("status = 'ok'")
    asked = good.select("url", F.col(request).alias("request")).dropDuplicates(["url"])
    outcomes = asked.mapInArrow(each, "url string, status string, chars long").checkpoint()
    return good.select("msg_offset", "url").join(outcomes, "url").select("msg_offset", "url", "status", "chars")
