"""Request tables: named functions applied to arguments, replies keyed by caller."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUFFIX = "!!!!"


def exclaim(args: Column, suffix: str = SUFFIX) -> Column:
    """The argument with ``suffix`` appended; null stays null."""
    return F.concat(args, F.lit(suffix))


# Functions that requests can name, as column expressions over the argument.
FUNCTIONS: dict[str, Callable[[Column], Column]] = {"test": exclaim}


def request_transform(requests: DataFrame, suffix: str = SUFFIX) -> DataFrame:
    """(request_id, result) for every request row, whatever its function."""
    return requests.select("request_id", exclaim(F.col("args"), suffix).alias("result"))


def dispatch(function: Column, args: Column, functions: dict[str, Callable[[Column], Column]]) -> Column:
    """Apply the function named exactly by ``function``; unknown names give null."""
    out = F.lit(None).cast("string")
    for name, fn in functions.items():
        out = F.when(function == F.lit(name), fn(args)).otherwise(out)
    return out


def request_reply(
    requests: DataFrame, functions: dict[str, Callable[[Column], Column]] | None = None
) -> DataFrame:
    """(request_id, result): one reply per distinct request_id; retries are copies."""
    fns = FUNCTIONS if functions is None else functions
    return requests.dropDuplicates(["request_id"]).select(
        "request_id", dispatch(F.col("function"), F.col("args"), fns).alias("result")
    )


def table_request_reply(requests: DataFrame, functions: dict[str, Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """(request_id, result): one reply per distinct request_id, from functions over tables.

    A function gets all requests that name it (request_id, args) as one table and
    returns (request_id, result) for those that it answers. It may drop or combine
    requests; callers that it leaves out, and those of unknown functions, get null.
    """
    distinct = requests.dropDuplicates(["request_id"]).select("request_id", "function", "args")
    replies = [function(distinct.where(F.col("function") == name).select("request_id", "args")).select("request_id", "result")
               for name, function in functions.items()]
    if not replies:
        return distinct.select("request_id", F.lit(None).cast("string").alias("result"))
    return distinct.select("request_id").join(reduce(DataFrame.unionByName, replies), "request_id", "left")


def look_up(counts: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A function that answers a word with its count in ``counts`` (word, cnt) and drops unknown ones."""
    return lambda requests: requests.join(counts, requests.args == counts.word).select("request_id", F.col("cnt").cast("string").alias("result"))


def same_args(requests: DataFrame) -> DataFrame:
    """A function that answers with the number of requests that have the same argument."""
    counts = requests.groupBy("args").agg(F.count("*").cast("string").alias("result"))
    return requests.join(counts, "args").select("request_id", "result")
