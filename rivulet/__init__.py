"""rivulet: text and event-stream analytics on Spark DataFrames.

The library turns URL messages into crawled pages, paragraphs, segmented words
and word counts; computes time and count windows with per-window and running
top-N rankings; produces periodic tick series; answers request tables; and
writes results to SQL, keyed, delimited-file and partitioned, bucketed ORC
tables. Every operator is a ``DataFrame -> DataFrame`` function that can be
chained with ``DataFrame.transform``; the same operators back the batch jobs in
``rivulet.plans`` and the streaming jobs in ``rivulet.streaming``.
"""

__all__ = ["session"]
