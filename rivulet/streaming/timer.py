"""The timer job on a live stream: a clock drives the ticks of both stages, whether or not sentences arrive.

The clock is a stream with a ``timestamp`` column, such as Spark's ``rate``
source. Its first reading fixes where the ticks start, and every later one
releases the ticks that are due by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.ticks import US, data_lines, numbered_lines, tick_lines
from rivulet.operators.windows import micros
from rivulet.streaming.common import latest_state, read_batches, write_batch
from rivulet.streaming.ingest import EachOnce

LINES = "t long, o int, sid long, line string"
CLOCK_STATE = "first long, now long"


def with_clock(sentences: DataFrame, clock: DataFrame) -> DataFrame:
    """One stream of ``sentences`` and of the readings of ``clock`` (column ``tick``)."""
    readings = clock.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in sentences.schema.fields],
                            F.col("timestamp").alias("tick"))
    return sentences.withColumn("tick", F.lit(None).cast("timestamp")).unionByName(readings)


class TimerLines:
    """A ``foreachBatch`` handler for a stream made by ``with_clock`` that stores the lines of ``tick_timeline``.

    The state of a batch is the clock's first and latest reading. Tick numbers
    follow from those, so a batch that is delivered again writes the same lines.
    Copies of a sentence count once, however late they arrive.
    """

    def __init__(self, folder: str, first_s: int = 5, second_s: int = 10):
        self.folder, self.periods = folder, ((1, first_s), (2, second_s))
        self.sentences = EachOnce(f"{folder}/sentences", ("sentence_id",), "ts",
                                  lambda rows, batch_id: write_batch(data_lines(rows), f"{folder}/data", batch_id))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, state_dir = batch.sparkSession, f"{self.folder}/clock"
        first, last = batch.agg(F.min(micros(F.col("tick"))), F.max(micros(F.col("tick")))).first()
        before = latest_state(spark, state_dir, batch_id, CLOCK_STATE).first()
        lines = spark.createDataFrame([], LINES)
        if last is not None:
            start, seen = (before.first, before.now) if before else (first, None)
            for stage, period_s in self.periods:
                period = period_s * US
                origin = start // period * period
                done = 0 if seen is None else (seen - origin) // period
                due = spark.range(done + 1, max(done, (last - origin) // period) + 1)
                ticks = due.select((F.lit(origin) + F.col("id") * period).alias("t"), F.col("id").alias("num"))
                lines = lines.unionByName(tick_lines(stage, ticks, period_s))
            before = start, last if seen is None else max(seen, last)
        write_batch(lines, f"{self.folder}/ticks", batch_id)
        self.sentences(batch.where("tick IS NULL AND ts IS NOT NULL").drop("tick"), batch_id)
        write_batch(spark.createDataFrame([tuple(before)] if before else [], CLOCK_STATE), state_dir, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """(line_no, ts, line): all lines so far in order."""
        return numbered_lines(read_batches(spark, f"{self.folder}/ticks", LINES).unionByName(
            read_batches(spark, f"{self.folder}/data", LINES)))
