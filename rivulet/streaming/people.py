"""Continuous ingest of people: every 20 rows in arrival order are one commit of the person table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.ordinal import with_ordinal
from rivulet.operators.records import record_mapping
from rivulet.sinks import orc_table
from rivulet.streaming.common import latest_batch, latest_state, write_batch

PERSON_STATE = "row_no long, id int, name string, sex string, age int"


class PersonCommits:
    """A ``foreachBatch`` handler that numbers new people and commits every full ``rows_per_commit``.

    The state of a batch holds the rows of the unfinished commit and a row without
    a person that carries the number of rows so far. Commits that a batch
    completes become visible together when it has written them, each as a whole.
    A batch that is delivered again gives its rows the same numbers, so commits
    that are in the table's log already aren't written twice.

    Rows must be new ones only; ``EachOnce`` sees to that.
    """

    def __init__(self, table: str, state_dir: str, rows_per_commit: int = orc_table.ROWS_PER_COMMIT):
        self.table, self.state_dir, self.rows_per_commit = table, state_dir, rows_per_commit

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Batch n keeps its state as 2n; 2n + 1 is for an end of input after it.
        held, seen = self._state(batch.sparkSession, 2 * batch_id)
        numbered = with_ordinal(batch, ["emitted_at", "msg_id"], name="local_no")
        new = record_mapping(numbered.withColumn("row_no", F.col("local_no") + seen), carry=("row_no",))
        rows, seen = held.unionByName(new), seen + numbered.count()
        self._save(rows.where(F.col("row_no") > seen - seen % self.rows_per_commit), seen, 2 * batch_id)
        self._commit(rows, seen)

    def end_input(self, spark: SparkSession) -> None:
        """Commit the rows that wait for a full commit; later rows start the next one."""
        last = latest_batch(spark, self.state_dir)
        if last is None:
            return
        held, seen = self._state(spark, last + 1)
        seen = -(-seen // self.rows_per_commit) * self.rows_per_commit
        if last % 2 == 0:  # the rows stay in the state, so that a batch after a stop here commits them
            self._save(held, seen, last + 1)
        self._commit(held, seen)

    def _state(self, spark: SparkSession, before: int) -> tuple[DataFrame, int]:
        state = latest_state(spark, self.state_dir, before, PERSON_STATE)
        return state.where("row_no > 0"), -(state.agg(F.min("row_no")).first()[0] or 0)

    def _save(self, waiting: DataFrame, seen: int, state_id: int) -> None:
        mark = waiting.sparkSession.createDataFrame([(-seen, None, None, None, None)], PERSON_STATE)
        write_batch(waiting.unionByName(mark), self.state_dir, state_id)

    def _commit(self, rows: DataFrame, seen: int) -> None:
        commit_no = F.floor((F.col("row_no") - 1) / self.rows_per_commit)
        self.write(rows.select("id", "name", "sex", "age", commit_no.alias("commit_no"))
                   .where(F.col("commit_no") < seen // self.rows_per_commit))

    def write(self, rows: DataFrame) -> None:
        """Write whole commits, then make them visible."""
        orc_table.finish(orc_table.write_commits(rows, self.table), self.table)
