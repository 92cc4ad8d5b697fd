"""Jobs that write word tuples, counts and people to their sinks and read them back.

Sink folders and the embedded SQL store live in a fresh folder under the
session's work root (``spark.checkpoint.dir``) for every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.ordinal import with_ordinal
from rivulet.operators.records import record_mapping, wide_column_cells
from rivulet.operators.text import distinct_rows, word_count
from rivulet.session import new_run_dir
from rivulet.sinks import files, keyed, orc_table
from rivulet.sinks.jdbc import JdbcTarget, derby_target, read_table as jdbc_read, seg_append, seg_counts
from rivulet.sinks.rolling import write_rolling
from rivulet.sinks.table_copy import copy_seg, read_copy
from rivulet.sources.tables import read_table

ROLL_LIMIT_TEST_BYTES = 1024
INGEST_STEPS = 5
APPENDS = 10


def word_tuples(spark: SparkSession, base: str) -> DataFrame:
    return distinct_rows(read_table(spark, base, "word_rows"), "seq")


def seg_rows(spark: SparkSession, target: JdbcTarget) -> DataFrame:
    return jdbc_read(spark, target, "seg").select(F.col("word"), F.col("count").cast("int").alias("count"))


def run_jdbc_append(spark: SparkSession, base: str) -> DataFrame:
    target = derby_target(new_run_dir(spark, "seg"))
    tuples = word_tuples(spark, base)
    seg_append(tuples, target, batch_id=0)
    seg_append(tuples, target, batch_id=0)  # a retried batch adds nothing
    return seg_rows(spark, target)


def run_jdbc_query(spark: SparkSession, base: str) -> DataFrame:
    target = derby_target(new_run_dir(spark, "seg"))
    seg_append(word_tuples(spark, base), target, batch_id=0)
    return seg_counts(spark, target)


def run_seg_table_copy(spark: SparkSession, base: str) -> DataFrame:
    """The SQL table of word tuples as a file table; its copy is broken off once and started again."""
    run = new_run_dir(spark, "seg-copy")
    target = derby_target(run)
    seg_append(word_tuples(spark, base), target, batch_id=0)
    copy_seg(spark, target, f"{run}/copy", pieces=12, at_once=4, stop_after=4)
    copy_seg(spark, target, f"{run}/copy", at_once=4)
    return read_copy(spark, f"{run}/copy")


def export_counts(counts: DataFrame, path: str) -> DataFrame:
    """Write (word, cnt) as CSV records under ``path`` and read them back."""
    files.write_records(files.records(counts, ["word", "cnt"], "csv"), path)
    return files.read_csv(counts.sparkSession, path, "word string, cnt bigint")


def run_seg_count_export(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "seg-export")
    target = derby_target(run)
    seg_append(word_tuples(spark, base), target, batch_id=0)
    return export_counts(seg_counts(spark, target), f"{run}/counts")


def run_delimited_sink(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "delimited")
    counts = word_count(word_tuples(spark, base))
    out = None
    for mode in ("csv", "raw"):
        recs = files.records(counts, ["word", "cnt"], mode)
        files.write_records(recs, f"{run}/{mode}")
        tagged = recs.select(F.lit(mode).alias("mode"), "record")
        out = tagged if out is None else out.unionByName(tagged)
    return out


def run_rolling_files(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "rolling")
    counts = word_count(word_tuples(spark, base))
    return write_rolling(files.records(counts, ["word", "cnt"], "csv"), f"{run}/files", ROLL_LIMIT_TEST_BYTES)


def keyed_with_stored(spark: SparkSession, base: str) -> str:
    table = f"{new_run_dir(spark, 'keyed')}/table"
    keyed.load_initial(read_table(spark, base, "kv_cells"), table)
    return table


def run_keyed_upsert(spark: SparkSession, base: str) -> DataFrame:
    table = keyed_with_stored(spark, base)
    cells = wide_column_cells(word_tuples(spark, base))
    keyed.upsert(cells, table, batch_no=1)
    keyed.upsert(cells, table, batch_no=1)  # a replayed batch changes nothing
    return keyed.read_current(spark, table)


def total_cells(counts: DataFrame) -> DataFrame:
    """Cells (seq, row_key, family, qualifier, value) carrying real word totals."""
    tuples = counts.where(F.col("word").isNotNull()).select(
        F.lit(0).cast("long").alias("seq"), "word", F.col("cnt").alias("count")
    )
    return wide_column_cells(tuples)


def run_keyed_word_totals(spark: SparkSession, base: str) -> DataFrame:
    table = keyed_with_stored(spark, base)
    keyed.upsert(total_cells(word_count(word_tuples(spark, base))), table, batch_no=1)
    return keyed.read_current(spark, table)


def fan_out_batch(tuples: DataFrame, target: JdbcTarget, table_path: str, batch_id: int) -> None:
    """Deliver one batch of word tuples to the SQL table and the keyed table.

    The batch is persisted so both sinks read it once from memory or disk.
    """
    tuples = tuples.persist()
    try:
        seg_append(tuples, target, batch_id)
        keyed.upsert(wide_column_cells(tuples), table_path, batch_no=batch_id + 1)
    finally:
        tuples.unpersist()


def run_fan_out(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "fan-out")
    target = derby_target(run)
    table = f"{run}/keyed"
    tuples = word_tuples(spark, base)
    fan_out_batch(tuples, target, table, 0)
    fan_out_batch(tuples, target, table, 0)  # a retried batch changes neither sink
    seg = seg_rows(spark, target).groupBy("word").agg(F.count(F.lit(1)).alias("rows"))
    cells = keyed.read_current(spark, table).groupBy(F.col("row_key").alias("word")).agg(F.count(F.lit(1)).alias("rows"))
    return seg.select(F.lit("seg").alias("sink"), "word", "rows").unionByName(
        cells.select(F.lit("keyed").alias("sink"), "word", "rows")
    )


def people(spark: SparkSession, base: str) -> DataFrame:
    return distinct_rows(read_table(spark, base, "person_rows"), "msg_id")


def new_person_table(spark: SparkSession, buckets: int | None) -> str:
    run = new_run_dir(spark, "demo")
    name = "demo_" + run.rsplit("-", 1)[-1]
    orc_table.create_table(spark, name, f"{run}/demo", buckets)
    return name


def run_partitioned_append(spark: SparkSession, base: str) -> DataFrame:
    name = new_person_table(spark, None)
    mapped = record_mapping(people(spark, base))
    orc_table.append_commit(mapped, name, 0)
    orc_table.append_commit(mapped, name, 0)  # a replayed batch adds nothing
    return orc_table.read_rows(spark, name)


def run_bucketed_append(spark: SparkSession, base: str) -> DataFrame:
    name = new_person_table(spark, orc_table.BUCKETS)
    mapped = record_mapping(people(spark, base))
    orc_table.append_commit(mapped, name, 0)
    orc_table.append_commit(mapped, name, 0)
    return orc_table.read_rows(spark, name)


def numbered_commits(rows: DataFrame, rows_per_commit: int = orc_table.ROWS_PER_COMMIT) -> DataFrame:
    """People in arrival order (emitted_at, msg_id), with the commit each belongs to."""
    numbered = with_ordinal(rows, ["emitted_at", "msg_id"], name="arrival_no")
    return numbered.withColumn("commit_no", F.floor((F.col("arrival_no") - 1) / rows_per_commit).cast("long"))


def ingest_commits(rows: DataFrame, name: str, stop_before: int | None = None, steps: int = INGEST_STEPS) -> None:
    """Ingest the numbered rows of every commit that the table lacks, in ``steps`` parts.

    The commits of a part become visible when it is written, so a stop loses the
    work of one part at most. With ``stop_before`` the job stops just before it
    finishes that commit: its rows are written, but no reader sees them, and the
    next run writes them again.
    """
    mapped = record_mapping(rows, carry=("commit_no",))
    first, last = rows.agg(F.min("commit_no"), F.max("commit_no")).first()
    if first is None:
        return
    size = -(-(last - first + 1) // steps)
    for start in range(first, last + 1, size):
        written = orc_table.write_commits(mapped.where(F.col("commit_no").between(start, start + size - 1)), name)
        if stop_before is not None and stop_before < start + size:
            orc_table.finish(written.where(F.col("commit_no") < stop_before), name)
            return
        orc_table.finish(written, name)


def person_ingest(spark: SparkSession, base: str, buckets: int | None) -> DataFrame:
    name = new_person_table(spark, buckets)
    rows = numbered_commits(people(spark, base))
    last = rows.agg(F.max("commit_no")).first()[0] or 0
    ingest_commits(rows, name, (last + 1) // 2)  # stopped mid-way
    ingest_commits(rows, name)  # restart
    ingest_commits(rows.where(F.col("commit_no") == last), name)  # the last batch, replayed
    return orc_table.read_rows(spark, name)


def run_batched_commit(spark: SparkSession, base: str) -> DataFrame:
    return person_ingest(spark, base, None)


def run_person_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    return person_ingest(spark, base, orc_table.BUCKETS)


def run_person_table_compaction(spark: SparkSession, base: str) -> DataFrame:
    """Files per age before and after the small files of many appends are merged."""
    name = new_person_table(spark, orc_table.BUCKETS)
    rows = people(spark, base)
    for k in range(APPENDS):
        orc_table.append_commit(record_mapping(rows.where(F.pmod("msg_id", F.lit(APPENDS)) == k)).drop("msg_id"), name, k)
    before = orc_table.file_counts(spark, name).withColumnRenamed("files", "files_before").checkpoint()
    merged = new_run_dir(spark, "merged-people")
    ages = orc_table.merge_files(spark, name, merged)
    orc_table.use_merged(spark, name, merged, ages[::2])  # stopped half-way
    orc_table.compact(spark, name, new_run_dir(spark, "merged-people"))
    after = orc_table.file_counts(spark, name).withColumnRenamed("files", "files_after")
    counts = orc_table.read_rows(spark, name).groupBy("age").agg(F.count("*").alias("row_count"))
    same_age = counts.age.eqNullSafe(before.age), counts.age.eqNullSafe(after.age)
    return counts.join(before, same_age[0]).join(after, same_age[1]).select(counts.age, "row_count", "files_before", "files_after")


def bulk_load(spark: SparkSession, csv_path: str, name: str, load: str) -> None:
    """Load delimited person files (id,name,sex,age as text) into the person table.

    ``load`` names this load: repeating it adds nothing, and another name adds its rows.
    """
    raw = files.read_csv(spark, csv_path, "id string, name string, sex string, age string")
    orc_table.append_commit(record_mapping(raw, carry=()), name, F.xxhash64(F.lit(load)))
