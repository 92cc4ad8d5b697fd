"""Sinks: replay-safe SQL appends and the store's count, keyed cells, the ORC table, rolling files."""

import collections
import uuid

import pytest
from rivulet.sinks import  orc_table
from rivulet.sinks.rolling import write_rolling


def tuples(spark):
    rows = [(1, "a", 1), (2, "a ", 1), (3, "a", 1), (4, None, 1), (5, "", None), (6, " ", 1), (7, "x,y", 1)]
    return spark.createDataFrame(rows, "seq long, word string, count int")


def test_orc_table_replay_and_partitions(spark, tmp_path):
    name = "demo_" + uuid.uuid4().hex[:8]
    orc_table.create_table(spark, name, str(tmp_path / "demo"), 3)
    people = spark.createDataFrame(
        [(1, "aa", "man", 18), (2, "bb", "woman", 18), (1, "cc", "man", 18), (3, "dd", "woman", 19), (4, "ee", None, None)],
        "id int, name string, sex string, age int",
    )
    orc_table.append_commit(people, name, 0)
    orc_table.append_commit(people, name, 0)
    rows = collections.Counter(map(tuple, orc_table.read_rows(spark, name).collect()))
    assert rows == collections.Counter(map(tuple, people.collect()))
    orc_files = [p for p in (tmp_path / "demo").rglob("*.orc")]
    assert orc_files and all("age=" in str(p) for p in orc_files)


def test_person_table_shows_whole_commits(spark, tmp_path):
    from rivulet.plans.sinks import ingest_commits, numbered_commits

    name = "demo_" + uuid.uuid4().hex[:8]
    orc_table.create_table(spark, name, str(tmp_path / "demo"), 3)
    people = spark.range(110).selectExpr(
        "id AS msg_id", "int(id) AS id", "string(id) AS name", "'man' AS sex", "IF(id % 3 = 0, 'x', '18') AS age",
        "timestamp_seconds(1000 + id) AS emitted_at")
    rows = numbered_commits(people)
    names = lambda: sorted(int(r.name) for r in orc_table.read_rows(spark, name).collect())
    ingest_commits(rows, name, stop_before=2)
    assert names() == list(range(40))  # two commits of 20 rows, although all rows are written
    ingest_commits(rows, name, stop_before=3)
    assert names() == list(range(60))
    ingest_commits(rows, name)
    ingest_commits(rows.where("commit_no >= 4"), name)  # a replay
    assert names() == list(range(110))
    ages = {p.name for p in (tmp_path / "demo").iterdir() if p.is_dir()}
    assert ages == {"age=18", "age=__HIVE_DEFAULT_PARTITION__"}
    files_of = [p for p in (tmp_path / "demo").rglob("*.orc")]
    assert {int(p.name.split("_")[-1][:5]) for p in files_of} == {0, 1, 2}  # bucket numbers
    import pyarrow.orc

    assert {pyarrow.orc.ORCFile(str(p)).compression for p in files_of} == {"UNCOMPRESSED"}


def test_failed_write_leaves_no_file(spark, tmp_path):
    recs = spark.range(0, 1000, 1, 4).selectExpr("IF(id = 990, raise_error('made up'), string(id)) AS record")
    with pytest.raises(Exception, match="made up"):
        write_rolling(recs, str(tmp_path / "roll"), 100).collect()
    assert not [p for p in (tmp_path / "roll").rglob("*")]
