"""The person table: continuous 20-row commits, named loads and merged files. All people are made up."""

import collections
import datetime as dt
import uuid

import pyarrow.orc
import pytest

from rivulet.plans.sinks import bulk_load
from rivulet.sinks import orc_table
from rivulet.sources.tables import SCHEMAS
from rivulet.streaming.people import PersonCommits

SCHEMA = SCHEMAS["person_rows"]


@pytest.fixture
def table(spark, tmp_path):
    name = "demo_" + uuid.uuid4().hex[:8]
    orc_table.create_table(spark, name, str(tmp_path / "demo"), 3)
    return name


def person(k):
    return k, k % 7, f"p{k}", "man", "18" if k % 3 else "x", dt.datetime.fromtimestamp(1000 + k, dt.timezone.utc)


def names(spark, table):
    return sorted(int(r.name[1:]) for r in orc_table.read_rows(spark, table).collect())


class Broken(PersonCommits):
    def write(self, rows):
        orc_table.write_commits(rows, self.table)
        raise RuntimeError("stopped on purpose")


def test_merged_files_hold_the_same_rows(spark, tmp_path, table):
    people = spark.range(90).selectExpr(
        "int(id % 9) AS id", "IF(id % 10 = 0, NULL, 'n') AS name", "'man' AS sex", "IF(id % 3 = 0, NULL, int(id % 2)) AS age")
    for k in range(4):
        orc_table.append_commit(people, table, k)
    orc_table.write_commits(people.selectExpr("*", "9L AS commit_no"), table)  # left by a stopped writer

    def rows():
        return collections.Counter(map(tuple, orc_table.read_rows(spark, table).collect()))

    before, ages = rows(), {None, 0, 1}
    assert all(r.files > 3 for r in orc_table.file_counts(spark, table).collect())
    merged = orc_table.merge_files(spark, table, str(tmp_path / "merged"))
    assert set(merged) == ages and rows() == before
    orc_table.use_merged(spark, table, str(tmp_path / "merged"), merged[:1])  # stopped after the first partition
    assert rows() == before
    orc_table.compact(spark, table, str(tmp_path / "again"))
    counts = {r.age: r.files for r in orc_table.file_counts(spark, table).collect()}
    assert set(counts) == ages and max(counts.values()) <= 3 and rows() == before
    orc_table.compact(spark, table, str(tmp_path / "third"))
    assert rows() == before
    new = [p for folder in ("merged", "again") for p in (tmp_path / folder).rglob("*.orc")]
    assert {pyarrow.orc.ORCFile(str(p)).compression for p in new} == {"UNCOMPRESSED"}
    assert {int(p.name.split("_")[-1][:5]) for p in new} <= {0, 1, 2}  # bucket numbers
    orc_table.append_commit(people, table, 20)  # appends go on, into the merged partitions
    assert sum(rows().values()) == 5 * 90


def test_only_a_repeated_load_is_skipped(spark, tmp_path, table):
    (tmp_path / "a.csv").write_text('1,"x, y",man,18\n2,,woman,\n')
    (tmp_path / "b.csv").write_text("3,z,man,x\n")
    for path, load in [("a", "monday"), ("a", "monday"), ("b", "tuesday"), ("b", "wednesday")]:
        bulk_load(spark, str(tmp_path / f"{path}.csv"), table, load)
    assert collections.Counter(map(tuple, orc_table.read_rows(spark, table).collect())) == {
        (1, "x, y", "man", 18): 1, (2, None, "woman", None): 1, (3, "z", "man", None): 2}
