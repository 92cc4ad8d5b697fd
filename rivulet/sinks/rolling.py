"""Text files that roll over at a size limit, written in one pass over the records.

Every task is one writer. It goes on to its next file once the current one holds
at least the limit, so a record is never split. The files lie in a hidden folder
until all tasks are done and then move to the target folder together with those
of earlier writes. A failed task deletes its files; what a lost executor leaves
in the hidden folder goes at the end of the write. So readers see no half-written
files and nothing twice.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from rivulet.session import new_run_dir, open_folder, ship_package

ROLL_LIMIT_BYTES = 128 * 1024 * 1024
FILES = "file string, lines long, bytes long, last_bytes long"


@dataclass
class Written(WriterCommitMessage):
    """The files of one task: name, lines, bytes, bytes of the last record."""

    files: list[tuple[str, int, int, int]] = field(default_factory=list)


class RollingWriter(DataSourceArrowWriter):
    """Writes the column ``record`` as lines; see the module's description."""

    def __init__(self, path: str, limit: int, report: str):
        self.path, self.limit, self.report = path, limit, report
        self.run = uuid.uuid4().hex[:12]
        self.hidden = f"_writing-{self.run}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = open_folder(self.path)
        store.create_dir(f"{root}/{self.hidden}")
        task, done, out = TaskContext.get().taskAttemptId(), Written(), None
        try:
            for batch in iterator:
                records = pc.fill_null(batch.column("record"), "")
                ends = np.cumsum(pc.binary_length(records).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
                start = 0
                while start < len(records):
                    if out is None:
                        done.files.append((f"{self.run}-{task}-{len(done.files)}.txt", 0, 0, 0))
                        out = store.open_output_stream(f"{root}/{self.hidden}/{done.files[-1][0]}")
                    name, lines, held, _ = done.files[-1]
                    before = int(ends[start - 1]) if start else 0
                    stop = min(int(np.searchsorted(ends, before + self.limit - held)) + 1, len(records))
                    for text in records.slice(start, stop - start):
                        out.write(text.as_py().encode() + b"\n")
                    held += int(ends[stop - 1]) - before
                    last = int(ends[stop - 1] - (ends[stop - 2] if stop > 1 else 0))
                    done.files[-1] = name, lines + stop - start, held, last
                    start = stop
                    if held >= self.limit:
                        out.close()
                        out = None
            if out is not None:
                out.close()
        except BaseException:
            if out is not None:
                out.close()
            for name, *_ in done.files:
                if store.get_file_info(f"{root}/{self.hidden}/{name}").type == fs.FileType.File:
                    store.delete_file(f"{root}/{self.hidden}/{name}")
            raise
        return done

    def commit(self, messages: list[Written | None]) -> None:
        store, root = open_folder(self.path)
        reports, report = open_folder(self.report)
        reports.create_dir(report)
        with reports.open_output_stream(f"{report}/files.json") as out:
            for name, lines, size, last in (f for m in messages if m for f in m.files):
                store.move(f"{root}/{self.hidden}/{name}", f"{root}/{name}")
                row = {"file": f"{self.path}/{name}", "lines": lines, "bytes": size, "last_bytes": last}
                out.write(json.dumps(row).encode() + b"\n")
        self.clear()

    def abort(self, messages: list[Written | None]) -> None:
        self.clear()

    def clear(self) -> None:
        """Remove the hidden folder of this write."""
        store, root = open_folder(self.path)
        if store.get_file_info(f"{root}/{self.hidden}").type == fs.FileType.Directory:
            store.delete_dir(f"{root}/{self.hidden}")


class RollingText(DataSource):
    """``df.write.format("rolling_text")`` with the options path, limit and report (a new folder for the list of files)."""

    @classmethod
    def name(cls) -> str:
        return "rolling_text"

    def writer(self, schema, overwrite: bool) -> RollingWriter:
        if overwrite:
            raise ValueError("rolling_text adds files to a folder; use mode('append')")
        return RollingWriter(self.options["path"].rstrip("/"), int(self.options.get("limit", ROLL_LIMIT_BYTES)), self.options["report"])


def write_rolling(recs: DataFrame, path: str, limit_bytes: int = ROLL_LIMIT_BYTES) -> DataFrame:
    """Add the records to the folder ``path`` and list the new files: (file, lines, bytes, last_bytes)."""
    spark = recs.sparkSession
    ship_package(spark)
    spark.dataSource.register(RollingText)
    report = new_run_dir(spark, "rolled-files")
    recs.select("record").write.format("rolling_text").mode("append").options(limit=limit_bytes, report=report).save(path)
    return spark.read.schema(FILES).json(report)
