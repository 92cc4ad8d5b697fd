"""Session helpers: the shared work folder and input spreading."""

from __future__ import annotations

import tempfile
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Folder for tables, checkpoints and state that every executor can reach.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    Only when the session has none (a local test session, say) is a private
    folder made and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="rivulet-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/rivulet/{name}-{uuid.uuid4().hex[:12]}"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder (a local path or a URI such as s3://...) and the folder's path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy row work at least one partition per core.

    Small inputs often arrive as a single file split, which would run regex
    and segmentation work in one task. Large inputs already have many splits
    and are left alone, so no shuffle is added at scale.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``rivulet`` importable in Python workers by adding it as a zip to the context.

    User functions defined in the library are pickled by reference, so the
    workers must be able to import the package. The zip is written once per
    Spark application under the work root.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    root = work_root(spark)
    local_root = root[len("file:"):] if root.startswith("file:") else root
    if not local_root.startswith("/"):
        local_root = tempfile.mkdtemp(prefix="rivulet-zip-")
    target = os.path.join(local_root, f"rivulet-{uuid.uuid4().hex[:8]}.zip")
    os.makedirs(local_root, exist_ok=True)
    with zipfile.ZipFile(target, "w") as zf:
        for here, _dirs, names in os.walk(pkg):
            for n in names:
                if n.endswith(".py"):
                    full = os.path.join(here, n)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
