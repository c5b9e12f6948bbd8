"""Where jobs write their tables.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``,
so every executor can read what another wrote and a job survives the loss of
any one machine. A table is a folder of versions: each write adds one, and readers
take the latest that was committed, so a table can be replaced while it is read and
what a stopped run left behind is never seen.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


#: How much goes to one task. Compressed rows unpack to several times their size, and a task
#: holds them while it sums, sorts or gathers; larger ones run out of memory and go to disk.
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

#: So many partitions of a table can be written side by side. Without this, or with more
#: partitions, Spark sorts whole rows by partition first, which needs memory for all of them.
OPEN_PARTITIONS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


@contextmanager
def defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Gives the session ``settings`` for as long as the block runs; any it already has stay as they are."""
    missing = [name for name in settings if spark.conf.get(name, None) is None]
    for name in missing:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in missing:
            spark.conf.unset(name)


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A single-machine ``local`` session with no folder configured gets a fresh
    temporary one (there, the machine is the whole cluster); on a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return f"{shared_root(spark)}/tillwatch/{job}/{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def committed_numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers n, ascending, of folders ``<path>/<name>=<n>`` whose write committed."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    return sorted(int(mark.getPath().getParent().getName().partition("=")[2]) for mark in found)


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the latest complete version of the table at ``path``; None if there is none."""
    versions = committed_numbers(spark, path, "version")
    return f"{path}/version={versions[-1]}" if versions else None


def next_version(spark: SparkSession, path: str) -> str:
    """A folder for a new version of the table at ``path``, past all that exist, complete or not."""
    every = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*")
    found = every.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(every) or []
    return f"{path}/version={1 + max((int(v.getPath().getName().partition('=')[2]) for v in found), default=0)}"
