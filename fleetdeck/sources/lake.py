"""Writing lake tables safely.

Intermediate and output folders of a job live under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never on a machine-local disk.
Each run takes a fresh sub-folder, so nothing a job did not create is removed.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Folders that this process staged and has not removed yet, and those of the running ``settled``.
_STAGED: set[str] = set()
_MEANWHILE: ContextVar[list[str] | None] = ContextVar("staged_meanwhile", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    A local-mode session without the setting gets a fresh temporary folder (a
    single machine has no shared storage to name); a cluster session without it
    is refused rather than writing to one executor's disk.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetdeck-checkpoints-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write state")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and what makes its paths of texts."""
    at = spark._jvm.org.apache.hadoop.fs.Path
    return at(path).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), at


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``purpose``."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, sort_within: list[str] | None = None):
    """Overwrite ``path`` with ``df`` as Parquet, optionally partitioned.

    Overwriting makes a rerun on the same input leave the table unchanged.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


@contextmanager
def read_once(rows: DataFrame) -> Iterator[None]:
    """While this is open, ``rows`` are read from their source once, however many writes use them.

    The first write leaves a copy on the executors' disks, so no memory is held for it.  Rows
    that the caller has cached already stay cached as they are.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield
        return
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        rows.unpersist()


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder under the checkpoint root and read it back.

    Cuts the lineage in a way that survives lost executors, and keeps no record
    of how the rows were partitioned, so a later join shuffles both of its sides
    and Spark can split a skewed key.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    _STAGED.add(path)
    if _MEANWHILE.get() is not None:
        _MEANWHILE.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(make: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Stage what ``make`` returns, and remove all that it staged on the way there."""
    meanwhile: list[str] = []
    token = _MEANWHILE.set(meanwhile)
    try:
        result = make()
    finally:
        _MEANWHILE.reset(token)
    result = staged(result, purpose)
    for path in meanwhile:
        _remove(result.sparkSession, path)
    return result


def discard(*tables: DataFrame) -> None:
    """Remove the folders of tables that ``staged`` wrote in this process and
    that no longer serve; files of any other origin are left alone."""
    for table in tables:
        for path in [p for p in _STAGED if any(p.rsplit("/", 1)[1] in f for f in table.inputFiles()[:1])]:
            _remove(table.sparkSession, path)


def _remove(spark: SparkSession, path: str) -> None:
    if path in _STAGED:
        files, at = file_system(spark, path)
        files.delete(at(path), True)
        _STAGED.discard(path)
