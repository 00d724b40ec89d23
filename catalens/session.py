"""Session helpers: recommended settings and the shared working folder.

Jobs that cut lineage (iterative graph algorithms) or write intermediate
tables use the folder named by ``spark.checkpoint.dir``. On a cluster that
setting must point at shared storage; it is only filled in with a fresh local
folder when the session runs in local mode and the setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "catalens") -> SparkSession:
    """Create (or reuse) a session with the settings the library is tuned for."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="catalens-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


#: Folders named within each open :func:`intermediates_removed` block.
_named: list[list[str]] = []


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    path = f"{checkpoint_root(spark)}/catalens-{name}-{uuid.uuid4().hex[:12]}"
    if _named:
        _named[-1].append(path)
    return path


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def intermediates_removed(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end of a block, the working folders that jobs made within it.

    What a job in the block returns may read them, so its result must be written
    inside the block, to a folder named before it.
    """
    _named.append([])
    try:
        yield
    finally:
        for path in _named.pop():
            _remove(spark, path)


#: Rows that one task of a sized shuffle receives, on average, at most.
TASK_ROWS = 500_000


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for the length of a block."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def sized_shuffles(spark: SparkSession, rows: int):
    """A block whose jobs deal ``rows`` rows to enough tasks, so that a task's memory does not grow with the table.

    Adaptive execution joins the small partitions that this makes again.
    """
    name = "spark.sql.shuffle.partitions"
    return settings(spark, {name: str(max(int(spark.conf.get(name)), -(-rows // TASK_ROWS)))})


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return it read back.

    Spark removes the shuffle files of this job as soon as it has ended, not at
    some later garbage collection, so the disk holds one job's files at a time.
    """
    spark, name = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df, name: str):
    """Write ``df`` once as Parquet under the checkpoint root and return it read back.

    Cuts the lineage like a reliable checkpoint, but computes the plan only
    once (a checkpoint of an uncached DataFrame computes it twice: once to
    count, once to write). Each call writes to a new folder.
    """
    return write_table(df, work_dir(df.sparkSession, name))


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` written once and read back, as :func:`materialize` does, for the length of a block.

    The folder is new and is removed at the end of the block, so results that
    outlive the block must be written inside it.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    try:
        yield write_table(df, path)
    finally:
        _remove(spark, path)
