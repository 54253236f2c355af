"""Spark session settings and shared output folders.

Jobs that write files put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), each run in a fresh sub-folder, so that executors
on any machine see the same paths. A local session without that setting gets
a private temporary folder instead; a cluster session without it is an error,
because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
# In local mode the driver JVM runs every task, so it gets more than the default heap.
LOCAL_CONF = {"spark.driver.memory": "8g"}


def build_session(app_name: str = "citeweave", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the library's jobs.

    Adaptive execution stays on so that join strategies, partition counts and
    skewed partitions are decided at run time from real sizes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if master and master.startswith("local"):
        conf.update(LOCAL_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session is local, a temporary folder
    is created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="citeweave-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/citeweave-out/{name}-{uuid.uuid4().hex[:12]}"


def keep_file_splits(spark: SparkSession) -> None:
    """Have all later scans of the same files in this session split them alike.

    Spark sizes splits by the cores registered at the moment, so row ids would
    shift between two scans when an executor is lost or joins.
    """
    name = "spark.sql.files.minPartitionNum"
    if spark.conf.get(name, None) is None:
        cores = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
        spark.conf.set(name, cores or str(spark.sparkContext.defaultParallelism))


# Sorting so many narrow rows takes about 100 MB.
ROWS_PER_TASK = 500_000


def in_bounded_parts(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt out by ``keys`` so that a task's share doesn't grow with the table.

    Small tables are left as they are: the session's number of shuffle
    partitions is enough for them.
    """
    parts = rows // ROWS_PER_TASK
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *keys) if parts > usual else df


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and continue from the stored copy.

    Used for intermediate results that feed several outputs: the stored copy
    survives the loss of an executor, and later queries plan against a plain
    scan instead of the whole lineage. Spark removes the files once the
    DataFrame is no longer referenced.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def without_old_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, the shuffle files of a query are removed as soon as it has ended.

    Otherwise they stay until the driver happens to collect its garbage, and
    those of many passes over a large table add up.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
