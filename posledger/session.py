"""Spark session and shared-folder helpers."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATIC, MEASURED = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
# What one task reads from files, and from a shuffle whose parts are put together at run time.
TASK_INPUT = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "posledger") -> SparkSession:
    """Session with the settings the jobs are designed for.

    AQE re-plans joins and coalesces partitions at run time and splits skewed join
    partitions; a receipt-level job has no fixed skew-free key, so AQE is always on.
    On a cluster, set ``shuffle_partitions`` high (about the shuffled bytes over
    256 MB) and let AQE coalesce the small stages.

    Runtime Bloom filters stay on: pending-key detection joins the imported history to
    the few open keys, and the filter built from the open keys drops most of the
    history before it is shuffled.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
               .config("spark.sql.optimizer.runtime.bloomFilter.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.parquet.inferTimestampNTZ.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job state.

    Taken from ``spark.checkpoint.dir``. Only a local session that names none (a
    local run or a test) gets a fresh folder of its own; a cluster session without
    the setting is refused, since a machine-local folder would not survive the loss
    of an executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="posledger-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/posledger/{name}/{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared
    folder, so that later uses read the stored rows instead of inlining its plan."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def careful_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Plan what runs inside with few broadcasts that are chosen by file size.

    Keys in Parquet files take a small part of what they take as a hash table on the driver, so a file below
    the usual threshold can hold millions of them. Inside, only files below 1 MB count as small
    from the start; the usual threshold is for sizes that were measured at run time. Sessions without
    broadcasts stay without.
    """
    usual, measured = spark.conf.get(STATIC), spark.conf.get(MEASURED, None)
    if usual.startswith("-"):
        yield
        return
    spark.conf.set(MEASURED, measured or usual)
    spark.conf.set(STATIC, "1m")
    try:
        yield
    finally:
        spark.conf.set(STATIC, usual)
        if measured:
            spark.conf.set(MEASURED, measured)
        else:
            spark.conf.unset(MEASURED)


def _bytes(size: str) -> int:
    """A size as Spark's settings write it, such as ``64MB`` or ``16m``."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


@contextmanager
def small_tasks(spark: SparkSession, size: str = "16m") -> Iterator[None]:
    """Run what is inside with tasks that read at most about ``size`` each.

    Rows that are grouped or sorted whole take many times the memory that they take in compressed files, where
    they share most of their texts. More tasks instead of larger ones keep the memory of each the same
    however much there is to read. Sessions with smaller tasks keep theirs.
    """
    usual = {name: spark.conf.get(name) for name in TASK_INPUT}
    larger = {name: value for name, value in usual.items() if _bytes(value) > _bytes(size)}
    for name in larger:
        spark.conf.set(name, size)
    try:
        yield
    finally:
        for name, value in larger.items():
            spark.conf.set(name, value)
