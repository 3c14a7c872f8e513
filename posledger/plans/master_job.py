"""The stored article master: the newest image of every article, kept by upsert.

Each upsert writes a new version folder, merged from the previous version and the
incoming changes; the job never overwrites the version it reads. The newest-image
rule is a ``max`` per article, so merging the same feed again leaves the master as
it was, and late changes with an older time never replace a newer image.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.operators.publish import merge_goods_changes, upsert_master
from posledger.plans.state import JobStore
from posledger.session import run_folder
from posledger.sources.tables import Tables


def current_master(spark: SparkSession, target: str) -> DataFrame | None:
    """The newest version of the stored master, or None before the first upsert."""
    log = JobStore(spark, target).read("master")
    if log is None:
        return None
    top = log.agg(F.max("batch_id")).collect()[0][0]
    return log.filter(F.col("batch_id") == top).drop("batch_id")


def upsert_stored_master(spark: SparkSession, goods_change: DataFrame, target: str) -> DataFrame:
    """Upsert ``goods_change`` into the master stored under ``target``; returns the new master."""
    store = JobStore(spark, target)
    log = store.read("master")
    version = 1 if log is None else int(log.agg(F.max("batch_id")).collect()[0][0]) + 1
    master = current_master(spark, target)
    merged = merge_goods_changes(goods_change) if master is None else upsert_master(master, goods_change)
    return store.write_batch(merged, "master", version)


def run_merge_goods_changes(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the landed change feed into a fresh stored article master."""
    return upsert_stored_master(spark, Tables(spark, base).goods_change, run_folder(spark, "article_master"))
