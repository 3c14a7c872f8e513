"""Keep the set of mismatched business keys current while receipts stream in.

Items and payments land apart from their receipts, so a key can start or stop to differ without a
new receipt. Each increment, and each tick of a timer, therefore checks all pending keys over the
tables as they stand and stores the outcome as the newest version of the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from posledger.operators.facts import batch_ledger
from posledger.operators.reconcile import receipt_mismatches
from posledger.plans.state import JobStore
from posledger.session import run_folder
from posledger.sources.tables import Tables
from posledger.streaming.common import landed_glob, start_stream


def check_pending(store: JobStore, tables: Tables) -> None:
    """Store the mismatches of all pending keys; also the work of a retry timer."""
    found = receipt_mismatches(batch_ledger(tables.receipt, tables.receipt_item, tables.receipt_payment))
    store.write_version(found, "checked", store.latest("checked")[0] + 1)


def current_mismatches(store: JobStore) -> DataFrame:
    """The newest result."""
    found = store.latest("checked")[1]
    if found is None:
        return store.spark.createDataFrame(
            [], "cash_number int, z_number bigint, check_number bigint, total decimal(29,2), paid decimal(29,2)")
    return found


def mismatch_stream(spark: SparkSession, receipt_source: str, tables: Callable[[], Tables], target: str,
                    trigger: dict | None = None):
    """Start the stream; ``tables()`` gives the tables as they stand at each increment."""
    store = JobStore(spark, target)
    stream = spark.readStream.schema(tables().receipt.schema).parquet(receipt_source)
    return start_stream(stream, lambda _rows, _increment: check_pending(store, tables()), store.path("_checkpoint"),
                        trigger or {"availableNow": True})


def run_mismatch_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the stream over the landed receipts until it has consumed them; the result."""
    target = run_folder(spark, "mismatch_stream")
    query = mismatch_stream(spark, landed_glob(base, "receipt"), lambda: Tables(spark, base), target)
    query.awaitTermination()
    return current_mismatches(JobStore(spark, target))
