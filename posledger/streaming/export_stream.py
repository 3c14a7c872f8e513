"""Publish master-data changes continuously as they arrive.

Each increment of the change feed joins the pending changes and the stored article master, where the newest
image wins, so a late change never overwrites a newer one. Then all ready lines are published;
changes of busy lines stay pending. A ``rate`` source publishes on a timer without new input, and writes
nothing when no line with changes is ready. See :mod:`posledger.plans.line_export` for how a
restart neither loses nor repeats a delivery.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from posledger.plans.line_export import LineExport
from posledger.streaming.common import Ticker, start_stream


PUBLISHED_SCHEMA = ("line_id int, mode string, item_id bigint, item string, name string, barcode string, "
                    "measurement string, measurement_precision int, classif bigint, price decimal(20,4), "
                    "min_price decimal(20,4), blocked_discount smallint, tax int, pricelist bigint, deleted smallint")


class ExportStream:
    def __init__(self, spark: SparkSession, change_source: str, till_register: Callable[[], DataFrame],
                 mailbox: Callable[[], DataFrame], target: str, manager_id: int = 1,
                 send: Callable[[DataFrame], None] | None = None, tables: dict[str, Callable[[], DataFrame]] | None = None):
        """See :class:`LineExport` for the arguments. ``send`` should store the signals in the mailboxes, so
        that lines count as busy until they take them."""
        self.spark, self.source, self.target = spark, change_source, target
        self.export = LineExport(spark, f"{target}/export", till_register, mailbox, tables, manager_id, send=send)
        self.lock = threading.Lock()

    def _increment(self, df: DataFrame, increment: int) -> None:
        with self.lock:
            self.export.take(df, increment)
            self.export.publish()

    def start(self, schema, trigger: dict | None = None):
        stream = self.spark.readStream.schema(schema).parquet(self.source)
        return start_stream(stream, self._increment, f"{self.target}/_checkpoint", trigger or {"availableNow": True})

    def retry_once(self) -> None:
        """One timer tick: publish what is pending with the mailboxes as they stand."""
        with self.lock:
            self.export.publish()

    def start_retry(self, interval: str = "30 seconds"):
        return Ticker(self.spark, self.export.publish, self.lock, f"{self.target}/_retry_checkpoint", interval).start()

    def line_tables(self) -> DataFrame:
        """Every article delivered to a line, with its newest image: the rows that one export over the whole
        feed would publish to the same lines."""
        found = self.export.delivered()
        return self.spark.createDataFrame([], PUBLISHED_SCHEMA) if found is None else found
