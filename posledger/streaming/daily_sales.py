"""Daily sales per store and article, kept up to date while receipts stream in.

Each increment counts the completed receipts that no earlier one has counted and adds their sums to the days
they belong to, however long ago. Sums and counted receipts are stored in one commit with the number
of the increment, so a restart neither loses nor repeats a receipt. As sums can be added in any
order, the result does not depend on how the receipts were split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.keys import COUNTED_ITEM_TYPE, RECEIPT_KEY
from posledger.operators.audits import COMPLETED
from posledger.operators.batch import semi_join
from posledger.plans.versions import VersionedTables
from posledger.plans.views import TillView
from posledger.session import run_folder, small_tasks
from posledger.sources.tables import Tables
from posledger.streaming.common import landed_glob, start_stream

GROUP = ["store", "day", "item"]
SUM_TYPE = "decimal(30,4)"
DAILY_SALES = f"store string, day date, item string, receipts bigint, quantity {SUM_TYPE}, revenue {SUM_TYPE}, tax {SUM_TYPE}"


def _summed(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*GROUP).agg(F.sum("receipts").alias("receipts"), *[F.sum(c).cast(SUM_TYPE).alias(c) for c in ("quantity", "revenue", "tax")])


def daily_sales(heads: DataFrame, view: TillView) -> DataFrame:
    """Sales of the receipts in ``heads`` (one row each) per store, day and article; returns count against them. The day
    is that of the shift's opening, or the receipt's own if its shift is missing."""
    shifts = view.cash_shift.groupBy("cash_id", F.col("id").alias("shift_open")).agg(F.min("date").alias("_opened"))
    own = (heads.join(shifts, ["cash_id", "shift_open"], "left")
           .select("cash_id", F.col("id").alias("receipt_header"), "store", F.to_date(F.coalesce("_opened", "date")).alias("day"),
                   F.when(F.col("link_receipt").isNull(), 1).otherwise(-1).alias("_sign")))
    items = (semi_join(view.receipt_item.where(F.col("type") == COUNTED_ITEM_TYPE), own, ["cash_id", "receipt_header"])
             .select("cash_id", "receipt_header", F.col("id").alias("receipt_item"), "item", "total_quantity", "real_amount").distinct())
    taxes = (semi_join(view.receipt_item_tax, items, ["cash_id", "receipt_item"])
             .select("cash_id", "receipt_item", "name", "percent", "amount").distinct()
             .groupBy("cash_id", "receipt_item").agg(F.sum("amount").alias("tax")))
    amount = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast(SUM_TYPE)
    by_receipt = (items.join(taxes, ["cash_id", "receipt_item"], "left").groupBy("cash_id", "receipt_header", "item")
                  .agg(amount("total_quantity").alias("quantity"), amount("real_amount").alias("revenue"), amount("tax").alias("tax")))
    return _summed(by_receipt.join(own, ["cash_id", "receipt_header"])
                   .select(*GROUP, F.lit(1).cast("long").alias("receipts"), *[(F.col(c) * F.col("_sign")).alias(c) for c in ("quantity", "revenue", "tax")]))


class DailySalesStream:
    """``view()`` gives the other tables as they stand at each increment; a receipt's items land before it."""

    def __init__(self, spark: SparkSession, receipt_source: str, view: Callable[[], TillView], target: str):
        self.spark, self.source, self.view, self.target = spark, receipt_source, view, target
        self.state = VersionedTables(spark, f"{target}/sales")

    def _increment(self, df: DataFrame, increment: int) -> None:
        if increment < self.state.value("increments"):
            return
        with small_tasks(df.sparkSession), small_tasks(self.spark):  # an increment has a session of its own
            self._add(df, increment)

    def _add(self, df: DataFrame, increment: int) -> None:
        columns = ["store", "date", "shift_open", "link_receipt"]
        new = df.where(F.col("result") == COMPLETED).groupBy(*RECEIPT_KEY).agg(F.min(F.struct(*columns)).alias("_head"))
        counted = self.state.log("counted")
        if counted is not None:
            new = new.join(counted, RECEIPT_KEY, "left_anti")
        self.state.commit({"new": new.select(*RECEIPT_KEY, "_head.*")})
        heads = self.state.table("new")
        self.state.commit(logs={"sales": daily_sales(heads, self.view()), "counted": heads.select(*RECEIPT_KEY)}, values={"increments": increment + 1},
                          merge=lambda name, rows, older: _summed(rows.unionByName(older)) if name == "sales" else rows.unionByName(older))

    def start(self, trigger: dict | None = None):
        stream = self.spark.readStream.schema(self.view().receipt.schema).parquet(self.source)
        return start_stream(stream, self._increment, f"{self.target}/_checkpoint", trigger or {"availableNow": True})

    def sales(self) -> DataFrame:
        found = self.state.log("sales")
        return self.spark.createDataFrame([], DAILY_SALES) if found is None else _summed(found)


def run_daily_sales_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the landed receipts until consumed, and return the daily sales."""
    job = DailySalesStream(spark, landed_glob(base, "receipt"), lambda: TillView.of(Tables(spark, base)), run_folder(spark, "daily_sales"))
    job.start().awaitTermination()
    return job.sales()


# Oracle SQL over the landed tables, used by the tests.
DAILY_SALES_SQL = """WITH h AS (SELECT cash_id, id, min(store) AS store, min(date) AS date, min(shift_open) AS shift_open, min(link_receipt) AS link
  FROM receipt WHERE result = 0 GROUP BY ALL),
t AS (SELECT cash_id, receipt_item AS id, sum(amount) AS tax FROM (SELECT DISTINCT cash_id, receipt_item, name, percent, amount FROM receipt_item_tax) GROUP BY ALL),
s AS (SELECT cash_id, id, min(date) AS opened FROM cash_shift GROUP BY ALL),
i AS (SELECT DISTINCT cash_id, id, receipt_header, item, total_quantity, real_amount FROM receipt_item WHERE type = 0)
SELECT h.store, coalesce(s.opened, h.date)::DATE AS day, i.item, count(DISTINCT (h.cash_id, h.id)) AS receipts,
  sum(CASE WHEN link IS NULL THEN 1 ELSE -1 END * coalesce(total_quantity, 0))::DECIMAL(30,4) AS quantity,
  sum(CASE WHEN link IS NULL THEN 1 ELSE -1 END * coalesce(real_amount, 0))::DECIMAL(30,4) AS revenue,
  sum(CASE WHEN link IS NULL THEN 1 ELSE -1 END * coalesce(tax, 0))::DECIMAL(30,4) AS tax
FROM i JOIN h ON h.cash_id = i.cash_id AND h.id = i.receipt_header LEFT JOIN t ON t.cash_id = i.cash_id AND t.id = i.id
  LEFT JOIN s ON s.cash_id = h.cash_id AND s.id = h.shift_open GROUP BY ALL"""
