"""What an import staged for each receipt, as counts and sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posledger.keys import RECEIPT_KEY
from posledger.operators.batch import pending_headers

SUM_TYPE = "decimal(30,4)"
COUNTS = ["items", "payments", "item_discounts", "receipt_discounts", "taxes", "marks", "orders"]
SUMS = ["item_total", "paid", "discount", "tax"]


def _measures(rows: DataFrame, key: Column, count: str, total: str | None = None, value: str | None = None) -> DataFrame:
    """A row per ``key`` with the number of rows as ``count`` and the sum of ``value`` as ``total``."""
    sums = [F.sum(value).cast(SUM_TYPE).alias(total)] if total else []
    return rows.groupBy("cash_id", key.alias("id")).agg(F.count(F.lit(1)).alias(count), *sums)


def staged_contents(receipt: DataFrame, cash_shift: DataFrame, staged: dict[str, DataFrame]) -> DataFrame:
    """One row per pending receipt with the counts and sums of all that was staged for it.

    Each set is reduced to one row per receipt (or item) before the sets are stacked and summed, so no set
    multiplies another. Discounts and marks know only their item, which says to which receipt they belong.
    """
    of_items = [
        staged["batch_items"].select("cash_id", "id", "receipt_header", F.lit(1).cast("long").alias("items"),
                                     F.col("real_amount").cast(SUM_TYPE).alias("item_total")),
        _measures(staged["batch_item_discounts"], F.col("receipt_item"), "item_discounts", "discount", "increment"),
        _measures(staged["excise_marks"], F.col("id"), "marks"),
    ]
    by_item = _stacked(of_items).groupBy(*RECEIPT_KEY).agg(
        F.max("receipt_header").alias("receipt_header"), *[F.sum(c).alias(c) for c in ("items", "item_total", "item_discounts", "discount", "marks")])
    heads = pending_headers(receipt, [*RECEIPT_KEY, "login", "shift_open"])
    shifts = cash_shift.select("cash_id", F.col("id").alias("shift_open")).distinct()
    cashiers = staged["batch_logins"].select("cash_id", F.col("id").alias("login"), F.col("user_id").alias("cashier"))
    on_duty = heads.join(shifts, ["cash_id", "shift_open"], "left_semi").join(cashiers, ["cash_id", "login"]).select(*RECEIPT_KEY, "cashier")
    of_receipts = [
        heads.select(*RECEIPT_KEY, F.lit(True).alias("_pending")), on_duty,
        by_item.where("receipt_header is not null").drop("id").withColumnRenamed("receipt_header", "id"),
        _measures(staged["batch_payments"], F.col("receipt_header"), "payments", "paid", "amount"),
        _measures(staged["batch_receipt_discounts"], F.col("receipt_header"), "receipt_discounts"),
        _measures(staged["batch_item_taxes"], F.col("receipt_header"), "taxes", "tax", "amount"),
        _measures(staged["order_links"], F.col("id"), "orders"),
        staged["batch_excise_receipts"].select(*RECEIPT_KEY, F.col("deleted").alias("excise_deleted")),
    ]
    found = _stacked(of_receipts).groupBy(*RECEIPT_KEY).agg(
        F.max("_pending").alias("_pending"), F.max("cashier").alias("cashier"), F.max("excise_deleted").alias("excise_deleted"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS],
        *[F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE).alias(c) for c in SUMS])
    return found.where("_pending").select(*RECEIPT_KEY, "cashier", "items", "item_total", "payments", "paid", "item_discounts", "discount",
                                          "receipt_discounts", "taxes", "tax", "marks", "excise_deleted", "orders")


def _stacked(parts: list[DataFrame]) -> DataFrame:
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part, allowMissingColumns=True)
    return found
