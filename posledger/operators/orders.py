"""Online orders: which batch receipts fulfilled an order of the store, and the
links the back office stores between posted receipts and orders.

On an order receipt every item carries the order's barcode as a property value.
The joins start from the (small) property table, so the large item table is only
probed for items that carry a property.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posledger.functions.scalars import order_number
from posledger.keys import RECEIPT_KEY
from posledger.operators.batch import PENDING_KEYS_CTE, of_open_receipts, pending_headers
from posledger.plans.state import JobStore, replaced_by_key
from posledger.session import run_folder
from posledger.sources.tables import Tables

# Store whose orders a line links when the order table is empty.
DEFAULT_STORE_ID = 15001
# Footer result of a completed receipt; only those are linked to orders.
COMPLETED = 0


def resolve_store(web_order: DataFrame, default: int = DEFAULT_STORE_ID) -> DataFrame:
    """The store of the orders (the smallest id), or ``default`` when there are none."""
    return web_order.agg(F.coalesce(F.min("store_id"), F.lit(default)).cast("int").alias("store_id"))


def _order_hits(receipt: DataFrame, receipt_item: DataFrame, item_property: DataFrame,
                web_order: DataFrame, store_id: DataFrame | int | None) -> DataFrame:
    """Completed pending receipts with the barcode of an order of the store that one of
    their items carries, and the order's deleted flag."""
    if store_id is None:
        store_id = resolve_store(web_order)
    if isinstance(store_id, DataFrame):
        orders = web_order.join(store_id.select("store_id"), "store_id", "left_semi")
    else:
        orders = web_order.filter(F.col("store_id") == F.lit(store_id))
    orders = orders.select(F.col("id").alias("value"), "deleted")
    props = (item_property.select("cash_id", F.col("receipt_item").alias("item_id"), "value")
             .join(orders, "value"))
    items = of_open_receipts(receipt_item.select("cash_id", F.col("id").alias("item_id"), "receipt_header"), receipt)
    heads = (pending_headers(receipt, RECEIPT_KEY + ["cash_number", "pos", "shift_open", "local_number",
                                                     "date", "footer_date", "result"])
             .filter(F.col("result") == COMPLETED)
             .withColumnRenamed("id", "receipt_header"))
    return (props.join(items, ["cash_id", "item_id"])
            .join(heads, ["cash_id", "receipt_header"])
            .select("cash_id", F.col("receipt_header").alias("id"), "cash_number", "pos", "shift_open",
                    "local_number", "date", "footer_date", "result", "value", "deleted"))


def order_receipts(receipt: DataFrame, receipt_item: DataFrame, item_property: DataFrame,
                   web_order: DataFrame, store_id: DataFrame | int | None = None) -> DataFrame:
    """Completed batch receipts that fulfilled an order of the store, ordered by date."""
    return (_order_hits(receipt, receipt_item, item_property, web_order, store_id)
            .select("cash_id", "pos", "local_number", "date", F.col("footer_date").alias("close_date"),
                    "result", F.col("value").alias("soft_check_no"), "deleted")
            .distinct()
            .orderBy("date"))


def link_online_orders(receipt: DataFrame, receipt_item: DataFrame, item_property: DataFrame,
                       web_order: DataFrame, store_id: DataFrame | int | None = None) -> DataFrame:
    """One link per batch receipt and order barcode, with the order number."""
    return (_order_hits(receipt, receipt_item, item_property, web_order, store_id)
            .select("cash_id", "id", "cash_number", F.col("shift_open").alias("z_number"),
                    F.col("local_number").alias("check_number"), F.col("footer_date").alias("close_date"),
                    F.col("value").alias("barcode"), order_number(F.col("value")).alias("order_no"), "deleted")
            .dropDuplicates(["cash_id", "id", "barcode"]))


def order_numbers(item_property: DataFrame) -> DataFrame:
    """Every distinct property value with the order number read from it."""
    return item_property.select("value").distinct().select("value", order_number(F.col("value")).alias("order_no"))


def run_resolve_store(spark, base):
    return resolve_store(Tables(spark, base).web_order)


def run_order_receipts(spark, base):
    t = Tables(spark, base)
    return order_receipts(t.receipt, t.receipt_item, t.item_property, t.web_order)


def run_link_online_orders(spark, base):
    """Store the batch's links, which replace the earlier links of each linked receipt."""
    t = Tables(spark, base)
    store = JobStore(spark, run_folder(spark, "link_online_orders"))
    store.write_batch(link_online_orders(t.receipt, t.receipt_item, t.item_property, t.web_order), "order_links", 1)
    return replaced_by_key(store.read("order_links"), RECEIPT_KEY)


def run_order_number(spark, base):
    return order_numbers(Tables(spark, base).item_property)


# Oracle SQL over the landed tables, used by the tests.
RESOLVE_STORE_SQL = """SELECT CAST(coalesce(min(store_id), 15001) AS INTEGER) AS store_id FROM web_order"""

ORDER_NUMBER_SQL = """SELECT DISTINCT value,
  CASE WHEN regexp_full_match(substring(value, 8, 6), '[0-9]{6}') THEN CAST(substring(value, 8, 6) AS BIGINT) END
  AS order_no FROM item_property"""

ORDER_HITS_CTE = f"""{PENDING_KEYS_CTE},
st AS ({RESOLVE_STORE_SQL}),
hits AS (
  SELECT DISTINCT pr.cash_id, pr.id, pr.cash_number, pr.pos, pr.shift_open, pr.local_number, pr.date,
         pr.footer_date, pr.result, p.value, o.deleted
  FROM pr JOIN receipt_item i ON i.cash_id = pr.cash_id AND i.receipt_header = pr.id
  JOIN item_property p ON p.cash_id = i.cash_id AND p.receipt_item = i.id
  JOIN web_order o ON o.id = p.value
  WHERE pr.result = 0 AND o.store_id = (SELECT store_id FROM st))"""

ORDER_RECEIPTS_SQL = f"""WITH {ORDER_HITS_CTE}
SELECT DISTINCT cash_id, pos, local_number, date, footer_date AS close_date, result, value AS soft_check_no, deleted
FROM hits"""

LINK_ONLINE_ORDERS_SQL = f"""WITH {ORDER_HITS_CTE}
SELECT DISTINCT cash_id, id, cash_number, shift_open AS z_number, local_number AS check_number,
  footer_date AS close_date, value AS barcode,
  CASE WHEN regexp_full_match(substring(value, 8, 6), '[0-9]{{6}}') THEN CAST(substring(value, 8, 6) AS BIGINT) END
  AS order_no, deleted
FROM hits"""
