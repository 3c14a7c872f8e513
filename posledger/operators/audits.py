"""Audits over the whole receipt history: faults that no single import can see.

Each compares histories that were written apart. Rows are reduced to one per key before they meet, so
repeated landed rows change nothing and no side multiplies another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posledger.keys import COUNTED_ITEM_TYPE, RECEIPT_KEY
from posledger.operators.as_of import as_of
from posledger.operators.batch import OPEN, pending_keys
from posledger.sources.tables import Tables

COMPLETED = 0
POSTED, REJECTED = "posted", "rejected"
SUM_TYPE = "decimal(30,4)"


def _heads(receipt: DataFrame, *columns: str) -> DataFrame:
    """One row per receipt: of rows that differ, always the same one."""
    return receipt.groupBy(*RECEIPT_KEY).agg(F.min(F.struct(*columns)).alias("_head")).select(*RECEIPT_KEY, "_head.*")


def stale_price_sales(receipt: DataFrame, receipt_item: DataFrame, goods_change: DataFrame) -> DataFrame:
    """Registers and articles sold at another price than the newest one published to the register, a sign that it
    missed an export. Sales before an article's first change aren't compared."""
    prices = goods_change.select("cash_number", "item", "changed_at", "change_id", "price").distinct()
    sales = (receipt_item.where(F.col("type") == COUNTED_ITEM_TYPE)
             .select("cash_id", F.col("id").alias("item_id"), F.col("receipt_header").alias("id"), "cash_number", "item", "price").distinct()
             .join(prices.select("cash_number", "item").distinct(), ["cash_number", "item"], "left_semi"))
    dates = receipt.groupBy(*RECEIPT_KEY).agg(F.min("date").alias("sold_at"))
    priced = as_of(sales.join(dates, RECEIPT_KEY), prices, ["cash_number", "item"], "sold_at", "changed_at", ["change_id", "price"])
    gap = F.abs(F.col("price") - F.col("match.price"))
    stale = F.when(gap != 0, F.col("sold_at"))
    return (priced.where(F.col("match").isNotNull()).groupBy("cash_number", "item")
            .agg(F.count(F.lit(1)).alias("sales"), F.count(stale).alias("stale_sales"), F.min(stale).alias("first_stale"),
                 F.max(stale).alias("last_stale"), F.max(gap).cast("decimal(21,4)").alias("largest_gap"))
            .where("stale_sales > 0"))


def posting_audit(receipt: DataFrame, import_log: DataFrame) -> DataFrame:
    """Receipts whose posting and acknowledgement disagree: posted but ``unknown`` to the tills, acknowledged but
    ``lost`` to the back office, posted but ``unacknowledged``, or posted ``repeated``ly."""
    landed = receipt.groupBy(*RECEIPT_KEY).agg(F.max(F.coalesce(F.col("ext_processed") == 1, F.lit(False))).alias("acknowledged"))
    posts = import_log.where(F.col("outcome") == POSTED).select(*RECEIPT_KEY, "run_id", "run_at")
    found = (landed.unionByName(posts, allowMissingColumns=True).groupBy(*RECEIPT_KEY)
             .agg(F.max("acknowledged").alias("acknowledged"), F.size(F.collect_set("run_id")).cast("long").alias("posted_runs"),
                  F.max("run_at").alias("last_posted")))
    posted = F.col("posted_runs") > 0
    fault = (F.when(posted & F.col("acknowledged").isNull(), "unknown").when(~posted & F.col("acknowledged"), "lost")
             .when(posted & ~F.col("acknowledged"), "unacknowledged").when(F.col("posted_runs") > 1, "repeated"))
    return found.select(*RECEIPT_KEY, fault.alias("fault"), "posted_runs", "last_posted").where("fault is not null")


def rejected_receipts_age(receipt: DataFrame, import_log: DataFrame) -> DataFrame:
    """Pending receipts that two or more runs rejected and none posted, with the time since the first rejection
    up to the newest run of the log."""
    tried = import_log.where(F.col("outcome").isin(POSTED, REJECTED)).join(pending_keys(receipt), RECEIPT_KEY, "left_semi")
    found = (tried.groupBy(*RECEIPT_KEY)
             .agg(F.size(F.collect_set("run_id")).cast("long").alias("rejected_runs"), F.min("run_at").alias("first_rejected"),
                  F.max("run_at").alias("last_rejected"), F.max(F.col("outcome") == POSTED).alias("_posted")))
    newest = import_log.agg(F.max("run_at")).scalar()
    return (found.where(~F.col("_posted") & (F.col("rejected_runs") > 1))
            .select(*RECEIPT_KEY, "rejected_runs", "first_rejected", "last_rejected",
                    F.timestamp_diff("SECOND", "first_rejected", newest).alias("pending_seconds")))


def return_audit(receipt: DataFrame, receipt_item: DataFrame) -> DataFrame:
    """Goods that customers brought back without having bought them, or more of them than they bought, over all
    returns of the original receipt, on any register."""
    heads = _heads(receipt, "result", "link_cash_id", "link_receipt")
    links = (heads.where((F.col("result") == COMPLETED) & F.col("link_cash_id").isNotNull() & F.col("link_receipt").isNotNull())
             .select(*RECEIPT_KEY, F.col("link_cash_id").alias("sale_cash_id"), F.col("link_receipt").alias("sale_id")))
    originals = links.select(F.col("sale_cash_id").alias("cash_id"), F.col("sale_id").alias("id"))
    involved = links.select(*RECEIPT_KEY).unionByName(originals).distinct()
    goods = (receipt_item.where(F.col("type") == COUNTED_ITEM_TYPE)
             .select("cash_id", F.col("receipt_header").alias("id"), F.col("id").alias("item_id"), "item", "total_quantity")
             .join(involved, RECEIPT_KEY, "left_semi").distinct()
             .groupBy(*RECEIPT_KEY, "item").agg(F.sum("total_quantity").cast(SUM_TYPE).alias("quantity")))
    of_sale = ["sale_cash_id", "sale_id", "item"]
    returned = (goods.join(links, RECEIPT_KEY).groupBy(*of_sale)
                .agg(F.count(F.lit(1)).alias("returns"), F.sum("quantity").cast(SUM_TYPE).alias("returned")))
    known = heads.join(originals.distinct(), RECEIPT_KEY, "left_semi")
    sold = (goods.join(known.where(F.col("result") == COMPLETED), RECEIPT_KEY, "left_semi")
            .select(F.col("cash_id").alias("sale_cash_id"), F.col("id").alias("sale_id"), "item", F.col("quantity").alias("sold")))
    known = known.select(F.col("cash_id").alias("sale_cash_id"), F.col("id").alias("sale_id"), F.lit(True).alias("_known"))
    found = (returned.join(sold, of_sale, "left").withColumn("sold", F.coalesce("sold", F.lit(0).cast(SUM_TYPE)))
             .where(F.col("returned") > F.col("sold")).join(known, of_sale[:2], "left"))
    fault = F.when(F.col("_known").isNull(), "no_original").when(F.col("sold") == 0, "not_sold").otherwise("too_many")
    return found.select(*of_sale, "returns", "sold", "returned", fault.alias("fault"))


def excise_stamp_trace(receipt: DataFrame, receipt_item: DataFrame, excise_mark: DataFrame) -> DataFrame:
    """The way of every excise stamp through sales and returns, over all registers; a stamp can be sold once at a
    time."""
    marks = excise_mark.where(F.length("egais_barcode") > 0).select("cash_id", F.col("id").alias("item_id"), "egais_barcode").distinct()
    items = receipt_item.select("cash_id", F.col("id").alias("item_id"), F.col("receipt_header").alias("id")).distinct()
    heads = (_heads(receipt, "result", "link_receipt", "date").where(F.col("result") == COMPLETED)
             .select(*RECEIPT_KEY, "date", F.col("link_receipt").isNotNull().alias("back")))
    traced = (marks.join(items, ["cash_id", "item_id"]).join(heads, RECEIPT_KEY).groupBy("egais_barcode")
              .agg(F.count(F.when(~F.col("back"), 1)).alias("sales"), F.count(F.when(F.col("back"), 1)).alias("returns"),
                   F.min("date").alias("first_scan"), F.max("date").alias("last_scan")))
    out = F.col("sales") - F.col("returns")
    state = F.when(out > 1, "sold_twice").when(out == 1, "sold").when(out == 0, "returned").otherwise("not_sold")
    return traced.select("*", state.alias("state"))


def shift_completeness(cash_shift: DataFrame, receipt: DataFrame, receipt_item: DataFrame) -> DataFrame:
    """Whether all receipts and items of each closed shift have landed. Gaps in the numbers of a shift's receipts, and
    receipts with fewer items than their header says, show that some have not."""
    shifts = cash_shift.where("close_date is not null").dropDuplicates(RECEIPT_KEY)
    unused = (F.col("sale") == 0) & (F.col("return") == 0) & (F.col("cancel") == 0) & (F.col("cancel_return") == 0)
    shifts = shifts.select("cash_id", F.col("id").alias("shift_open"), unused.alias("_unused"))
    heads = (_heads(receipt, "shift_open", "local_number", "items_count")
             .join(shifts, ["cash_id", "shift_open"], "left_semi"))
    items = (receipt_item.select("cash_id", F.col("receipt_header").alias("id"), F.col("id").alias("item_id")).distinct()
             .groupBy(*RECEIPT_KEY).agg(F.count(F.lit(1)).alias("landed")))
    short = F.coalesce(F.col("items_count") > F.coalesce("landed", F.lit(0)), F.lit(False))
    # two steps, so that no task has to hold the numbers of a whole shift
    numbers = (heads.join(items, RECEIPT_KEY, "left").groupBy("cash_id", "shift_open", "local_number")
               .agg(F.count(F.lit(1)).alias("receipts"), F.count(F.when(short, 1)).alias("short_receipts")))
    landed = (numbers.groupBy("cash_id", "shift_open")
              .agg(F.sum("receipts").alias("receipts"), F.max("local_number").alias("last_number"),
                   F.count(F.when(F.col("local_number") > 0, 1)).alias("_numbers"), F.sum("short_receipts").alias("short_receipts")))
    filled = shifts.join(landed, ["cash_id", "shift_open"], "left").fillna(0, ["receipts", "last_number", "_numbers", "short_receipts"])
    missing = F.greatest(F.col("last_number"), F.lit(0)) - F.col("_numbers")
    complete = F.when(F.col("receipts") == 0, F.col("_unused")).otherwise((missing == 0) & (F.col("short_receipts") == 0))
    return filled.select("cash_id", F.col("shift_open").alias("id"), "receipts", "last_number", missing.alias("missing_numbers"),
                         "short_receipts", complete.alias("complete"))


def run_stale_price_sales(spark, base):
    t = Tables(spark, base)
    return stale_price_sales(t.receipt, t.receipt_item, t.goods_change)


def run_posting_audit(spark, base):
    t = Tables(spark, base)
    return posting_audit(t.receipt, t.import_log)


def run_rejected_receipts_age(spark, base):
    t = Tables(spark, base)
    return rejected_receipts_age(t.receipt, t.import_log)


def run_return_audit(spark, base):
    t = Tables(spark, base)
    return return_audit(t.receipt, t.receipt_item)


def run_excise_stamp_trace(spark, base):
    t = Tables(spark, base)
    return excise_stamp_trace(t.receipt, t.receipt_item, t.excise_mark)


def run_shift_completeness(spark, base):
    t = Tables(spark, base)
    return shift_completeness(t.cash_shift, t.receipt, t.receipt_item)


# Oracle SQL over the landed tables, used by the tests.
STALE_PRICE_SALES_SQL = """WITH sold AS (SELECT DISTINCT i.cash_id, i.id, i.cash_number, i.item, i.price, r.sold_at
  FROM receipt_item i JOIN (SELECT cash_id, id, min(date) AS sold_at FROM receipt GROUP BY ALL) r
    ON r.cash_id = i.cash_id AND r.id = i.receipt_header WHERE i.type = 0),
due AS (SELECT s.*, g.price AS due FROM sold s JOIN (SELECT DISTINCT cash_number, item, changed_at, change_id, price FROM goods_change) g
    ON g.cash_number = s.cash_number AND g.item = s.item AND g.changed_at <= s.sold_at
  QUALIFY row_number() OVER (PARTITION BY s.cash_id, s.id ORDER BY g.changed_at DESC, g.change_id DESC) = 1)
SELECT cash_number, item, count(*) AS sales, count(*) FILTER (price <> due) AS stale_sales,
  min(sold_at) FILTER (price <> due) AS first_stale, max(sold_at) FILTER (price <> due) AS last_stale, max(abs(price - due)) AS largest_gap
FROM due GROUP BY ALL HAVING count(*) FILTER (price <> due) > 0"""

POSTING_AUDIT_SQL = """WITH r AS (SELECT cash_id, id, coalesce(bool_or(ext_processed = 1), false) AS acked FROM receipt GROUP BY ALL),
l AS (SELECT cash_id, id, count(DISTINCT run_id) AS runs, max(run_at) AS last FROM import_log WHERE outcome = 'posted' GROUP BY ALL),
both_sides AS (SELECT coalesce(r.cash_id, l.cash_id) AS cash_id, coalesce(r.id, l.id) AS id, acked, coalesce(runs, 0) AS posted_runs, last
  FROM r FULL JOIN l ON l.cash_id = r.cash_id AND l.id = r.id)
SELECT cash_id, id, CASE WHEN acked IS NULL THEN 'unknown' WHEN acked AND posted_runs = 0 THEN 'lost'
    WHEN NOT acked THEN 'unacknowledged' ELSE 'repeated' END AS fault, posted_runs, last AS last_posted
FROM both_sides WHERE acked IS NULL OR (acked AND posted_runs <> 1) OR (NOT acked AND posted_runs > 0)"""

REJECTED_RECEIPTS_AGE_SQL = """WITH pk AS (SELECT cash_id, id FROM receipt GROUP BY ALL HAVING bool_or(ext_processed = 0) AND NOT bool_or(ext_processed = 1))
SELECT cash_id, id, count(DISTINCT run_id) AS rejected_runs, min(run_at) AS first_rejected, max(run_at) AS last_rejected,
  (epoch_us((SELECT max(run_at) FROM import_log)) - epoch_us(min(run_at))) // 1000000 AS pending_seconds
FROM import_log JOIN pk USING (cash_id, id) WHERE outcome = 'rejected'
  AND (cash_id, id) NOT IN (SELECT (cash_id, id) FROM import_log WHERE outcome = 'posted')
GROUP BY ALL HAVING count(DISTINCT run_id) > 1"""

RETURN_AUDIT_SQL = """WITH h AS (SELECT DISTINCT cash_id, id, result, link_cash_id, link_receipt FROM receipt),
g AS (SELECT cash_id, receipt_header AS id, item, sum(total_quantity) AS q FROM (SELECT DISTINCT * FROM receipt_item WHERE type = 0) GROUP BY ALL),
back AS (SELECT link_cash_id AS sale_cash_id, link_receipt AS sale_id, item, count(*) AS returns, sum(q) AS returned
  FROM h JOIN g USING (cash_id, id) WHERE result = 0 AND link_cash_id IS NOT NULL AND link_receipt IS NOT NULL GROUP BY ALL),
compared AS (SELECT back.*, coalesce(g.q, 0) AS sold,
    EXISTS (SELECT 1 FROM receipt r WHERE r.cash_id = sale_cash_id AND r.id = sale_id) AS known
  FROM back LEFT JOIN (SELECT g.* FROM g JOIN h USING (cash_id, id) WHERE result = 0) g
    ON g.cash_id = sale_cash_id AND g.id = sale_id AND g.item = back.item)
SELECT sale_cash_id, sale_id, item, returns, sold::DECIMAL(30,4) AS sold, returned::DECIMAL(30,4) AS returned,
  CASE WHEN NOT known THEN 'no_original' WHEN sold = 0 THEN 'not_sold' ELSE 'too_many' END AS fault
FROM compared WHERE returned > sold"""

EXCISE_STAMP_TRACE_SQL = """WITH scans AS (SELECT DISTINCT m.cash_id, m.id, m.egais_barcode, r.date, r.link_receipt IS NOT NULL AS back
  FROM excise_mark m JOIN receipt_item i ON i.cash_id = m.cash_id AND i.id = m.id
  JOIN receipt r ON r.cash_id = i.cash_id AND r.id = i.receipt_header WHERE r.result = 0 AND m.egais_barcode <> ''),
traced AS (SELECT egais_barcode, count(*) FILTER (NOT back) AS sales, count(*) FILTER (back) AS returns,
  min(date) AS first_scan, max(date) AS last_scan FROM scans GROUP BY ALL)
SELECT *, CASE WHEN sales - returns > 1 THEN 'sold_twice' WHEN sales - returns = 1 THEN 'sold'
  WHEN sales = returns THEN 'returned' ELSE 'not_sold' END AS state FROM traced"""

SHIFT_COMPLETENESS_SQL = """WITH s AS (SELECT DISTINCT cash_id, id, sale = 0 AND "return" = 0 AND cancel = 0 AND cancel_return = 0 AS unused
  FROM cash_shift WHERE close_date IS NOT NULL),
h AS (SELECT cash_id, id, shift_open, local_number, items_count FROM receipt
  QUALIFY row_number() OVER (PARTITION BY cash_id, id ORDER BY shift_open NULLS FIRST, local_number, items_count NULLS FIRST) = 1),
n AS (SELECT h.*, (SELECT count(DISTINCT i.id) FROM receipt_item i WHERE i.cash_id = h.cash_id AND i.receipt_header = h.id) AS landed FROM h),
t AS (SELECT s.cash_id, s.id, unused, count(n.id) AS receipts, coalesce(max(local_number), 0) AS last_number,
  count(DISTINCT local_number) AS used, count(*) FILTER (items_count > landed) AS short_receipts
  FROM s LEFT JOIN n ON n.cash_id = s.cash_id AND n.shift_open = s.id GROUP BY ALL)
SELECT cash_id, id, receipts, last_number, last_number - used AS missing_numbers, short_receipts,
  CASE WHEN receipts = 0 THEN unused ELSE last_number = used AND short_receipts = 0 END AS complete FROM t"""
