"""Sale, payment and discount facts of the batch, keyed by the business key.

Facts are what the back office books: one row per counted item or tender of a
pending receipt, carrying the receipt's register number, shift number and receipt
number. Each fact table de-duplicates its input once (landed files repeat rows)
and joins it to one row per pending receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posledger.keys import BUSINESS_KEY, COUNTED_ITEM_TYPE, PAID_TYPES
from posledger.operators.batch import PENDING_KEYS_CTE, of_open_receipts, receipt_business_keys
from posledger.sources.tables import Tables

MONEY = "decimal(20,4)"


def _batch_headers(receipt: DataFrame) -> DataFrame:
    """Pending receipts as join targets for their children: key renamed to
    ``receipt_header`` so child rows join on ``(cash_id, receipt_header)``."""
    return receipt_business_keys(receipt).withColumnRenamed("id", "receipt_header")


def sale_facts(receipt: DataFrame, receipt_item: DataFrame) -> DataFrame:
    """Every counted item (type 0) of a pending receipt with the business key."""
    items = (receipt_item.filter(F.col("type") == COUNTED_ITEM_TYPE)
             .select("cash_id", F.col("id").alias("item_id"), "receipt_header",
                     F.col("real_amount").alias("total")))
    return (of_open_receipts(items, receipt).join(_batch_headers(receipt), ["cash_id", "receipt_header"])
            .select("cash_id", "item_id", *BUSINESS_KEY, "total")
            .distinct())


def payment_facts(receipt: DataFrame, receipt_payment: DataFrame) -> DataFrame:
    """Every counted tender (cash, card, certificate) of a pending receipt."""
    pays = (receipt_payment.filter(F.col("type").isin(*PAID_TYPES))
            .select("cash_id", F.col("id").alias("payment_id"), "receipt_header",
                    F.col("amount").alias("paid")))
    return (of_open_receipts(pays, receipt).join(_batch_headers(receipt), ["cash_id", "receipt_header"])
            .select("cash_id", "payment_id", *BUSINESS_KEY, "paid")
            .distinct())


def ledger(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Sales as ``(total, 0)`` stacked on payments as ``(0, paid)``; a multiset."""
    zero = F.lit(0).cast(MONEY)
    return (sales.select(*BUSINESS_KEY, F.col("total").cast(MONEY).alias("total"), zero.alias("paid"))
            .unionByName(payments.select(*BUSINESS_KEY, zero.alias("total"),
                                         F.col("paid").cast(MONEY).alias("paid"))))


def batch_ledger(receipt: DataFrame, receipt_item: DataFrame, receipt_payment: DataFrame) -> DataFrame:
    """``ledger(sale_facts(...), payment_facts(...))`` with the pending headers decided once.

    Counted items and tenders are stacked first and joined to the headers in one join;
    duplicate child rows are dropped per side, as in the two fact sets.
    """
    zero = F.lit(0).cast(MONEY)
    items = (receipt_item.filter(F.col("type") == COUNTED_ITEM_TYPE)
             .select("cash_id", "receipt_header", F.lit(0).alias("_side"), F.col("id").alias("_child"),
                     F.col("real_amount").cast(MONEY).alias("total"), zero.alias("paid")))
    pays = (receipt_payment.filter(F.col("type").isin(*PAID_TYPES))
            .select("cash_id", "receipt_header", F.lit(1).alias("_side"), F.col("id").alias("_child"),
                    zero.alias("total"), F.col("amount").cast(MONEY).alias("paid")))
    children = of_open_receipts(items, receipt).unionByName(of_open_receipts(pays, receipt))
    return (children.join(_batch_headers(receipt), ["cash_id", "receipt_header"])
            .select("cash_id", "_side", "_child", *BUSINESS_KEY, "total", "paid")
            .distinct()
            .select(*BUSINESS_KEY, "total", "paid"))


def item_discount_facts(receipt: DataFrame, receipt_item: DataFrame,
                        receipt_item_discount: DataFrame, receipt_discounts: DataFrame) -> DataFrame:
    """Item discounts of the batch with the receipt discount's name, card and campaign."""
    heads = _batch_headers(receipt)
    items = (of_open_receipts(receipt_item.select("cash_id", F.col("id").alias("receipt_item"), "receipt_header",
                                                  "position"), receipt)
             .join(heads, ["cash_id", "receipt_header"]))
    disc = (receipt_item_discount.select("cash_id", F.col("id").alias("discount_id"), "receipt_item",
                                         "receipt_discount", F.col("increment").alias("amount"))
            .join(items, ["cash_id", "receipt_item"]))
    rdisc = receipt_discounts.select("cash_id", F.col("id").alias("receipt_discount"), "name",
                                     "card_number", "advertising_campaign_id")
    return (disc.join(rdisc, ["cash_id", "receipt_discount"])
            .select("cash_id", "discount_id", *BUSINESS_KEY, "position", "name", "card_number",
                    "advertising_campaign_id", "amount")
            .distinct())


def receipt_discount_facts(item_discounts: DataFrame, receipt_item_discount: DataFrame) -> DataFrame:
    """Receipt-level discount totals: item discount facts summed per receipt discount."""
    link = (receipt_item_discount.select("cash_id", F.col("id").alias("discount_id"), "receipt_discount")
            .dropDuplicates(["cash_id", "discount_id"]))
    return (item_discounts.join(link, ["cash_id", "discount_id"])
            .groupBy("cash_id", "receipt_discount")
            .agg(F.first("cash_number").alias("cash_number"),
                 F.first("z_number").alias("z_number"),
                 F.first("check_number").alias("check_number"),
                 F.first("name").alias("name"),
                 F.first("card_number").alias("card_number"),
                 F.first("advertising_campaign_id").alias("advertising_campaign_id"),
                 F.sum("amount").alias("amount"))
            .select("cash_id", F.col("receipt_discount").alias("discount_id"), *BUSINESS_KEY,
                    "name", "card_number", "advertising_campaign_id", "amount"))


# Oracle SQL over the landed tables, used by the tests.
BATCH_HEADERS_CTE = f"""{PENDING_KEYS_CTE},
bh AS (SELECT DISTINCT cash_id, id AS receipt_header, cash_number, shift_open AS z_number,
       local_number AS check_number FROM pr)"""

SALE_FACTS_SQL = f"""WITH {BATCH_HEADERS_CTE},
it AS (SELECT DISTINCT cash_id, id AS item_id, receipt_header, real_amount AS total
       FROM receipt_item WHERE type = 0)
SELECT it.cash_id, item_id, cash_number, z_number, check_number, total
FROM it JOIN bh USING (cash_id, receipt_header)"""

PAYMENT_FACTS_SQL = f"""WITH {BATCH_HEADERS_CTE},
pa AS (SELECT DISTINCT cash_id, id AS payment_id, receipt_header, amount AS paid
       FROM receipt_payment WHERE type IN (0, 1, 4))
SELECT pa.cash_id, payment_id, cash_number, z_number, check_number, paid
FROM pa JOIN bh USING (cash_id, receipt_header)"""

LEDGER_SQL = f"""WITH sf AS ({SALE_FACTS_SQL}), pf AS ({PAYMENT_FACTS_SQL})
SELECT cash_number, z_number, check_number, total, CAST(0 AS DECIMAL(20,4)) AS paid FROM sf
UNION ALL
SELECT cash_number, z_number, check_number, CAST(0 AS DECIMAL(20,4)) AS total, paid FROM pf"""

ITEM_DISCOUNT_FACTS_SQL = f"""WITH {BATCH_HEADERS_CTE},
it AS (SELECT DISTINCT cash_id, id AS receipt_item, receipt_header, position FROM receipt_item),
d AS (SELECT DISTINCT d.* FROM receipt_item_discount d
      JOIN it ON it.cash_id = d.cash_id AND it.receipt_item = d.receipt_item
      JOIN bh ON bh.cash_id = it.cash_id AND bh.receipt_header = it.receipt_header),
rd AS (SELECT DISTINCT cash_id, id, name, card_number, advertising_campaign_id FROM receipt_discounts)
SELECT d.cash_id, d.id AS discount_id, bh.cash_number, bh.z_number, bh.check_number, it.position,
       rd.name, rd.card_number, rd.advertising_campaign_id, d.increment AS amount
FROM d JOIN it ON it.cash_id = d.cash_id AND it.receipt_item = d.receipt_item
JOIN bh ON bh.cash_id = it.cash_id AND bh.receipt_header = it.receipt_header
JOIN rd ON rd.cash_id = d.cash_id AND rd.id = d.receipt_discount"""

RECEIPT_DISCOUNT_FACTS_SQL = f"""WITH idf AS ({ITEM_DISCOUNT_FACTS_SQL}),
link AS (SELECT DISTINCT cash_id, id, receipt_discount FROM receipt_item_discount)
SELECT idf.cash_id, link.receipt_discount AS discount_id, any_value(cash_number) AS cash_number,
       any_value(z_number) AS z_number, any_value(check_number) AS check_number,
       any_value(name) AS name, any_value(card_number) AS card_number,
       any_value(advertising_campaign_id) AS advertising_campaign_id, sum(amount) AS amount
FROM idf JOIN link ON link.cash_id = idf.cash_id AND link.id = idf.discount_id
GROUP BY idf.cash_id, link.receipt_discount"""


def run_sale_facts(spark, base):
    t = Tables(spark, base)
    return sale_facts(t.receipt, t.receipt_item)


def run_payment_facts(spark, base):
    t = Tables(spark, base)
    return payment_facts(t.receipt, t.receipt_payment)


def run_ledger(spark, base):
    t = Tables(spark, base)
    return batch_ledger(t.receipt, t.receipt_item, t.receipt_payment)


def run_item_discount_facts(spark, base):
    t = Tables(spark, base)
    return item_discount_facts(t.receipt, t.receipt_item, t.receipt_item_discount, t.receipt_discounts)


def run_receipt_discount_facts(spark, base):
    t = Tables(spark, base)
    return receipt_discount_facts(run_item_discount_facts(spark, base), t.receipt_item_discount)
