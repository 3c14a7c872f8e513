"""Extracts of the batch: every child row the import stages for its pending receipts.

Each extract is a semi-join of a child table to the batch keys followed by a
whole-row de-duplication (landed files repeat rows). Semi-joins never multiply rows,
and the batch side is small enough for AQE to broadcast it at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posledger.keys import RECEIPT_KEY
from posledger.operators.batch import (PENDING_KEYS_CTE, is_pending_shift, of_open_receipts, pending_headers,
                                       pending_keys, pending_rows, semi_join)
from posledger.operators.topology import latest_version
from posledger.sources.tables import Tables

# Till software major version from which excise marks come from the current table.
CURRENT_MARKS_FROM_MAJOR = 74


def _batch_children_keys(receipt: DataFrame) -> DataFrame:
    return pending_keys(receipt).withColumnRenamed("id", "receipt_header")


def batch_receipts(receipt: DataFrame) -> DataFrame:
    """Batch receipt rows plus shift, number, register and date of the original sale
    a return refers to, looked up in the whole receipt history."""
    rows = pending_rows(receipt)
    refs = (rows.select(F.col("link_cash_id").alias("cash_id"), F.col("link_receipt").alias("id"))
            .filter(F.col("cash_id").isNotNull() & F.col("id").isNotNull()).distinct())
    originals = (receipt.select(*RECEIPT_KEY, "shift_open", "local_number", "pos", "date")
                 .join(refs, RECEIPT_KEY, "left_semi")
                 .groupBy(*RECEIPT_KEY)
                 .agg(F.min(F.struct("shift_open", "local_number", "pos", "date")).alias("_o"))
                 .select(F.col("cash_id").alias("_cash"), F.col("id").alias("_receipt"),
                         F.col("_o.shift_open").alias("shift_ret"),
                         F.col("_o.local_number").alias("local_number_ret"),
                         F.col("_o.pos").alias("pos_ret"), F.col("_o.date").alias("date_ret")))
    # Most receipts refer to no sale. Their null register never matches, and their own id beside it
    # spreads them over all tasks.
    linked = F.col("link_cash_id").isNotNull() & F.col("link_receipt").isNotNull()
    keyed = (rows.withColumn("_cash", F.when(linked, F.col("link_cash_id")))
             .withColumn("_receipt", F.when(linked, F.col("link_receipt")).otherwise(F.col("id"))))
    return keyed.join(originals, ["_cash", "_receipt"], "left").select(
        *rows.columns, "shift_ret", "local_number_ret", "pos_ret", "date_ret")


def batch_logins(receipt: DataFrame, cash_shift: DataFrame, login: DataFrame) -> DataFrame:
    """Cashier sessions used by batch receipts whose shift exists."""
    heads = pending_headers(receipt, RECEIPT_KEY + ["login", "shift_open"])
    shifts = cash_shift.select("cash_id", F.col("id").alias("shift_open"))
    used = (heads.join(shifts, ["cash_id", "shift_open"], "left_semi")
            .select("cash_id", F.col("login").alias("id")).filter(F.col("id").isNotNull()))
    return semi_join(login, used, RECEIPT_KEY).distinct()


def batch_items(receipt: DataFrame, receipt_item: DataFrame) -> DataFrame:
    """All item rows of batch receipts, of every type."""
    return semi_join(of_open_receipts(receipt_item, receipt), _batch_children_keys(receipt), ["cash_id", "receipt_header"]).distinct()


def batch_payments(receipt: DataFrame, receipt_payment: DataFrame) -> DataFrame:
    """All payment rows of batch receipts, of every type."""
    return semi_join(of_open_receipts(receipt_payment, receipt), _batch_children_keys(receipt), ["cash_id", "receipt_header"]).distinct()


def _batch_item_keys(receipt: DataFrame, receipt_item: DataFrame) -> DataFrame:
    return (of_open_receipts(receipt_item.select("cash_id", "id", "receipt_header"), receipt)
            .join(_batch_children_keys(receipt), ["cash_id", "receipt_header"], "left_semi")
            .select("cash_id", "id"))


def batch_item_discounts(receipt: DataFrame, receipt_item: DataFrame,
                         receipt_item_discount: DataFrame) -> DataFrame:
    """Discounts applied to items of batch receipts."""
    items = _batch_item_keys(receipt, receipt_item).withColumnRenamed("id", "receipt_item")
    return semi_join(receipt_item_discount, items, ["cash_id", "receipt_item"]).distinct()


def batch_receipt_discounts(receipt: DataFrame, receipt_discounts: DataFrame) -> DataFrame:
    """Receipt-level discounts, cards and campaigns of batch receipts."""
    return semi_join(of_open_receipts(receipt_discounts, receipt), _batch_children_keys(receipt), ["cash_id", "receipt_header"]).distinct()


def batch_item_taxes(receipt: DataFrame, receipt_item: DataFrame, receipt_item_tax: DataFrame) -> DataFrame:
    """Tax name, percent and amount per item of batch receipts; equal taxes collapse."""
    items = (of_open_receipts(receipt_item.select("cash_id", F.col("id").alias("item_id"), "receipt_header", "position",
                                                  "item"), receipt)
             .join(_batch_children_keys(receipt), ["cash_id", "receipt_header"], "left_semi"))
    taxes = receipt_item_tax.select("cash_id", F.col("receipt_item").alias("item_id"), "name", "percent", "amount")
    return (items.join(taxes, ["cash_id", "item_id"])
            .select("cash_id", "receipt_header", "item_id", "position", "item", "name", "percent", "amount")
            .distinct())


def batch_excise_receipts(receipt: DataFrame, excise_receipt: DataFrame) -> DataFrame:
    """Excise receipt records of batch receipts; deleted ones are kept."""
    return semi_join(excise_receipt, pending_keys(receipt), RECEIPT_KEY).distinct()


def batch_shifts(receipt: DataFrame, cash_shift: DataFrame) -> DataFrame:
    """Shifts used by batch receipts, plus closed shifts not yet final."""
    used = (pending_headers(receipt, RECEIPT_KEY + ["shift_open"])
            .select("cash_id", F.col("shift_open").alias("id"))
            .filter(F.col("id").isNotNull()).distinct()
            .withColumn("_used", F.lit(True)))
    return (cash_shift.join(used, RECEIPT_KEY, "left")
            .filter(F.col("_used").isNotNull() | is_pending_shift())
            .select(*cash_shift.columns)
            .distinct())


def _batch_item_stores(receipt: DataFrame, receipt_item: DataFrame) -> DataFrame:
    """Items of batch receipts with their receipt's store: ``(cash_id, id, store)``."""
    heads = pending_headers(receipt, RECEIPT_KEY + ["store"]).withColumnRenamed("id", "receipt_header")
    return (of_open_receipts(receipt_item.select("cash_id", "id", "receipt_header"), receipt)
            .join(heads, ["cash_id", "receipt_header"])
            .select("cash_id", "id", "store").distinct())


def _marks(receipt: DataFrame, receipt_item: DataFrame, excise_mark: DataFrame, source: int,
           keep_null: bool) -> DataFrame:
    marks = excise_mark.filter(F.col("source") == source).select("cash_id", "id", "egais_barcode")
    if not keep_null:
        marks = marks.filter(F.col("egais_barcode").isNotNull())
    return (marks.join(_batch_item_stores(receipt, receipt_item), RECEIPT_KEY)
            .select("store", "cash_id", "id", "egais_barcode", F.lit(0).cast("smallint").alias("deleted"))
            .distinct())


def excise_marks_legacy(receipt: DataFrame, receipt_item: DataFrame, excise_mark: DataFrame) -> DataFrame:
    """Stamps of batch items from the older mark table (source 0); null barcodes kept."""
    return _marks(receipt, receipt_item, excise_mark, 0, keep_null=True)


def excise_marks_current(receipt: DataFrame, receipt_item: DataFrame, excise_mark: DataFrame) -> DataFrame:
    """Stamps of batch items from the current mark table (source 1); null barcodes dropped."""
    return _marks(receipt, receipt_item, excise_mark, 1, keep_null=False)


def excise_marks(receipt: DataFrame, receipt_item: DataFrame, excise_mark: DataFrame,
                 till_register: DataFrame) -> DataFrame:
    """Stamps from the table that each register's line version uses (74 and up: current)."""
    majors = (till_register.filter(F.col("cash_id").isNotNull()).select("cash_id", "line_id").distinct()
              .join(latest_version(till_register).select("line_id", "major"), "line_id")
              .filter(F.col("major").isNotNull()))
    old = majors.filter(F.col("major") < CURRENT_MARKS_FROM_MAJOR).select("cash_id")
    new = majors.filter(F.col("major") >= CURRENT_MARKS_FROM_MAJOR).select("cash_id")
    return (semi_join(excise_marks_legacy(receipt, receipt_item, excise_mark), old, ["cash_id"])
            .unionByName(semi_join(excise_marks_current(receipt, receipt_item, excise_mark), new, ["cash_id"])))


def item_excise_facts(receipt: DataFrame, receipt_item: DataFrame, excise_mark: DataFrame,
                      till_register: DataFrame) -> DataFrame:
    """Batch excise stamps re-keyed for the back office by business key and item position."""
    marks = (excise_marks(receipt, receipt_item, excise_mark, till_register)
             .filter(F.col("egais_barcode").isNotNull()).select("cash_id", "id", "store", "egais_barcode"))
    items = of_open_receipts(receipt_item.select("cash_id", "id", "receipt_header", "position"), receipt)
    heads = (pending_headers(receipt, RECEIPT_KEY + ["cash_number", "shift_open", "local_number"])
             .withColumnRenamed("id", "receipt_header"))
    whole = "decimal(20,0)"
    return (marks.join(items, RECEIPT_KEY).join(heads, ["cash_id", "receipt_header"])
            .select(F.col("store").alias("shop_index"), "cash_number",
                    F.col("shift_open").cast(whole).alias("z_number"),
                    F.col("local_number").cast(whole).alias("check_number"),
                    F.col("position").cast(whole).alias("pos_id"), "egais_barcode")
            .distinct())


def receipt_excise_facts(receipt: DataFrame, excise_receipts: DataFrame) -> DataFrame:
    """Excise verification URL per batch receipt, keyed by store and business key."""
    heads = pending_headers(receipt, RECEIPT_KEY + ["store", "cash_number", "shift_open", "local_number"])
    url = F.col("url") if "url" in excise_receipts.columns else F.lit(None).cast("string")
    whole = "decimal(20,0)"
    return (excise_receipts.select(*RECEIPT_KEY, url.alias("url"))
            .join(heads, RECEIPT_KEY)
            .select(F.col("store").alias("shop_index"), "cash_number",
                    F.col("shift_open").cast(whole).alias("z_number"),
                    F.col("local_number").cast(whole).alias("check_number"), "url")
            .distinct())


def run_batch_receipts(spark, base):
    return batch_receipts(Tables(spark, base).receipt)


def run_batch_items(spark, base):
    t = Tables(spark, base)
    return batch_items(t.receipt, t.receipt_item)


def run_batch_payments(spark, base):
    t = Tables(spark, base)
    return batch_payments(t.receipt, t.receipt_payment)


def run_batch_item_discounts(spark, base):
    t = Tables(spark, base)
    return batch_item_discounts(t.receipt, t.receipt_item, t.receipt_item_discount)


def run_batch_receipt_discounts(spark, base):
    t = Tables(spark, base)
    return batch_receipt_discounts(t.receipt, t.receipt_discounts)


def run_batch_item_taxes(spark, base):
    t = Tables(spark, base)
    return batch_item_taxes(t.receipt, t.receipt_item, t.receipt_item_tax)


def run_batch_shifts(spark, base):
    t = Tables(spark, base)
    return batch_shifts(t.receipt, t.cash_shift)


def run_excise_marks_legacy(spark, base):
    t = Tables(spark, base)
    return excise_marks_legacy(t.receipt, t.receipt_item, t.excise_mark)


def run_excise_marks_current(spark, base):
    t = Tables(spark, base)
    return excise_marks_current(t.receipt, t.receipt_item, t.excise_mark)


def run_excise_marks(spark, base):
    t = Tables(spark, base)
    return excise_marks(t.receipt, t.receipt_item, t.excise_mark, t.till_register)


def run_item_excise_facts(spark, base):
    t = Tables(spark, base)
    return item_excise_facts(t.receipt, t.receipt_item, t.excise_mark, t.till_register)


# Oracle SQL over the landed tables, used by the tests.
BATCH_RECEIPTS_SQL = f"""WITH {PENDING_KEYS_CTE},
o AS (SELECT DISTINCT cash_id, id, shift_open, local_number, pos, date FROM receipt)
SELECT pr.*, o.shift_open AS shift_ret, o.local_number AS local_number_ret, o.pos AS pos_ret, o.date AS date_ret
FROM pr LEFT JOIN o ON o.cash_id = pr.link_cash_id AND o.id = pr.link_receipt"""

BATCH_ITEMS_SQL = f"""WITH {PENDING_KEYS_CTE}
SELECT DISTINCT i.* FROM receipt_item i JOIN pk ON pk.cash_id = i.cash_id AND pk.id = i.receipt_header"""

BATCH_PAYMENTS_SQL = f"""WITH {PENDING_KEYS_CTE}
SELECT DISTINCT p.* FROM receipt_payment p JOIN pk ON pk.cash_id = p.cash_id AND pk.id = p.receipt_header"""

BATCH_ITEM_DISCOUNTS_SQL = f"""WITH {PENDING_KEYS_CTE},
bi AS (SELECT DISTINCT i.cash_id, i.id FROM receipt_item i JOIN pk ON pk.cash_id = i.cash_id AND pk.id = i.receipt_header)
SELECT DISTINCT d.* FROM receipt_item_discount d JOIN bi ON bi.cash_id = d.cash_id AND bi.id = d.receipt_item"""

BATCH_RECEIPT_DISCOUNTS_SQL = f"""WITH {PENDING_KEYS_CTE}
SELECT DISTINCT d.* FROM receipt_discounts d JOIN pk ON pk.cash_id = d.cash_id AND pk.id = d.receipt_header"""

BATCH_ITEM_TAXES_SQL = f"""WITH {PENDING_KEYS_CTE}
SELECT DISTINCT i.cash_id, i.receipt_header, i.id AS item_id, i.position, i.item, t.name, t.percent, t.amount
FROM receipt_item i JOIN pk ON pk.cash_id = i.cash_id AND pk.id = i.receipt_header
JOIN receipt_item_tax t ON t.cash_id = i.cash_id AND t.receipt_item = i.id"""

BATCH_SHIFTS_SQL = f"""WITH {PENDING_KEYS_CTE},
used AS (SELECT DISTINCT cash_id, shift_open AS id FROM pr WHERE shift_open IS NOT NULL)
SELECT DISTINCT s.* FROM cash_shift s
WHERE (s.cash_id, s.id) IN (SELECT (cash_id, id) FROM used)
   OR (s.close_date IS NOT NULL AND s.ext_status IN (0, 3))"""

BATCH_ITEM_STORES_CTE = f"""{PENDING_KEYS_CTE},
bis AS (SELECT DISTINCT i.cash_id, i.id, pr.store FROM receipt_item i
        JOIN pr ON pr.cash_id = i.cash_id AND pr.id = i.receipt_header)"""

EXCISE_MARKS_LEGACY_SQL = f"""WITH {BATCH_ITEM_STORES_CTE}
SELECT bis.store, m.cash_id, m.id, m.egais_barcode, CAST(0 AS SMALLINT) AS deleted
FROM (SELECT DISTINCT cash_id, id, egais_barcode FROM excise_mark WHERE source = 0) m
JOIN bis ON bis.cash_id = m.cash_id AND bis.id = m.id"""

EXCISE_MARKS_CURRENT_SQL = f"""WITH {BATCH_ITEM_STORES_CTE}
SELECT bis.store, m.cash_id, m.id, m.egais_barcode, CAST(0 AS SMALLINT) AS deleted
FROM (SELECT DISTINCT cash_id, id, egais_barcode FROM excise_mark
      WHERE source = 1 AND egais_barcode IS NOT NULL) m
JOIN bis ON bis.cash_id = m.cash_id AND bis.id = m.id"""

REGISTER_MAJOR_CTE = """lv AS (
  SELECT line_id, arg_max(trim(till_version), (version_moment, trim(till_version))) AS tv
  FROM till_register GROUP BY line_id),
rm AS (SELECT DISTINCT t.cash_id,
       TRY_CAST(NULLIF(regexp_extract(left(lv.tv, 10), '^[0-9]+', 0), '') AS INTEGER) AS major
       FROM till_register t JOIN lv USING (line_id) WHERE t.cash_id IS NOT NULL)"""

EXCISE_MARKS_SQL = f"""WITH {REGISTER_MAJOR_CTE}
SELECT * FROM ({EXCISE_MARKS_LEGACY_SQL}) l WHERE l.cash_id IN (SELECT cash_id FROM rm WHERE major < 74)
UNION ALL
SELECT * FROM ({EXCISE_MARKS_CURRENT_SQL}) c WHERE c.cash_id IN (SELECT cash_id FROM rm WHERE major >= 74)"""

ITEM_EXCISE_FACTS_SQL = f"""WITH {PENDING_KEYS_CTE},
em AS ({EXCISE_MARKS_SQL}),
it AS (SELECT DISTINCT cash_id, id, receipt_header, position FROM receipt_item)
SELECT DISTINCT em.store AS shop_index, pr.cash_number, CAST(pr.shift_open AS DECIMAL(20,0)) AS z_number,
       CAST(pr.local_number AS DECIMAL(20,0)) AS check_number, CAST(it.position AS DECIMAL(20,0)) AS pos_id,
       em.egais_barcode
FROM em JOIN it ON it.cash_id = em.cash_id AND it.id = em.id
JOIN pr ON pr.cash_id = it.cash_id AND pr.id = it.receipt_header
WHERE em.egais_barcode IS NOT NULL"""
