"""Reports of an import: counts for the log, the back office's Z report and shift
summary, and checks of the tills' own shift counters.

Every report is an aggregate with map-side partial aggregation, so a register or
shift that holds a large share of the receipts is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posledger.keys import RECEIPT_KEY
from posledger.operators import extract, facts, orders
from posledger.operators.batch import PENDING_KEYS_CTE, batch_slice, pending_headers, pending_keys, pending_shifts
from posledger.operators.extract import BATCH_SHIFTS_SQL
from posledger.operators.facts import PAYMENT_FACTS_SQL
from posledger.operators.topology import active_lines, register_lines, register_names
from posledger.plans.state import JobStore
from posledger.plans.views import TillView
from posledger.session import materialize, run_folder
from posledger.sources.tables import Tables

SUM_TYPE = "decimal(30,4)"
# Columns that the staged sets look at; the others only tell whole rows apart.
COUNTED_BY = {
    "receipt": ["store", "cash_number", "cash_id", "id", "local_number", "shift_open", "date", "pos", "link_receipt",
                "link_cash_id", "result", "footer_date", "ext_processed"],
    "receipt_item": ["cash_id", "id", "receipt_header", "item", "type", "position", "real_amount"],
    "receipt_payment": ["cash_id", "id", "receipt_header", "type", "amount"],
    "receipt_discounts": ["cash_id", "id", "receipt_header"],
    "receipt_item_discount": ["cash_id", "id", "receipt_item"],
}


def register_counts(payments: DataFrame, till_register: DataFrame) -> DataFrame:
    """Payment facts per register name, sorted by name; unknown registers drop out."""
    return (payments.select("cash_number").join(register_names(till_register), "cash_number")
            .groupBy("cash_name").agg(F.count(F.lit(1)).alias("payment_rows"))
            .orderBy("cash_name"))


def batch_counts(staged: dict[str, DataFrame]) -> DataFrame:
    """Row count of each staged set, one row per set, in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in staged.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def condensed(df: DataFrame, keep: list[str]) -> DataFrame:
    """``df`` with the columns outside ``keep`` replaced by one 64-bit hash of them.

    Copies of a row stay copies, and other rows stay different: only rows that agree in all of ``keep``, their
    key included, are told apart by the hash. Nulls count by their place, as the hash alone passes over them.
    """
    rest = [part for c in df.columns if c not in keep for part in (F.col(c), F.col(c).isNull())]
    return df.select(*keep, F.xxhash64(*rest).alias("_rest"))


def staged_sets(t: Tables) -> dict[str, DataFrame]:
    """The eleven sets one import stages, by name, in a form made for counting: columns that
    no set looks at are condensed, so each set has its rows but not all of its columns.

    Pending receipts are decided once: the batch's slice of the receipt history is
    stored, and every set reads that slice instead of rescanning all receipts. So are the
    batch's items and payments, which several sets read.
    """
    receipt = materialize(batch_slice(condensed(t.receipt, COUNTED_BY["receipt"]), pending_keys(t.receipt)))
    child = {name: condensed(t[name], columns) for name, columns in COUNTED_BY.items() if name != "receipt"}
    child |= JobStore(t.spark, run_folder(t.spark, "batch_counts")).write_all({
        "receipt_item": extract.batch_items(receipt, child["receipt_item"]),
        "receipt_payment": extract.batch_payments(receipt, child["receipt_payment"])}, 1)
    return batch_sets(receipt, TillView.of(t).with_tables(**child))


def batch_sets(receipt: DataFrame, t) -> dict[str, DataFrame]:
    """The sets of a batch from its ``receipt`` slice; ``t`` has the other tables as attributes."""
    return {
        "batch_receipts": extract.batch_receipts(receipt),
        "batch_shifts": extract.batch_shifts(receipt, t.cash_shift),
        "batch_items": extract.batch_items(receipt, t.receipt_item),
        "batch_payments": extract.batch_payments(receipt, t.receipt_payment),
        "batch_item_discounts": extract.batch_item_discounts(receipt, t.receipt_item, t.receipt_item_discount),
        "batch_receipt_discounts": extract.batch_receipt_discounts(receipt, t.receipt_discounts),
        "batch_item_taxes": extract.batch_item_taxes(receipt, t.receipt_item, t.receipt_item_tax),
        "excise_marks": extract.excise_marks(receipt, t.receipt_item, t.excise_mark, t.till_register),
        "order_receipts": orders.order_receipts(receipt, t.receipt_item, t.item_property, t.web_order),
        "sale_facts": facts.sale_facts(receipt, t.receipt_item),
        "payment_facts": facts.payment_facts(receipt, t.receipt_payment),
    }


def z_report(receipt: DataFrame) -> DataFrame:
    """Sale and return totals of batch receipts per shift; a return links a sale."""
    heads = pending_headers(receipt, RECEIPT_KEY + ["shift_open", "link_receipt", "amount"])
    is_return = F.col("link_receipt").isNotNull()
    zero = F.lit(0).cast(SUM_TYPE)
    return (heads.filter(F.col("shift_open").isNotNull())
            .groupBy("cash_id", F.col("shift_open").alias("shift_id"))
            .agg(F.coalesce(F.sum(F.when(~is_return, F.col("amount"))).cast(SUM_TYPE), zero).alias("sale_sum"),
                 F.coalesce(F.sum(F.when(is_return, F.col("amount"))).cast(SUM_TYPE), zero).alias("return_sum")))


def shift_summary(shifts: DataFrame) -> DataFrame:
    """Back-office summary of batch shifts from the till's own counters."""
    return shifts.select("cash_id", "id", "cash_number", "number", F.col("date").alias("open_date"), "close_date",
                         F.col("sale").alias("sale_sum"), F.col("return").alias("return_sum"),
                         F.col("cancel").alias("storno_sum"), F.col("cancel_return").alias("storno_return_sum"),
                         (F.col("sale") - F.col("return")).alias("result_sum"))


def closed_shift_report(shifts: DataFrame, till_register: DataFrame) -> DataFrame:
    """Register name of every closed batch shift, sorted; duplicates kept."""
    return (shifts.filter(F.col("close_date").isNotNull()).select("cash_number")
            .join(register_names(till_register), "cash_number")
            .select("cash_name").orderBy("cash_name"))


def shift_counter_check(cash_shift: DataFrame, receipt: DataFrame) -> DataFrame:
    """Each shift's own sale and return counters against its completed receipts.

    A receipt key counts once; a key that landed both pending and imported counts
    with its imported row.
    """
    per_key = (receipt.groupBy(*RECEIPT_KEY)
               .agg(F.max(F.struct("ext_processed", "result", "link_receipt", "shift_open", "amount")).alias("_r"))
               .select("cash_id", "_r.*")
               .filter(F.col("result") == 0))
    is_return = F.col("link_receipt").isNotNull()
    amount = F.coalesce(F.col("amount"), F.lit(0))
    totals = (per_key.groupBy("cash_id", F.col("shift_open").alias("id"))
              .agg(F.sum(F.when(~is_return, amount)).alias("receipt_sale"),
                   F.sum(F.when(is_return, amount)).alias("receipt_return")))
    zero = F.lit(0).cast(SUM_TYPE)
    shifts = cash_shift.select("cash_id", "id", F.col("sale").alias("till_sale"),
                               F.col("return").alias("till_return")).dropDuplicates(RECEIPT_KEY)
    out = (shifts.join(totals, RECEIPT_KEY, "left")
           .withColumn("receipt_sale", F.coalesce(F.col("receipt_sale").cast(SUM_TYPE), zero))
           .withColumn("receipt_return", F.coalesce(F.col("receipt_return").cast(SUM_TYPE), zero)))
    return out.select("cash_id", "id", "till_sale", "receipt_sale", "till_return", "receipt_return",
                      ((F.col("till_sale") == F.col("receipt_sale"))
                       & (F.col("till_return") == F.col("receipt_return"))).alias("matches"))


def import_backlog(receipt: DataFrame, cash_shift: DataFrame, till_register: DataFrame) -> DataFrame:
    """Per active line: pending receipts, closed shifts not yet final, oldest pending."""
    lines = register_lines(till_register)
    rec = (pending_headers(receipt, RECEIPT_KEY + ["date"]).join(lines, "cash_id")
           .groupBy("line_id").agg(F.count(F.lit(1)).alias("pending_receipts"),
                                   F.min("date").alias("oldest_pending")))
    shi = (pending_shifts(cash_shift).join(lines, "cash_id")
           .groupBy("line_id").agg(F.count(F.lit(1)).alias("pending_shifts")))
    return (active_lines(till_register).select("line_id")
            .join(rec, "line_id", "left").join(shi, "line_id", "left")
            .select("line_id", F.coalesce("pending_receipts", F.lit(0)).alias("pending_receipts"),
                    F.coalesce("pending_shifts", F.lit(0)).alias("pending_shifts"), "oldest_pending"))


def run_register_counts(spark, base):
    t = Tables(spark, base)
    return register_counts(facts.payment_facts(t.receipt, t.receipt_payment), t.till_register)


def run_batch_counts(spark, base):
    return batch_counts(staged_sets(Tables(spark, base)))


def run_z_report(spark, base):
    return z_report(Tables(spark, base).receipt)


def run_shift_summary(spark, base):
    t = Tables(spark, base)
    return shift_summary(extract.batch_shifts(t.receipt, t.cash_shift))


def run_closed_shift_report(spark, base):
    t = Tables(spark, base)
    return closed_shift_report(extract.batch_shifts(t.receipt, t.cash_shift), t.till_register)


def run_shift_counter_check(spark, base):
    t = Tables(spark, base)
    return shift_counter_check(t.cash_shift, t.receipt)


def run_import_backlog(spark, base):
    t = Tables(spark, base)
    return import_backlog(t.receipt, t.cash_shift, t.till_register)


# Oracle SQL over the landed tables, used by the tests.
REGISTER_COUNTS_SQL = f"""WITH pf AS ({PAYMENT_FACTS_SQL}),
rn AS (SELECT DISTINCT cash_number, cash_name FROM till_register WHERE cash_number IS NOT NULL AND cash_name IS NOT NULL)
SELECT cash_name, count(*) AS payment_rows FROM pf JOIN rn USING (cash_number) GROUP BY cash_name"""

Z_REPORT_SQL = f"""WITH {PENDING_KEYS_CTE}
SELECT cash_id, shift_open AS shift_id,
  CAST(coalesce(sum(CASE WHEN link_receipt IS NULL THEN amount END), 0) AS DECIMAL(30,4)) AS sale_sum,
  CAST(coalesce(sum(CASE WHEN link_receipt IS NOT NULL THEN amount END), 0) AS DECIMAL(30,4)) AS return_sum
FROM pr WHERE shift_open IS NOT NULL GROUP BY cash_id, shift_open"""

SHIFT_SUMMARY_SQL = f"""SELECT cash_id, id, cash_number, number, date AS open_date, close_date, sale AS sale_sum,
  return AS return_sum, cancel AS storno_sum, cancel_return AS storno_return_sum,
  CAST(sale - return AS DECIMAL(21,4)) AS result_sum FROM ({BATCH_SHIFTS_SQL})"""

CLOSED_SHIFT_REPORT_SQL = f"""WITH rn AS (SELECT DISTINCT cash_number, cash_name FROM till_register
  WHERE cash_number IS NOT NULL AND cash_name IS NOT NULL)
SELECT rn.cash_name FROM ({BATCH_SHIFTS_SQL}) s JOIN rn USING (cash_number) WHERE s.close_date IS NOT NULL"""

SHIFT_COUNTER_CHECK_SQL = """WITH r AS (
  SELECT cash_id, id, arg_max(result, ext_processed) AS result, arg_max(link_receipt, ext_processed) AS link_receipt,
         arg_max(shift_open, ext_processed) AS shift_open, arg_max(amount, ext_processed) AS amount
  FROM (SELECT DISTINCT cash_id, id, ext_processed, result, link_receipt, shift_open, amount FROM receipt)
  GROUP BY cash_id, id),
t AS (SELECT cash_id, shift_open AS id,
  sum(CASE WHEN link_receipt IS NULL THEN coalesce(amount, 0) END) AS rs,
  sum(CASE WHEN link_receipt IS NOT NULL THEN coalesce(amount, 0) END) AS rr
  FROM r WHERE result = 0 GROUP BY 1, 2),
s AS (SELECT DISTINCT cash_id, id, sale, return FROM cash_shift)
SELECT s.cash_id, s.id, s.sale AS till_sale, CAST(coalesce(t.rs, 0) AS DECIMAL(30,4)) AS receipt_sale,
  s.return AS till_return, CAST(coalesce(t.rr, 0) AS DECIMAL(30,4)) AS receipt_return,
  s.sale = coalesce(t.rs, 0) AND s.return = coalesce(t.rr, 0) AS matches
FROM s LEFT JOIN t USING (cash_id, id)"""

IMPORT_BACKLOG_SQL = f"""WITH {PENDING_KEYS_CTE},
rl AS (SELECT DISTINCT cash_id, line_id FROM till_register WHERE cash_id IS NOT NULL),
al AS (SELECT DISTINCT line_id FROM till_register WHERE cash_id IS NOT NULL),
pkd AS (SELECT cash_id, id, min(date) AS date FROM pr GROUP BY 1, 2),
rc AS (SELECT line_id, count(*) AS n, min(date) AS oldest FROM pkd JOIN rl USING (cash_id) GROUP BY 1),
ps AS (SELECT DISTINCT store, cash_number, cash_id, id, date, close_date FROM cash_shift
       WHERE close_date IS NOT NULL AND ext_status IN (0, 3)),
sc AS (SELECT line_id, count(*) AS n FROM ps JOIN rl USING (cash_id) GROUP BY 1)
SELECT al.line_id, coalesce(rc.n, 0) AS pending_receipts, coalesce(sc.n, 0) AS pending_shifts, rc.oldest AS oldest_pending
FROM al LEFT JOIN rc USING (line_id) LEFT JOIN sc USING (line_id)"""


def _batch_counts_sql() -> str:
    from posledger.operators import extract as e
    from posledger.operators.facts import SALE_FACTS_SQL
    from posledger.operators.orders import ORDER_RECEIPTS_SQL
    sets = {
        "batch_receipts": e.BATCH_RECEIPTS_SQL, "batch_shifts": e.BATCH_SHIFTS_SQL,
        "batch_items": e.BATCH_ITEMS_SQL, "batch_payments": e.BATCH_PAYMENTS_SQL,
        "batch_item_discounts": e.BATCH_ITEM_DISCOUNTS_SQL,
        "batch_receipt_discounts": e.BATCH_RECEIPT_DISCOUNTS_SQL,
        "batch_item_taxes": e.BATCH_ITEM_TAXES_SQL, "excise_marks": e.EXCISE_MARKS_SQL,
        "order_receipts": ORDER_RECEIPTS_SQL, "sale_facts": SALE_FACTS_SQL, "payment_facts": PAYMENT_FACTS_SQL,
    }
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
                                for name, sql in sets.items())


BATCH_COUNTS_SQL = _batch_counts_sql()
