"""Fixing the import batch: which receipts and shifts are pending.

A receipt key ``(cash_id, id)`` is pending when it has a row with
``ext_processed = 0`` and none with ``ext_processed = 1``. Landed files may repeat
rows, and a key can land twice, once pending and once already imported; such a key
is not pending.

In steady state the pending receipts are a small, recent slice of a long history.
The batch is therefore found from the ``ext_processed = 0`` rows (a filter pushed
to the scan); the imported history is only probed with a semi-join against those
keys, which AQE broadcasts when they are small, so the history is never grouped or
shuffled as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posledger.keys import RECEIPT_KEY
from posledger.sources.tables import Tables

OPEN, IMPORTED = 0, 1
# Column metadata that marks the receipts of a batch slice; it stays with them when they are stored.
SLICE = "batch_slice"


def _pending(receipt: DataFrame, other: list[str]) -> DataFrame:
    """Pending keys with one open row's ``other`` columns (``_row``), in one aggregate.

    The open rows are tagged 0; imported rows are tagged 1 only for keys that also
    have open rows (a semi-join probing the open keys). One group-by over that small
    union decides each key; a key with several differing open rows takes its
    smallest row. In a batch slice all open rows are pending, so nothing else is looked at.
    """
    if is_slice(receipt):
        own = receipt.filter(F.col("ext_processed") == OPEN).groupBy(*RECEIPT_KEY)
        return own.agg(F.min(F.struct(*other)).alias("_row")) if other else own.agg(F.lit(0).alias("_done"))
    open_rows = receipt.filter(F.col("ext_processed") == OPEN).select(*RECEIPT_KEY, *other)
    done = (receipt.filter(F.col("ext_processed") == IMPORTED).select(*RECEIPT_KEY)
            .join(open_rows.select(*RECEIPT_KEY), RECEIPT_KEY, "left_semi"))
    tagged = (open_rows.withColumn("_done", F.lit(0))
              .unionByName(done.withColumn("_done", F.lit(1)), allowMissingColumns=True))
    aggs = [F.max("_done").alias("_done")]
    if other:
        aggs.append(F.min(F.when(F.col("_done") == 0, F.struct(*other))).alias("_row"))
    return tagged.groupBy(*RECEIPT_KEY).agg(*aggs).filter(F.col("_done") == 0)


def is_slice(receipt: DataFrame) -> bool:
    """Whether ``receipt`` is a batch slice, whose open rows are the batch and nothing else."""
    return bool(receipt.schema["ext_processed"].metadata.get(SLICE))


def pending_keys(receipt: DataFrame) -> DataFrame:
    """Keys ``(cash_id, id)`` of receipts that are not yet imported."""
    return _pending(receipt, []).select(*RECEIPT_KEY)


def pending_headers(receipt: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per pending receipt key with the given receipt columns (all by default)."""
    columns = columns or receipt.columns
    other = [c for c in columns if c not in RECEIPT_KEY]
    picked = _pending(receipt, other)
    return picked.select(*RECEIPT_KEY, *[F.col(f"_row.{c}").alias(c) for c in other])


def semi_join(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``on`` columns appear in ``keys``; column order is kept."""
    return df.join(keys.select(*on), on, "left_semi").select(*df.columns)


def of_open_receipts(child: DataFrame, receipt: DataFrame) -> DataFrame:
    """Child rows whose receipt has an open row.

    Both sides are filtered scans, so Spark can build a runtime Bloom filter from the open
    receipts and drop the child's history before it is shuffled. The caller's own join on the
    same key then decides which of these receipts are pending. Beside a batch slice that join is enough.
    """
    if is_slice(receipt):
        return child
    keys = receipt.filter(F.col("ext_processed") == OPEN).select("cash_id", F.col("id").alias("receipt_header"))
    return semi_join(child, keys, ["cash_id", "receipt_header"])


def pending_rows(receipt: DataFrame) -> DataFrame:
    """Every distinct receipt row of a pending key, all columns."""
    return semi_join(receipt, pending_keys(receipt), RECEIPT_KEY).distinct()


def batch_slice(receipt: DataFrame, keys: DataFrame) -> DataFrame:
    """The receipt rows one batch needs, with the frozen ``keys`` pending.

    The batch's own rows are marked pending; from the rest of the history only the
    receipts the batch looks up are kept, marked imported: receipts carrying a batch
    receipt's business key (candidates for the repair) and the originals that batch
    returns refer to. Every later step of the batch reads this slice instead of the
    whole receipt history.
    """
    k = keys.select(*RECEIPT_KEY).distinct()
    cols = receipt.columns
    mine = (receipt.join(k, RECEIPT_KEY, "left_semi")
            .withColumn("ext_processed", F.lit(0).cast("int")).select(*cols))
    business = ["cash_number", "shift_open", "local_number"]
    carried = mine.select(*business).filter(F.col("shift_open").isNotNull()).distinct()
    refs = (mine.select(F.col("link_cash_id").alias("cash_id"), F.col("link_receipt").alias("id"))
            .dropna().distinct())
    # Both lookups mark the same rows, so the history is dealt out once per key and a receipt found twice is kept once.
    looked_up = (receipt.join(k, RECEIPT_KEY, "left_anti")
                 .join(refs.withColumn("_referred", F.lit(True)), RECEIPT_KEY, "left")
                 .join(carried.withColumn("_carried", F.lit(True)), business, "left")
                 .filter(F.col("_referred").isNotNull() | F.col("_carried").isNotNull())
                 .withColumn("ext_processed", F.lit(1).cast("int")).select(*cols))
    return mine.unionByName(looked_up).withMetadata("ext_processed", {SLICE: True})


def receipt_business_keys(receipt: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Pending receipts with the back office's business key columns.

    ``cash_number`` is the register number, ``z_number`` the shift the receipt was
    rung up in and ``check_number`` its number within that shift.
    """
    extra = extra or []
    heads = pending_headers(receipt, RECEIPT_KEY + ["cash_number", "shift_open", "local_number"] + extra)
    return heads.select(
        "cash_id", "id", "cash_number",
        F.col("shift_open").alias("z_number"),
        F.col("local_number").alias("check_number"),
        *extra,
    )


def distinct_shifts(cash_shift: DataFrame) -> DataFrame:
    """One row per shift key; rows equal in ``(cash_id, id)`` are copies of one shift."""
    return cash_shift.dropDuplicates(RECEIPT_KEY)


def is_pending_shift() -> Column:
    """A closed shift that is not yet final: closed, with status new or in progress."""
    return F.col("close_date").isNotNull() & F.col("ext_status").isin(0, 3)


def pending_receipts(receipt: DataFrame, cash_shift: DataFrame) -> DataFrame:
    """The batch: pending receipt keys with store, register and shift close date."""
    heads = pending_headers(receipt, ["store", "cash_number", "cash_id", "id", "shift_open"])
    shifts = (distinct_shifts(cash_shift.select("cash_id", "id", "close_date"))
              .withColumnRenamed("id", "shift_open"))
    return (heads.join(shifts, ["cash_id", "shift_open"], "left")
            .select("store", "cash_number", "cash_id", "id", "shift_open",
                    F.col("close_date").alias("shift_close_date")))


def pending_shifts(cash_shift: DataFrame) -> DataFrame:
    """Closed shifts that must still be sent to the back office."""
    return (cash_shift.filter(is_pending_shift())
            .select("store", "cash_number", "cash_id", "id", "date", "close_date")
            .distinct())


# Oracle SQL over the landed tables, used by the tests.
PENDING_KEYS_CTE = """pk AS (
  SELECT cash_id, id FROM receipt GROUP BY cash_id, id
  HAVING bool_or(ext_processed = 0) AND NOT bool_or(ext_processed = 1)
), pr AS (
  SELECT DISTINCT r.* FROM receipt r JOIN pk USING (cash_id, id)
)"""

PENDING_RECEIPTS_SQL = f"""WITH {PENDING_KEYS_CTE},
sh AS (SELECT DISTINCT cash_id, id, close_date FROM cash_shift)
SELECT pr.store, pr.cash_number, pr.cash_id, pr.id, pr.shift_open, sh.close_date AS shift_close_date
FROM pr LEFT JOIN sh ON sh.cash_id = pr.cash_id AND sh.id = pr.shift_open"""

PENDING_SHIFTS_SQL = """SELECT DISTINCT store, cash_number, cash_id, id, date, close_date
FROM cash_shift WHERE close_date IS NOT NULL AND ext_status IN (0, 3)"""


def run_pending_receipts(spark, base):

    t = Tables(spark, base)
    return pending_receipts(t.receipt, t.cash_shift)


def run_pending_shifts(spark, base):

    return pending_shifts(Tables(spark, base).cash_shift)
