"""The import: take every pending receipt and shift once, reconcile, repair, post,
link online orders and acknowledge the source.

Order of writes (each a ``batch_id=`` partition of the job store):

1. freeze the batch keys and the shift status plan, and cut the till tables down to the batch,
2. stage the batch's sets for the back office, and snapshot the sale, payment and discount facts
   for inspection,
3. write repaired item amounts and receipt totals, then check the keys again,
4. post balanced receipts and replace their order links,
5. acknowledge posted receipts and the batch's shifts, and only then mark the
   batch done.

A run that finds the newest batch unfinished resumes it with its frozen keys and
rewrites its partitions, so a failure at any point never posts a receipt twice.
Rejected receipts are not acknowledged and come back in the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.keys import BUSINESS_KEY, RECEIPT_KEY
from posledger.operators.batch import batch_slice, is_pending_shift, pending_headers, pending_keys, semi_join
from posledger.operators.contents import staged_contents
from posledger.operators.extract import batch_excise_receipts, batch_logins, batch_receipts, item_excise_facts
from posledger.operators.facts import item_discount_facts, payment_facts, receipt_discount_facts, sale_facts
from posledger.operators.orders import link_online_orders
from posledger.operators.posting import close_shifts, post_receipts
from posledger.operators.reports import batch_sets, shift_summary, z_report
from posledger.plans.own_rules import ImportRules
from posledger.plans.reconcile_job import key_totals, null_safe_join, reconcile
from posledger.plans.state import JobStore, replaced_by_key
from posledger.plans.versions import VersionedTables
from posledger.plans.views import TillView, current_view
from posledger.session import careful_broadcasts, run_folder
from posledger.sources.sinks import stage_table
from posledger.sources.tables import Tables

OUTCOME_SCHEMA = ("cash_id int, id bigint, cash_number int, z_number bigint, check_number bigint, "
                  "close_date timestamp_ntz, outcome string")
POSTED, REJECTED = "posted", "rejected"


def _freeze(store: JobStore, view: TillView, batch_id: int, rules: ImportRules) -> tuple[DataFrame, DataFrame] | None:
    keys = pending_keys(view.receipt)
    if rules.choose:
        keys = semi_join(keys, rules.choose(view), RECEIPT_KEY)
    plan = close_shifts(view.receipt, view.cash_shift)
    if rules.choose_shifts:
        plan = semi_join(plan, rules.choose_shifts(plan), RECEIPT_KEY)
    if keys.isEmpty() and plan.isEmpty():
        return None
    keys = store.write_batch(keys, "batch_keys", batch_id)
    plan = store.write_batch(plan, "batch_shifts", batch_id)
    store.append_log(batch_id, "frozen")
    return keys, plan


def _frozen(store: JobStore, batch_id: int) -> tuple[DataFrame, DataFrame]:
    read = store.spark.read.parquet
    return (read(f"{store.path('batch_keys')}/batch_id={batch_id}"),
            read(f"{store.path('batch_shifts')}/batch_id={batch_id}"))


def _sliced(view: TillView, keys: DataFrame, store: JobStore, batch_id: int) -> TillView:
    """The view cut down to what one batch needs, so that later steps reread only these rows."""
    receipt = store.write_batch(batch_slice(view.receipt, keys), "slices/receipt", batch_id)
    of_receipt, of_item = ["cash_id", "receipt_header"], ["cash_id", "receipt_item"]
    heads = receipt.select("cash_id", F.col("id").alias("receipt_header"))
    items = store.write_batch(semi_join(view.receipt_item, heads, of_receipt), "slices/receipt_item", batch_id)
    item_keys = items.select("cash_id", "id", F.col("id").alias("receipt_item"))
    cuts = store.write_all({
        "slices/receipt_payment": semi_join(view.receipt_payment, heads, of_receipt),
        "slices/receipt_item_discount": semi_join(view.receipt_item_discount, item_keys, of_item),
        "slices/receipt_item_tax": semi_join(view.receipt_item_tax, item_keys, of_item),
        "slices/item_property": semi_join(view.item_property, item_keys, of_item),
        "slices/excise_mark": semi_join(view.excise_mark, item_keys, RECEIPT_KEY)}, batch_id)
    return view.with_tables(receipt=receipt, receipt_item=items,
                            **{name.removeprefix("slices/"): rows for name, rows in cuts.items()})


def batch_staging(view: TillView) -> dict[str, DataFrame]:
    """Every set that the back office takes over, by name, but for sale and payment facts, which have tables of
    their own."""
    sets = {name: df for name, df in batch_sets(view.receipt, view).items() if name not in ("sale_facts", "payment_facts")}
    sets["item_excise_facts"] = item_excise_facts(view.receipt, view.receipt_item, view.excise_mark, view.till_register)
    sets["shift_summary"] = shift_summary(sets["batch_shifts"])
    sets["z_report"] = z_report(view.receipt)
    return sets


def stage_import_batch(spark: SparkSession, landed: TillView, sessions: DataFrame, excise_receipts: DataFrame,
                       target: str) -> DataFrame:
    """Stage all that an import carries for its pending receipts under ``target``, and report it per receipt.

    The batch is fixed first, and the tables are cut down to it. ``sessions`` are cashier sessions
    and ``excise_receipts`` excise receipt records. The new sets replace those of the batch before, all at once;
    read them with :class:`VersionedTables`.
    """
    with careful_broadcasts(spark):
        return _stage_import_batch(spark, landed, sessions, excise_receipts, target)


def _stage_import_batch(spark: SparkSession, landed: TillView, sessions: DataFrame, excise_receipts: DataFrame,
                        target: str) -> DataFrame:
    store = JobStore(spark, run_folder(spark, "stage_import_batch"))
    view = _sliced(landed, store.write_batch(pending_keys(landed.receipt), "batch_keys", 1), store, 1)
    sets = batch_staging(view)
    sets["batch_logins"] = batch_logins(view.receipt, view.cash_shift, sessions)
    sets["batch_excise_receipts"] = batch_excise_receipts(view.receipt, excise_receipts)
    sets["order_links"] = link_online_orders(view.receipt, view.receipt_item, view.item_property, view.web_order)
    staging = VersionedTables(spark, target)
    staging.commit(sets)
    report = staged_contents(view.receipt, view.cash_shift, {name: staging.table(name) for name in sets})
    return store.write_batch(report, "report", 1)


def stage_batch(view: TillView, store: JobStore, batch_id: int) -> None:
    """Store the batch's sets, one table ``staged/<name>`` each."""
    store.write_all({f"staged/{name}": df for name, df in batch_staging(view).items()}, batch_id)


def snapshot_facts(view: TillView, store: JobStore) -> DataFrame:
    """Overwrite the four inspection tables with the batch's facts; returns their counts.

    Receipt-level discount facts are summed from the stored item-level copy.
    """
    stored = {
        "sale_facts": store.overwrite(sale_facts(view.receipt, view.receipt_item), "snapshots/sale_facts"),
        "payment_facts": store.overwrite(payment_facts(view.receipt, view.receipt_payment),
                                         "snapshots/payment_facts"),
    }
    idf = store.overwrite(item_discount_facts(view.receipt, view.receipt_item, view.receipt_item_discount,
                                              view.receipt_discounts), "snapshots/item_discount_facts")
    stored["item_discount_facts"] = idf
    stored["receipt_discount_facts"] = store.overwrite(
        receipt_discount_facts(idf, view.receipt_item_discount), "snapshots/receipt_discount_facts")
    counts = None
    for name, df in stored.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def import_batch(spark: SparkSession, landed: TillView, target: str, store_id: int | None = None,
                 rules: ImportRules = ImportRules()) -> DataFrame:
    """Import one batch from ``landed`` with job state under ``target``, by the user's own ``rules`` where given.

    Returns one row per batch receipt with its outcome, ``posted`` or ``rejected``.
    An empty batch writes nothing and returns no rows.
    """
    with careful_broadcasts(spark):
        return _import_batch(spark, landed, target, store_id, rules)


def _import_batch(spark: SparkSession, landed: TillView, target: str, store_id: int | None, rules: ImportRules) -> DataFrame:
    store = JobStore(spark, target)
    last, finished = store.last_batch()
    batch_id = last + 1 if finished else last
    view = current_view(landed, store, batch_id)
    if finished:
        frozen = _freeze(store, view, batch_id, rules)
        if frozen is None:
            return spark.createDataFrame([], OUTCOME_SCHEMA)
        keys, shift_plan = frozen
    else:
        keys, shift_plan = _frozen(store, batch_id)
    bview = _sliced(view, keys, store, batch_id)
    if rules.prepare:
        bview = rules.prepare(bview)

    stage_batch(bview, store, batch_id)
    snapshot_facts(bview, store)
    _, repaired = reconcile(bview, store, batch_id)

    still_off = (key_totals(repaired).filter(F.col("total") != F.col("paid"))
                 .select(*BUSINESS_KEY).withColumn("_off", F.lit(True)))
    heads = pending_headers(repaired.receipt, RECEIPT_KEY + ["cash_number", "shift_open", "local_number",
                                                             "footer_date"])
    receipts = heads.select("cash_id", "id", "cash_number", F.col("shift_open").alias("z_number"),
                            F.col("local_number").alias("check_number"), F.col("footer_date").alias("close_date"))
    outcome = (null_safe_join(receipts, still_off, BUSINESS_KEY, "left")
               .withColumn("outcome", F.when(F.col("_off"), REJECTED).otherwise(POSTED))
               .drop("_off"))
    rows = post_receipts(repaired.receipt)
    if rules.post:  # stored, so that outcomes, links and acknowledgements follow one decision
        balanced = semi_join(rows, outcome.filter(F.col("outcome") == POSTED), RECEIPT_KEY)
        rows = store.write_batch(rules.post(balanced).select(*rows.columns), "accepted", batch_id)
        accepted = rows.select(*RECEIPT_KEY, F.lit(POSTED).alias("_own")).distinct()
        outcome = (outcome.join(accepted, RECEIPT_KEY, "left").select(*outcome.columns, "_own")
                   .withColumn("outcome", F.coalesce("_own", F.lit(REJECTED))).drop("_own"))
    outcome = store.write_batch(outcome, "outcomes", batch_id).drop("batch_id")
    posted_keys = outcome.filter(F.col("outcome") == POSTED).select(*RECEIPT_KEY)

    store.write_batch(semi_join(rows, posted_keys, RECEIPT_KEY), "posted", batch_id)
    links = link_online_orders(repaired.receipt, repaired.receipt_item, repaired.item_property,
                               repaired.web_order, store_id)
    store.write_batch(semi_join(links, posted_keys, RECEIPT_KEY), "order_links", batch_id)

    store.write_batch(posted_keys, "acks_receipts", batch_id)
    store.write_batch(shift_plan.select("cash_id", "id", "new_status"), "acks_shifts", batch_id)
    outcome = outcome.select("cash_id", "id", "cash_number", "z_number", "check_number", "close_date", "outcome")
    if rules.commit:
        rules.commit(outcome, batch_id)
    store.append_log(batch_id, "done")
    return outcome


def pending_digest(spark: SparkSession, landed: TillView, target: str) -> list[tuple] | None:
    """Counts and hashes of all rows that decide the next batch: pending receipts with their items
    and payments, and pending shifts. None while a batch is unfinished."""
    with careful_broadcasts(spark):
        return _pending_digest(spark, landed, target)


def _pending_digest(spark: SparkSession, landed: TillView, target: str) -> list[tuple] | None:
    store = JobStore(spark, target)
    last, finished = store.last_batch()
    if not finished:
        return None
    view = current_view(landed, store, last + 1)
    keys = pending_keys(view.receipt)
    heads, of_receipt = keys.withColumnRenamed("id", "receipt_header"), ["cash_id", "receipt_header"]
    deciding = [semi_join(view.receipt, keys, RECEIPT_KEY), semi_join(view.receipt_item, heads, of_receipt),
                semi_join(view.receipt_payment, heads, of_receipt), view.cash_shift.filter(is_pending_shift())]
    digests = [df.agg(F.lit(i).alias("part"), F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)")))
               for i, df in enumerate(deciding)]
    return sorted(tuple(r) for r in digests[0].union(digests[1]).union(digests[2]).union(digests[3]).collect())


def posted_table(spark: SparkSession, target: str) -> DataFrame | None:
    """The posted table: every receipt's row from the latest batch that posted it."""
    log = JobStore(spark, target).read("posted")
    return None if log is None else replaced_by_key(log, RECEIPT_KEY)


def stored_order_links(spark: SparkSession, target: str) -> DataFrame | None:
    """Stored order links: a receipt's links are those of the latest batch that linked it."""
    log = JobStore(spark, target).read("order_links")
    return None if log is None else replaced_by_key(log, RECEIPT_KEY)


def receipts_now(spark: SparkSession, landed: TillView, target: str) -> DataFrame:
    """The receipt table as the finished batches left it."""
    store = JobStore(spark, target)
    last, finished = store.last_batch()
    return current_view(landed, store, last + 1 if finished else last).receipt


def run_import_batch(spark: SparkSession, base: str) -> DataFrame:
    """One import over the landed tables under ``base``, with fresh job state."""
    return import_batch(spark, TillView.of(Tables(spark, base)), run_folder(spark, "import_batch"))


def run_snapshot_facts(spark: SparkSession, base: str) -> DataFrame:
    """Write the four inspection tables of the current batch; returns their row counts."""
    store = JobStore(spark, run_folder(spark, "snapshot_facts"))
    return snapshot_facts(TillView.of(Tables(spark, base)), store)


def run_stage_table(spark: SparkSession, base: str) -> DataFrame:
    """Stage the batch receipts into a staging table; returns the row count written."""
    count = stage_table(batch_receipts(Tables(spark, base).receipt), run_folder(spark, "stage_table"))
    return spark.createDataFrame([(count,)], "row_count bigint")
