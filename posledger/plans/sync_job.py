"""One import and one export by rules of a shop's own: whole shifts only, and no article without a price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.plans.import_job import import_batch
from posledger.plans.line_export import LineExport, waiting_signals
from posledger.plans.own_rules import ExportRules, ImportRules, priced_articles, receipts_of_closed_shifts
from posledger.plans.views import TillView
from posledger.session import careful_broadcasts, run_folder
from posledger.sources.tables import Tables


def run_sync_with_own_rules(spark: SparkSession, base: str) -> DataFrame:
    """Import only receipts of closed shifts and publish only articles with a price; returns what became of
    each receipt and which articles each line got: ``job, place, id, outcome``."""
    t = Tables(spark, base)
    receipts = import_batch(spark, TillView.of(t), run_folder(spark, "own_import"), rules=ImportRules(receipts_of_closed_shifts))
    found = receipts.select(F.lit("import").alias("job"), F.col("cash_id").cast("long").alias("place"), "id", "outcome")
    export = LineExport(spark, run_folder(spark, "own_export"), lambda: t.till_register, lambda: waiting_signals(t.line_signal),
                        rules=ExportRules(payload=priced_articles))
    with careful_broadcasts(spark):
        export.take(t.goods_change, 0)
        export.publish()
    items = export.line_table("items")
    if items is None:
        return found
    return found.unionByName(items.select(F.lit("export").alias("job"), F.col("line_id").cast("long").alias("place"),
                                          F.col("item_id").cast("long").alias("id"), F.lit("published").alias("outcome")))
