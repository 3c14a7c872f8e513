"""Plan shape: no Python evaluation, no cartesian products, pruned and filtered scans."""

import os

import pytest

from posledger.operators import extract, facts, orders, publish, reports
from posledger.sources.tables import Tables

QUERIES = [
           extract.run_batch_receipts, extract.run_excise_marks, facts.run_receipt_discount_facts,
           orders.run_link_online_orders, reports.run_shift_counter_check, publish.run_export_payload,
           publish.run_sql_literals]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run", QUERIES, ids=lambda f: f.__name__)
def test_no_python_and_no_cartesian(spark, data_dir, run):
    plan = _plan(run(spark, os.path.join(data_dir, "sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


@pytest.mark.parametrize("run, scanned", [
                                          (extract.run_batch_items, ["receipt_item"])])
def test_children_are_filtered_by_the_open_receipts_before_their_shuffle(spark, data_dir, run, scanned):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
                "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        lines = _plan(run(spark, os.path.join(data_dir, "sf0.01"))).splitlines()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    for table in scanned:
        at = next(i for i, line in enumerate(lines) if f"{table}.parquet" in line)
        depth = lines[at].index("FileScan")
        above = [line for line in lines[:at] if line[depth - 3:].startswith("Filter")]  # the scan's own filter
        assert "might_contain" in above[-1], table


def test_condensed_rows_keep_copies_and_differences(spark):
    rows = [(1, "a", None, 5), (1, "a", None, 5), (1, None, "a", 5), (1, "a", "a", 5), (1, None, None, 5), (2, "a", None, 5)]
    df = spark.createDataFrame(rows, "id int, name string, seller string, price int")
    short = reports.condensed(df, ["id"])
    assert short.columns == ["id", "_rest"]
    assert short.distinct().count() == df.distinct().count() == 5


def test_counting_a_batch_moves_no_descriptive_columns(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    sets = reports.staged_sets(t)
    moved = {c for name in ("batch_receipts", "batch_items", "batch_payments", "batch_item_discounts") for c in sets[name].columns}
    assert not moved & {"stock_name", "name", "var", "seller_name", "invoice_number", "payment_name", "base_total"}
    assert sets["batch_items"].count() == extract.batch_items(t.receipt, t.receipt_item).count() > 0
