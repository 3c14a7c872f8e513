"""Written tables hold the right values: repairs, staging, snapshots of facts and excise facts."""

import os

from pyspark.sql import functions as F
from posledger.operators.extract import receipt_excise_facts
from posledger.operators.facts import (ITEM_DISCOUNT_FACTS_SQL, PAYMENT_FACTS_SQL, RECEIPT_DISCOUNT_FACTS_SQL, SALE_FACTS_SQL)
from posledger.sources.sinks import stage_table


def test_staging_replaces_the_rows_before(spark, tmp_path):
    target = str(tmp_path / "staging")
    assert stage_table(spark.createDataFrame([(1, "a"), (2, None)], "id int, name string"), target) == 2
    assert stage_table(spark.createDataFrame([(3, 1.5)], "id int, price double"), target) == 1
    stored = spark.read.parquet(target)
    assert stored.columns == ["id", "price"] and [tuple(r) for r in stored.collect()] == [(3, 1.5)]
    assert stage_table(stored.limit(0), str(tmp_path / "none")) == 0


def test_excise_records_get_the_key_of_their_receipt(spark):
    receipts = spark.createDataFrame([(1, 5, "S1", 101, 7, 3, 0), (1, 5, "S1", 101, 7, 3, 0), (2, 5, "S2", 102, 8, 4, 0), (1, 6, "S1", 101, 7, 9, 1)],
                                     "cash_id int, id long, store string, cash_number int, shift_open long, local_number long, ext_processed int")
    records = spark.createDataFrame([(1, 5, "made-up-1"), (2, 5, None), (1, 6, "made-up-2"), (3, 5, "made-up-3")], "cash_id int, id long, url string")
    found = receipt_excise_facts(receipts, records)
    assert sorted((r[0], r[1], int(r[2]), int(r[3]), r[4]) for r in found.collect()) == [("S1", 101, 7, 3, "made-up-1"), ("S2", 102, 8, 4, None)]
    assert found.where(F.col("url").isNull()).count() == 1
