"""Ingestion: declared schemas, width checks, de-duplication and quarantine."""

import os
import tempfile

from posledger.sources.ingest import (RECEIPT_SCHEMA, conform_schema, ingest_table, ingest_till_tables,
                                      length_violations, read_landed)
from posledger.sources.tables import TILL_TABLES
from tests.conftest import duck_views
from tests.helpers import record_task_input


def test_conform_schema_casts_adds_and_passes_through(spark):
    df = spark.createDataFrame([("7", 1, "n"), ("x7", 2, "n")], "cash_id string, id bigint, note string")
    out = conform_schema(df, RECEIPT_SCHEMA)
    assert out.columns == [f.name for f in RECEIPT_SCHEMA.fields] + ["note"]
    rows = out.select("cash_id", "id", "amount", "note").collect()
    assert [tuple(r) for r in rows] == [(7, 1, None, "n"), (None, 2, None, "n")]
    assert dict(out.dtypes)["date"] == "timestamp_ntz"


def test_length_violations_count_characters(spark):
    df = spark.createDataFrame([("Ё" * 40, "a" * 19), ("Ё" * 41, "a" * 20), ("b ", None)],
                               "item string, card_number string")
    rows = {(r.column_name, r.width, r.max_length, r.violations) for r in length_violations({"t": df}).collect()}
    assert rows == {("item", 40, 41, 1), ("card_number", 19, 20, 1)}


def test_ingest_table_splits_rows(spark):
    rows = [(1, 1, "ok"), (1, 1, "ok"), (1, 2, "z" * 101), (None, 3, "ok"), (2, 4, "ok")]
    df = spark.createDataFrame(rows, "cash_id int, id bigint, name string")
    target = tempfile.mkdtemp()
    counts = ingest_table(df, "t", target).collect()[0]
    assert (counts.rows_read, counts.repeats, counts.quarantined, counts.rows_kept) == (5, 1, 2, 2)
    bad = spark.read.parquet(os.path.join(target, "quarantine", "t")).collect()
    assert sorted((r.reason, r.id) for r in bad) == [("cash_id", 3), ("name", 2)]
    kept = spark.read.parquet(os.path.join(target, "kept", "t"))
    assert sorted(r.id for r in kept.collect()) == [1, 4]


def test_ingest_counts_match_the_tables(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    counts = {r.table_name: r for r in ingest_till_tables(spark, base, tempfile.mkdtemp()).collect()}
    con = duck_views(base)
    for name in TILL_TABLES:
        c = counts[name]
        total = con.sql(f"SELECT count(*) FROM {name}").fetchall()[0][0]
        distinct = con.sql(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {name})").fetchall()[0][0]
        assert c.rows_read == total
        assert c.repeats == total - distinct
        assert c.rows_read == c.repeats + c.quarantined + c.rows_kept
    assert read_landed(spark, base, "receipt").schema["date"].dataType.typeName() == "timestamp_ntz"


def test_whole_rows_are_grouped_in_small_tasks(spark, monkeypatch):
    target, seen = tempfile.mkdtemp(), record_task_input(monkeypatch)
    ingest_table(spark.createDataFrame([(1, 1, "ok")], "cash_id int, id bigint, name string"), "t", target)
    assert seen[f"{target}/_classified/t"] == {"16m"}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2MB")
    try:
        ingest_table(spark.createDataFrame([(1, 1, "ok")], "cash_id int, id bigint, name string"), "t", target)
        assert seen[f"{target}/_classified/t"] == {"2MB", "16m"}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
