"""Publishing: routing, signals, progress, table replacement and statement text."""

import os
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from posledger.operators import publish
from posledger.plans.export_job import export_batch
from posledger.sources.sinks import replace_table
from posledger.sources.tables import Tables

REGISTERS = ("line_id int, line_name string, import_db string, export_db string, cash_id int, cash_number int, "
             "cash_name string, manager_id int, manager_name string, store string, till_version string, "
             "version_moment timestamp_ntz")
CHANGES = ("change_id bigint, cash_number int, item_id bigint, mode string, changed_at timestamp_ntz, item string, "
           "name string, barcode string, measurement string, measurement_precision int, classif bigint, "
           "price decimal(20,4), min_price decimal(20,4), blocked_discount smallint, tax int, pricelist bigint, "
           "deleted smallint, internal_cost decimal(20,4), supplier_ref string")
T0 = datetime(2026, 1, 4, 9, 0, 0)


def _topology(spark):
    rows = [(1, "L1", "i1", "e1", 11, 101, "Kassa 1", 1, "M", "S", "74.0", T0),
            (2, "L2", "i2", "e2", 12, 102, "Kassa 2", 1, "M", "S", "74.0", T0),
            (3, "L3", "i3", "e3", 13, 103, "Kassa 3", 1, "M", "S", "74.0", T0),
            (4, "L4", "i4", "e4", None, None, None, None, None, "S", "74.0", T0)]
    return spark.createDataFrame(rows, REGISTERS)


def _change(cid, cash, item, mode="update", price="1.5000", name="Bread", at=T0):
    return (cid, cash, item, mode, at, f"A{item}", name, None, "pcs", 0, 1, Decimal(price), None, 0, 1, 1, 0,
            Decimal("0.5000"), "ref")


def test_routing_signals_progress_and_commit(spark):
    reg = _topology(spark)
    changes = spark.createDataFrame([_change(1, 101, 5), _change(2, 102, 6, " FULL "), _change(3, 103, 7),
                                     _change(4, 999, 8)], CHANGES)
    mailbox = spark.createDataFrame([(3, "update", 0)], "line_id int, signal string, version int")
    changed = publish.changed_registers(changes, reg)
    assert sorted(r.cash_number for r in changed.collect()) == [101, 102, 103]
    routed = {r.line_id: r.state for r in publish.route_lines(changed, reg, mailbox).collect()}
    assert routed == {1: "ready", 2: "ready", 3: "busy"}
    modes = publish.publish_modes(changes, reg)
    signals = publish.emit_signals(mailbox, publish.route_lines(changed, reg, mailbox), modes).collect()
    assert sorted(tuple(r) for r in signals) == [(1, "update", 0), (2, "full", 0), (3, "update", 0)]
    progress = publish.register_progress(changed, publish.route_lines(changed, reg, mailbox))
    assert {r.cash_number: r.processing for r in progress.collect()} == {101: 2, 102: 2, 103: 1}
    left = publish.commit_changes(changes, progress)
    assert sorted(r.change_id for r in left.collect()) == [3, 4]
    again = publish.commit_changes(left, progress)
    assert sorted(r.change_id for r in again.collect()) == [3, 4]


def test_payload_full_and_update_lines(spark):
    reg = _topology(spark)
    changes = spark.createDataFrame([_change(1, 101, 5), _change(2, 102, 6, "full"), _change(3, 103, 7),
                                     _change(4, 101, 5, price="2.0000", at=datetime(2026, 1, 5))], CHANGES)
    rows = publish.export_payload(changes, reg).collect()
    got = sorted((r.line_id, r.mode, r.item_id, r.price) for r in rows)
    assert got == [(1, "update", 5, Decimal("2.0000")),
                   (2, "full", 5, Decimal("2.0000")), (2, "full", 6, Decimal("1.5000")),
                   (2, "full", 7, Decimal("1.5000")),
                   (3, "update", 7, Decimal("1.5000"))]
    published = publish.publish_columns(publish.export_payload(changes, reg), "Items")
    assert published.columns[-1] == "deleted"


@pytest.mark.parametrize("parts", [1, 4, publish.RELOAD_PARTS])
def test_full_lines_get_every_article_once(spark, parts):
    per_line = [(line, item, line % 3 != 0) for line in range(1, 30) for item in (5, 6)] + [(40, 7, False), (41, 8, True)]
    changes = spark.createDataFrame([_change(i, 101, i) for i in (5, 6, 7, 8, 9)], CHANGES)
    rows = publish.line_rows(spark.createDataFrame(per_line, "line_id int, item_id bigint, full boolean"),
                             publish.merge_goods_changes(changes), parts)
    full = {line for line, _, is_full in per_line if is_full}
    want = [(line, "full", item) for line in full for item in (5, 6, 7, 8, 9)]
    want += [(line, "update", item) for line, item, _ in per_line if line not in full]
    assert sorted((r.line_id, r.mode, r.item_id) for r in rows.collect()) == sorted(want)


def test_export_publishes_all_tables_of_a_line(spark):
    # Made-up users and passwords for the test.
    users = spark.createDataFrame([(1, 7, "not-a-real-password"), (3, 8, "made-up")], "line_id int, id int, password string")
    changes = spark.createDataFrame([_change(1, 101, 5), _change(2, 102, 6)], CHANGES)
    mailbox = spark.createDataFrame([], "line_id int, signal string, version int")
    target = tempfile.mkdtemp()
    export_batch(spark, changes, _topology(spark), mailbox, target, tables={"users": users, "old_items": users})
    assert sorted(os.listdir(os.path.join(target, "lines"))) == ["items", "users"]
    sent = spark.read.parquet(os.path.join(target, "lines", "users")).collect()
    assert [(r.line_id, r.id) for r in sent] == [(1, 7)] and len(sent[0].password) == 64


def test_export_without_articles_keeps_changes_and_sends_no_signal(spark):
    changes = spark.createDataFrame([_change(1, 101, 5), _change(2, 102, 6)], CHANGES)
    mailbox = spark.createDataFrame([], "line_id int, signal string, version int")
    target = tempfile.mkdtemp()
    assert export_batch(spark, changes, _topology(spark), mailbox, target, skip=["items"]).count() == 0
    assert spark.read.parquet(os.path.join(target, "pending_changes")).count() == 2
    assert spark.read.parquet(os.path.join(target, "mailbox")).count() == 0


def test_newest_image_does_not_depend_on_split(spark):
    feed = [_change(1, 101, 5, price="1.0000", at=datetime(2026, 1, 5)),
            _change(2, 101, 5, price="3.0000", at=datetime(2026, 1, 4)),
            _change(3, 101, 5, price="2.0000", at=datetime(2026, 1, 5))]
    whole = publish.merge_goods_changes(spark.createDataFrame(feed, CHANGES)).collect()
    first = publish.merge_goods_changes(spark.createDataFrame(feed[2:], CHANGES))
    merged = publish.upsert_master(first, spark.createDataFrame(feed[:2], CHANGES)).collect()
    assert [r.change_id for r in whole] == [3] == [r.change_id for r in merged]


def test_replace_table_empties_ready_lines_and_keeps_others(spark):
    target = os.path.join(tempfile.mkdtemp(), "items")
    before = spark.createDataFrame([(1, 1, "a", Decimal("1")), (2, 2, "b", Decimal("2")), (3, 3, "c", Decimal("3"))],
                                   "line_id int, item_id bigint, name string, price decimal(20,4)")
    before.write.partitionBy("line_id").parquet(target)
    payload = spark.createDataFrame([(1, "update", 9, "z", Decimal("9"), "extra")],
                                    "line_id int, mode string, item_id bigint, name string, "
                                    "price decimal(20,4), note string")
    out = replace_table(payload, target, [1, 2])
    got = sorted((r.line_id, r.item_id, r.name) for r in out.select("line_id", "item_id", "name").collect())
    assert got == [(1, 9, "z"), (3, 3, "c")]


def test_skip_tables_match_whole_names(spark):
    plan = spark.createDataFrame([(1, "items"), (1, "old_items"), (1, "users")], "line_id int, table_name string")
    assert sorted(r.table_name for r in publish.skip_tables(plan).collect()) == ["items", "users"]
    assert publish.skip_tables(plan, []).count() == 3


def test_hash_credentials(spark):
    # Made-up credentials for the test.
    users = spark.createDataFrame([(1, "cashier", "not-a-real-password")], "id int, name string, PassWord string")
    hashed = publish.hash_credentials(users, "USERS").collect()[0]
    assert hashed.PassWord != "not-a-real-password" and len(hashed.PassWord) == 64
    assert publish.hash_credentials(users, "items").collect()[0].PassWord == "not-a-real-password"


def test_sql_literals(spark):
    df = spark.createDataFrame(
        [(1, -5, Decimal("12.5000"), True, datetime(2026, 1, 2, 3, 4, 5, 678000), "O'Brien \\ \"q\" Ёж"),
         (None, None, None, None, None, None)],
        "a int, b bigint, c decimal(20,4), d boolean, e timestamp_ntz, f string")
    rows = publish.sql_literals(df).collect()
    assert tuple(rows[0]) == ("1", "-5", "12.5000", "true", "'2026-01-02 03:04:05'",
                              "'O\\'Brien \\\\ \\\"q\\\" Ёж'")
    assert tuple(rows[1]) == ("NULL",) * 6


def test_sql_dump_bounds_and_covers_every_row(spark):
    rows = [(line, item, f"name {item} " + "x" * (item % 50), Decimal(item) / 100)
            for line in (1, 2) for item in range(1, 301)]
    df = spark.createDataFrame(rows, "line_id int, item_id bigint, name string, price decimal(20,4)")
    limit = 2000
    statements = publish.sql_dump(df, "items", max_chars=limit).collect()
    header = "INSERT INTO `items` (line_id,item_id,name,price)  VALUES"
    tuples = {}
    for s in statements:
        assert s.statement.startswith(header)
        body = s.statement[len(header):].split("\n,")
        assert len(body) == s.row_count
        assert len(header) + len("\n,".join(body[:-1])) <= limit
        for t in body:
            tuples[(s.line_id, t)] = tuples.get((s.line_id, t), 0) + 1
    lits = publish.sql_literals(df).collect()
    want = {(int(r.line_id), "(" + ",".join(r) + ")") for r in lits}
    assert set(tuples) == want and set(tuples.values()) == {1}
    assert sum(s.row_count for s in statements) == len(rows)


def test_export_batch_publishes_ready_lines(spark, data_dir):
    tables = Tables(spark, os.path.join(data_dir, "sf0.01"))
    # A mailbox the test builds: line 2 has an unconsumed signal.
    mailbox = spark.createDataFrame([(2, "update", 0)], "line_id int, signal string, version int")
    target = tempfile.mkdtemp()
    out = export_batch(spark, tables.goods_change, tables.till_register, mailbox, target)
    payload = publish.publish_columns(publish.export_payload(tables.goods_change, tables.till_register))
    routed = publish.route_lines(publish.changed_registers(tables.goods_change, tables.till_register),
                                 tables.till_register, mailbox)
    ready = [r.line_id for r in routed.filter(F.col("state") == "ready").collect()]
    want = payload.filter(F.col("line_id").isin(ready))
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in want.collect())
    lines = spark.read.parquet(os.path.join(target, "lines", "items"))
    assert sorted(r.line_id for r in lines.select("line_id").distinct().collect()) == sorted(
        r.line_id for r in want.select("line_id").distinct().collect())
    signals = spark.read.parquet(os.path.join(target, "mailbox")).collect()
    assert len(signals) == 1 + len(ready)


def test_stored_master_upsert_is_idempotent(spark):
    from posledger.plans.master_job import upsert_stored_master
    target = tempfile.mkdtemp()
    feed = spark.createDataFrame([_change(1, 101, 5, price="1.0000", at=datetime(2026, 1, 5)),
                                  _change(2, 101, 6, price="2.0000")], CHANGES)
    late = spark.createDataFrame([_change(3, 101, 5, price="9.0000", at=datetime(2026, 1, 4))], CHANGES)
    first = sorted(tuple(r) for r in upsert_stored_master(spark, feed, target).collect())
    upsert_stored_master(spark, late, target)
    again = sorted(tuple(r) for r in upsert_stored_master(spark, feed, target).collect())
    assert [r[:2] for r in first] == [(5, 1), (6, 2)]
    assert again == first


@pytest.mark.parametrize("stored, flag, want_stored", [
    (True, "1", True), (True, "0", False), (False, "1", False), (True, None, False)])
def test_business_date(spark, stored, flag, want_stored):
    now = datetime(2026, 3, 1, 12, 0, 0)
    day = datetime(2026, 2, 27, 0, 0, 0)
    state = spark.createDataFrame([(day,)] if stored else [], "date timestamp_ntz")
    consts = [("Other", "1")] + ([("Data_Time_From_File", flag)] if flag is not None else [])
    constants = spark.createDataFrame(consts, "code string, value string")
    got = publish.business_date(state, constants, now).collect()
    assert len(got) == 1 and got[0].date == (day if want_stored else now)
