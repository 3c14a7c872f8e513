"""Audits and publishes over small rows made up for the tests, each compared with a plain loop."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from posledger.operators.as_of import as_of
from posledger.operators.audits import posting_audit
from posledger.operators.publish import till_password_digest
from posledger.operators.publish_history import line_publish_history, run_dates
from posledger.plans.line_export import LineExport

START = datetime(2026, 1, 4, 23, 50)


def test_as_of_matches_a_loop(spark):
    rng = random.Random(9)
    moment = lambda: START + timedelta(minutes=5 * rng.randrange(1200))  # many ties, several days
    rows = [(rng.choice(["bag", "bag", "bag", "tea", "none"]), i, moment()) for i in range(300)]
    references = [(rng.choice(["bag", "bag", "tea", "other"]), i, moment()) for i in range(80)]
    left = spark.createDataFrame(rows, "item string, id int, at timestamp_ntz")
    right = spark.createDataFrame(references, "item string, change int, since timestamp_ntz")
    for later in (False, True):
        expected = {}
        for item, i, at in rows:
            near = [(since, change) for other, change, since in references if other == item and (since >= at if later else since <= at)]
            expected[i] = (min(near) if later else max(near)) if near else None
        found = as_of(left, right, ["item"], "at", "since", ["change"], later=later).collect()
        assert {r.id: r.match and tuple(r.match) for r in found} == expected
    assert as_of(left, right.limit(0), ["item"], "at", "since", ["change"]).where("match is not null").count() == 0


def test_every_posting_fault(spark):
    receipts = spark.createDataFrame([(1, i, done) for i, done in ((1, 1), (2, 1), (3, 0), (4, 1), (5, 0), (6, 0), (6, 1))] + [(2, 9, 0)],
                                     "cash_id int, id long, ext_processed int")
    log = [(1, 1, "posted"), (1, 3, "posted"), (1, 4, "posted"), (2, 4, "posted"), (2, 4, "posted"), (1, 6, "posted"), (1, 9, "posted"),
           (1, 5, "rejected"), (3, 2, "Posted")]
    log = spark.createDataFrame([(run, START + timedelta(hours=run), 1, i, outcome) for run, i, outcome in log],
                                "run_id long, run_at timestamp_ntz, cash_id int, id long, outcome string")
    found = {(r.cash_id, r.id): (r.fault, r.posted_runs) for r in posting_audit(receipts, log).collect()}
    assert found == {(1, 2): ("lost", 0), (1, 3): ("unacknowledged", 1), (1, 4): ("repeated", 2), (1, 9): ("unknown", 1)}


def test_signals_do_not_multiply_rows(spark):
    log = spark.createDataFrame([(1, 5, "items", " FULL ", START, 10), (1, 5, "users", "update", START, None), (2, 5, "items", "update", START, 3)],
                                "run_id long, line_id int, table_name string, mode string, started_at timestamp_ntz, rows_written long")
    signals = spark.createDataFrame([(1, 5, 1, START), (2, 5, 1, None), (3, 5, None, None), (4, 6, 1, START)],
                                    "id long, line_id int, run_id long, taken_at timestamp_ntz")
    found = {r.run_id: (r.mode, r.rows_published, r.failed_tables, r.consumed) for r in line_publish_history(log.union(log), signals).collect()}
    assert found == {1: ("full", 10, 1, False), 2: ("update", 3, 0, None)}


def test_run_dates_follow_the_setting(spark):
    log = spark.createDataFrame([(2, START), (1, START + timedelta(days=1)), (2, START + timedelta(hours=1))], "run_id long, started_at timestamp_ntz")
    own = {2: START, 1: START + timedelta(days=1)}
    assert {r.run_id: r.run_date for r in run_dates(log).collect()} == {1: START, 2: START}
    for other in ("0", None):
        assert {r.run_id: r.run_date for r in run_dates(log, other).collect()} == own


def digest(password):
    first, second, add = 1345345333, 305419889, 7
    for byte in password.encode():
        if byte not in b" \t":
            first ^= (first % 64 + add) * byte + 256 * first
            second += 256 * second ^ first
            add += byte
    return f"{first % 2 ** 31:08x}{second % 2 ** 31:08x}"


def test_password_digest(spark):
    made_up = ["mypass", "x" * 300, "Пароль 1", "a\tb c", " ", "", None]
    found = spark.createDataFrame([(p,) for p in made_up], "p string").select(till_password_digest(F.col("p"))).collect()
    assert digest("mypass") == "6f8c114b58f2ce9e"
    assert [r[0] for r in found] == [digest(p) if p else p for p in made_up]


def test_line_tables_are_replaced_per_line(spark, tmp_path):
    columns = ("item string, name string, barcode string, measurement string, measurement_precision int, classif long, "
               "price decimal(20,4), min_price decimal(20,4), blocked_discount short, tax int, pricelist long, deleted short, "
               "internal_cost decimal(20,4), supplier_ref string")

    def changes(*rows):
        return (spark.createDataFrame([(i, cash, item, "update", START + timedelta(minutes=i)) for i, cash, item in rows],
                                      "change_id long, cash_number int, item_id long, mode string, changed_at timestamp_ntz")
                .select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in (c.split(" ") for c in columns.split(", "))]))

    registers = (spark.createDataFrame([(1, 11, 101, 1), (2, 12, 102, 1), (2, 13, 103, 1)], "line_id int, cash_id int, cash_number int, manager_id int")
                 .select("*", *[F.lit("made-up").alias(name) for name in ("line_name", "import_db", "export_db")]))
    users = {"value": spark.createDataFrame([(1, 7, "made-up"), (2, 8, None)], "line_id int, id long, password string")}
    busy = {"lines": []}
    mailbox = lambda: spark.createDataFrame([(line, "update", 0) for line in busy["lines"]], "line_id int, signal string, version int")
    export = LineExport(spark, str(tmp_path), lambda: registers, mailbox, {"users": lambda: users["value"]})

    def held():
        items = sorted((r.line_id, r.item_id) for r in export.line_table("items").collect())
        return items, sorted((r.line_id, r.id, r.password) for r in export.line_table("users").collect())

    export.take(changes((1, 101, 50), (2, 102, 51), (3, 103, 52)), 0)
    busy["lines"] = [2]
    export.publish()
    assert held() == ([(1, 50)], [(1, 7, digest("made-up"))])
    busy["lines"] = [1]
    export.publish()
    assert held() == ([(1, 50), (2, 51), (2, 52)], [(1, 7, digest("made-up")), (2, 8, None)])
    users["value"] = users["value"].limit(0)  # no users left: an empty payload empties the line's table
    export.take(changes((4, 102, 53)), 1)
    export.publish()
    assert held() == ([(1, 50), (2, 53)], [(1, 7, digest("made-up"))])
    skipping = LineExport(spark, str(tmp_path / "other"), lambda: registers, mailbox, {"users": lambda: users["value"]}, skip=("items",))
    skipping.take(changes((1, 102, 50)), 0)
    skipping.publish()
    assert skipping.line_table("items") is None and skipping.state.table("pending").count() == 1
