"""Publishing to the checkout lines, step by step and without ever repeating a delivery.

Pending changes are kept per line. A publish takes those of all ready lines, replaces the lines' tables,
and retires the changes in the same commit. Only then are the lines signalled; signals wait in a
table of their own until they were sent. A stop at any point therefore loses and repeats nothing.

The published tables of all lines are stored together. A manifest says which run's rows
each line's table holds, so a reader sees a table as it was before a publish or after it, and an empty
payload empties a table without touching a file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.operators.publish import (ARTICLE_COLUMNS, CREDENTIALS_TABLE, DEFAULT_MANAGER_ID, TABLE_WITH_INTERNAL_COLUMNS,
                                         hash_credentials, line_rows, managed_registers_of, merge_goods_changes,
                                         publish_columns, ready_lines, route_lines, till_password_digest, upsert_master)
from posledger.plans.own_rules import ExportRules
from posledger.plans.versions import VersionedTables
from posledger.session import run_folder
from posledger.sources.tables import Tables

MASTER_COLUMNS = ["item_id", "change_id", "changed_at", *ARTICLE_COLUMNS]
LINE_TABLE_COLUMNS = "line_id int, table_name string, id bigint, name string, price decimal(20,4), password string"


class LineExport:
    """The export of one manager, with its state under ``target``.

    ``till_register()`` and ``mailbox()`` give these tables as they stand at each publish, and
    ``tables`` further tables to publish, by name and with a ``line_id``. Names in ``skip`` are not
    published; without the articles, changes stay pending. ``send`` gets a publish's signals
    (``line_id, signal, version, run_id``). After a stop it may get them again, so it must replace
    those of the same run. ``rules`` are the user's own for which lines to publish and what they get.
    """

    def __init__(self, spark: SparkSession, target: str, till_register: Callable[[], DataFrame], mailbox: Callable[[], DataFrame],
                 tables: dict[str, Callable[[], DataFrame]] | None = None, manager_id: int = DEFAULT_MANAGER_ID,
                 skip: tuple[str, ...] = (), send: Callable[[DataFrame], None] | None = None,
                 rules: ExportRules = ExportRules()):
        self.spark, self.state = spark, VersionedTables(spark, target)
        self.till_register, self.mailbox, self.tables, self.manager_id = till_register, mailbox, tables or {}, manager_id
        self.skip, self.send, self.rules = skip, send, rules

    def take(self, changes: DataFrame, increment: int) -> None:
        """Add the changes of an increment to those pending, unless an earlier try did."""
        if increment < self.state.value("increments"):
            return
        changes = changes.dropDuplicates(["change_id"])
        pending = changes.select("change_id", "cash_number", "item_id", (F.lower(F.trim("mode")) == "full").alias("full"),
                                 F.lit(None).cast("int").alias("line_id"))
        known, master = self.state.table("pending"), self.state.table("master")
        if known is not None:
            pending = known.unionByName(pending.join(known.select("change_id"), "change_id", "left_anti"))
        master = merge_goods_changes(changes) if master is None else upsert_master(master, changes)
        self.state.commit({"pending": pending, "master": master.select(*MASTER_COLUMNS)}, values={"increments": increment + 1})

    def _due(self) -> DataFrame:
        """Pending changes with the lines they are for; a change of several lines has a row for each. Registers
        without a line keep a null."""
        pending = self.state.table("pending")
        lines = managed_registers_of(self.till_register(), self.manager_id).select("cash_number", F.col("line_id").alias("_line")).distinct()
        return (pending.join(lines, "cash_number", "left").where(F.col("line_id").isNull() | F.col("line_id").eqNullSafe(F.col("_line")))
                .withColumn("line_id", F.coalesce("line_id", "_line")).select(*pending.columns))

    def publish(self) -> None:
        """Publish to every ready line that has changes, and signal it. Writes nothing if there is none."""
        self._signal()
        if self.state.table("pending") is None:
            return
        due = self._due()
        routed = route_lines(due.where("line_id is not null").select("line_id"), self.till_register(), self.mailbox())
        modes = due.groupBy("line_id").agg(F.when(F.max(F.col("full").cast("int")) == 1, "full").otherwise("update").alias("mode"))
        ready = ready_lines(routed).join(modes, "line_id")
        if self.rules.choose:
            ready = ready.join(self.rules.choose(ready).select("line_id").distinct(), "line_id", "left_semi")
        if ready.isEmpty():
            return
        self.state.commit({"plan": ready, "due": due})  # the mailboxes may change while the tables are written
        plan, due = self.state.table("plan"), self.state.table("due")
        own = due.join(plan, "line_id", "left_semi")
        payloads = {TABLE_WITH_INTERNAL_COLUMNS: publish_columns(line_rows(own.select("line_id", "item_id", "full"), self.state.table("master")))}
        payloads |= {name: hash_credentials(rows(), name, till_password_digest) for name, rows in self.tables.items()}
        payloads = {name: rows for name, rows in payloads.items() if name not in self.skip}
        if self.rules.payload:
            payloads = {name: self.rules.payload(name, rows).select(*rows.columns) for name, rows in payloads.items()}
        if not payloads:
            return
        run = self.state.value("runs") + 1
        state = {"signals": plan.select("line_id", F.col("mode").alias("signal"), F.lit(0).alias("version"), F.lit(run).cast("long").alias("run_id"))}
        logs = {}
        if TABLE_WITH_INTERNAL_COLUMNS in payloads:
            state["pending"] = due.join(plan, "line_id", "left_anti")
            whole = own.where("full").select("line_id", F.lit(None).cast("long").alias("item_id"), "full")
            logs["delivered"] = whole.unionByName(own.where("not full").select("line_id", "item_id", "full")).distinct()
        self._replace(payloads, plan.select("line_id"), run, state, logs)
        self._signal()

    def _replace(self, payloads: dict[str, DataFrame], ready: DataFrame, run: int, state: dict[str, DataFrame],
                 logs: dict[str, DataFrame]) -> None:
        """Replace the ready lines' tables by their payloads, and commit the rest with it."""
        manifest = ready.select("line_id", F.explode(F.array(*map(F.lit, payloads))).alias("table_name"), F.lit(run).cast("long").alias("run_id"))
        before = self.state.table("manifest")
        if before is not None:
            manifest = before.join(manifest, ["line_id", "table_name"], "left_anti").unionByName(manifest)

        def current(log: str, new: DataFrame, older: DataFrame) -> DataFrame:
            name = log.removeprefix("lines/")
            if name == log:
                return new.unionByName(older).distinct()
            still_held = older.join(manifest.where(F.col("table_name") == name), ["line_id", "run_id"], "left_semi")
            return new.unionByName(still_held, allowMissingColumns=True)

        for name, rows in payloads.items():
            logs[f"lines/{name}"] = rows.join(ready, "line_id", "left_semi").select(*rows.columns, F.lit(run).cast("long").alias("run_id"))
        self.state.commit({"manifest": manifest, **state}, logs, {"runs": run}, current)

    def _signal(self) -> None:
        signals = self.state.table("signals")
        if signals is not None and not signals.isEmpty():
            if self.send is not None:
                self.send(signals)
            self.state.commit({"signals": signals.limit(0)})

    def line_table(self, name: str) -> DataFrame | None:
        """What the lines' tables of this name hold now; None before the first publish."""
        rows, manifest = self.state.log(f"lines/{name}"), self.state.table("manifest")
        if rows is None:
            return None
        return rows.join(manifest.where(F.col("table_name") == name), ["line_id", "run_id"], "left_semi").drop("run_id").select(
            *[c for c in rows.columns if c != "run_id"])

    def delivered(self) -> DataFrame | None:
        """Every article that any publish delivered to a line, with its newest image. A line that was ever
        reloaded in full is owed all articles."""
        log, master = self.state.log("delivered"), self.state.table("master")
        return None if log is None else publish_columns(line_rows(log, master))


def publish_line_tables(spark: SparkSession, goods_change: DataFrame, till_register: DataFrame, till_user: DataFrame,
                        mailbox: DataFrame, target: str, manager_id: int = DEFAULT_MANAGER_ID, skip: tuple[str, ...] = ()) -> DataFrame:
    """Publish articles and cashiers once to every ready line that has changes, and return what these lines'
    tables then hold: ``line_id, table_name, id, name, price, password``."""
    export = LineExport(spark, target, lambda: till_register, lambda: mailbox, {CREDENTIALS_TABLE: lambda: till_user.distinct()}, manager_id, skip)
    export.take(goods_change, 0)
    export.publish()
    found = spark.createDataFrame([], LINE_TABLE_COLUMNS)
    items, users = export.line_table(TABLE_WITH_INTERNAL_COLUMNS), export.line_table(CREDENTIALS_TABLE)
    if items is not None:
        found = found.unionByName(items.select("line_id", F.lit(TABLE_WITH_INTERNAL_COLUMNS).alias("table_name"), F.col("item_id").alias("id"),
                                               "name", "price"), allowMissingColumns=True)
    if users is not None:
        found = found.unionByName(users.select("line_id", F.lit(CREDENTIALS_TABLE).alias("table_name"), "id", "name", "password"),
                                  allowMissingColumns=True)
    return found


def waiting_signals(line_signal: DataFrame) -> DataFrame:
    """The mailboxes as ``line_id, signal, version``: signals that their line has not taken yet."""
    return line_signal.distinct().where("taken_at is null").select("line_id", "signal", "version")


def run_publish_line_tables(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return publish_line_tables(spark, t.goods_change, t.till_register, t.till_user, waiting_signals(t.line_signal),
                               run_folder(spark, "publish_line_tables"))


# Articles and cashiers of every ready line, without the digest of passwords; used by the tests.
PUBLISH_LINE_TABLES_SQL = """WITH changed AS (SELECT DISTINCT r.line_id, g.item_id, lower(trim(g.mode)) = 'full' AS whole
  FROM goods_change g JOIN till_register r USING (cash_number) WHERE r.manager_id = 1),
ready AS (SELECT line_id, bool_or(whole) AS whole FROM changed
  WHERE line_id IN (SELECT line_id FROM till_register WHERE cash_id IS NOT NULL)
    AND line_id NOT IN (SELECT line_id FROM line_signal WHERE taken_at IS NULL) GROUP BY line_id),
newest AS (SELECT item_id, name, price FROM (SELECT DISTINCT * FROM goods_change)
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT r.line_id, 'items' AS table_name, n.item_id AS id, n.name, n.price, NULL AS password FROM ready r JOIN newest n
  ON r.whole OR EXISTS (SELECT 1 FROM changed c WHERE c.line_id = r.line_id AND c.item_id = n.item_id)
UNION ALL
SELECT DISTINCT line_id, 'users', id, name, NULL::DECIMAL(20,4), password FROM till_user WHERE line_id IN (SELECT line_id FROM ready)"""
