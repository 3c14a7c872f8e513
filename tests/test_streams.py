"""Streams over receipts and changes landing in several files, with restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from posledger.operators.facts import payment_facts, sale_facts
from posledger.plans.state import JobStore
from posledger.plans import versions
from posledger.plans.versions import VersionedTables
from posledger.sources.tables import Tables
from posledger.streaming.daily_sales import DAILY_SALES_SQL
from posledger.streaming.export_stream import ExportStream
from posledger.plans.export_job import export_batch
from tests.helpers import  sorted_rows

PARTS = 3


def _split(df, column, folder):
    """Write ``df`` as PARTS files split by ranges of ``column``; returns their paths."""
    staged = os.path.join(folder, "_all")
    df.repartitionByRange(PARTS, column).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return [os.path.join(staged, f) for f in files]


def _land(spark, path, landing, n):
    spark.read.parquet(path).write.mode("overwrite").parquet(os.path.join(landing, f"part={n:03d}"))


def test_export_stream_equals_one_batch(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    tables = Tables(spark, base)
    work = tempfile.mkdtemp(prefix="estream-")
    landing = os.path.join(work, "goods_change")
    os.makedirs(landing)
    files = _split(tables.goods_change, "changed_at", work)
    # A mailbox the test builds: lines whose id leaves remainder 2 modulo 4 are busy.
    mailbox = (tables.till_register.select("line_id").distinct().filter(F.col("line_id") % 4 == 2)
               .select("line_id", F.lit("update").alias("signal"), F.lit(0).alias("version")))
    job = ExportStream(spark, landing, lambda: tables.till_register, lambda: mailbox, os.path.join(work, "job"))
    for n, path in enumerate(files):
        _land(spark, path, landing, n)
        job.start(tables.goods_change.schema).awaitTermination()
    job.retry_once()
    once = export_batch(spark, tables.goods_change, tables.till_register, mailbox,
                        tempfile.mkdtemp(prefix="ebatch-"))
    assert sorted_rows(job.line_tables().collect()) == sorted_rows(once.collect())


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}


def test_export_stream_delivers_each_change_once(spark, data_dir):
    tables = Tables(spark, os.path.join(data_dir, "sf0.001"))
    idle = spark.createDataFrame([], "line_id int, signal string, version int")  # no line is busy
    sent = []
    job = ExportStream(spark, "unused", lambda: tables.till_register, lambda: idle, tempfile.mkdtemp(prefix="eonce-"),
                       send=lambda signals: sent.append(signals.count()))
    job._increment(tables.goods_change, 0)
    published = job.export.line_table("items").count()
    assert published > 0 and len(sent) == 1 and sent[0] > 0
    files = _files(job.target)
    job.retry_once()
    job.retry_once()
    job._increment(tables.goods_change, 0)  # the same increment again, as after a stop
    assert job.export.line_table("items").count() == published and len(sent) == 1
    assert _files(job.target) == files  # nothing was pending for a ready line, so nothing was written


def test_export_stream_survives_a_stop_at_any_write(spark, data_dir, monkeypatch):
    tables = Tables(spark, os.path.join(data_dir, "sf0.001"))
    idle = spark.createDataFrame([], "line_id int, signal string, version int")
    write = VersionedTables._write

    def run(target, allowed):
        """A stream that stops at one write, then a new one with a timer tick and the increment again."""
        sent = {}
        new = lambda: ExportStream(spark, "unused", lambda: tables.till_register, lambda: idle, target, send=lambda signals: sent.update(
            {(r.run_id, r.line_id): r.signal for r in signals.collect()}))
        left = [allowed]

        def stops(self, rows, path):
            left[0] -= 1
            if left[0] < 0:
                raise RuntimeError("stopped for the test")
            write(self, rows, path)

        monkeypatch.setattr(VersionedTables, "_write", stops)
        try:
            new()._increment(tables.goods_change, 0)
            stopped = False
        except RuntimeError:
            stopped = True
        monkeypatch.setattr(VersionedTables, "_write", write)
        job = new()
        job.retry_once()
        job._increment(tables.goods_change, 0)
        state = job.export.state
        rows = {name: sorted_rows(df.collect()) for name, df in (
            ("items", job.export.line_table("items")), ("delivered", state.log("delivered")), ("pending", state.table("pending")))}
        return stopped, sent, rows, state.value("runs")

    whole = run(tempfile.mkdtemp(prefix="estop-"), 1000)
    assert not whole[0] and len(whole[1]) > 0 and len(whole[2]["items"]) > 0 and whole[3] == 1
    for allowed in range(0, 100, 2):
        found = run(tempfile.mkdtemp(prefix="estop-"), allowed)
        assert found[1:] == whole[1:]
        if not found[0]:
            break
    assert allowed > 4


def test_export_files_stay_bounded(spark, data_dir, monkeypatch):
    tables = Tables(spark, os.path.join(data_dir, "sf0.001"))
    idle = spark.createDataFrame([], "line_id int, signal string, version int")
    monkeypatch.setattr(versions, "PARTS", 3)
    job = ExportStream(spark, "unused", lambda: tables.till_register, lambda: idle, tempfile.mkdtemp(prefix="ebound-"))
    changes = tables.goods_change.where("lower(trim(mode)) <> 'full'").distinct()
    parts = 10
    folders = []
    for n in range(parts):
        job._increment(changes.where((F.col("change_id") % parts) == n), n)
        folders.append(len({os.path.dirname(f) for f in _files(job.target)}))
    assert folders[-1] == folders[-4] <= 9 * 3  # nine tables, three folders each
    once = export_batch(spark, changes, tables.till_register, idle, tempfile.mkdtemp(prefix="ebatch-"))
    assert sorted_rows(job.line_tables().collect()) == sorted_rows(once.collect())


def test_skipped_items_keep_their_changes(spark, data_dir):
    tables = Tables(spark, os.path.join(data_dir, "sf0.001"))
    idle = spark.createDataFrame([], "line_id int, signal string, version int")
    target = tempfile.mkdtemp(prefix="eskip-")
    assert export_batch(spark, tables.goods_change, tables.till_register, idle, target, skip=["items"]).count() == 0
    store = JobStore(spark, target)
    assert store.read("pending_changes").count() == tables.goods_change.select("change_id").distinct().count()
    assert store.read("mailbox").count() == 0 and store.read("lines/items") is None
