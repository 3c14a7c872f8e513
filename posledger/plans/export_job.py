"""The export: publish changed master data to every ready checkout line of a manager.

Steps, in this order:

1. claim the manager's changed registers (progress 1),
2. route each line of the publish as ready, busy or unknown from its mailbox,
3. replace each ready line's tables (an empty payload empties them), leaving
   configured skipped tables and busy or unknown lines untouched,
4. append one signal per published line after its tables,
5. mark the registers of published lines delivered (progress 2),
6. retire delivered changes; everything else stays pending,
7. write one audit record per published article.

Changes of busy lines stay pending, so a later run publishes them once the line
has consumed its signal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.operators.publish import (DEFAULT_MANAGER_ID, PROGRESS_CLAIMED, STATE_READY, STATE_SKIPPED, TABLE_WITH_INTERNAL_COLUMNS, changed_registers,
                                         commit_changes, emit_signals, export_payload, hash_credentials, item_audit,
                                         publish_columns, publish_modes, ready_lines, register_progress,
                                         route_lines)
from posledger.plans.state import JobStore
from posledger.sources.sinks import replace_table


def export_batch(spark: SparkSession, goods_change: DataFrame, till_register: DataFrame, mailbox: DataFrame,
                 target: str, manager_id: int = DEFAULT_MANAGER_ID, skip: list[str] | None = None,
                 master: DataFrame | None = None,
                 tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Publish one round; returns the rows now held by the ready lines' items tables.

    ``mailbox`` holds the unconsumed ``(line_id, signal, version)`` rows. Job state
    (claims, progress, remaining changes, new mailbox, audit) goes under ``target``;
    line tables go under ``target/lines/<table>``. ``tables`` holds further tables to publish,
    by name and with a ``line_id``; passwords leave only as digests. Names in ``skip`` are not
    published, and without the articles nothing is.
    """
    store = JobStore(spark, target)
    skip = ["old_items"] if skip is None else skip
    changed = store.overwrite(changed_registers(goods_change, till_register, manager_id), "claimed")
    store.overwrite(changed.select("cash_id", "cash_number", "line_id",
                                   F.lit(PROGRESS_CLAIMED).alias("processing")), "progress")
    if changed.isEmpty():
        empty = export_payload(goods_change, till_register, manager_id, master).limit(0)
        return publish_columns(empty, TABLE_WITH_INTERNAL_COLUMNS)
    routes = route_lines(changed.select("line_id"), till_register, mailbox)
    if TABLE_WITH_INTERNAL_COLUMNS in skip:  # nothing is published, so nothing may be signalled or retired
        routes = routes.withColumn("state", F.when(F.col("state") == STATE_READY, STATE_SKIPPED).otherwise(F.col("state")))
    routed = store.overwrite(routes, "routes")
    modes = publish_modes(goods_change, till_register, manager_id)
    payload = export_payload(goods_change, till_register, manager_id, master)
    ready = [r["line_id"] for r in ready_lines(routed).collect()]
    published = publish_columns(payload, TABLE_WITH_INTERNAL_COLUMNS)
    # computed once; everything below reads the stored rows
    result = store.overwrite(published.join(ready_lines(routed), "line_id", "left_semi").select(*published.columns), "published")
    if ready:
        replace_table(result, store.path(f"lines/{TABLE_WITH_INTERNAL_COLUMNS}"), ready)
        for name, rows in (tables or {}).items():
            if name not in skip:
                replace_table(hash_credentials(rows, name), store.path(f"lines/{name}"), ready)
    store.overwrite(emit_signals(mailbox, routed, modes), "mailbox")
    progress = store.write_batch(register_progress(changed, routed), "progress_after_signal", 1)
    store.overwrite(commit_changes(goods_change, progress), "pending_changes")
    store.overwrite(item_audit(result), "audit")
    return result
