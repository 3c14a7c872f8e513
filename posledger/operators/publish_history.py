"""What became of publishes: the log of the exports beside the mailboxes of the checkout lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posledger.operators.as_of import as_of
from posledger.operators.publish import TABLE_WITH_INTERNAL_COLUMNS
from posledger.sources.tables import Tables

RUN_OF_LINE = ["run_id", "line_id"]


def line_publish_history(publish_log: DataFrame, line_signal: DataFrame) -> DataFrame:
    """Rows published, mode and fate of the signal, for each line and run. Both histories are summed before they
    meet, so several signals don't multiply the rows."""
    full = F.lower(F.trim("mode")) == "full"
    runs = (publish_log.distinct().groupBy(*RUN_OF_LINE)
            .agg(F.min("started_at").alias("started_at"), F.when(F.max(full), "full").otherwise("update").alias("mode"),
                 F.coalesce(F.sum("rows_written"), F.lit(0)).alias("rows_published"), F.count(F.when(F.col("rows_written").isNull(), 1)).alias("failed_tables")))
    signals = (line_signal.where("run_id is not null").groupBy(*RUN_OF_LINE).agg(F.min(F.col("taken_at").isNotNull()).alias("consumed")))
    return runs.join(signals, RUN_OF_LINE, "left").select("line_id", "run_id", "started_at", "mode", "rows_published", "failed_tables", "consumed")


def run_dates(publish_log: DataFrame, date_from_file: str | None = "1") -> DataFrame:
    """The date each run works with: its own start, or with ``date_from_file`` '1' the date stored by the first run,
    which found none and kept its own."""
    runs = publish_log.groupBy("run_id").agg(F.min("started_at").alias("started_at"))
    stored = publish_log.agg(F.min("started_at")).scalar() if date_from_file == "1" else F.col("started_at")
    return runs.select("run_id", "started_at", stored.alias("run_date"))


def change_delivery(goods_change: DataFrame, till_register: DataFrame, publish_log: DataFrame, line_signal: DataFrame) -> DataFrame:
    """For every change and line it concerns, the first run that published the line's articles at or after it, when the
    line took it, and the seconds that took."""
    lines = till_register.where("cash_number is not null").select("cash_number", "line_id").distinct()
    changes = (goods_change.select("change_id", "cash_number", "item_id", "changed_at").distinct()
               .join(lines, "cash_number").select("change_id", "line_id", "item_id", "changed_at").distinct())
    taken = line_signal.where("run_id is not null").groupBy(*RUN_OF_LINE).agg(F.min("taken_at").alias("taken_at"))
    items = F.lower("table_name") == TABLE_WITH_INTERNAL_COLUMNS
    publishes = (publish_log.where(items & F.col("rows_written").isNotNull()).select(*RUN_OF_LINE, "started_at").distinct()
                 .join(taken, RUN_OF_LINE, "left"))
    found = as_of(changes, publishes, ["line_id"], "changed_at", "started_at", ["run_id", "taken_at"], later=True)
    return found.select("change_id", "line_id", "item_id", "changed_at", F.col("match.run_id").alias("run_id"), F.col("match.at").alias("published_at"),
                        F.col("match.taken_at").alias("taken_at"), F.timestamp_diff("SECOND", "changed_at", "match.taken_at").alias("wait_seconds"))


def run_line_publish_history(spark, base):
    t = Tables(spark, base)
    return line_publish_history(t.publish_log, t.line_signal)


def run_run_dates(spark, base):
    return run_dates(Tables(spark, base).publish_log)


def run_change_delivery(spark, base):
    t = Tables(spark, base)
    return change_delivery(t.goods_change, t.till_register, t.publish_log, t.line_signal)


# Oracle SQL over the landed tables, used by the tests.
LINE_PUBLISH_HISTORY_SQL = """SELECT line_id, run_id, min(started_at) AS started_at,
  CASE WHEN bool_or(lower(trim(mode)) = 'full') THEN 'full' ELSE 'update' END AS mode,
  coalesce(sum(rows_written), 0)::BIGINT AS rows_published, count(*) FILTER (rows_written IS NULL) AS failed_tables,
  (SELECT bool_and(taken_at IS NOT NULL) FROM line_signal s WHERE s.run_id = p.run_id AND s.line_id = p.line_id) AS consumed
FROM (SELECT DISTINCT * FROM publish_log) p GROUP BY line_id, run_id"""

RUN_DATES_SQL = """SELECT run_id, min(started_at) AS started_at, (SELECT min(started_at) FROM publish_log) AS run_date
FROM publish_log GROUP BY run_id"""

CHANGE_DELIVERY_SQL = """WITH c AS (SELECT DISTINCT change_id, line_id, item_id, changed_at FROM goods_change JOIN till_register USING (cash_number)),
p AS (SELECT DISTINCT line_id, run_id, started_at FROM publish_log WHERE lower(table_name) = 'items' AND rows_written IS NOT NULL),
d AS (SELECT c.*, p.run_id, p.started_at AS published_at FROM c LEFT JOIN p ON p.line_id = c.line_id AND p.started_at >= c.changed_at
  QUALIFY row_number() OVER (PARTITION BY change_id, c.line_id ORDER BY p.started_at NULLS LAST, p.run_id) = 1),
t AS (SELECT run_id, line_id, min(taken_at) AS taken_at FROM line_signal GROUP BY ALL)
SELECT change_id, d.line_id, item_id, changed_at, d.run_id, published_at, taken_at,
  (epoch_us(taken_at) - epoch_us(changed_at)) // 1000000 AS wait_seconds
FROM d LEFT JOIN t ON t.run_id = d.run_id AND t.line_id = d.line_id"""
