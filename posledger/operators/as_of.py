"""Matching rows with what held at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(rows: DataFrame, references: DataFrame, keys: list[str], time: str, reference_time: str,
          carried: list[str], later: bool = False, name: str = "match") -> DataFrame:
    """``rows`` with the latest reference of the same ``keys`` at or before their ``time``; with ``later``, the
    earliest one at or after it.

    The reference is a struct of its time (``at``) and its columns ``carried``; of references at the
    same time, the largest wins (with ``later`` the smallest). Rows without one get a null.

    Rows and references are merged in the order of time, day by day: each day starts with the reference that
    the days before it left. So a key that holds a large share of all rows is spread over its days.
    """
    best = F.min if later else F.max
    day = F.to_date("_time").alias("_day")
    found = references.select(*keys, F.col(reference_time).alias("_time"),
                              F.struct(F.col(reference_time).alias("at"), *carried).alias("_reference"))
    events = (rows.select(*keys, F.col(time).alias("_time"), F.struct(*rows.columns).alias("_row"))
              .unionByName(found, allowMissingColumns=True).select("*", day))

    days = events.groupBy(*keys, "_day").agg(best("_reference").alias("_reference"), F.max(F.col("_row").isNotNull()).alias("_asked"))
    over_days = Window.partitionBy(*keys).orderBy(F.desc("_day") if later else F.asc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    edge = F.date_add("_day", 1) if later else F.col("_day")
    left = (days.withColumn("_reference", best("_reference").over(over_days)).where(F.col("_asked") & F.col("_reference").isNotNull())
            .select(*keys, edge.cast("timestamp_ntz").alias("_time"), "_reference", "_day"))

    in_order = (Window.partitionBy(*keys, "_day").orderBy(F.desc("_time") if later else F.asc("_time"))
                .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    merged = events.unionByName(left, allowMissingColumns=True).withColumn("_reference", best("_reference").over(in_order))
    return merged.where(F.col("_row").isNotNull()).select("_row.*", F.col("_reference").alias(name))
