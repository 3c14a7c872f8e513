"""Sinks: staging tables, per-line replacement of published tables, and statement text.

Every sink writes with Spark's own overwrite of a path the job owns, and returns
what it wrote read back, so a caller never reuses a lazily recomputed result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posledger.plans.state import read_parquet_or_none


def stage_table(df: DataFrame, target: str) -> int:
    """Replace the staging table at ``target`` with ``df`` (schema taken from the rows);
    returns the number of rows written. An empty result leaves the table empty."""
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target).count()


def replace_table(payload: DataFrame, target: str, ready: list, line_col: str = "line_id") -> DataFrame:
    """Replace the table of every ready line under ``target`` (one ``line_id=`` folder
    per line) with its payload rows, matched to the target's columns by name.

    Lines with rows are replaced in one dynamic-partition overwrite; a ready line
    whose payload is empty gets its folder overwritten with no rows, so it is
    emptied explicitly. Lines that are not ready keep what they had.
    """
    spark = payload.sparkSession
    existing = read_parquet_or_none(spark, target)
    columns = [c for c in (existing.columns if existing is not None else payload.columns)]
    body = [c for c in columns if c != line_col]
    rows = payload.filter(F.col(line_col).isin(ready)).select(line_col, *body)
    if not ready:
        return existing if existing is not None else rows
    (rows.hint("rebalance", line_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(line_col).parquet(target))
    filled = {r[line_col] for r in rows.select(line_col).distinct().collect()}
    for line in ready:
        if line not in filled:
            rows.select(*body).limit(0).write.mode("overwrite").parquet(f"{target}/{line_col}={line}")
    after = read_parquet_or_none(spark, target)
    return after if after is not None else rows.limit(0)
