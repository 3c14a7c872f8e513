"""Tables of a job that change together, in a bounded number of files.

A commit writes new versions of some tables and then one record that names the current version of
all. Whoever reads the record sees the tables before the commit or after it, never a mixture, and a
commit that was stopped leaves no trace: the next one writes over it.

Versions take turns in a few folders, so old ones are replaced instead of piling up. A *log*
is a table that only grows: each commit adds its rows as one part, and takes along the rows of the part
that the next commit will replace. So adding to a log rewrites a small share of it at most.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from copy import deepcopy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posledger.plans.state import read_parquet_or_none

VERSIONS = 3
PARTS = 8
RECORD = "number long, record string"


class VersionedTables:
    """The tables and numbers of one job under ``root``, written by one process at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._record: dict | None = None

    def record(self) -> dict:
        """The newest commit: its number, its values and the current versions of tables and logs."""
        if self._record is None:
            self._record = {"number": 0, "values": {}, "tables": {}, "logs": {}}
            for slot in range(VERSIONS):
                stored = read_parquet_or_none(self.spark, f"{self.root}/_commits/slot={slot}")
                for row in stored.collect() if stored is not None else []:
                    if row.number > self._record["number"]:
                        self._record = json.loads(row.record)
        return self._record

    def value(self, name: str) -> int:
        """A number that was committed with the tables; 0 before."""
        return self.record()["values"].get(name, 0)

    def table(self, name: str) -> DataFrame | None:
        version, schema = self.record()["tables"].get(name, (0, None))
        return None if not version else self._read(name, [version % VERSIONS], schema)

    def log(self, name: str) -> DataFrame | None:
        version, schema = self.record()["logs"].get(name, (0, None))
        live = range(max(1, version - PARTS + 2), version + 1)
        return None if not version else self._read(name, [v % PARTS for v in live], schema)

    def _read(self, name: str, slots: list[int], schema: str) -> DataFrame:
        paths = [f"{self.root}/{name}/slot={slot}" for slot in slots]
        return self.spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(*paths)

    def commit(self, tables: dict[str, DataFrame] | None = None, logs: dict[str, DataFrame] | None = None,
               values: dict[str, int] | None = None,
               merge: Callable[[str, DataFrame, DataFrame], DataFrame] = lambda name, new, older: new.unionByName(older)) -> None:
        """Replace ``tables`` and ``values`` and add to ``logs``, all at once. ``merge`` joins the new rows of a
        log with the older ones that they take along, and may drop or sum rows."""
        record = deepcopy(self.record())
        record["number"] += 1
        record["values"] |= values or {}
        writes = {}
        for name, rows in (tables or {}).items():
            version = record["tables"].get(name, (0, None))[0] + 1
            record["tables"][name] = (version, rows.schema.json())
            writes[f"{name}/slot={version % VERSIONS}"] = rows
        for name, rows in (logs or {}).items():
            version, schema = record["logs"].get(name, (0, None))
            if version + 2 > PARTS:  # the next commit replaces this part
                rows = merge(name, rows, self._read(name, [(version + 2) % PARTS], schema))
            record["logs"][name] = (version + 1, rows.schema.json())
            writes[f"{name}/slot={(version + 1) % PARTS}"] = rows
        with ThreadPoolExecutor(4) as pool:
            list(pool.map(lambda path: self._write(writes[path], path), writes))
        text = self.spark.range(1).select(F.lit(record["number"]).cast("long").alias("number"), F.lit(json.dumps(record)).alias("record"))
        self._write(text, f"_commits/slot={record['number'] % VERSIONS}")
        self._record = record

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{path}")
