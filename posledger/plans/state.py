"""Job state kept as Parquet tables under a target folder.

Landed till tables are never rewritten. What a job decides is appended to its own
tables, one ``batch_id=`` partition per run: a rerun of the same batch overwrites
exactly its own partition, so a replay after a failure at any point writes the same
rows again instead of adding to them. Current states (which receipts are imported,
which item amounts were repaired, what is posted) are views over the landed tables
and these logs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException



def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing readable was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise


class JobStore:
    """Tables of one job under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame | None:
        """The table, or None when it was never written."""
        return read_parquet_or_none(self.spark, self.path(name))

    def write_batch(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Replace partition ``batch_id`` of table ``name`` with ``df``; returns it read back."""
        target = f"{self.path(name)}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def write_all(self, tables: dict[str, DataFrame], batch_id: int) -> dict[str, DataFrame]:
        """:meth:`write_batch` for tables that don't depend on each other, a few at a time."""
        with ThreadPoolExecutor(4) as pool:
            written = pool.map(lambda name: self.write_batch(tables[name], name, batch_id), tables)
            return dict(zip(tables, written))

    def overwrite(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` with ``df`` (empty input empties it); returns it read back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_version(self, df: DataFrame, name: str, version: int) -> DataFrame:
        """Store ``df`` as a version of table ``name`` and then log it, so that a version without
        rows is a version too, and one that was not finished is none."""
        written = self.write_batch(df, name, version)
        (self.spark.createDataFrame([(version,)], "version long").coalesce(1)
         .write.mode("append").parquet(self.path(f"{name}_versions")))
        return written

    def latest(self, name: str) -> tuple[int, DataFrame | None]:
        """The number and the rows of the newest version of ``name``; ``(0, None)`` before the first."""
        log = self.read(f"{name}_versions")
        if log is None:
            return 0, None
        version = int(log.agg(F.max("version")).first()[0])
        return version, self.spark.read.parquet(f"{self.path(name)}/batch_id={version}")

    def append_log(self, batch_id: int, stage: str) -> None:
        row = self.spark.createDataFrame([(batch_id, stage)], "batch_id long, stage string")
        row.write.mode("append").parquet(self.path("batch_log"))

    def last_batch(self) -> tuple[int, bool]:
        """``(batch_id, finished)`` of the newest batch; ``(0, True)`` before the first."""
        log = self.read("batch_log")
        if log is None:
            return 0, True
        row = (log.groupBy("batch_id").agg(F.max((F.col("stage") == "done").cast("int")).alias("done"))
               .orderBy(F.desc("batch_id")).limit(1).collect())
        if not row:
            return 0, True
        return int(row[0]["batch_id"]), bool(row[0]["done"])


def latest_per_key(log: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """The row of the highest ``batch_id`` per key, as ``keys + value_cols``."""
    best = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *value_cols)).alias("_l"))
    return best.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in value_cols])


def replaced_by_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of a keyed log where each key keeps only the rows of its latest batch.

    This is replace-by-key over time: a later batch drops every earlier row of the
    keys it carries and adds its own, and a key may hold several rows.
    """
    newest = log.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, [*keys, "batch_id"]).drop("batch_id")
