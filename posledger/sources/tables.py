"""Reading the landed till, order and back-office tables.

Each table is stored as Parquet under one base folder, either as ``<name>.parquet``
or as a folder ``<name>/`` (for example partitioned by ``line_id``). Reads are lazy:
Catalyst pushes filters and column selection down to the scan of each query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TILL_TABLES = (
    "receipt", "cash_shift", "receipt_item", "receipt_payment", "receipt_discounts",
    "receipt_item_discount", "receipt_item_tax", "excise_mark",
)
SERVER_TABLES = ("item_property", "web_order", "till_register", "goods_change", "till_user", "publish_log", "line_signal",
                 "import_log")
ALL_TABLES = TILL_TABLES + SERVER_TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table from ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_source(spark: SparkSession, source: str, table: str | None = None,
                query: str | None = None, options: dict | None = None) -> DataFrame:
    """Read a table or query result from a database over JDBC, or a Parquet path.

    ``source`` is a JDBC URL or a folder of Parquet tables. For JDBC, ``query`` may
    hold a statement whose joins run inside the database (so only batch rows travel);
    ``options`` carries ``partitionColumn``/``lowerBound``/``upperBound``/
    ``numPartitions`` for a parallel read and ``fetchsize``.
    """
    options = dict(options or {})
    if source.startswith("jdbc:"):
        reader = spark.read.format("jdbc").option("url", source)
        if query is not None:
            reader = reader.option("query", query)
        else:
            reader = reader.option("dbtable", table)
        options.setdefault("fetchsize", "10000")
        for key, value in options.items():
            reader = reader.option(key, value)
        return reader.load()
    if table is None:
        return spark.read.options(**options).parquet(source)
    return spark.read.options(**options).parquet(table_path(source, table))


class Tables:
    """Lazy accessors for every table under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def receipt(self) -> DataFrame:
        return read_table(self.spark, self.base, "receipt")

    @cached_property
    def cash_shift(self) -> DataFrame:
        return read_table(self.spark, self.base, "cash_shift")

    @cached_property
    def receipt_item(self) -> DataFrame:
        return read_table(self.spark, self.base, "receipt_item")

    @cached_property
    def receipt_payment(self) -> DataFrame:
        return read_table(self.spark, self.base, "receipt_payment")

    @cached_property
    def receipt_discounts(self) -> DataFrame:
        return read_table(self.spark, self.base, "receipt_discounts")

    @cached_property
    def receipt_item_discount(self) -> DataFrame:
        return read_table(self.spark, self.base, "receipt_item_discount")

    @cached_property
    def receipt_item_tax(self) -> DataFrame:
        return read_table(self.spark, self.base, "receipt_item_tax")

    @cached_property
    def excise_mark(self) -> DataFrame:
        return read_table(self.spark, self.base, "excise_mark")

    @cached_property
    def item_property(self) -> DataFrame:
        return read_table(self.spark, self.base, "item_property")

    @cached_property
    def web_order(self) -> DataFrame:
        return read_table(self.spark, self.base, "web_order")

    @cached_property
    def till_register(self) -> DataFrame:
        return read_table(self.spark, self.base, "till_register")

    @cached_property
    def goods_change(self) -> DataFrame:
        return read_table(self.spark, self.base, "goods_change")

    @cached_property
    def till_user(self) -> DataFrame:
        return read_table(self.spark, self.base, "till_user")

    @cached_property
    def publish_log(self) -> DataFrame:
        return read_table(self.spark, self.base, "publish_log")

    @cached_property
    def line_signal(self) -> DataFrame:
        return read_table(self.spark, self.base, "line_signal")

    @cached_property
    def import_log(self) -> DataFrame:
        return read_table(self.spark, self.base, "import_log")
