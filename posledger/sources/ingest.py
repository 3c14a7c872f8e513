"""Ingesting landed till files: declared schemas, width checks, de-duplication and
quarantine.

Landed files carry whatever columns the till wrote. ``conform_schema`` casts them
to the declared types (bad text becomes null, never an error), adds declared
columns that are missing and passes unknown columns through after them.
``length_violations`` reports, before loading, every column whose values exceed the
target width, and ``ingest_till_tables`` splits each table into kept and
quarantined rows in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posledger.session import run_folder, small_tasks
from posledger.sources.tables import TILL_TABLES, Tables

# Declared column types of the till tables (money is decimal(20,4), times carry no zone).
_MONEY = "decimal(20,4)"
_HEAD = "store string, cash_number int, cash_id int, id bigint"
DECLARED = {
    "receipt": f"{_HEAD}, global_number bigint, local_number bigint, type bigint, stock_id bigint, "
               "stock_name string, client string, login bigint, shift_open bigint, date timestamp_ntz, pos int, "
               "invoice_number string, link_receipt bigint, link_cash_id int, "
               f"amount {_MONEY}, items_count bigint, result bigint, footer_date timestamp_ntz, "
               "client_card_code string, ext_processed int",
    "cash_shift": f"{_HEAD}, number bigint, login bigint, date timestamp_ntz, sale {_MONEY}, return {_MONEY}, "
                  f"cancel {_MONEY}, cancel_return {_MONEY}, close_login bigint, close_date timestamp_ntz, "
                  "ext_status int",
    "receipt_item": f"{_HEAD}, receipt_header bigint, var string, item string, name string, "
                    f"var_quantity {_MONEY}, quantity {_MONEY}, total_quantity {_MONEY}, price {_MONEY}, "
                    f"min_price {_MONEY}, blocked_discount smallint, total {_MONEY}, stock_id bigint, "
                    "stock_name string, measurement string, measurement_precision bigint, classif bigint, "
                    f"type bigint, input bigint, tax int, position int, remain {_MONEY}, pricelist bigint, "
                    f"real_amount {_MONEY}, seller_name string, seller_code string, sold_by_promo_price int",
    "receipt_payment": f"{_HEAD}, receipt_header bigint, type bigint, payment_id bigint, payment_name string, "
                       f"efts bigint, amount {_MONEY}, amount_with_change {_MONEY}, card_number string",
    "receipt_discounts": f"{_HEAD}, receipt_header bigint, name string, type smallint, discount_type bigint, "
                         "card_type int, card_number string, marketing_effort_id bigint, "
                         "marketing_effort_name string, advertising_campaign_id bigint, "
                         "advertising_campaign_name string",
    "receipt_item_discount": f"{_HEAD}, receipt_item bigint, base_total {_MONEY}, increment {_MONEY}, "
                             "receipt_discount bigint, sequence smallint",
    "receipt_item_tax": f"cash_id int, id bigint, receipt_item bigint, name string, percent {_MONEY}, "
                        f"amount {_MONEY}",
    "excise_mark": "cash_id int, id bigint, egais_barcode string, source smallint",
}
_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
          "smallint": T.ShortType(), "timestamp_ntz": T.TimestampNTZType(), _MONEY: T.DecimalType(20, 4)}


def _schema(columns: str) -> T.StructType:
    fields = []
    for part in columns.split(", "):
        name, type_name = part.split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


RECEIPT_SCHEMA = _schema(DECLARED["receipt"])

# Target widths of string columns, in characters; every other string column is 100.
WIDTHS = {"var": 40, "item": 40, "client": 40, "client_card_code": 40, "seller_code": 50,
          "card_number": 19, "egais_barcode": 200}
DEFAULT_WIDTH = 100


def declared_schema(table: str) -> T.StructType:
    return _schema(DECLARED[table])


def width_of(column: str) -> int:
    return WIDTHS.get(column, DEFAULT_WIDTH)


def conform_schema(df: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Cast to the declared types, add missing declared columns as null, keep the rest."""
    if schema is None:
        return df
    declared = [f.name for f in schema.fields]
    cols = [(F.col(f.name).try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType))
            .alias(f.name) for f in schema.fields]
    extra = [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols, *extra)


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def length_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and string column with too-long values: width, longest length and count.

    One aggregation per table computes every column's figures in a single scan.
    """
    parts = []
    for name, df in tables.items():
        cols = _string_columns(df)
        if not cols:
            continue
        aggs = []
        for c in cols:
            aggs.append(F.max(F.char_length(c)).alias(f"m_{c}"))
            aggs.append(F.count_if(F.char_length(c) > width_of(c)).alias(f"v_{c}"))
        stats = df.agg(*aggs)
        rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(width_of(c)).alias("width"),
                                            F.col(f"m_{c}").alias("max_length"), F.col(f"v_{c}").alias("violations"))
                                   for c in cols]))
        parts.append(stats.select(rows.alias("r")).select(F.lit(name).alias("table_name"), "r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("violations") > 0).select(
        "table_name", "column_name", F.col("width").cast("int"), F.col("max_length").cast("int"),
        F.col("violations").cast("bigint"))


def _first_problem(df: DataFrame) -> F.Column:
    """Name of the first offending column in table order, or null for a good row."""
    checks = []
    for f in df.schema.fields:
        if f.name in ("cash_id", "id"):
            checks.append((F.col(f.name).isNull(), f.name))
        if isinstance(f.dataType, T.StringType):
            checks.append((F.char_length(f.name) > width_of(f.name), f.name))
    expr = None
    for cond, name in checks:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def ingest_table(df: DataFrame, name: str, target: str) -> DataFrame:
    """Split one landed table into kept and quarantined rows; returns its counts.

    Rows are grouped whole once (``_n`` copies each); the classified distinct rows are
    written once and both outputs and the counts are read from that copy.
    """
    spark = df.sparkSession
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    classified = grouped.withColumn("_reason", _first_problem(df))
    stage = f"{target}/_classified/{name}"
    with small_tasks(spark):
        classified.write.mode("overwrite").parquet(stage)
    classified = spark.read.parquet(stage)
    classified.filter(F.col("_reason").isNull()).select(*cols).write.mode("overwrite").parquet(f"{target}/kept/{name}")
    (classified.filter(F.col("_reason").isNotNull())
     .select(F.lit(name).alias("table_name"), F.col("_reason").alias("reason"), *cols)
     .write.mode("overwrite").parquet(f"{target}/quarantine/{name}"))
    return classified.agg(
        F.sum("_n").alias("rows_read"),
        F.sum(F.col("_n") - 1).alias("repeats"),
        F.count_if(F.col("_reason").isNotNull()).alias("quarantined"),
        F.count_if(F.col("_reason").isNull()).alias("rows_kept"),
    ).select(F.lit(name).alias("table_name"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
               for c in ("rows_read", "repeats", "quarantined", "rows_kept")])


def read_landed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A landed till table conformed to its declared schema."""
    return conform_schema(Tables(spark, base)[name], declared_schema(name))


def ingest_till_tables(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Ingest the eight till tables from ``base`` into ``target``; one count row per table."""
    out = None
    for name in TILL_TABLES:
        part = ingest_table(read_landed(spark, base, name), name, target)
        out = part if out is None else out.unionByName(part)
    return out


def scan_lines(table: DataFrame, till_register: DataFrame) -> DataFrame:
    """One till table from every line, each row tagged with its register's line.

    Rows of registers on no line keep a null ``line_id``; a register listed on
    several lines gives one row per line.
    """
    lines = till_register.filter(F.col("cash_id").isNotNull()).select("cash_id", "line_id").distinct()
    return table.join(lines, "cash_id", "left").select("line_id", *table.columns)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A till table landed per line as ``line_id=`` folders, read with partition discovery."""
    return spark.read.parquet(path)


def run_length_violations(spark, base):
    t = Tables(spark, base)
    return length_violations({name: t[name] for name in TILL_TABLES})


def run_scan_lines(spark, base):
    t = Tables(spark, base)
    return scan_lines(t.receipt, t.till_register)


def run_ingest_till_tables(spark, base):
    return ingest_till_tables(spark, base, run_folder(spark, "ingest"))



def _length_violations_sql() -> str:
    parts = []
    for name in TILL_TABLES:
        for f in declared_schema(name).fields:
            if isinstance(f.dataType, T.StringType):
                w = width_of(f.name)
                parts.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, {w} AS width, "
                             f"CAST(max(length({f.name})) AS INTEGER) AS max_length, "
                             f"count(*) FILTER (WHERE length({f.name}) > {w}) AS violations FROM {name}")
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE violations > 0"


# Oracle SQL over the landed tables, used by the tests.
LENGTH_VIOLATIONS_SQL = _length_violations_sql()

SCAN_LINES_SQL = """SELECT l.line_id, r.* FROM receipt r LEFT JOIN
  (SELECT DISTINCT cash_id, line_id FROM till_register WHERE cash_id IS NOT NULL) l USING (cash_id)"""
