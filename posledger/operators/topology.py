"""Back-office topology: checkout lines, their registers, managers and till versions.

``till_register`` holds one row per register and line; a line without registers
appears once with null register columns. Topology is small next to the fact
tables, but every operator here is still a plain aggregate or filter so that
nothing depends on its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posledger.sources.tables import Tables

# Default integration channel (manager) whose lines are listed.
DEFAULT_MANAGER_NAME = "Канал Центр"
# Longest version text kept, in characters.
VERSION_WIDTH = 10


def active_lines(till_register: DataFrame) -> DataFrame:
    """Lines that have at least one register, with their database names."""
    return (till_register.filter(F.col("cash_id").isNotNull())
            .select("line_id", "line_name", "import_db", "export_db").distinct())


def managed_lines(till_register: DataFrame, manager_name: str = DEFAULT_MANAGER_NAME) -> DataFrame:
    """Names of the lines whose registers the named channel owns."""
    return (till_register.filter((F.col("manager_name") == F.lit(manager_name)) & F.col("cash_id").isNotNull())
            .select("line_name").distinct())


def managed_registers(till_register: DataFrame, manager_name: str = DEFAULT_MANAGER_NAME) -> DataFrame:
    """Names of the registers the named channel owns."""
    return (till_register.filter((F.col("manager_name") == F.lit(manager_name)) & F.col("cash_name").isNotNull())
            .select("cash_name").distinct())


def latest_version(till_register: DataFrame) -> DataFrame:
    """Newest till software version per line: text, first two characters, major number
    and install time. Ties on time go to the largest trimmed version text."""
    best = (till_register.groupBy("line_id")
            .agg(F.max(F.struct("version_moment", F.trim("till_version").alias("tv"))).alias("_b")))
    version = F.substring(F.col("_b.tv"), 1, VERSION_WIDTH)
    digits = F.regexp_extract(version, r"^[0-9]+", 0)
    return best.select(
        "line_id",
        version.alias("version"),
        F.substring(version, 1, 2).alias("short_version"),
        F.when(digits != "", digits.try_cast("int")).alias("major"),
        F.col("_b.version_moment").alias("moment"),
    )


def register_lines(till_register: DataFrame) -> DataFrame:
    """``(cash_id, line_id)`` for every register that is listed on a line."""
    return till_register.filter(F.col("cash_id").isNotNull()).select("cash_id", "line_id").distinct()


def register_names(till_register: DataFrame) -> DataFrame:
    """Distinct ``(cash_number, cash_name)`` pairs with a name."""
    return (till_register.filter(F.col("cash_number").isNotNull() & F.col("cash_name").isNotNull())
            .select("cash_number", "cash_name").distinct())


def run_active_lines(spark, base):
    return active_lines(Tables(spark, base).till_register)


def run_managed_lines(spark, base):
    return managed_lines(Tables(spark, base).till_register)


def run_managed_registers(spark, base):
    return managed_registers(Tables(spark, base).till_register)


def run_latest_version(spark, base):
    return latest_version(Tables(spark, base).till_register)


# Oracle SQL over the landed tables, used by the tests.
ACTIVE_LINES_SQL = """SELECT DISTINCT line_id, line_name, import_db, export_db FROM till_register
WHERE cash_id IS NOT NULL"""

MANAGED_LINES_SQL = """SELECT DISTINCT line_name FROM till_register
WHERE manager_name = 'Канал Центр' AND cash_id IS NOT NULL"""

MANAGED_REGISTERS_SQL = """SELECT DISTINCT cash_name FROM till_register
WHERE manager_name = 'Канал Центр' AND cash_name IS NOT NULL"""

LATEST_VERSION_SQL = """WITH b AS (
  SELECT line_id, arg_max(trim(till_version), (version_moment, trim(till_version))) AS tv,
         max(version_moment) AS moment FROM till_register GROUP BY line_id)
SELECT line_id, left(tv, 10) AS version, left(left(tv, 10), 2) AS short_version,
       TRY_CAST(NULLIF(regexp_extract(left(tv, 10), '^[0-9]+', 0), '') AS INTEGER) AS major, moment
FROM b"""
