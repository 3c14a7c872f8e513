"""Publishing master data to the checkout lines.

Changes to articles arrive in a feed keyed by register number. The export finds
the registers of a manager with pending changes, merges the feed into the newest
image of every article, builds each line's payload (changed articles for an
update, every article for a full reload), routes lines as ready, busy or unknown
from their mailbox, and renders the rows for the line databases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posledger.functions.scalars import zero_padded_code
from posledger.operators.topology import active_lines
from posledger.sources.tables import Tables

DEFAULT_MANAGER_ID = 1
# Article columns of the change feed, in published order; the last two are internal.
ARTICLE_COLUMNS = ["item", "name", "barcode", "measurement", "measurement_precision", "classif", "price",
                   "min_price", "blocked_discount", "tax", "pricelist", "deleted", "internal_cost", "supplier_ref"]
INTERNAL_COLUMNS = 2
# Tables of a publish whose last columns are internal and never leave the back office.
TABLE_WITH_INTERNAL_COLUMNS = "items"
# Table whose password column is replaced by a digest when published.
CREDENTIALS_TABLE = "users"
CREDENTIALS_COLUMN = "password"
# Longest statement text before its last tuple, in characters.
MAX_STATEMENT_CHARS = 320000
# Text handled by one ordering task of the statement builder, in characters.
CHARS_PER_BUCKET = 64 * 1024 * 1024
# Parts into which the articles of a full reload are dealt.
RELOAD_PARTS = 1000

BACKSLASH = "\\"

STATE_READY, STATE_BUSY, STATE_UNKNOWN = "ready", "busy", "unknown"
STATE_SKIPPED = "skipped"
PROGRESS_CLAIMED, PROGRESS_DELIVERED = 1, 2


def managed_registers_of(till_register: DataFrame, manager_id: int = DEFAULT_MANAGER_ID) -> DataFrame:
    return (till_register.filter((F.col("manager_id") == manager_id) & F.col("cash_number").isNotNull())
            .select("cash_id", "cash_number", "line_id").distinct())


def changed_registers(goods_change: DataFrame, till_register: DataFrame,
                      manager_id: int = DEFAULT_MANAGER_ID) -> DataFrame:
    """A manager's registers with pending changes and how many distinct changes each has."""
    per_register = (goods_change.select("cash_number", "change_id").distinct()
                    .groupBy("cash_number").agg(F.count(F.lit(1)).alias("changes")))
    return (managed_registers_of(till_register, manager_id).join(per_register, "cash_number")
            .select("cash_id", "cash_number", "line_id", "changes"))


def merge_goods_changes(goods_change: DataFrame) -> DataFrame:
    """Newest image of every article: latest ``changed_at``, then larger ``change_id``.

    A plain ``max`` over a struct, so the rule is associative and commutative: the
    result does not depend on how the feed is split or in which order parts merge,
    and a hot article is reduced on the map side.
    """
    newest = (goods_change.groupBy("item_id")
              .agg(F.max(F.struct("changed_at", "change_id", *ARTICLE_COLUMNS)).alias("_n")))
    return newest.select("item_id", "_n.change_id", "_n.changed_at", *[f"_n.{c}" for c in ARTICLE_COLUMNS])


def upsert_master(master: DataFrame, goods_change: DataFrame) -> DataFrame:
    """Merge a change feed into a stored master; merging the same feed again is a no-op."""
    cols = ["item_id", "change_id", "changed_at", *ARTICLE_COLUMNS]
    return merge_goods_changes(master.select(*cols).unionByName(goods_change.select(*cols)))


def _line_modes(goods_change: DataFrame, changed: DataFrame) -> DataFrame:
    """``(line_id, item_id, full)`` for every change reaching a line of the publish."""
    full = F.lower(F.trim(F.col("mode"))) == "full"
    return (goods_change.select("cash_number", "item_id", full.alias("full")).distinct()
            .join(changed.select("cash_number", "line_id").distinct(), "cash_number")
            .select("line_id", "item_id", "full"))


def publish_modes(goods_change: DataFrame, till_register: DataFrame,
                  manager_id: int = DEFAULT_MANAGER_ID) -> DataFrame:
    """``(line_id, mode)`` of each line of the publish: 'full' or 'update'."""
    changed = changed_registers(goods_change, till_register, manager_id)
    return (_line_modes(goods_change, changed).groupBy("line_id")
            .agg(F.when(F.max(F.col("full").cast("int")) == 1, "full").otherwise("update").alias("mode")))


def export_payload(goods_change: DataFrame, till_register: DataFrame,
                   manager_id: int = DEFAULT_MANAGER_ID, master: DataFrame | None = None) -> DataFrame:
    """Rows to send to each line with changes: changed articles, or all for a full load."""
    changed = changed_registers(goods_change, till_register, manager_id)
    per_line = _line_modes(goods_change, changed)
    articles = master if master is not None else merge_goods_changes(goods_change)
    return line_rows(per_line, articles)


def line_rows(per_line: DataFrame, articles: DataFrame, parts: int = RELOAD_PARTS) -> DataFrame:
    """Rows of each line from ``(line_id, item_id, full)``: for a line with any full
    change every article, otherwise the articles changed on it.

    A full reload sends every article to every such line. The articles are dealt into
    ``parts`` by their id and the short list of lines is repeated for each part, so the
    rows are made in a join that spreads over as many tasks as there are parts.
    """
    modes = (per_line.groupBy("line_id")
             .agg(F.when(F.max(F.col("full").cast("int")) == 1, "full").otherwise("update").alias("mode")))
    articles = articles.select("item_id", *ARTICLE_COLUMNS)
    cols = ["line_id", "mode", "item_id", *ARTICLE_COLUMNS]
    updates = (per_line.select("line_id", "item_id").distinct()
               .join(modes.filter(F.col("mode") == "update"), "line_id")
               .join(articles, "item_id"))
    reloaded = (modes.filter(F.col("mode") == "full")
                .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    reloads = articles.withColumn("_part", F.pmod(F.xxhash64("item_id"), F.lit(parts)).cast("int")).join(reloaded, "_part")
    return updates.select(*cols).unionByName(reloads.select(*cols))


def publish_columns(df: DataFrame, table: str = TABLE_WITH_INTERNAL_COLUMNS) -> DataFrame:
    """The items table loses its last two (internal) columns; other tables are unchanged."""
    if table.lower() == TABLE_WITH_INTERNAL_COLUMNS:
        return df.select(*df.columns[:-INTERNAL_COLUMNS])
    return df


def skip_tables(plan: DataFrame, skip: list[str] | None = None) -> DataFrame:
    """Drop configured tables from a ``(line_id, table_name)`` publish plan; exact names."""
    skip = ["old_items"] if skip is None else list(skip)
    if not skip:
        return plan
    return plan.filter(~F.col("table_name").isin(skip))


def signal_backlog(till_register: DataFrame, mailbox: DataFrame) -> DataFrame:
    """Unconsumed signals per active line."""
    counts = mailbox.groupBy("line_id").agg(F.count(F.lit(1)).alias("pending"))
    return (active_lines(till_register).select("line_id").join(counts, "line_id", "left")
            .select("line_id", F.coalesce("pending", F.lit(0)).alias("pending")))


def route_lines(publish_lines: DataFrame, till_register: DataFrame, mailbox: DataFrame) -> DataFrame:
    """State of each line of a publish: ready, busy (signal unconsumed) or unknown."""
    counts = mailbox.groupBy("line_id").agg(F.count(F.lit(1)).alias("pending_signals"))
    known = active_lines(till_register).select("line_id").withColumn("_known", F.lit(True))
    return (publish_lines.select("line_id").distinct()
            .join(counts, "line_id", "left").join(known, "line_id", "left")
            .select("line_id", F.coalesce("pending_signals", F.lit(0)).alias("pending_signals"),
                    F.when(F.col("_known").isNull(), STATE_UNKNOWN)
                    .when(F.coalesce("pending_signals", F.lit(0)) > 0, STATE_BUSY)
                    .otherwise(STATE_READY).alias("state")))


def ready_lines(routed: DataFrame) -> DataFrame:
    return routed.filter(F.col("state") == STATE_READY).select("line_id")


def emit_signals(mailbox: DataFrame, routed: DataFrame, modes: DataFrame) -> DataFrame:
    """Mailbox after a publish: one signal (the trimmed mode) per published line."""
    new = (ready_lines(routed).join(modes, "line_id")
           .select("line_id", F.trim("mode").alias("signal"), F.lit(0).alias("version")))
    return mailbox.select("line_id", "signal", "version").unionByName(new)


def register_progress(changed: DataFrame, routed: DataFrame) -> DataFrame:
    """Changed registers, delivered (2) where their line was published, else claimed (1)."""
    ready = ready_lines(routed).withColumn("_ready", F.lit(True))
    return (changed.select("cash_id", "cash_number", "line_id").join(ready, "line_id", "left")
            .select("cash_id", "cash_number", "line_id",
                    F.when(F.col("_ready"), PROGRESS_DELIVERED).otherwise(PROGRESS_CLAIMED).alias("processing")))


def commit_changes(goods_change: DataFrame, progress: DataFrame) -> DataFrame:
    """Changes still pending after a publish: all but those of delivered registers."""
    delivered = progress.filter(F.col("processing") == PROGRESS_DELIVERED).select("cash_number").distinct()
    return (goods_change.dropDuplicates(["change_id"])
            .join(delivered, "cash_number", "left_anti")
            .select("change_id", "cash_number", "item_id", "mode", "changed_at"))


def item_audit(published: DataFrame) -> DataFrame:
    """One audit record per published article: six-digit code, prices to cents, name."""
    return published.select("line_id", zero_padded_code("item_id").alias("code"),
                            F.round("price", 2).alias("price"), F.round("min_price", 2).alias("min_price"), "name")


def hash_credentials(df: DataFrame, table: str, digest=None) -> DataFrame:
    """Replace the password column of the users table by its digest (names in any case)."""
    if table.lower() != CREDENTIALS_TABLE:
        return df
    digest = digest or (lambda c: F.sha2(c, 256))
    return df.select(*[digest(F.col(c)).alias(c) if c.lower() == CREDENTIALS_COLUMN else F.col(c)
                       for c in df.columns])


def till_password_digest(password: Column) -> Column:
    """The digest by which tills know a password: two sums over its UTF-8 bytes, blanks and tabs left out,
    as 16 hex digits. Null and empty passwords stay as they are."""
    def keep32(number: Column) -> Column:  # higher bits never reach the digest
        return number.bitwiseAND(F.lit(0xFFFFFFFF).cast("long"))

    def step(sums: Column, at: Column) -> Column:
        byte = F.conv(F.substr(text, at, F.lit(2)), 16, 10).cast("long")
        first = keep32(sums["first"].bitwiseXOR((sums["first"] % 64 + sums["add"]) * byte + sums["first"] * 256))
        second = keep32(sums["second"] + (sums["second"] * 256).bitwiseXOR(first))
        after = F.struct(first.alias("first"), second.alias("second"), keep32(sums["add"] + byte).alias("add"))
        return F.when(byte.isin(32, 9), sums).otherwise(after)

    text = F.hex(F.encode(password, "UTF-8"))
    start = F.struct(*[F.lit(value).cast("long").alias(name) for name, value in
                       (("first", 1345345333), ("second", 305419889), ("add", 7))])
    half = lambda number: F.lpad(F.lower(F.hex(number % (1 << 31))), 8, "0")
    digest = F.aggregate(F.sequence(F.lit(1), F.length(text), F.lit(2)), start, step, lambda s: F.concat(half(s["first"]), half(s["second"])))
    return F.when(F.length(password) > 0, digest).otherwise(password)


# Constant that, when '1', keeps a stored business date instead of the current time.
KEEP_DATE_CONSTANT = "Data_Time_From_File"


def business_date(state: DataFrame, constants: DataFrame, now) -> DataFrame:
    """The export's run date: the stored date when one is stored and the constant
    ``Data_Time_From_File`` is '1', else ``now``. ``now`` is an argument, so a rerun
    decides the same date. One aggregate over both inputs, no join."""
    keep = (F.col("code") == KEEP_DATE_CONSTANT) & (F.col("value") == "1")
    stacked = (state.select(F.col("date").alias("_stored"), F.lit(None).cast("boolean").alias("_keep"))
               .unionByName(constants.select(F.lit(None).cast(state.schema["date"].dataType).alias("_stored"),
                                             keep.alias("_keep"))))
    chosen = stacked.agg(F.max("_stored").alias("_stored"), F.max("_keep").alias("_keep"))
    return chosen.select(F.when(F.col("_keep") & F.col("_stored").isNotNull(), F.col("_stored"))
                         .otherwise(F.lit(now).cast(state.schema["date"].dataType)).alias("date"))


def _literal(field: T.StructField) -> Column:
    col = F.col(field.name)
    dt = field.dataType
    if isinstance(dt, T.BooleanType):
        text = F.when(col, "true").otherwise("false")
    elif isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType,
                         T.FloatType, T.DoubleType)):
        text = col.cast("string")
    elif isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        text = F.concat(F.lit("'"), F.date_format(col, "yyyy-MM-dd HH:mm:ss"), F.lit("'"))
    elif isinstance(dt, T.DateType):
        text = F.concat(F.lit("'"), F.date_format(col, "yyyy-MM-dd 00:00:00"), F.lit("'"))
    else:
        escaped = col.cast("string")
        for char in (BACKSLASH, "'", '"'):
            escaped = F.replace(escaped, F.lit(char), F.lit(BACKSLASH + char))
        text = F.concat(F.lit("'"), escaped, F.lit("'"))
    return F.when(col.isNull(), F.lit("NULL")).otherwise(text)


def sql_literals(df: DataFrame) -> DataFrame:
    """Every cell rendered as a database literal (NULL, digits, quoted escaped text)."""
    return df.select(*[_literal(f).alias(f.name) for f in df.schema.fields])


def sql_dump(df: DataFrame, table: str = TABLE_WITH_INTERNAL_COLUMNS, order_by: str = "item_id",
             line_col: str = "line_id", max_chars: int = MAX_STATEMENT_CHARS) -> DataFrame:
    """Each line's rows as multi-row INSERT statements of bounded length.

    A statement without its last tuple stays within ``max_chars``. Rows of one line
    are spread over buckets sized by the line's text, so no single task orders a
    whole line; within a bucket, a running length cuts statements.
    """
    columns = df.columns
    header = f"INSERT INTO `{table}` (" + ",".join(columns) + ")  VALUES"
    budget = max(1, max_chars - len(header))
    literals = [_literal(f) for f in df.schema.fields]
    rendered = df.select(
        F.col(line_col).alias("_line"), F.col(order_by).alias("_order"),
        F.concat(F.lit("("), F.concat_ws(",", *literals), F.lit(")")).alias("_tuple"))
    rendered = rendered.withColumn("_len", F.length("_tuple") + 2)
    sizes = rendered.groupBy("_line").agg(F.sum("_len").alias("_line_chars"))
    rendered = (rendered.join(sizes, "_line")
                .withColumn("_buckets", F.greatest(F.lit(1), F.ceil(F.col("_line_chars") / CHARS_PER_BUCKET)))
                .withColumn("_bucket", F.pmod(F.xxhash64("_order"), F.col("_buckets"))))
    w = Window.partitionBy("_line", "_bucket").orderBy("_order", "_tuple")
    before = F.coalesce(F.sum("_len").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chunked = rendered.withColumn("_chunk", F.floor(before / budget))
    statements = (chunked.groupBy("_line", "_bucket", "_chunk")
                  .agg(F.array_sort(F.collect_list(F.struct("_order", "_tuple"))).alias("_rows"))
                  .select(F.col("_line").alias(line_col),
                          F.concat(F.lit(header), F.array_join(F.transform("_rows", lambda r: r["_tuple"]), "\n,"))
                          .alias("statement"),
                          F.size("_rows").cast("long").alias("row_count")))
    return statements


def run_changed_registers(spark, base):
    t = Tables(spark, base)
    return changed_registers(t.goods_change, t.till_register)


def run_export_payload(spark, base):
    t = Tables(spark, base)
    return export_payload(t.goods_change, t.till_register)


def run_publish_columns(spark, base):
    t = Tables(spark, base)
    return publish_columns(export_payload(t.goods_change, t.till_register), "items")


def run_sql_literals(spark, base):
    t = Tables(spark, base)
    return sql_literals(publish_columns(export_payload(t.goods_change, t.till_register), "items"))


# Oracle SQL over the landed tables, used by the tests.
CHANGED_REGISTERS_SQL = """WITH mr AS (SELECT DISTINCT cash_id, cash_number, line_id FROM till_register
  WHERE manager_id = 1 AND cash_number IS NOT NULL),
ch AS (SELECT cash_number, count(DISTINCT change_id) AS changes FROM goods_change GROUP BY cash_number)
SELECT mr.cash_id, mr.cash_number, mr.line_id, ch.changes FROM mr JOIN ch USING (cash_number)"""

MERGE_GOODS_CHANGES_SQL = """SELECT item_id, change_id, changed_at, item, name, barcode, measurement,
  measurement_precision, classif, price, min_price, blocked_discount, tax, pricelist, deleted, internal_cost,
  supplier_ref FROM (SELECT DISTINCT * FROM goods_change)
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) = 1"""

EXPORT_PAYLOAD_SQL = f"""WITH cr AS ({CHANGED_REGISTERS_SQL}),
lc AS (SELECT DISTINCT cr.line_id, g.item_id, lower(trim(g.mode)) = 'full' AS is_full
       FROM goods_change g JOIN cr USING (cash_number)),
lm AS (SELECT line_id, CASE WHEN bool_or(is_full) THEN 'full' ELSE 'update' END AS mode FROM lc GROUP BY line_id),
m AS ({MERGE_GOODS_CHANGES_SQL})
SELECT lm.line_id, lm.mode, m.item_id, m.item, m.name, m.barcode, m.measurement, m.measurement_precision,
  m.classif, m.price, m.min_price, m.blocked_discount, m.tax, m.pricelist, m.deleted, m.internal_cost, m.supplier_ref
FROM lm JOIN m ON lm.mode = 'full'
   OR m.item_id IN (SELECT item_id FROM lc WHERE lc.line_id = lm.line_id)"""

PUBLISH_COLUMNS_SQL = f"""SELECT * EXCLUDE (internal_cost, supplier_ref) FROM ({EXPORT_PAYLOAD_SQL})"""


def _sql_literal(column: str, kind: str) -> str:
    if kind == "text":
        body = column
        for char, escaped in ((BACKSLASH, BACKSLASH * 2), ("''", BACKSLASH + "''"), ('"', BACKSLASH + '"')):
            body = f"replace({body}, '{char}', '{escaped}')"
        body = f"chr(39) || {body} || chr(39)"
    else:
        body = f"CAST({column} AS VARCHAR)"
    return f"CASE WHEN {column} IS NULL THEN 'NULL' ELSE {body} END AS {column}"


_PUBLISHED_KINDS = [("line_id", "num"), ("mode", "text"), ("item_id", "num"), ("item", "text"), ("name", "text"),
                    ("barcode", "text"), ("measurement", "text"), ("measurement_precision", "num"),
                    ("classif", "num"), ("price", "num"), ("min_price", "num"), ("blocked_discount", "num"),
                    ("tax", "num"), ("pricelist", "num"), ("deleted", "num")]

SQL_LITERALS_SQL = ("SELECT " + ", ".join(_sql_literal(c, k) for c, k in _PUBLISHED_KINDS)
                    + f" FROM ({PUBLISH_COLUMNS_SQL})")
