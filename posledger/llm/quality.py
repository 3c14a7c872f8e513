"""Learned quality rules: an ordered list of threshold conjunctions over text statistics.

The statistics, the rules' conditions and the verdict are Spark expressions. Rules are learned
by sequential covering: one conjunction after another is grown for the low-quality documents
that are still uncovered, pruned on rows that growing did not see, and added if it is precise
enough there. The result can be read, reviewed and edited like a hand-written filter.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.llm.common import WHITE_SPACE, documents
from posledger.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
SHOUTING = "ABCDEFGHIJKLMNOPQRSTUVWXYZ!"
MIN_WORDS = 50
#: Shares of the text, in thousandths, that rules may test; null-free whole numbers.
FEATURES = {
    "symbol_share": "1000 * n_symbols div greatest(word_chars, 1)",
    "shouting_share": "1000 * n_shouting div greatest(word_chars, 1)",
    "repeat_share": "1000 * n_repeat_words div greatest(n_words, 1)",
    "dup_line_share": "1000 * n_dup_lines div greatest(n_lines, 1)",
    "word_length": "1000 * word_chars div greatest(n_words, 1)",
    "line_length": "1000 * n_words div greatest(n_lines, 1)",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: int

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold}"


def _without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the word, symbol, line and repetition counts of each whole text.

    A null text has no words. A word counts as repeated if it lies in a window of three
    consecutive words that occurs at least twice in the text. Windows are compared by a 64-bit
    hash within one text. Columns of ``docs`` that have the name of a count are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    window = F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda i: F.struct(
        F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"), i.alias("at")))
    repeated = F.filter("_windows", lambda w, i: (w.h == F.get("_windows", i - 1).h) | (w.h == F.get("_windows", i + 1).h))
    # each window adds the words that the one before it has not covered
    covered = F.aggregate("_repeated", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda seen, at: F.struct(
        (seen.n + F.least(F.lit(3), at - seen["last"])).alias("n"), at.alias("last")), lambda seen: seen.n)
    # Spark copies a filter on a count below the column that it tests, and would then compute the
    # windows again for every word; it leaves columns that depend on the partition in place.
    repeat_words = F.when(F.spark_partition_id() >= 0, F.coalesce(covered, F.lit(0)))
    return (docs
            .withColumns({"_words": F.when(trimmed == "", F.array().cast("array<string>"))
                          .otherwise(F.split(trimmed, f"[{WHITE_SPACE}]+", -1)), "_lines": lines})
            .withColumn("_windows", F.when(F.size("_words") >= 3, F.sort_array(window)))
            .withColumn("_repeated", F.sort_array(F.transform(repeated, lambda w: w["at"])))
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
                "n_symbols": (F.char_length(text) - _without(text, SYMBOLS)).cast("long"),
                "n_shouting": (F.char_length(text) - _without(text, SHOUTING)).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": repeat_words.cast("long")})
            .drop("_words", "_lines", "_windows", "_repeated"))


def base_failed() -> Column:
    """Too short, or over half the words repeated."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


#: Labelled statistics as counted cells: bin of each feature, low quality or not, part, rows.
Cell = tuple[tuple[int, ...], bool, bool, int]


def labelled_cells(stats: DataFrame, low: Column, key: Column, bins: int = 32) -> tuple[list[list[int]], list[Cell]]:
    """Cut points of each feature, and how many labelled rows fall into each combination of
    bins. A third of the rows, by the hash of ``key``, is set apart for pruning."""
    values = stats.select(*[F.expr(f).alias(name) for name, f in FEATURES.items()], low.alias("low"),
                          (F.pmod(F.xxhash64(key), F.lit(3)) == 0).alias("apart")).groupBy(*FEATURES, "low", "apart").count()
    rows = values.collect()
    cuts = []
    for i in range(len(FEATURES)):
        seen = sorted(r[i] for r in rows)
        # quantiles, and where each kind of rows begins and ends
        ends = [v for kind in (True, False) if (own := [r[i] for r in rows if r["low"] == kind]) for v in (min(own), max(own) + 1)]
        cuts.append(sorted({*ends, *(seen[len(seen) * k // bins] for k in range(1, bins) if seen)}))
    cells = [(tuple(bisect_right(cuts[i], r[i]) for i in range(len(FEATURES))), r["low"], r["apart"], r["count"])
             for r in rows]
    return cuts, cells


def _meets(cell: Cell, rule: list[tuple[int, bool, int]]) -> bool:
    return all((cell[0][f] > cut) == at_least for f, at_least, cut in rule)


def _counts(cells: list[Cell], rule: list[tuple[int, bool, int]]) -> tuple[int, int]:
    low = good = 0
    for cell in cells:
        if _meets(cell, rule):
            low, good = (low + cell[3], good) if cell[1] else (low, good + cell[3])
    return low, good


def _grown(cells: list[Cell], cuts: list[list[int]], max_conditions: int) -> list[tuple[int, bool, int]]:
    """Add the condition with the largest information gain until no good document is covered."""
    rule: list[tuple[int, bool, int]] = []
    low, good = _counts(cells, rule)
    while good and low and len(rule) < max_conditions:
        best = (0.0, None, 0, 0)
        for f, own in enumerate(cuts):
            by_bin = [[0, 0] for _ in range(len(own) + 1)]
            for cell in cells:
                by_bin[cell[0][f]][cell[1]] += cell[3]
            below = [0, 0]
            for cut in range(len(own)):
                below = [below[0] + by_bin[cut][0], below[1] + by_bin[cut][1]]
                for at_least, (g, p) in ((False, below), (True, (good - below[0], low - below[1]))):
                    gain = p * (log2(p / (p + g)) - log2(low / (low + good))) if p else 0.0
                    if gain > best[0] + 1e-9:
                        best = (gain, (f, at_least, cut), p, g)
        if best[1] is None:
            break
        rule.append(best[1])
        cells = [c for c in cells if _meets(c, rule[-1:])]
        low, good = best[2:]
    return rule


def learn_decision_list(cuts: list[list[int]], cells: list[Cell], max_rules: int = 12, max_conditions: int = 4,
                        min_precision: float = 0.95, min_covered: int = 3) -> list[list[Condition]]:
    """Rules for low quality, in the order in which they were found.

    A rule is pruned to the prefix of its conditions with the best difference of covered low
    and good rows on the rows set apart, and kept if at least ``min_precision`` of what it
    covers there, and ``min_covered`` rows, are of low quality. Learning ends at the first rule
    that is not. Without labelled rows of both kinds the list is empty.
    """
    rules = []
    names = list(FEATURES)
    while len(rules) < max_rules:
        rule = _grown([c for c in cells if not c[2]], cuts, max_conditions)
        apart = [c for c in cells if c[2]]

        def worth(n: int) -> float:
            low, good = _counts(apart, rule[:n])
            return (low - good) / (low + good) if low + good else -1.0

        rule = rule[:max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n), default=0)]
        low, good = _counts(apart, rule)
        if not rule or low < min_covered or low < min_precision * (low + good):
            break
        rules.append([Condition(names[f], at_least, cuts[f][cut]) for f, at_least, cut in rule])
        cells = [c for c in cells if not _meets(c, rule)]
    return rules


def rejecting_rule(rules: list[list[Condition]]) -> Column:
    """The number, from 1, of the first rule that a document meets; null if it meets none."""
    verdict = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        met = rule[0].column()
        for condition in rule[1:]:
            met = met & condition.column()
        verdict = F.when(met, F.lit(i)).otherwise(verdict)
    return verdict


def learn_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", max_labelled: int = 20_000) -> list[list[Condition]]:
    """Learn from labelled documents (1: good, 0: low quality; others are not used).

    At most ``max_labelled`` labels are used, those with the smallest hashes of their ids, so
    the statistics that reach the driver are bounded. Only documents that pass the base checks
    are learned from, since the others are rejected anyway.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), (F.col(label_col) == 0).alias("_low"))
              .orderBy(F.xxhash64("_id"), "_id", "_low").limit(max_labelled))
    labelled = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")
    stats = text_statistics(labelled, "_text").where(~base_failed())
    return learn_decision_list(*labelled_cells(stats, F.col("_low"), F.col("_id")))


def apply_quality_rules(docs: DataFrame, rules: list[list[Condition]], text_col: str = "text") -> DataFrame:
    """``docs`` with its text statistics, ``base_failed``, ``rule`` (the first rule met, null if
    none) and ``kept``. Null and empty texts fail the base check; every row is returned."""
    return (text_statistics(docs, text_col).withColumn("base_failed", base_failed())
            .withColumn("rule", rejecting_rule(rules)).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def without_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that fail the base checks or meet a rule learned from ``labels``."""
    rules = learn_quality_rules(docs, labels, id_col, text_col)
    rows = docs.select(F.struct(*docs.columns).alias("_document"), F.col(text_col).alias("_text"))
    return apply_quality_rules(rows, rules, "_text").where("kept").select("_document.*")


def run_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    docs = documents(spark, base)
    rules = learn_quality_rules(docs, read_table(spark, base, "labels"))
    return apply_quality_rules(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
