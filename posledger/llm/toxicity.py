"""Toxicity scores of restored text.

Writers hide insults: ``1d10t``, ``s t u p i d``, ``mooooron``. A noisy-channel decoder undoes
that. Every written character stands for the letters that it may have been, which gives a
lattice; Viterbi decoding picks the letters that a character language model of the corpus finds
likeliest, and the score is made from the restored words.

Decoding everything would be wasteful, so texts are first brought to a form in which all
disguises of a word are equal (look-alikes merged, separators dropped, repeats collapsed). Only
words whose form starts like a telling word stem can affect the score, and only they are decoded.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posledger.llm.common import WHITE_SPACE, documents, fold, in_parts, utf8
from posledger.sources.tables import read_table

#: What a written character may stand for, besides itself.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SEPARATORS = "\"#%&'()*,-./:;<=>?[\\]^_`{}~"
STEM_LENGTHS = range(3, 7)
WORD = re.compile(r"[^\W\d_]+")
REPEATS = re.compile(r"(.)\1")
SUBSTITUTED, DROPPED, REPEATED, NOT_A_LETTER = 1.0, 0.5, 0.7, 4.0  # costs of the channel, in nats

# One byte for all look-alikes; i and l share one since 1 and | may be either.
_FORM = bytearray(range(256))
for _written, _meant in [*LOOK_ALIKES.items(), ("i", "l")]:
    _FORM[ord(_written)] = ord("l" if "i" in _meant else _meant[0])
for _space in WHITE_SPACE:
    _FORM[ord(_space)] = 32
_FORM = np.frombuffer(bytes(_FORM), np.uint8)
_IS_SEPARATOR = np.isin(np.arange(256), [ord(c) for c in SEPARATORS])

# Letters of the language model: 0 word boundary, 1 to 26 a to z, 27 any part of another letter.
_LETTER = np.zeros(256, np.int64)
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)
_LETTER[128:] = 27
LETTERS = 28


def canonical(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The form in which all disguises of a word are equal, starting with a space; for each of
    its bytes the place in ``text`` (lower case) that it comes from; and where letters that were
    written apart have been joined."""
    raw = np.frombuffer(b" " + text + b" ", np.uint8)
    at = np.flatnonzero(~_IS_SEPARATOR[raw])
    form = _FORM[raw[at]]
    space = form == 32
    alone = np.zeros(len(form), bool)
    alone[1:-1] = ~space[1:-1] & space[:-2] & space[2:]
    spelled = np.zeros(len(form), bool)  # a space between two single letters
    spelled[1:-1] = alone[:-2] & alone[2:]
    joined = np.r_[False, spelled[:-1]]  # letters after such a space
    form, at, joined = form[~spelled], at[~spelled], joined[~spelled]
    kept = np.r_[True, form[1:] != form[:-1]]
    return form[kept], at[kept] - 1, np.flatnonzero(joined[kept])


class LetterModel:
    """Letter trigram probabilities with one added to each count."""

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape(LETTERS, LETTERS, LETTERS) + 1.0
        self.cost = -np.log(counts / counts.sum(2, keepdims=True))

    def restore(self, written: str) -> str:
        """The likeliest word behind ``written``."""
        best = {(0, 0, ""): (0.0, None)}
        for c in written:
            after: dict = {}

            def reach(state, cost, trail):
                if state not in after or cost < after[state][0]:
                    after[state] = (cost, trail)

            for (a, b, last), (cost, trail) in best.items():
                own = [(c, 0.0)] if c.isalpha() else [(x, SUBSTITUTED) for x in LOOK_ALIKES.get(c, "")]
                if not c.isalpha():
                    reach((a, b, last), cost + (NOT_A_LETTER if own else DROPPED), trail)
                for x, channel in own:
                    if x == last:
                        reach((a, b, last), cost + channel + REPEATED, trail)
                    code = int(_LETTER[ord(x)]) if ord(x) < 128 else 27
                    reach((b, code, x), cost + channel + self.cost[a, b, code], (trail, x))
            best = after
        _, trail = min(((cost + self.cost[a, b, 0], trail) for (a, b, _), (cost, trail) in best.items()),
                       key=lambda x: x[0])
        letters = []
        while trail:
            trail, letter = trail
            letters.append(letter)
        return "".join(reversed(letters))


@dataclass
class ToxicityModel:
    """Stem weights are log ratios of how often words with the stem occur in toxic and in other
    texts; ``other`` is that ratio for all other words. ``slope`` and ``intercept`` turn the sum
    over a text into a probability."""
    letters: LetterModel
    stems: dict[str, float]
    other: float = 0.0
    slope: float = 1.0
    intercept: float = 0.0

    def scanner(self) -> ahocorasick.Automaton | None:
        """Finds the canonical forms of all stems at the start of a word."""
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for stem in self.stems:
            automaton.add_word(canonical(stem.encode())[0].tobytes().decode("latin-1").rstrip(" "))
        automaton.make_automaton()
        return automaton if self.stems else None

    def _weight(self, word: str) -> float | None:
        return max((self.stems[word[:n]] for n in STEM_LENGTHS if word[:n] in self.stems), default=None)

    def evidence(self, text: bytes, scanner: ahocorasick.Automaton | None) -> float:
        """The summed log ratios of all restored words of ``text``."""
        lowered = text.decode().lower().encode()
        form, at, joined = canonical(lowered)
        spaces = np.flatnonzero(form == 32)
        total = (len(spaces) - 1) * self.other
        if scanner is None:
            return total
        written = form.tobytes().decode("latin-1")
        starts = {end - size + 2 for end, size in scanner.iter(written)}
        # letters written apart may begin a word anywhere, as in "a l o s e r"
        starts.update(i for i in joined.tolist() if scanner.match(" " + written[i:i + 3]) and any(
            True for _ in scanner.iter(" " + written[i:i + 12].split(" ")[0])))
        for start in starts:
            stop = spaces[np.searchsorted(spaces, start)]
            word = lowered[at[start]:at[stop - 1] + 1].decode(errors="ignore")
            plain = WORD.fullmatch(word)
            weight = self._weight(word) if plain else None
            if weight is None and (not plain or REPEATS.search(word)):
                weight = self._weight(self.letters.restore(word))
            if weight is not None:
                total += weight - self.other
        return total


def letter_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Letter trigram counts over all texts: one number for each of the 28^3 trigrams."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LETTERS ** 3, np.int64)
        for batch in in_parts(batches):
            for text in utf8(batch.column(0)):
                code = _LETTER[np.frombuffer(b"  " + text + b" ", np.uint8)]
                counts += np.bincount((code[:-2] * LETTERS + code[1:-1]) * LETTERS + code[2:], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"trigram": seen, "n": counts[seen]})

    counts = np.zeros(LETTERS ** 3)
    rows = docs.select(text_col).mapInArrow(count, "trigram long, n long").groupBy("trigram").agg(F.sum("n")).collect()
    for trigram, n in rows:
        counts[trigram] = n
    return counts


def stem_weights(labelled: DataFrame, min_ratio: float = 8.0, min_texts: int = 4,
                 min_evidence: float = 12.0) -> tuple[dict[str, float], float]:
    """Telling word stems of the labelled texts (``text``, ``toxic``) with their log ratios, and
    the log ratio of all other words.

    A stem is telling if it is ``min_ratio`` times as frequent in toxic texts and occurs in at
    least ``min_texts`` of them, and if their number times its log ratio, its evidence,
    reaches ``min_evidence``. Of stems that begin alike, that with the most evidence is used.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 200):
            words, texts = (Counter(), Counter()), Counter()
            for text, toxic in zip(*[column.to_pylist() for column in batch.columns]):
                # a word that one text repeats without end says no more than a few of it
                own = {w: min(n, 3) for w, n in Counter(WORD.findall((text or "").lower())).items()}
                stems = Counter({"": sum(own.values())})
                for word, n in own.items():
                    for size in STEM_LENGTHS:
                        if size <= len(word):
                            stems[word[:size]] += n
                words[toxic].update(stems)
                if toxic:
                    texts.update(stems.keys())
            stems = list({*words[0], *words[1]})
            yield pa.record_batch({"stem": pa.array(stems), "toxic": pa.array([words[1][s] for s in stems], pa.int64()),
                                   "clean": pa.array([words[0][s] for s in stems], pa.int64()),
                                   "texts": pa.array([texts[s] for s in stems], pa.int64())})

    counts = (labelled.select("text", "toxic").mapInArrow(count, "stem string, toxic long, clean long, texts long")
              .groupBy("stem").agg(*[F.sum(c).alias(c) for c in ("toxic", "clean", "texts")]))
    total = counts.where("stem = ''").select("toxic", "clean").first()
    if not total or not total.toxic or not total.clean:
        return {}, 0.0
    ratio = F.log((F.col("toxic") + 0.5) / total.toxic) - F.log((F.col("clean") + 0.5) / total.clean)
    rows = (counts.where((F.col("stem") != "") & (F.col("texts") >= min_texts)).withColumn("ratio", ratio)
            .where(F.col("ratio") >= log(min_ratio)).withColumn("evidence", F.col("texts") * F.col("ratio"))
            .where(F.col("evidence") >= min_evidence)
            .orderBy(F.desc("evidence"), F.length("stem"), "stem").collect())
    stems: dict[str, float] = {}
    beginnings: set[str] = set()
    toxic, clean = total
    for row in rows:
        own = [row.stem[:size] for size in range(1, len(row.stem) + 1)]
        if row.stem not in beginnings and stems.keys().isdisjoint(own):
            beginnings.update(own)
            stems[row.stem] = row.ratio
            toxic, clean = toxic - row.toxic, clean - row.clean
    return stems, log(max(toxic, 1) / total.toxic) - log(max(clean, 1) / total.clean)


def _calibrated(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton steps with a small ridge."""
    x = np.c_[np.clip(evidence, -50, 50), np.ones(len(evidence))]
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (toxic - p) - 1e-2 * w)
    return max(float(w[0]), 0.0), float(w[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", learn_from: Column | None = None,
                   max_labelled: int = 6000) -> ToxicityModel:
    """Learn from labelled documents (1: toxic, 0: not) that meet ``learn_from``, a condition on
    ``id_col``. At most ``max_labelled`` labels are used, those with the smallest hashes of their
    ids. The letter model is counted over the texts of all documents; it needs no labels.
    Without labels of both kinds the score is the same for all texts."""
    usable = F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()
    chosen = (labels.where(usable if learn_from is None else usable & learn_from)
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id", "toxic").limit(max_labelled))
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    stems, other = stem_weights(labelled)
    model = ToxicityModel(LetterModel(letter_counts(docs, text_col)), stems, other)
    rows = _with_evidence(labelled, model, "text", "toxic").collect()
    if rows:
        toxic, evidence = np.array(rows, float).T
        model.slope, model.intercept = _calibrated(evidence, toxic)
    return model


def _with_evidence(docs: DataFrame, model: ToxicityModel, text_col: str, *kept: str) -> DataFrame:
    """The columns ``kept`` of ``docs`` and the evidence of each text."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = model.scanner()
        for batch in in_parts(batches):
            found = [model.evidence(text, scanner) for text in utf8(batch.column(0))]
            yield pa.record_batch([*batch.columns[1:], pa.array(found, pa.float64())], [*kept, "evidence"])

    schema = T.StructType([docs.schema[c] for c in kept]).add("evidence", "double")
    return docs.select(text_col, *kept).mapInArrow(weigh, schema)


def _score(model: ToxicityModel) -> Column:
    curve = F.greatest(F.lit(-500.0), F.least(F.lit(500.0), F.col("evidence") * model.slope + model.intercept))
    return 1 / (1 + F.exp(-curve))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score``, the probability that the text is toxic, of every row of ``docs``.

    Null and empty texts get the score of a text without telling words. Repeated rows and rows
    without an id are scored like any other; other columns are ignored.
    """
    return _with_evidence(docs, model, text_col, id_col).select(id_col, _score(model).alias("score"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``docs`` without those that score ``threshold`` or more; the labels teach the model."""
    model = learn_toxicity(docs, labels, id_col, text_col)
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.col(text_col).alias("text"))
    return _with_evidence(rows, model, "text", "document").where(_score(model) < threshold).select("document.*")


def run_toxicity(spark: SparkSession, base: str) -> DataFrame:
    docs = documents(spark, base)
    held_out = fold("doc_id", 4) == 2
    model = learn_toxicity(docs, read_table(spark, base, "labels"), learn_from=~held_out)
    return toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
