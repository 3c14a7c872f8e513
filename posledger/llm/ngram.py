"""An interpolated modified Kneser-Ney model of word triples of the corpus, and text scores under it.

Words are 64-bit hashes. Spark tasks count triples of neighbouring words in arrays and send each to
the bucket of its middle word, where both what follows a pair of words and how many words come
before a pair are known. A frequent middle word has as many buckets as its share of the corpus
takes; what these find about its pairs, and what all buckets find about single words, is summed in
a second exchange. Each bucket ends as sorted hash arrays with their counts in the cluster's shared
folder. Scoring tasks map these files into memory, so a worker holds only the pages that it looks
at, and the driver holds only totals and the frequent words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.llm.common import Store, bisect, documents, fold, holds, in_parts, runs, save_arrays, utf8
from posledger.session import run_folder

START, END = np.uint64(1 << 62), np.uint64(1 << 63)  # told apart by the bits that are stored
MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so that multiplying loses nothing
TOKENS_PER_BUCKET = 2_000_000
TOKENS_AT_ONCE = 2_000_000
#: Words above this share of a sample of texts may have several buckets; any choice gives the same model.
FREQUENT_SHARE, SAMPLE_TEXTS, SAMPLE_BYTES = 0.002, 500, 100_000
WORDS, PAIRS, TIMES = range(3)  # what a row of the second exchange is about
KEPT = np.uint64(2**64 - 2**16)  # the bits of a word's hash that are used
RARE = 255  # stands for counts that are listed apart
START_BITS = 14


def words(text: bytes) -> np.ndarray:
    """Hashes of the words of ``text``, A-Z lower-cased, and the end token."""
    own = text.lower().split()
    return np.append(np.fromiter(map(xxhash.xxh64_intdigest, own), np.uint64, len(own)) & KEPT, END)


def _before(tokens: np.ndarray) -> np.ndarray:
    """For each token of texts that end with END, the token before it, or START."""
    found = np.r_[START, tokens[:-1]]
    found[found == END] = START
    return found


def _join(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    key = (first * MIX) ^ second
    return (key ^ (key >> np.uint64(32))) * MIX


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((((keys * MIX) >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)


@dataclass(frozen=True)
class Layout:
    """Which bucket holds what. ``spread`` says how many buckets each of the sorted frequent words has."""
    buckets: int
    frequent: np.ndarray
    spread: np.ndarray

    def rank(self, keys: np.ndarray) -> np.ndarray:
        """The place of each word among the frequent ones, -1 for others."""
        if not len(self.frequent):
            return np.full(len(keys), -1)
        place = np.minimum(np.searchsorted(self.frequent, keys), len(self.frequent) - 1)
        return np.where(self.frequent[place] == keys, place, -1)

    def of_triples(self, first: np.ndarray, middle: np.ndarray, last: np.ndarray) -> np.ndarray:
        rank = self.rank(middle)
        common = np.flatnonzero(rank >= 0)
        own = middle.copy()
        other = np.where(middle[common] == START, last[common], first[common])
        own[common] += other * MIX % self.spread[rank[common]]
        return _bucket(own, self.buckets)

    def of_pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Pairs after a frequent word are stored with their second word, in buckets of their own."""
        return np.where(self.rank(first) < 0, _bucket(first, self.buckets), self.buckets + _bucket(second, self.buckets))


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys, where each occurs first, and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = runs(keys)[:-1]
    return keys[at], order[at], *[np.add.reduceat(v[order].astype(np.int64), at) if len(at) else np.zeros(0, np.int64) for v in values]


def _times(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].astype(np.int64)


def _pack(values: np.ndarray) -> bytes:
    """The 64-bit ``values`` with their first bytes together, then their second bytes and so on: small numbers shrink."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()
    return len(values).to_bytes(8, "little") + (pa.compress(planes, codec="zstd", asbytes=True) if planes else b"")


def _unpack(cell: bytes) -> np.ndarray:
    n = int.from_bytes(cell[:8], "little")
    planes = pa.decompress(cell[8:], n * 8, codec="zstd", asbytes=True) if n else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, n).T).view("<u8").ravel()


def _steps(values: np.ndarray) -> np.ndarray:
    """The first of the sorted ``values``, and how far each is from the one before; their running sum restores them."""
    return np.diff(values, prepend=values.dtype.type(0))


def _count_triples(docs: DataFrame, text_col: str, layout: Layout) -> DataFrame:
    """A row per task and bucket: the words in it, and its triples as places among these. The first two
    words are given once for all triples that share them."""
    def flush(texts: list[np.ndarray]) -> pa.RecordBatch:
        last = np.concatenate(texts)
        middle = _before(last)
        first = _before(middle)
        first[middle == START] = START
        _, at, n = _sums(_join(_join(first, middle), last), np.ones(len(last), np.int64))
        first, middle, last = first[at], middle[at], last[at]
        bucket = layout.of_triples(first, middle, last)
        order = np.argsort(bucket, kind="stable")
        rows = []
        edges = runs(bucket[order])
        for a, b in zip(edges, edges[1:]):
            own = order[a:b]
            known, place = np.unique(np.concatenate([first[own], middle[own], last[own]]), return_inverse=True)
            one, two, three = place.reshape(3, -1)
            context = two * len(known) + one
            by = np.argsort(context, kind="stable")
            at = runs(context[by])
            rows.append([int(bucket[own[0]]), *map(_pack, (_steps(known >> np.uint64(16)), one[by[at[:-1]]], _steps(two[by[at[:-1]]]), np.diff(at),
                                                           three[by], n[own[by]]))])
        return pa.record_batch([pa.array(c) for c in zip(*rows)], ["bucket", "words", "first", "middle", "size", "last", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in in_parts(batches):
            for text in utf8(batch.column(0)):
                held.append(words(text))
                size += len(held[-1])
                if size >= TOKENS_AT_ONCE:
                    yield flush(held)
                    held, size = [], 0
        if held:
            yield flush(held)

    return docs.select(text_col).mapInArrow(
        count, "bucket long, words binary, first binary, middle binary, size binary, last binary, n binary")


def _triples(table: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
    for row in table.to_pylist():
        known, first, middle, size, last, n = (_unpack(row[c]) for c in ("words", "first", "middle", "size", "last", "n"))
        size, known = size.astype(np.int64), np.cumsum(known) << np.uint64(16)
        yield np.repeat(known[first], size), np.repeat(known[np.cumsum(middle)], size), known[last], n


def _save(folder: str, part: str, bucket: int, keys: np.ndarray, *counts: np.ndarray) -> None:
    """Save sorted ``keys`` by their first bits: where each value of the first START_BITS starts, and the
    next 32 of each key. Most keys share few combinations of counts, so a byte names one of the most
    frequent, and the others are listed apart."""
    values = np.stack(counts, 1).astype(np.int64)
    mixed = np.zeros(len(keys), np.uint64)
    for column in values.T:
        mixed = _join(mixed, column.astype(np.uint64))
    _, at, code, n = np.unique(mixed, return_index=True, return_inverse=True, return_counts=True)
    common = np.argsort(-n, kind="stable")[:RARE]
    name = np.full(len(n), RARE, np.uint8)
    name[common] = np.arange(len(common))
    code = name[code]
    rare = np.flatnonzero(code == RARE)
    first = keys >> np.uint64(64 - START_BITS)
    save_arrays(folder, f"{part}-{bucket}", start=np.searchsorted(first, np.arange(2**START_BITS + 1, dtype=np.uint64)).astype(np.uint32),
                key=(keys >> np.uint64(32 - START_BITS)).astype(np.uint32), code=code, common=values[at[common]],
                rare=np.column_stack([rare, values[rare]]))


def _store(folder: str, part: str, buckets: int) -> Store:
    """A part of the model. Pairs have buckets of two kinds, see :meth:`Layout.of_pairs`."""
    return Store(folder, tuple(f"{name}-{part}" for name in ("start", "key", "code", "common", "rare")), buckets * (1 + (part == "pair")))


def _save_triples(folder: str, layout: Layout):
    """Merge and save a bucket's triples and all that they tell, and report on words and on pairs after frequent words."""
    def save(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        first, middle, last, n = map(np.concatenate, zip(*_triples(table)))
        keys, at, n = _sums(_join(_join(first, middle), last), n)
        first, middle, last = first[at], middle[at], last[at]
        inner = middle != START  # at the start of a text, pairs are the longest there is
        _save(folder, "triple", bucket, keys[inner], n[inner])
        context, _, *follow = _sums(_join(first, middle)[inner], *[v[inner] for v in (n, n == 1, n == 2, n > 2)])
        _save(folder, "context", bucket, context, *follow)
        times = _times(n[inner])
        pairs, at, befores, n = _sums(_join(middle, last), np.where(inner, 1, n), n)
        middle, last = middle[at], last[at]
        late = layout.rank(middle) >= 0
        own = ~late
        _save(folder, "pair", bucket, pairs[own], befores[own])
        word, _, *follow = _sums(middle[own], *[v[own] for v in (befores, befores == 1, befores == 2, befores > 2)])
        _save(folder, "after", bucket, word, *follow)
        word, _, *sums = _sums(last[own], n[own], np.ones(own.sum(), np.int64))
        rows = [(bucket, TIMES, _pack(np.r_[times, _times(befores[own])]), None, None, None)]
        for kind, (by, *values) in ((WORDS, (word, word, *sums)), (PAIRS, (last[late], last[late], befores[late], n[late], middle[late]))):
            target = _bucket(by, layout.buckets)
            order = np.argsort(target, kind="stable")
            edges = runs(target[order])
            for a, b in zip(edges, edges[1:]):
                packed = [_pack(v[order[a:b]]) for v in values]
                rows.append((int(target[order[a]]), kind, *packed, *[None] * (4 - len(packed))))
        kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["bucket", "kind", "v0", "v1", "v2", "v3"])

    return save


def _save_words(folder: str, layout: Layout):
    """Sum and save what is known of a bucket's words. Returns totals: those of the model under -1, and
    what follows each frequent word under its rank."""
    def save(table: pa.Table) -> pa.Table:
        bucket, kind = table.column("bucket")[0].as_py(), table.column("kind").to_numpy()

        def columns(of: int, count: int) -> list[np.ndarray]:
            own = table.filter(pa.array(kind == of))
            return [np.concatenate([np.zeros(0, np.uint64), *map(_unpack, own.column(f"v{i}").to_pylist())]) for i in range(count)]

        last, befores, n, middle = columns(PAIRS, 4)
        pairs, at, befores, n = _sums(_join(middle, last), befores, n)
        last, rank = last[at], layout.rank(middle[at])
        _save(folder, "pair", layout.buckets + bucket, pairs, befores)
        word, count, contexts = columns(WORDS, 3)
        word, _, count, contexts = _sums(np.r_[word, last], np.r_[count, n.astype(np.uint64)], np.r_[contexts, np.ones(len(last), np.uint64)])
        _save(folder, "word", bucket, word, count, contexts)
        times = columns(TIMES, 1)[0].astype(np.int64).reshape(-1, 8).sum(0)
        times[4:] += _times(befores)
        totals = np.r_[count.sum(), len(word), contexts.sum(), times, _times(contexts)]
        common, _, *follow = _sums(rank, befores, befores == 1, befores == 2, befores > 2)
        follow = np.stack(follow, 1)
        return pa.table({"rank": np.r_[np.full(len(totals), -1), np.repeat(common, 4)].astype(np.int64),
                         "item": np.r_[np.arange(len(totals)), np.tile(np.arange(4), len(common))].astype(np.int64),
                         "value": np.r_[totals, follow.ravel()].astype(np.int64)})

    return save


def discounts(times: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 0, 1, 2, and 3 or more, given how many
    entries have counts of 1 to 4. Where a small corpus lacks one of these, it takes half a count."""
    n1, n2, n3, n4 = (int(n) for n in times)
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.01, 0.01, 0.01], [0, 1, 2, 3])


@dataclass(frozen=True)
class NgramModel:
    folder: str
    layout: Layout
    tokens: int
    words: int
    pairs: int
    triple_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_times: np.ndarray  # words seen after 1, 2, and 3 or more others
    after_frequent: np.ndarray  # what follows each frequent word, as in the part "after"

    def _find(self, part: str, buckets: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
        """The stored values of each key, zeros for those that are not stored."""
        found = np.zeros((len(keys), width), np.int64)
        for own, (start, key, codes, common, rare), starts, stops in _store(self.folder, part, self.layout.buckets).find(buckets):
            some = np.flatnonzero(starts[1] < stops[1])
            own, starts, stops = own[some], starts[:, some], stops[:, some]
            high, low = (keys[own] >> np.uint64(64 - START_BITS)).astype(np.int64), (keys[own] >> np.uint64(32 - START_BITS)).astype(np.uint32)
            at, end = start[starts[0] + high] + starts[1], start[starts[0] + high + 1] + starts[1]
            at = bisect(key, low, at, end)
            hit = np.flatnonzero(holds(key, low, at, end))
            at, starts, stops = at[hit], starts[:, hit], stops[:, hit]
            code = codes[at]
            some = common[np.minimum(starts[3] + code, stops[3] - 1)]
            apart = np.flatnonzero(code == RARE)
            some[apart] = rare[bisect(rare[:, 0], (at - starts[1])[apart], starts[4, apart], stops[4, apart]), 1:]
            found[own[hit]] = some
        return found

    @staticmethod
    def _interpolated(count: np.ndarray, follow: np.ndarray, taken: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """The probability of a word that was seen ``count`` times among all that ``follow``."""
        total = follow[:, 0]
        some = np.maximum(total, 1)
        left = np.where(total > 0, (follow[:, 1:] @ taken[1:]) / some, 1.0)
        return (count - taken[np.minimum(count, 3)]) / some + left * lower

    def log_probabilities(self, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token of texts that end with END: its count in the corpus, and the log10 of
        its probability after the two tokens before it."""
        layout, middle = self.layout, _before(last)
        distinct, back = np.unique(last, return_inverse=True)
        count, contexts = self._find("word", _bucket(distinct, layout.buckets), distinct, 2)[back].T
        every = np.array([[self.pairs, *self.word_times]])
        chance = self._interpolated(contexts, every, self.word_discounts, 1 / (self.words + 1))

        distinct, back = np.unique(middle, return_inverse=True)
        follow, rank = self._find("after", _bucket(distinct, layout.buckets), distinct, 4), layout.rank(distinct)
        follow[rank >= 0] = self.after_frequent[rank[rank >= 0]]
        befores = self._find("pair", layout.of_pairs(middle, last), _join(middle, last), 1)[:, 0]
        chance = self._interpolated(befores, follow[back], self.pair_discounts, chance)

        inner = np.flatnonzero(middle != START)
        first, middle, last = _before(middle)[inner], middle[inner], last[inner]
        buckets, context = layout.of_triples(first, middle, last), _join(first, middle)
        chance[inner] = self._interpolated(self._find("triple", buckets, _join(context, last), 1)[:, 0],
                                           self._find("context", buckets, context, 4), self.triple_discounts, chance[inner])
        return count, np.log10(chance)


def _layout(docs: DataFrame, text_col: str) -> Layout:
    """Buckets for all bytes of ``docs``. A bounded sample tells how long words are and which are frequent."""
    size = docs.agg(F.sum(F.octet_length(text_col) + 1)).first()[0] or 0
    sample = [words((text or "").encode()) for text, in docs.select(F.substring(text_col, 1, SAMPLE_BYTES)).limit(SAMPLE_TEXTS).collect()]
    tokens = np.concatenate([np.zeros(0, np.uint64), *sample])
    some, n = np.unique(_before(tokens) if len(tokens) else tokens, return_counts=True)
    buckets = size // 6 // TOKENS_PER_BUCKET + 1  # a word and its space take about six bytes
    share = n / max(len(tokens), 1)
    common = (share > FREQUENT_SHARE) & (share * buckets > 0.5)
    return Layout(buckets, some[common], np.ceil(2 * share[common] * buckets).astype(np.uint64))


def learn_ngrams(docs: DataFrame, text_col: str = "text", folder: str | None = None) -> NgramModel:
    """Count the whole texts of ``docs`` into a new model. ``folder`` is a new folder that every
    executor has mounted under the same path, by default one in the cluster's shared folder."""
    url = urlparse(folder or run_folder(docs.sparkSession, "ngrams"))
    if url.scheme not in ("", "file"):
        raise ValueError(f"workers map the model into memory, so it needs a mounted folder, not {url.geturl()}")
    os.makedirs(url.path)
    layout = _layout(docs, text_col)
    reports = _count_triples(docs, text_col, layout).groupBy("bucket").applyInArrow(
        _save_triples(url.path, layout), "bucket long, kind long, v0 binary, v1 binary, v2 binary, v3 binary")
    sums = reports.groupBy("bucket").applyInArrow(_save_words(url.path, layout), "rank long, item long, value long")
    totals, after = np.zeros(15, np.int64), np.zeros((len(layout.frequent), 4), np.int64)
    for rank, item, value in sums.groupBy("rank", "item").agg(F.sum("value")).collect():
        (totals if rank < 0 else after[rank])[item] = value
    for part in ("word", "after", "pair", "triple", "context"):
        _store(url.path, part, layout.buckets).bind(docs.sparkSession)
    tokens, distinct, pairs = (int(x) for x in totals[:3])
    return NgramModel(url.path, layout, tokens, distinct, pairs, discounts(totals[3:7]), discounts(totals[7:11]), discounts(totals[11:]),
                      np.array([totals[11], totals[12], distinct - totals[11] - totals[12]]), after)


def score_texts(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of every row of ``docs`` under ``model``.

    Returns the id, ``n_tokens`` (words and one end token), ``n_known`` (tokens that the model
    has seen), ``base_score`` (log10 probability under single-token counts with one added) and
    ``score`` (log10 probability under the model); ``perplexity`` is that per token. A null text
    counts as empty. Repeated rows and rows without an id are scored like any other; other
    columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            held, start = [], 0
            texts = utf8(batch.column(1))
            for i, text in enumerate(texts, 1):
                held.append(words(text))
                if i == len(texts) or sum(map(len, held)) >= TOKENS_AT_ONCE // 4:
                    at = np.r_[0, np.cumsum([len(t) for t in held])[:-1]]
                    count, log = model.log_probabilities(np.concatenate(held))
                    base = np.log10((count + 1) / (model.tokens + model.words + 1))
                    size = np.diff(np.r_[at, len(count)])
                    total = np.add.reduceat(log, at)
                    yield pa.record_batch([batch.column(0).slice(start, i - start), pa.array(size),
                                           pa.array(np.add.reduceat((count > 0).astype(np.int64), at)),
                                           pa.array(np.add.reduceat(base, at)), pa.array(total), pa.array(10 ** (-total / size))],
                                          [id_col, "n_tokens", "n_known", "base_score", "score", "perplexity"])
                    held, start = [], i

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        score, f"`{id_col}` {kind}, n_tokens long, n_known long, base_score double, score double, perplexity double")


def run_ngram_scores(spark: SparkSession, base: str) -> DataFrame:
    docs = documents(spark, base)
    held_out: Column = fold("doc_id", 7) == 2
    model = learn_ngrams(docs.where(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")
