"""Phrase collocations: word sequences that occur together far more often than chance.

Phrases grow one word at a time, set by set. The occurrences of all frequent phrases of one length
are kept as a sorted relation; joining it with itself on adjacent positions gives the occurrences of
phrases one word longer. These are counted by phrase, and only those of frequent phrases go on.

Occurrences are kept in slices of about a million words of one language: an array of phrase numbers
in the order of the text, with a break wherever neighbours are not adjacent. So the join is a merge
of neighbours inside a slice. Counting sends each slice's distinct phrases to the bucket of their
hash, and the bucket sends back numbers for those that are frequent: no task ever holds all
phrases, and a hot phrase is one entry per slice.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posledger.llm.common import documents, runs, stored

MIN_COUNT, MAX_WORDS, TOP = 100, 5, 2000
#: Share of a phrase's occurrences, in percent, that one longer phrase must hold to replace it.
REPLACED_PERCENT = 100
NO_LANGUAGE = "und"
WORDS_PER_SLICE = 1 << 20
BYTES_PER_PART = 1 << 22
#: Distinct phrases of slices that one bucket counts, about.
ENTRIES_PER_BUCKET = 1 << 21
#: Punctuation and line ends become a full stop, which is then a word of its own: the break between pieces.
BREAK = b"."
TO_BREAKS = bytes(BREAK[0] if chr(c) in ".,;:!?\n\x0b\f\r" else c for c in range(256))

SLICES = "lang string, slice long, words long, bucket long, first long, codes binary, counts binary, keys binary"
GROUPS = "lang string, slice long, codes binary, ids binary, id long, a long, first long, second long, word binary"


class _Codes(dict):
    """Numbers for words in the order of their first occurrence; the break is 0."""

    def __init__(self):
        self[BREAK] = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


def _squeezed(codes: np.ndarray) -> np.ndarray:
    """``codes`` without breaks that follow another break."""
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == 0) & (codes[:-1] == 0)
    return codes[~again]


def _zipped(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unzipped(cell: bytes) -> bytes:
    return pa.decompress(cell[8:], int.from_bytes(cell[:8], "little"), codec="zstd", asbytes=True)


def _packed(values: np.ndarray) -> bytes:
    """Numbers as their lowest bytes, then their second ones and so on: as most are small, the higher bytes
    compress to nothing."""
    return _zipped(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes())


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """The arrays in the cells of ``column``."""
    return [np.frombuffer(_unzipped(c.as_py()), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()
            for c in column]


def _slice_rows(lang: str, slice_id: int, codes: np.ndarray, keys: list[bytes] | np.ndarray, buckets: int,
                words: int | None = None) -> pa.RecordBatch:
    """The occurrences of a slice, and its distinct phrases with their counts by bucket. ``codes``
    index ``keys``, whose first entry stands for the break. The phrases of a bucket get codes in a row, from ``first``."""
    counts = np.bincount(codes, minlength=len(keys)).astype(np.uint32)
    if isinstance(keys, list):
        bucket = np.fromiter(map(crc32, keys), np.int64, len(keys)) % buckets
    else:
        mixed = keys * np.uint64(0x9E3779B97F4A7C15)
        bucket = ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(buckets)).astype(np.int64)
    order = np.r_[0, np.argsort(bucket[1:], kind="stable") + 1]
    code = np.empty(len(keys), np.uint32)
    code[order] = np.arange(len(keys))
    rows = [(None, None, _packed(_squeezed(code[codes])), None, None)]
    at = runs(bucket[order[1:]]) + 1
    for a, b in zip(at, at[1:]):
        own = order[a:b]
        names = _zipped(b" ".join([keys[i] for i in own])) if isinstance(keys, list) else _packed(np.diff(keys[own], prepend=np.uint64(0)))
        rows.append((int(bucket[own[0]]), int(a), None, _packed(counts[own]), names))
    bucket, first, codes, counts, keys = zip(*rows)
    return pa.record_batch({"lang": pa.array([lang] * len(rows)), "slice": pa.array([slice_id] * len(rows), pa.int64()),
                            "words": pa.array([words] + [None] * (len(rows) - 1), pa.int64()),
                            "bucket": pa.array(bucket, pa.int64()), "first": pa.array(first, pa.int64()),
                            "codes": pa.array(codes, pa.binary()), "counts": pa.array(counts, pa.binary()),
                            "keys": pa.array(keys, pa.binary())})


def _parts(text: bytes) -> Iterator[bytes]:
    """``text`` in parts that end with a break, so that a long one is split into words part by part."""
    at = 0
    while at < len(text):
        end = text.find(BREAK, at + BYTES_PER_PART) + 1 or len(text)
        yield text[at:end]
        at = end


def _word_slices(docs: DataFrame, buckets: int, lang_col: str, text_col: str) -> DataFrame:
    """The occurrences of all words."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 32
        names: dict[str, _Codes] = {}
        held: dict[str, list[np.ndarray]] = {}
        size: Counter[str] = Counter()

        def finished(lang: str) -> pa.RecordBatch:
            nonlocal made
            made += 1
            del size[lang]
            codes = np.concatenate(held.pop(lang))
            return _slice_rows(lang, made, codes, list(names.pop(lang)), buckets, np.count_nonzero(codes))

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for part in _parts(text.as_py().lower().translate(TO_BREAKS)):
                    words = part.replace(BREAK, b" . ").split()
                    code = names.setdefault(lang, _Codes()).__getitem__
                    held.setdefault(lang, []).extend([np.fromiter(map(code, words), np.int32, len(words)), np.zeros(1, np.int32)])
                    size[lang] += len(words)
                    if size.total() >= WORDS_PER_SLICE:
                        yield finished(max(size, key=size.get))
        for lang in list(held):
            yield finished(lang)

    return docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)),
                       F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))).mapInArrow(cut, SLICES)


def _pair_slices(slices: DataFrame, numbered: DataFrame, buckets: int) -> DataFrame:
    """The occurrences of phrases one word longer: of two frequent phrases on adjacent positions. A
    phrase's key holds the numbers of its first words and of its last ones."""
    def join(occurrences: pa.Table, answers: pa.Table) -> pa.Table:
        codes = _unpacked(occurrences.column("codes"), np.uint32)[0]
        ids = np.zeros(codes.max(initial=0) + 1, np.uint64)
        for steps, found in zip(_unpacked(answers.column("codes"), np.uint32), _unpacked(answers.column("ids"), np.uint32)):
            ids[np.cumsum(steps)] = found
        ids = ids[codes]
        pairs = np.where((ids[:-1] > 0) & (ids[1:] > 0), ids[:-1] << np.uint64(32) | ids[1:], np.uint64(0))
        pairs = _squeezed(np.r_[pairs, np.uint64(0)])
        keys, codes = np.unique(pairs, return_inverse=True)
        lang, own = occurrences.column("lang")[0].as_py(), occurrences.column("slice")[0].as_py()
        return pa.Table.from_batches([_slice_rows(lang, own, codes, keys, buckets)])

    occurrences = slices.where("bucket is null").groupBy("slice")
    answers = numbered.where("slice is not null").select("slice", "codes", "ids").groupBy("slice")
    return occurrences.cogroup(answers).applyInArrow(join, SLICES)


def _numbered(slices: DataFrame, buckets: int, min_count: int, words: bool) -> DataFrame:
    """Count the phrases of all slices by bucket and number those with ``min_count`` occurrences,
    from 1 within their language. Returns a row per frequent phrase and, for each slice, rows that
    give the numbers of its frequent phrases. ``words``: the phrases are words."""
    def number(group: pa.Table) -> pa.Table:
        lang, bucket = group.column("lang")[0].as_py(), group.column("bucket")[0].as_py()
        counts = _unpacked(group.column("counts"), np.uint32)
        if words:
            place = _Codes()
            found = [np.fromiter(map(place.__getitem__, _unzipped(names.as_py()).split(b" ")), np.int64) for names in group.column("keys")]
            keys, own = np.array(list(place), object), np.concatenate(found)
        else:
            keys, own = np.unique(np.concatenate([np.cumsum(k) for k in _unpacked(group.column("keys"), np.uint64)]), return_inverse=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, own, np.concatenate(counts).astype(np.int64))
        frequent = np.flatnonzero(total >= min_count)
        ids = np.zeros(len(keys), np.int64)
        ids[frequent] = np.arange(len(frequent)) * buckets + bucket + 1
        if ids.max() >= 1 << 31:
            raise OverflowError("too many frequent phrases in one language; ask for a higher min_count")
        found = {"lang": [lang] * len(frequent), "id": ids[frequent], "a": total[frequent]}
        if words:
            found["word"] = keys[frequent]
        else:
            found |= {"first": (keys[frequent] >> np.uint64(32)).astype(np.int64),
                      "second": (keys[frequent] & np.uint64(0xFFFFFFFF)).astype(np.int64)}
        answers = []
        at = np.cumsum([0, *map(len, counts)])
        for slice_id, first, a, b in zip(group.column("slice").to_pylist(), group.column("first").to_pylist(), at, at[1:]):
            found_ids = ids[own[a:b]]
            known = np.flatnonzero(found_ids)
            if len(known):
                steps = np.diff(known + first, prepend=0)
                answers.append((slice_id, _packed(steps.astype(np.uint32)), _packed(found_ids[known].astype(np.uint32))))
        answers = dict(zip(("slice", "codes", "ids"), zip(*answers)))
        kinds = {"lang": pa.string(), "slice": pa.int64(), "codes": pa.binary(), "ids": pa.binary(), "id": pa.int64(),
                 "a": pa.int64(), "first": pa.int64(), "second": pa.int64(), "word": pa.binary()}
        return pa.concat_tables(pa.table({n: pa.array(rows[n] if n in rows else [None] * len(next(iter(rows.values()), [])), k)
                                          for n, k in kinds.items()}) for rows in (found, answers))

    return slices.where("bucket is not null").groupBy("lang", "bucket").applyInArrow(number, GROUPS)


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, lang_col: str = "lang",
                     text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """All sequences of up to ``max_words`` words within a piece that occur ``min_count`` times in a
    language: ``lang, size, phrase, a``; and the words of each language, ``lang, n``."""
    bytes_in_all = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = bytes_in_all // 6 // ENTRIES_PER_BUCKET + 1
    slices = stored(_word_slices(docs, buckets, lang_col, text_col), "words")
    totals = slices.groupBy("lang").agg(F.sum("words").alias("n"))
    found = phrases = None
    for size in range(1, max_words + 1):
        if size > 1:
            slices = stored(_pair_slices(slices, numbered, buckets), "phrases")
        numbered = stored(_numbered(slices, buckets, min_count, size == 1), "numbers")
        groups = numbered.where("slice is null")
        if size == 1:
            own = groups.select("lang", "id", "a", F.col("word").cast("string").alias("phrase"))
        else:
            first = phrases.select("lang", F.col("id").alias("first"), F.col("phrase").alias("_head"))
            second = phrases.select("lang", F.col("id").alias("second"), F.substring_index("phrase", " ", -1).alias("_word"))
            own = (groups.join(first, ["lang", "first"]).join(second, ["lang", "second"])
                   .select("lang", "id", "a", F.concat_ws(" ", "_head", "_word").alias("phrase")))
        phrases = stored(own, "names")
        sized = phrases.select("lang", F.lit(size).alias("size"), "phrase", "a")
        found = sized if found is None else found.unionByName(sized)
    return found, totals


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP,
                 replaced_percent: int = REPLACED_PERCENT, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language whose words belong together.

    Texts are cut at punctuation and line ends into pieces, and these at blanks into words; A-Z count
    as lower case. A phrase of 2 to ``max_words`` words with ``a`` >= ``min_count`` occurrences is
    cut in two at its weakest place, into parts with ``l`` and ``r`` occurrences; its ``score`` is
    1000 times how much oftener it occurs than the parts would meet by chance among the ``n`` words of
    the language. Phrases are left out when a longer one holds ``replaced_percent`` of their
    occurrences.

    A null text has no words, a null language is ``und``. Repeated rows count as often as they
    occur. Other columns are ignored. Ties rank by occurrences, then by the phrase's bytes.
    """
    found, totals = frequent_phrases(docs, min_count, max_words, lang_col, text_col)
    words = F.split("phrase", " ")
    candidates = found.where("size > 1")
    cuts = candidates.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("_left"),
                       F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("_right"))
    left = found.select("lang", F.col("phrase").alias("_left"), F.col("a").alias("l"))
    right = found.select("lang", F.col("phrase").alias("_right"), F.col("a").alias("r"))
    exact = "decimal(38,0)"
    score = F.expr(f"cast(1000 * cast(a as {exact}) * n as {exact}) div (cast(l as {exact}) * r)")
    scored = (cuts.join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).join(totals, "lang")
              .withColumn("score", score)
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("c")).select("lang", "phrase", "c.*"))
    # what holds a phrase of two words less also holds one of the phrases between them, at least as often
    parts = F.array(F.array_join(F.slice(words, F.lit(1), F.col("size") - 1), " "), F.array_join(F.slice(words, F.lit(2), F.col("size") - 1), " "))
    longer = (found.where("size > 2").select("lang", F.explode(parts).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    left_over = (scored.join(longer, ["lang", "phrase"], "left")
                 .where(F.coalesce(100 * F.col("longer") < replaced_percent * F.col("a"), F.lit(True))))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (left_over.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def run_collocations(spark: SparkSession, base: str) -> DataFrame:
    return collocations(documents(spark, base))


# The same result in DuckDB over the documents table, used by the tests.
COLLOCATIONS_SQL = r"""WITH texts AS (SELECT coalesce(lang, 'und') AS lang, translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
pieces AS (SELECT lang, row_number() OVER () AS piece, p FROM
  (SELECT lang, unnest(string_split_regex(text, '[.,;:!?\n\x0B\x0C\r]')) AS p FROM texts)),
split AS (SELECT lang, piece, list_filter(string_split_regex(p, '[ \t]+'), lambda w: w <> '') AS ws FROM pieces),
phrases AS (SELECT lang, k, array_to_string(ws[i:i + k - 1], ' ') AS phrase
  FROM (SELECT lang, ws, unnest(range(1, len(ws) + 1)) AS i FROM split), range(1, 6) AS sizes(k)
  WHERE i + k - 1 <= len(ws)),
f AS (SELECT lang, k, phrase, count(*) AS a FROM phrases GROUP BY ALL HAVING count(*) >= 100),
totals AS (SELECT lang, sum(len(ws)) AS n FROM split GROUP BY lang),
cuts AS (SELECT lang, k, phrase, a, unnest(range(1, k)) AS cut, string_split(phrase, ' ') AS ws FROM f WHERE k > 1),
scored AS (SELECT c.lang, c.phrase, c.k, c.a, l.a AS l, r.a AS r, n, cut,
    (1000::HUGEINT * c.a * n) // (l.a::HUGEINT * r.a) AS score
  FROM cuts c JOIN f l ON l.lang = c.lang AND l.phrase = array_to_string(ws[1:cut], ' ')
  JOIN f r ON r.lang = c.lang AND r.phrase = array_to_string(ws[cut + 1:], ' ') JOIN totals t ON t.lang = c.lang),
worst AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1),
left_over AS (SELECT * FROM worst w WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.lang = w.lang AND f.k > w.k
  AND 100 * f.a >= 100 * w.a AND contains(' ' || f.phrase || ' ', ' ' || w.phrase || ' ')))
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(phrase)) AS rank,
  phrase, a, l::BIGINT AS l, r::BIGINT AS r, n::BIGINT AS n, score::BIGINT AS score
FROM left_over QUALIFY rank <= 2000"""
