"""SimHash near-duplicate detection with pivot distance tables.

Every document gets a 64-bit fingerprint; documents whose fingerprints differ in few bits are
near duplicates. Comparing all pairs is out of the question, so distances to fixed reference
fingerprints are computed beforehand and used three times:

* The bits are divided into blocks, and each block has its own table of distances to all
  references. With one block more than twice the allowed difference, fingerprints that differ
  in at most 3 bits have equal rows in the tables of at least 3 of 6 blocks, so they meet in
  one of the 20 buckets that hold equal rows of three tables.
* The tables of all blocks add up to the distances of whole fingerprints. By the triangle
  inequality no such coordinate of two near duplicates differs by more than the allowed
  difference, so a pair whose largest coordinate difference is above it is discarded.
* The pairs that survive are verified on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.llm.common import documents, in_parts, runs, stored, utf8, whole_groups
from posledger.llm.components import connected_components

SEED = 42
BITS = 64
#: Reference fingerprints: hashes of the numbers from 0.
REFERENCES = np.array([xxhash.xxh64_intdigest(str(i), SEED) for i in range(16)], np.uint64)
#: Buckets with more fingerprints are split by finer tables.
MAX_BUCKET = 4096
#: Larger groups of a bucket are linked as trees, not pair by pair.
PAIRWISE = 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of UTF-8 ``text``: A-Z are lower-cased, and a bit is 1 if it is set in over
    half the XXH64 hashes of the word shingles. 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array(list(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def distance_tables(prints: np.ndarray, blocks: int) -> np.ndarray:
    """Distances of each fingerprint to the references, by block: prints x blocks x references."""
    ends = np.linspace(0, BITS, blocks + 1).astype(int)
    masks = np.array([sum(1 << i for i in range(a, b)) for a, b in zip(ends, ends[1:])], np.uint64)
    return np.bitwise_count((prints[:, None, None] ^ REFERENCES) & masks[:, None])


def bucket_keys(prints: np.ndarray, blocks: int, max_distance: int) -> np.ndarray:
    """Keys of the buckets of each fingerprint: one for every choice of ``blocks -
    max_distance`` blocks, equal for fingerprints whose tables agree on them."""
    weights = REFERENCES | np.uint64(1)
    rows = (distance_tables(prints, blocks) * weights).sum(2, dtype=np.uint64)  # a hash of each table row
    rows = (rows ^ (rows >> np.uint64(29))) * np.arange(3, 2 * blocks + 3, 2, dtype=np.uint64) * weights[0]
    rows ^= rows >> np.uint64(32)
    total, keys = rows.sum(1, dtype=np.uint64), []
    for i, left_out in enumerate(combinations(range(blocks), max_distance)):
        keys.append((total - rows[:, left_out].sum(1, dtype=np.uint64)) * weights[1] + np.uint64(i))
    return np.stack(keys, 1)


def _near(one: np.ndarray, many: np.ndarray, far_one: np.ndarray, far_many: np.ndarray, most: int) -> np.ndarray:
    """Which pairs are near: the coordinate filter first, then all bits of the survivors."""
    near = np.abs(far_one - far_many).max(-1) <= most
    near[near] = np.bitwise_count(np.broadcast_to(one, many.shape)[near] ^ many[near]) <= most
    return near


def bucket_links(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near fingerprints within each bucket; ``keys`` is sorted."""
    far = distance_tables(prints, 1)[:, 0].astype(np.int8)
    starts = runs(keys)
    sizes = np.diff(starts)
    left, right = [], []
    at = np.flatnonzero(np.repeat(sizes <= PAIRWISE, sizes))
    for step in range(1, PAIRWISE):
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        near = at[_near(prints[at], prints[at + step], far[at], far[at + step], max_distance)]
        left.append(prints[near])
        right.append(prints[near + step])
    for start, size in zip(starts[:-1][sizes > PAIRWISE], sizes[sizes > PAIRWISE]):
        rest, reached = np.arange(start, start + size), []
        while len(rest):
            if not reached:
                reached, rest = [rest[0]], rest[1:]
            i = reached.pop()
            near = _near(prints[i], prints[rest], far[i], far[rest], max_distance)
            left.append(np.full(near.sum(), prints[i]))
            right.append(prints[rest[near]])
            reached.extend(rest[near])
            rest = rest[~near]
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def _bucketed(prints: DataFrame, blocks: int, max_distance: int) -> DataFrame:
    """``key, print`` for each bucket of each fingerprint."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                own = batch.column(0).slice(at, 2000).to_numpy().view(np.uint64)
                keys = bucket_keys(own, blocks, max_distance)
                yield pa.record_batch({"key": keys.ravel().view(np.int64),
                                       "print": np.repeat(own, keys.shape[1]).view(np.int64)})

    return prints.select("print").mapInArrow(spread, "key long, print long")


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``a, b`` that connect the distinct fingerprints ``print`` at up to ``max_distance``
    differing bits. A bucket of over ``MAX_BUCKET`` fingerprints is not gathered: its members go
    through tables of 4-bit blocks, where a bucket leaves ``max_distance`` blocks open and so
    holds at most 4096 fingerprints at a distance of 3."""
    coarse = _bucketed(prints, 2 * max_distance or 1, max_distance)
    crowded = coarse.groupBy("key").count().where(F.col("count") > MAX_BUCKET).select("key")
    fine = _bucketed(coarse.join(crowded, "key", "left_semi").select("print").distinct(), 16, max_distance)
    buckets = coarse.join(crowded, "key", "left_anti").union(fine)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            a, b = bucket_links(table.column("key").to_numpy(),
                                table.column("print").to_numpy().view(np.uint64), max_distance)
            yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    return buckets.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in utf8(batch.column(1))], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(compute, f"id {kind}, print long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The group of near duplicates of every document.

    Returns one row per row of ``docs``: its id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that can be reached over links of at most
    ``max_distance`` differing bits, the document's own included.

    A null text counts as empty, and all texts without words have fingerprint zero and so form
    one group. Repeated rows are kept and share a group. Rows with a null id are kept; their
    group is named after its smallest other id, null if it has none. Other columns of ``docs``
    are ignored. An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("id").alias("first_id"))
    parts = connected_components(fingerprint_links(distinct, max_distance)).withColumnRenamed("node", "print")
    grouped = distinct.join(parts, "print", "left").withColumn("component", F.coalesce("component", "print"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest id.

    Rows that repeat both id and text are reduced to one. A document without an id stays,
    unless another such row has its text.
    """
    groups = stored(near_duplicates(docs, id_col, text_col, shingle_words, max_distance), "groups")
    copies = groups.where(F.col(id_col) != F.col("component_id")).select(id_col)
    left = docs.join(copies, id_col, "left_anti").select(*docs.columns)
    repeated = groups.groupBy(id_col).count().where("count > 1")
    return left if repeated.isEmpty() else left.dropDuplicates([id_col, text_col])


def run_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return near_duplicates(documents(spark, base))
