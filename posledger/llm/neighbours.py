"""Approximate nearest neighbours by inner product, with an adaptive dimension scan.

Vectors are dealt to lists around k-means centres, and a query scans only the lists near it. All
vectors are rotated at random first, so that any block of columns is a fair sample of a distance.
A list is scanned column block by column block: after each, a hypothesis test compares the
distance so far, scaled up, with the distance of the best results yet, and abandons candidates
that are almost surely farther. What survives is scored exactly on the original vectors.

Inner products become distances by one more component, which gives all vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posledger.llm.common import runs, stored
from posledger.sources.tables import read_table

COLUMNS = 16
#: Width of the hypothesis test, in deviations of a partial distance.
CONFIDENCE = 2.1
ROWS_PER_LIST, ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 2000, 8192, 1024


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(v, np.float64) for v in column.to_pylist()])


@dataclass
class Index:
    """Centres and sizes of the lists, the rotation, the sample that the index was fitted on, and
    how many lists a query scans."""
    centres: np.ndarray
    rotation: np.ndarray
    longest: float
    known: np.ndarray
    probes: int = 1
    sizes: np.ndarray | None = None

    def lift(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Rotated vectors whose distances order candidates like their inner products."""
        scaled = vectors / self.longest
        more = 0 * scaled[:, 0] if query else np.sqrt(np.maximum(1 - (scaled ** 2).sum(1), 0))
        if query:  # the length of a query does not change the order
            scaled /= np.maximum(np.sqrt((scaled ** 2).sum(1, keepdims=True)), 1e-300)
        return (np.c_[scaled, more] @ self.rotation).astype(np.float32)

    def bounds(self, queries: np.ndarray, scanned: np.ndarray, k: int) -> np.ndarray:
        """Squared distances within which the lists that each query scans hold ``k`` vectors of
        the sample; infinite where they hold fewer. ``scanned`` is queries x lists."""
        found, own = [np.zeros(0)], self.order(self.known)[:, 0]
        for at in range(0, len(queries) if len(own) >= k else 0, 100):
            part = queries[at:at + 100]
            far = (self.known ** 2).sum(1) - 2 * part @ self.known.T + (part ** 2).sum(1)[:, None]
            far[~scanned[at:at + 100][:, own]] = np.inf
            found.append(np.partition(far, k - 1, axis=1)[:, k - 1])
        return np.maximum(np.concatenate(found), 0) + 1e-5 if len(own) >= k else np.full(len(queries), np.inf)

    def order(self, lifted: np.ndarray) -> np.ndarray:
        return np.argsort((self.centres ** 2).sum(1) - 2 * lifted @ self.centres.T, axis=1, kind="stable")


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    values = F.col(vector_col).cast("array<double>")
    finite = ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(id_col).alias("id"), values.alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def build_index(sample: np.ndarray, longest: float, rows: int, k: int, target: float = 0.96, seed: int = 7) -> Index:
    """Fit the centres on a sample, and choose how many lists to scan: as many as it takes to hold
    ``target`` of the true neighbours of 200 sample vectors."""
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1] + 1,) * 2))[0]
    index = Index(np.zeros((1, len(rotation)), np.float32), rotation, longest, np.zeros((0, 0)))
    lifted = index.known = index.lift(sample)
    lists = int(np.clip(rows // ROWS_PER_LIST, 1, 1024))
    centres = lifted[rng.choice(len(lifted), min(lists, len(lifted)), replace=False)]
    for _ in range(10):
        index.centres = centres
        own = index.order(lifted)[:, 0]
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, c, len(centres)) for c in lifted.T], 1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres).astype(np.float32)
    index.centres = centres
    own = index.order(lifted)[:, 0]
    asked = rng.choice(len(sample), min(200, len(sample)), replace=False)
    near = np.argsort(-sample[asked] @ sample.T, axis=1)[:, 1:k + 1]
    rank = np.argsort(index.order(index.lift(sample[asked], query=True)), axis=1)
    needed = np.take_along_axis(rank, own[near], 1)
    index.probes = int(np.quantile(needed, target)) + 1 if needed.size else 1
    return index


def scan(queries: np.ndarray, bounds: np.ndarray, lifted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a candidate that may be within the query's squared distance bound."""
    dims = lifted.shape[1]
    head, asked = lifted[:, :COLUMNS], queries[:, :COLUMNS]
    partial = np.maximum((asked ** 2).sum(1)[:, None] + (head ** 2).sum(1) - 2 * asked @ head.T, 0)
    i = j = None
    for at in range(COLUMNS, dims + COLUMNS, COLUMNS):
        seen = min(at, dims)
        doubt = 1 + (CONFIDENCE / np.sqrt(seen) if seen < dims else 1e-4)
        most = bounds * doubt ** 2 * (seen / dims)
        if i is None:
            i, j = np.nonzero(partial <= most[:, None])
            partial = partial[i, j]
        else:
            near = partial <= most[i]
            i, j, partial = i[near], j[near], partial[near]
        if seen < dims:
            columns = slice(seen, seen + COLUMNS)
            partial = partial + ((lifted[j, columns] - queries[i, columns]) ** 2).sum(1)
    return i, j


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", max_sample: int = 20_000) -> DataFrame:
    """The ``k`` nearest other vectors of each vector that meets ``is_query``, a condition on ``id``.

    Returns ``query_id``, ``rank`` (from 1), the candidate's id and ``score``, their inner product
    in double precision; ties go to the smaller id. The index is fitted on at most ``max_sample``
    vectors, those with the smallest hashes of their ids, and holds every vector.

    Rows with a null id, and vectors that are null, zero, of another length than most (of ties, the
    longest) or have null or non-finite components take no part. Repeated rows are candidates of their own, but
    never for a query with their id. Other columns are ignored.
    """
    usable = _usable(vectors, id_col, vector_col)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    common = (usable.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n"), F.max(length).alias("longest"))
              .orderBy(F.desc("n"), F.desc("dims")).first())
    kinds = f"query_id {vectors.schema[id_col].dataType.simpleString()}, {id_col} {vectors.schema[id_col].dataType.simpleString()}, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], kinds).select("query_id", F.lit(0).alias("rank"), id_col, "score")
    dims, rows, longest = common
    usable = usable.where(F.size("vector") == dims)
    sample = np.array([r.vector for r in usable.orderBy(F.xxhash64("id"), "id").select("vector").limit(max_sample).collect()])
    index = build_index(sample, longest, rows, k)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.array(batch.column(1).to_pylist())
                yield pa.record_batch([batch.column(0), pa.array([v.tobytes() for v in values]),
                                       pa.array(index.order(index.lift(values))[:, 0])], ["id", "vector", "list"])

    kind = vectors.schema[id_col].dataType.simpleString()
    members = stored(usable.mapInArrow(assign, f"id {kind}, vector binary, list long"), "vectors")
    index.sizes = np.zeros(len(index.centres), np.int64)
    for own, n in members.groupBy("list").count().collect():
        index.sizes[own] = n

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lifted = index.lift(_matrix(batch.column(1)), query=True)
                order = index.order(lifted)
                # at least as many lists as hold k candidates besides the query
                before = np.cumsum(index.sizes[order], axis=1) - index.sizes[order]
                i, place = np.nonzero((np.arange(order.shape[1]) < index.probes) | (before <= k))
                scanned = np.zeros(order.shape, bool)
                scanned[i, order[i, place]] = True
                bounds = index.bounds(lifted, scanned, k + 1)  # the query itself may be in the sample
                yield pa.record_batch([batch.column(0).take(pa.array(i)), batch.column(1).take(pa.array(i)),
                                       pa.array(order[i, place]), pa.array(bounds[i].astype(float))],
                                      ["id", "vector", "list", "bound"])

    queries = members.where(is_query).select("id", "vector").mapInArrow(
        probe, f"id {kind}, vector binary, list long, bound double")
    # Large lists meet their queries in blocks: each block of vectors with each block of queries.
    blocks = (F.lit(ROWS_PER_BLOCK), F.lit(QUERIES_PER_BLOCK))
    counts = members.groupBy("list").agg(F.count("*").alias("n"))
    asked = queries.groupBy("list").agg(F.count("*").alias("m"))
    grid = counts.join(asked, "list").select("list", F.ceil(F.col("n") / blocks[0]).alias("rows"), F.ceil(F.col("m") / blocks[1]).alias("cols"))
    grid = F.broadcast(grid)  # a row per list, of which there are at most 1024

    def spread(df: DataFrame, own: str, other: str) -> DataFrame:
        return df.join(grid, "list").select(
            "list", F.pmod(F.xxhash64("id"), F.col(own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other), "id", "vector", "bound")

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("bound").is_valid().to_numpy()
        own, theirs = table.filter(pa.array(~asks)), table.filter(pa.array(asks))
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(own) and len(theirs):
            ids, query_ids = own.column("id").to_numpy(), theirs.column("id").to_numpy()
            exact, asked = _matrix(own.column("vector")), _matrix(theirs.column("vector"))
            lifted, lifted_asked = index.lift(exact), index.lift(asked, query=True)
            bounds = theirs.column("bound").to_numpy()
            for at in range(0, len(asked), 256):
                i, j = scan(lifted_asked[at:at + 256], bounds[at:at + 256], lifted)
                i = i + at
                other = ids[j] != query_ids[i]
                i, j = i[other], j[other]
                score = np.concatenate([(exact[b] * asked[a]).sum(1) for a, b in zip(
                    np.array_split(i, len(i) // 100_000 + 1), np.array_split(j, len(j) // 100_000 + 1))])
                order = np.lexsort((ids[j], -score, i))
                starts = runs(i[order])
                place = np.arange(len(i)) - np.repeat(starts[:-1], np.diff(starts))
                best = order[place < k]
                found.append((query_ids[i[best]], ids[j[best]], score[best]))
        query_id, near_id, score = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)
        return pa.table({"query_id": query_id, id_col: near_id, "score": score})

    pairs = (spread(members.withColumn("bound", F.lit(None).cast("double")), "rows", "cols")
             .unionByName(spread(queries, "cols", "rows"))
             .groupBy("list", "rows", "cols").applyInArrow(search, kinds))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    return pairs.select("query_id", rank.alias("rank"), id_col, "score").where(F.col("rank") <= k)


def run_nearest_neighbours(spark: SparkSession, base: str) -> DataFrame:
    return nearest_neighbours(read_table(spark, base, "embeddings"), F.col("id") % 20 == 0)
