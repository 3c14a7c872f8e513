"""Packing tokenized documents into equally full training sequences without padding.

Documents are spread over windows by multiway differencing (Karmarkar and Karp): every document
starts as a partition of its own, and the two partitions whose windows differ most are merged again
and again, the fullest windows of one with the emptiest of the other. That leaves windows that are almost
equally full. If one passes the capacity, there are more windows and the merging starts over.

Most documents then lie whole in a window with a small gap. The emptiest windows are given up
and their documents cut to fill the gaps of the others. What is left goes to windows whose
lengths are powers of two, which are never padded.

Merging is sequential, so documents are dealt at random into groups of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.llm.common import documents, in_parts, stored
from posledger.llm.packing import SEQUENCE_TOKENS, token_ids, tokenizer_path

END_OF_DOCUMENT = 0
DOCUMENTS_PER_GROUP = 2000


def differencing(lengths: np.ndarray, windows: int) -> np.ndarray:
    """The window, from 0, of each length. Windows get almost equal sums."""
    loads: dict[int, np.ndarray] = {}
    merges = []
    heap = [(-int(length), i) for i, length in enumerate(lengths)]  # by the difference of fullest and emptiest window
    heapq.heapify(heap)

    def load(node: int) -> np.ndarray:
        if node >= len(lengths):
            return loads.pop(node)
        single = np.zeros(windows, np.int64)
        single[0] = lengths[node]
        return single

    while len(heap) > 1:
        one, other = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        merged = load(one) + load(other)[::-1]
        order = np.argsort(-merged, kind="stable")
        node = len(lengths) + len(merges)
        loads[node] = merged[order] - merged[order[-1]]  # only differences matter
        merges.append((one, other, order))
        heapq.heappush(heap, (-int(loads[node][0]), node))

    window = np.zeros(len(lengths), np.int64)
    places = {heap[0][1]: np.arange(windows)}
    for node in range(len(lengths) + len(merges) - 1, len(lengths) - 1, -1):
        one, other, order = merges[node - len(lengths)]
        place = np.empty(windows, np.int64)
        place[order] = places.pop(node)
        for part, own in ((one, place), (other, place[::-1])):
            if part < len(lengths):
                window[part] = own[0]
            else:
                places[part] = own
    return window


def near_equal_windows(lengths: np.ndarray, size: int) -> np.ndarray:
    """The window of each length, with as many windows as it takes for none to pass ``size``."""
    windows = -(-int(lengths.sum()) // size)
    while True:
        window = differencing(lengths, windows)
        fullest = int(np.bincount(window, lengths).max())
        if fullest <= size:
            return window
        windows = max(windows + 1, -(-windows * fullest // size))


def filled(lengths: np.ndarray, window: np.ndarray, size: int) -> np.ndarray:
    """Pieces of documents that fill all windows, as rows of document, start there, length, window and
    offset there."""
    load = np.bincount(window, lengths).astype(np.int64)
    order = np.argsort(-load, kind="stable")
    full, rest = divmod(int(lengths.sum()), size)
    number = np.empty(len(load), np.int64)
    number[order] = np.arange(len(load))
    load = load[order]
    whole = np.flatnonzero(number[window] < full)
    whole = whole[np.argsort(number[window[whole]], kind="stable")]
    own = number[window[whole]]
    before = np.cumsum(lengths[whole]) - lengths[whole]
    first = np.r_[0, np.cumsum(load[:full])]
    rows = [np.stack([whole, 0 * whole, lengths[whole], own, before - first[own]], 1)]

    cut = np.flatnonzero(number[window] >= full)
    powers = np.array([1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1], np.int64)
    room = np.r_[size - load[:full], powers]
    taken = np.r_[load[:full], 0 * powers]
    from_doc, from_room = np.r_[0, np.cumsum(lengths[cut])], np.r_[0, np.cumsum(room)]
    at = np.union1d(from_doc, from_room)
    start, length = at[:-1], np.diff(at)
    doc = np.searchsorted(from_doc, start, "right") - 1
    place = np.searchsorted(from_room, start, "right") - 1
    rows.append(np.stack([cut[doc], start - from_doc[doc], length, place, taken[place] + start - from_room[place]], 1)
                if len(start) else np.zeros((0, 5), np.int64))
    return np.concatenate(rows)


def _tokenized(docs: DataFrame, path: str, size: int, id_col: str, text_col: str) -> DataFrame:
    """Every document as full windows, which need no more than their checksum, and a rest with its ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in in_parts(batches):
            rows = []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = token_ids(text or "", path) + end
                tokens = len(ids) // 4
                for start in range(0, tokens, size):
                    part = ids[4 * start:4 * (start + size)]
                    is_full = len(part) == 4 * size
                    rows.append((i, start, len(part) // 4, tokens, crc32(part) if is_full else None, None if is_full else part))
            own, start, length, tokens, crc, ids = zip(*rows)
            yield pa.record_batch([batch.column(0).take(pa.array(own)), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                                   pa.array(tokens, pa.int64()), pa.array(crc, pa.int64()), pa.array(ids, pa.binary())],
                                  ["id", "start", "length", "doc_tokens", "ids_crc32", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(
        cut, f"id {kind}, start long, length long, doc_tokens long, ids_crc32 long, ids binary")


def balance(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
            size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences of ``size`` tokens, or fewer where that is a power of two.

    Returns a row per piece of a document: its id, ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset``, its place there. ``path`` is the vocabulary, by default the one in
    the folder that TOKENIZER_DIR names.

    A null or empty text is a document of one end token. Repeated rows and rows without an id are
    packed like any other. Other columns are ignored.
    """
    row = F.monotonically_increasing_id().alias("row")
    parts = stored(_tokenized(docs, path or tokenizer_path(), size, id_col, text_col).select("*", row), "tokens")
    rests = parts.where("ids is not null")
    groups = rests.count() // DOCUMENTS_PER_GROUP + 1

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by("row")
        doc, start, length, window, offset = filled(
            lengths := group.column("length").to_numpy(), near_equal_windows(lengths, size), size).T
        ids = group.column("ids").to_pylist()
        crc = [crc32(ids[d][4 * a:4 * (a + n)]) for d, a, n in zip(doc.tolist(), start.tolist(), length.tolist())]
        own = group.take(pa.array(doc))
        return pa.table({"id": own.column("id"), "start": own.column("start").to_numpy() + start, "length": length,
                         "ids_crc32": pa.array(crc, pa.int64()), "doc_tokens": own.column("doc_tokens"),
                         "sequence_id": own.column("part").to_numpy() * (1 << 32) + window, "offset": offset})

    kind = docs.schema[id_col].dataType.simpleString()
    placed = (rests.select("*", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("part")).groupBy("part")
              .applyInArrow(place, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"))
    full = parts.where("ids is null").select("id", "start", "length", "ids_crc32", "doc_tokens", (-1 - F.col("row")).alias("sequence_id"),
                                             F.lit(0).cast("long").alias("offset"))
    return full.unionByName(placed).withColumnRenamed("id", id_col)


def run_balancing(spark: SparkSession, base: str) -> DataFrame:
    return balance(documents(spark, base))
