"""Packing tokenized documents into training sequences of a fixed length.

Documents are cut into pieces that fit, and pieces are placed by the sum-of-squares rule: of all
open sequences with room, take one whose gap makes the squared counts of open sequences per
remaining gap smallest. That keeps gaps of all sizes available instead of piling up one size
that nothing fits. Pieces are placed longest first, and a sequence is opened only when no open
one has room.

The rule only needs the number of open sequences per gap, but it is sequential. So pieces are
dealt at random into groups of bounded size that are packed independently; each group wastes about
one sequence in thousands.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.llm.common import documents, in_parts, stored

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
#: The one special token of the vocabulary; its id follows those of the merges, also where a text spells it out.
SPECIAL_TOKEN = "<|endoftext|>"
PIECES_PER_GROUP = 50_000
#: How the byte-level BPE vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={SPECIAL_TOKEN: len(ranks)})


def token_ids(text: str, path: str) -> bytes:
    """The token ids of ``text`` as little-endian 32-bit numbers."""
    allowed = {SPECIAL_TOKEN} if SPECIAL_TOKEN in text else set()
    ids = _encoding(path).encode_to_numpy(text, allowed_special=allowed, disallowed_special=())
    return ids.astype("<u4", copy=False).tobytes()


def pieces(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
           size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document as pieces of at most ``size`` tokens, an end token included. Only longer
    documents are cut; the first piece is then the one that may be shorter."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in in_parts(batches):
            rows = []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = token_ids(text or "", path) + end
                stop, piece, start = (len(ids) // 4 - 1) % size + 1, 0, 0
                while start < len(ids) // 4:
                    rows.append((i, piece, start, stop - start, crc32(ids[4 * start:4 * stop])))
                    piece, start, stop = piece + 1, stop, stop + size
            own, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.record_batch([batch.column(0).take(pa.array(own)), pa.array(piece.astype(np.int32)), pa.array(start),
                                   pa.array(length), pa.array(crc)], ["id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence, from 0, and the offset there of each piece; ``lengths`` in descending order."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_gap: list[list[int]] = [[] for _ in range(size + 1)]
    count = np.zeros(size + 1, np.int64)
    opened = 0
    for i, length in enumerate(lengths.tolist()):
        open_gaps = np.flatnonzero(count[length:size]) + length
        if len(open_gaps):
            # moving a sequence from gap g to g - length changes the sum by 2 (count there - count here + 1)
            change = 2 * (count[open_gaps - length] - count[open_gaps]) + 2
            if open_gaps[0] == length:
                change[0] = 1 - 2 * count[length]  # a full sequence is no longer open
            gap = int(open_gaps[change.argmin()])
            own = with_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, own, opened = size, opened, opened + 1
        sequence[i], offset[i] = own, size - gap
        if gap > length:
            with_gap[gap - length].append(own)
            count[gap - length] += 1
    return sequence, offset


def pack(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
         size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Returns a row per piece: the document's id, ``piece`` (from 0), ``start`` (the document's
    tokens before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset``, its place there; a sequence has no gaps but at its end.
    ``path`` is the vocabulary, by default the one in the folder that TOKENIZER_DIR names.

    A null or empty text is a document of one end token. Repeated rows and rows without an id
    are packed like any other. Other columns are ignored.
    """
    cut = stored(pieces(docs, path or tokenizer_path(), id_col, text_col, size), "pieces")
    groups = cut.count() // PIECES_PER_GROUP + 1

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("ids_crc32", "ascending"), ("id", "ascending"), ("piece", "ascending")])
        sequence, offset = sum_of_squares(group.column("length").to_numpy(), size)
        numbers = group.column("part").to_numpy() * (1 << 32) + sequence
        return group.drop_columns("part").append_column("sequence_id", pa.array(numbers)).append_column("offset", pa.array(offset))

    part = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)).alias("part")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cut.schema)
    placed = cut.select("*", part).groupBy("part").applyInArrow(place, f"{kinds}, sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_col)


def run_packing(spark: SparkSession, base: str) -> DataFrame:
    return pack(documents(spark, base))
