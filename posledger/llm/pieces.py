"""SentencePiece encoding and decoding with a batched Viterbi search in numpy.

Distinct words of equal length form a matrix of characters and advance together. For each piece
length, rolling hashes of all substrings are looked up in the sorted hashes of the pieces; then
one vectorised maximum per end position keeps the best score and the piece that gave it.

A unigram model's scores are log probabilities. A BPE model's are merge ranks; pieces then score
by Zipf's law, the probability of a piece falling with its rank.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posledger.llm.common import documents, in_parts

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
BASE = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN_COST = 10.0
REMEMBERED_WORDS = 150_000
NO_PIECE = -2
NO_IDS = np.zeros(0, np.int32)


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Vocabulary:
    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        own = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = {i: model.id_to_piece(i) for i in own}
        scores = np.array([model.get_score(i) for i in own])
        if (scores == np.round(scores)).all():  # merge ranks
            weights = 1 / (2.7 - scores)
            scores = np.log(weights / weights.sum())
        self.unknown = scores.min() - UNKNOWN_COST
        self.output = np.full(len(ids), b"", object)
        for value, i in self.bytes.items():
            self.output[i] = bytes([value])
        for i, piece in self.pieces.items():
            self.output[i] = piece.replace(SPACE, " ").encode()
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.by_length, self.begins = {}, {}  # begins: the first 16 bits of all keys, to rule out most substrings
        for size in sorted({len(p) for p in self.pieces.values()}, reverse=True):
            at = [k for k, i in enumerate(own) if len(self.pieces[i]) == size]
            keys = _hashes(_characters([self.pieces[own[k]] for k in at]))[-1]
            order = np.argsort(keys)
            self.begins[size] = np.zeros(1 << 16, bool)
            self.begins[size][keys >> np.uint64(48)] = True
            self.by_length[size] = keys[order], scores[at][order], np.array(own)[at][order]

    def best_pieces(self, words: list[str]) -> list[list[int]]:
        """The highest-scoring pieces of words of equal length; of ties, that with the longer last
        piece. Characters without a piece become bytes."""
        return [np.frombuffer(ids, np.int32).tolist() for ids in self._solved(words)]

    def _solved(self, words: list[str]) -> list[bytes]:
        length, count = len(words[0]), len(words)
        prefix, found = _hashes(_characters(words)), []
        for size, (keys, scores, ids) in self.by_length.items():
            if size <= length:
                substring = (prefix[size:] - prefix[:-size] * BASE ** np.uint64(size)).ravel()
                maybe = np.flatnonzero(self.begins[size][substring >> np.uint64(48)])
                at = np.minimum(np.searchsorted(keys, substring[maybe]), len(keys) - 1)
                hit = keys[at] == substring[maybe]
                maybe, at = maybe[hit], at[hit]
                edges = np.searchsorted(maybe, np.arange(length - size + 2) * count)
                found.append((size, maybe % count, scores[at], ids[at], edges))
        best = np.full((length + 1, count), -np.inf)
        best[0] = 0
        last_size, last_id = np.ones((length + 1, count), np.int32), np.full((length + 1, count), -1, np.int32)
        for end in range(1, length + 1):
            for size, word, scores, ids, edges in found:
                if size <= end and edges[end - size] < edges[end - size + 1]:
                    own = slice(edges[end - size], edges[end - size + 1])
                    total = best[end - size, word[own]] + scores[own]
                    better = np.flatnonzero(total > best[end, word[own]])
                    at = word[own][better]
                    best[end, at], last_size[end, at], last_id[end, at] = total[better], size, ids[own][better]
            total = best[end - 1] + self.unknown
            better = total > best[end]
            best[end, better], last_size[end, better], last_id[end, better] = total[better], 1, -1
        return self._traced(words, last_size, last_id)

    def _traced(self, words: list[str], last_size: np.ndarray, last_id: np.ndarray) -> list[bytes]:
        """The pieces of all words, followed from their ends at once."""
        end, every, steps = np.full(len(words), len(words[0])), np.arange(len(words)), []
        while end.any():
            steps.append(np.where(end > 0, last_id[end, every], NO_PIECE))
            end = end - np.where(end > 0, last_size[end, every], 0)
        ids = np.stack(steps[::-1], 1)
        used = ids != NO_PIECE
        packed, at = ids[used].astype(np.int32).tobytes(), (np.cumsum(used.sum(1)) * 4).tolist()
        traced = [packed[a:b] for a, b in zip([0, *at], at)]
        for i in np.flatnonzero((ids == -1).any(1)).tolist():
            traced[i] = np.array(self._with_bytes(words[i], last_size[:, i].tolist(), last_id[:, i].tolist()), np.int32).tobytes()
        return traced

    def _with_bytes(self, word: str, sizes: list[int], ids: list[int]) -> list[int]:
        end, back = len(word), []
        while end:
            if ids[end] >= 0:
                back.append(ids[end])
            else:
                back.extend(self.bytes[b] for b in reversed(word[end - 1].encode()))
            end -= sizes[end]
        return back[::-1]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [np.frombuffer(ids, np.int32).tolist() for ids in self.packed_ids(texts)]

    def packed_ids(self, texts: list[str]) -> list[bytes]:
        """The piece ids of each text as 32-bit numbers. Most words of a corpus repeat, so solved ones are
        remembered."""
        split = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.earlier = {}, self.known
        by_length: dict[int, list[str]] = {}
        for word in set().union(*split).difference(self.known):
            if word in self.earlier:
                self.known[word] = self.earlier[word]
            else:
                by_length.setdefault(len(word), []).append(word)
        for length, words in by_length.items():
            step = 200_000 // length + 1
            for at in range(0, len(words), step):
                self.known.update(zip(words[at:at + step], self._solved(words[at:at + step])))
        return [b"".join(map(self.known.__getitem__, own)) for own in split]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(self.output[ids].tolist()).decode(errors="replace")[1:]


def _characters(words: list[str]) -> np.ndarray:
    """A row for each place, a column for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).T.astype(np.uint64)


def _hashes(characters: np.ndarray) -> np.ndarray:
    """Rolling hashes of all prefixes, the empty one included."""
    mixed = (characters + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    prefix = np.zeros((len(mixed) + 1, mixed.shape[1]), np.uint64)
    for i, row in enumerate(mixed):
        prefix[i + 1] = prefix[i] * BASE + row
    return prefix


@lru_cache(1)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the piece ids (``ids``) of every row of ``docs``; ``path`` is the model file.

    Null and empty texts have no pieces. Repeated rows and rows without an id are encoded like any
    other; other columns are ignored.
    """
    path = path or model_path()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 500):
            ids = _vocabulary(path).packed_ids([t or "" for t in batch.column(1).to_pylist()])
            ends = np.cumsum([0, *[len(own) // 4 for own in ids]])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.record_batch([batch.column(0), lists], [id_col, "ids"])

    return docs.select(id_col, text_col).mapInArrow(convert, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` with ``text``, the texts that its ``ids`` stand for. It equals what was encoded,
    but for the character U+2581, which the model cannot tell from a space. A column ``text`` is
    replaced."""
    path = path or model_path()

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 500):
            texts = [_vocabulary(path).decode(ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else NO_IDS) for ids in batch.column("ids")]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    encoded = encoded.drop("text")
    return encoded.mapInArrow(restore, T.StructType([*encoded.schema.fields, T.StructField("text", T.StringType())]))


def run_pieces(spark: SparkSession, base: str) -> DataFrame:
    return decode(encode(documents(spark, base))).withColumn("n_tokens", F.size("ids"))
