"""Helpers that several corpus operators share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.session import run_folder
from posledger.sources.tables import read_table

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
#: A store joins its buckets into at most so many volumes.
VOLUMES = 64


def documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back, so that later
    steps neither recompute it nor depend on the executors that made it."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_col: str, parts: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def utf8(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column, empty for nulls."""
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in smaller batches, so that a worker unpacks few texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts, and the length of ``keys`` at the end."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group is cut in two: the rows of the last
    key wait for the next batch. Groups must be of bounded size."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table.column(key).to_numpy()
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.concat_tables(held)
            held = []
        last = int(runs(keys)[-2])
        if last:
            yield pa.concat_tables([*held, table.slice(0, last)])
            held = []
        held.append(table.slice(last))
    if held:
        yield pa.concat_tables(held)


def packed_rows(arrays: dict[str, np.ndarray], buckets: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with the bytes of its part of each array; ``buckets`` is sorted."""
    at = runs(buckets)
    columns = {n: pa.array([v[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary()) for n, v in arrays.items()}
    return pa.record_batch({"bucket": pa.array(buckets[at[:-1]], pa.int64()), **columns})


def unpacked_rows(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """The joined array that ``packed_rows`` cut into the rows of ``table``."""
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def save_arrays(folder: str, name: str, **arrays: np.ndarray) -> None:
    """Write arrays so that a repeated or a second attempt of a task replaces equal files whole."""
    for part, values in arrays.items():
        made = f"{folder}/{uuid.uuid4().hex}"
        with open(made, "wb") as out:
            np.save(out, values)
        os.replace(made, f"{folder}/{part}-{name}.npy")


@dataclass(frozen=True)
class Store:
    """Arrays in the cluster's shared folder, to which every bucket adds its part.

    Tasks save the buckets one by one. ``bind`` then joins neighbouring buckets into a limited number
    of volumes, so that a worker opens as few files, and looks into as few, for a large corpus as for a small one.
    """
    folder: str
    arrays: tuple[str, ...]
    buckets: int

    @property
    def per_volume(self) -> int:
        return -(-self.buckets // VOLUMES)

    def path(self, array: str, number: int, kind: str = "") -> str:
        return f"{self.folder}/{array}-{kind}{number}.npy"

    def bind(self, spark: SparkSession) -> None:
        if self.per_volume > 1:
            volumes = range(-(-self.buckets // self.per_volume))
            spark.sparkContext.parallelize(volumes, len(volumes)).foreach(self._bind)

    def _bind(self, volume: int) -> None:
        """Write a volume and then remove its buckets. ``starts`` comes last and says that the volume is whole."""
        done = self.path(f"starts-{self.arrays[0]}", volume, "volume")
        buckets = range(volume * self.per_volume, min((volume + 1) * self.per_volume, self.buckets))
        starts, made = np.zeros((len(self.arrays), self.per_volume + 1), np.int64), []
        for own, array in zip(starts, self.arrays):
            found = {i: self.path(array, b) for i, b in enumerate(buckets) if os.path.exists(self.path(array, b))}
            for i, path in found.items():
                own[i + 1] = len(np.load(path, mmap_mode="r"))
            own[:] = np.cumsum(own)
            made.append(f"{self.folder}/{uuid.uuid4().hex}")
            with open(made[-1], "wb") as out:
                for i, path in enumerate(found.values()):
                    values = np.load(path)
                    if not i:
                        np.lib.format.write_array_header_1_0(out, {
                            "descr": np.lib.format.dtype_to_descr(values.dtype), "fortran_order": False,
                            "shape": (int(own[-1]), *values.shape[1:])})
                    out.write(values.tobytes())
        if os.path.exists(done):  # another attempt was faster, and may have removed buckets before they were read
            for path in made:
                os.remove(path)
            return
        for array, path in zip(self.arrays, made):
            os.replace(path, self.path(array, volume, "volume"))
        save_arrays(self.folder, f"volume{volume}", **{f"starts-{self.arrays[0]}": starts})
        for array in self.arrays:
            for bucket in buckets:
                if os.path.exists(self.path(array, bucket)):
                    os.remove(self.path(array, bucket))

    def find(self, buckets: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]]:
        """For each volume with some of ``buckets``: which of these it has, its arrays, and where their
        parts of each array start and stop."""
        volume = buckets // self.per_volume
        order = np.argsort(volume.astype(np.uint8), kind="stable")
        at = runs(volume[order])
        for a, b in zip(at[:-1], at[1:]):
            own = order[a:b]
            arrays, starts = _volume(self, int(volume[own[0]]))
            if arrays:
                place = buckets[own] % self.per_volume
                yield own, arrays, starts[:, place], starts[:, place + 1]


@lru_cache(1024)
def _volume(store: Store, volume: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The arrays of a volume, mapped into memory, and where each bucket starts in them."""
    kind = "volume" if store.per_volume > 1 else ""
    paths = [store.path(array, volume, kind) for array in store.arrays]
    if not all(os.path.exists(path) and os.path.getsize(path) for path in paths):
        return [], np.zeros(0, np.int64)
    arrays = [np.load(path, mmap_mode="r").view(np.ndarray) for path in paths]
    if kind:
        return arrays, np.load(store.path(f"starts-{store.arrays[0]}", volume, kind))
    return arrays, np.array([[0, len(values)] for values in arrays])


def bisect(values: np.ndarray, wanted: np.ndarray, at: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The first place in the sorted stretch ``at`` to ``stop`` of ``values`` with at least ``wanted``, else
    ``stop``. All searches halve their stretches together."""
    for _ in range(int((stop - at).max(initial=0)).bit_length()):
        half = (at + stop) >> 1
        less = (values[np.minimum(half, len(values) - 1)] < wanted) & (at < stop)
        at, stop = np.where(less, half + 1, at), np.where(less, stop, half)
    return at


def holds(values: np.ndarray, wanted: np.ndarray, at: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Whether ``values`` has ``wanted`` at the places ``at``, which may be their ``stop``."""
    if not len(values):
        return np.zeros(len(at), bool)
    return (at < stop) & (values[np.minimum(at, len(values) - 1)] == wanted)
