"""Comparison helpers shared by the tests."""

import decimal

from pyspark.sql import DataFrameWriter

from posledger.session import TASK_INPUT


def norm(value):
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    return value


def sorted_rows(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows),
                  key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same_rows(df, rel):
    assert df.columns == rel.columns
    got = sorted_rows(tuple(r) for r in df.collect())
    want = sorted_rows(rel.fetchall())
    assert len(got) == len(want)
    assert got == want


def record_task_input(monkeypatch):
    """Notes, for every Parquet folder written from now on, what a task of that write may read at most."""
    seen, real = {}, DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        seen[path] = {self._spark.conf.get(name) for name in TASK_INPUT}
        return real(self, path, *args, **kwargs)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    return seen
