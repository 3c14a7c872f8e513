"""The import job: one batch, reruns, and recovery after a failure part-way."""

import os
import tempfile

import pytest


def _target():
    return tempfile.mkdtemp(prefix="import-")


def test_compressed_keys_are_not_broadcast(spark, tmp_path):
    from posledger.session import careful_broadcasts
    path = str(tmp_path / "keys")
    spark.range(1_000_000).coalesce(1).write.parquet(path)
    joined = lambda: spark.range(10_000_000).join(spark.read.parquet(path), "id", "left_semi")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    usual = plan(joined())
    with careful_broadcasts(spark):
        assert "BroadcastHashJoin" not in plan(joined())
    assert "BroadcastHashJoin" in usual and "BroadcastHashJoin" in plan(joined())
