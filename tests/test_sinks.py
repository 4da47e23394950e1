"""Snapshots are never written over, and broadcasts stay within their proven bound."""

from __future__ import annotations

import os

import pytest

from rollcall.functions.joins import broadcast_if_small
from rollcall.sources.sinks import new_run_dir, write_snapshot


def test_snapshot_folder_is_written_once(spark, out_dir):
    path = os.path.join(out_dir, "snap")
    back = write_snapshot(spark.range(5), path)
    assert back.count() == 5
    with pytest.raises(Exception):
        write_snapshot(spark.range(3), path)
    assert spark.read.parquet(path).count() == 5


def test_partitioned_snapshot_keeps_every_row(spark, out_dir):
    from pyspark.sql import functions as F

    df = spark.range(1000).withColumn("part", (F.col("id") % 3).cast("int"))
    back = write_snapshot(df, os.path.join(out_dir, "parts"), partition_by=["part"])
    assert back.count() == 1000
    assert sorted(r["part"] for r in back.select("part").distinct().collect()) == [0, 1, 2]


def test_run_folders_are_fresh(spark):
    assert new_run_dir(spark, "job") != new_run_dir(spark, "job")


def test_broadcast_only_within_bound(spark):
    small = spark.range(5)
    big = spark.range(50)
    assert broadcast_if_small(big, max_rows=10) is big
    hinted = broadcast_if_small(small, max_rows=10)
    assert hinted is not small
    plan = hinted.join(big, "id")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
