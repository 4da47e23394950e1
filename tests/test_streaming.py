"""Streams cut into several batches, stopped and resumed, equal their batch definitions."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.plans.statistics import stats_daily
from rollcall.streaming import admission as sa
from tests.builders import  ts


def _landing(small_dir: str, parts: int = 4) -> tuple[str, list[str]]:
    """The attempts of ``small_dir`` in arrival order, cut into ``parts`` files (not yet landed)."""
    table = pq.read_table(os.path.join(small_dir, "attempts.parquet")).sort_by([("received_at", "ascending")])
    staging = tempfile.mkdtemp(prefix="rollcall-stage-")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return staging, files


def _land(files: list[str], landing: str) -> None:
    for f in files:
        os.link(f, os.path.join(landing, os.path.basename(f)))


def test_live_verdict_counts_read_a_batch_once(spark, out_dir):
    log = [(ts("2026-01-05 08:00:00"), 1, "closed"), (ts("2026-01-05 08:09:59"), 1, "closed"), (ts("2026-01-05 08:10:00"), None, "closed"), (None, 1, "closed")]
    rows = spark.createDataFrame(log, "ts timestamp_ntz, way_id long, verdict string")
    seen = spark.sparkContext.accumulator(0)

    def note(day):
        seen.add(1)
        return day

    batch = rows.select("*", F.udf(note, "date")(F.to_date("ts")).alias("day"))
    counted = {(ts("2026-01-05 08:00:00"), 1, 2), (ts("2026-01-05 08:10:00"), None, 1)}
    # The first batch is all there is, so no log is needed to count it.
    sa.verdict_counts_writer(out_dir)(batch, 0)
    assert {(r.window_start, r.way_id, r.attempts) for r in spark.read.parquet(f"{out_dir}/verdict_counts").collect()} == counted
    seen.value = 0
    rows.selectExpr("*", "date(ts) as day", "0L as batch_id").write.partitionBy("day", "batch_id").parquet(f"{out_dir}/verdicts")
    sa.verdict_counts_writer(out_dir)(batch, 1)
    later = spark.read.parquet(f"{out_dir}/verdict_counts").filter("batch_id = 1").collect()
    # The row without a time belongs to no window.
    assert {(r.window_start, r.way_id, r.attempts) for r in later} == counted and seen.value == 3
