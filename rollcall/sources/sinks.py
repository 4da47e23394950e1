"""Writing results: new snapshots, never in place.

Parquet has no in-place update, and a job that rewrote its own input would
lose data if an executor died mid-write. Every job therefore writes each
output table to a fresh folder under a run directory and reads it back, which
also cuts the lineage for whatever comes next.

The run directory defaults to a new folder under the cluster's shared
``spark.checkpoint.dir``; callers may pass their own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required. A local-mode session without one
    (a laptop or a test) gets a fresh temporary folder, set for the session.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no output folder: pass out_dir, or set spark.checkpoint.dir to a folder every executor can reach"
            )
        sc.setCheckpointDir(os.path.join(tempfile.mkdtemp(prefix="rollcall-"), "checkpoints"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh, unique folder for one run of ``job``."""
    if out_dir:
        return out_dir.rstrip("/")
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/rollcall-runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def cluster_by_partition(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    The ``rebalance`` hint shuffles by the partition columns and lets
    adaptive execution merge small groups and split a skewed one, so each
    folder gets few, reasonably sized files even when one value holds a third
    of the rows.
    """
    return df.hint("rebalance", *partition_by)


def write_snapshot(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Persist ``df`` to a new folder and return a frame that reads it back.

    The mode is ``errorifexists``: a snapshot folder is written once and never
    replaced, so an input can never be overwritten by mistake. It is read back
    with the schema of ``df``, because an empty partitioned write leaves no
    file to infer one from.
    """
    if partition_by:
        df = cluster_by_partition(df, partition_by)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).schema(df.schema).load(path)


def export_json(df: DataFrame, path: str) -> None:
    """Write one JSON document per row as JSON lines."""
    df.write.mode("errorifexists").json(path)
