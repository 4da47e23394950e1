"""Rank every row within its key, without one task for a long list.

A ``row_number`` over a window partitioned by the key sorts all rows of a key
in one task. Here the rows are sorted by (key, order) across all tasks, as
ranges that follow each other. A row's rank is its place in its own range plus
the key's rows in the ranges before, which a small table counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.sources.sinks import write_snapshot

# monotonically_increasing_id() keeps the task in the bits above these.
_ROW_BITS = 33


def rank_rows(df: DataFrame, keys: list[str], order: list[Column], folder: str) -> DataFrame:
    """``df`` plus ``rank`` (from 1) and ``group_size``, the rows of its key; both are long.

    Rows that are equal in ``order`` get different ranks in any order; null keys
    form a group of their own. The sorted rows are written to ``folder``, which
    must be new, so a repeated task finds them in the same places. ``df`` is read
    twice, once to find the ranges.
    """
    spread = [*[F.col(k) for k in keys], *order]
    placed = (
        df.repartitionByRange(*spread)
        .sortWithinPartitions(*spread)
        .withColumn("_row", F.monotonically_increasing_id())
    )
    rows = write_snapshot(placed, folder).withColumn(
        "_range", F.struct(*keys, F.shiftright("_row", _ROW_BITS).alias("_task"))
    )
    ranges = rows.groupBy("_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    key = [F.col(f"_range.{k}") for k in keys] or [F.lit(0)]
    before = Window.partitionBy(*key).orderBy("_range._task").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        "_range",
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
        F.sum("_n").over(Window.partitionBy(*key)).alias("group_size"),
    )
    return rows.join(starts, "_range").withColumn("rank", F.col("_row") + F.col("_shift")).drop("_range", "_row", "_shift")
