"""What changed between two snapshots of a table, row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key that is in one snapshot only or has another value in any column; null equals null.

    Columns: ``change`` ('added', 'removed' or 'changed'), ``changed_columns`` (sorted; empty unless changed), the
    keys, and the new values of all other columns, null for removed rows.
    """
    others = [c for c in after.columns if c not in keys]
    old = before.select(*keys, F.struct(*others).alias("_old"))
    new = after.select(*keys, F.struct(*others).alias("_new"))
    differs = [F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in others]
    in_both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    columns = F.when(in_both, F.array_sort(F.array_compact(F.array(*differs)))).otherwise(F.array().cast("array<string>"))
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(F.size("changed_columns") > 0, F.lit("changed"))
    )
    return (
        old.join(new, keys, "full_outer")
        .withColumn("changed_columns", columns)
        .withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .select("change", "changed_columns", *keys, "_new.*")
    )
