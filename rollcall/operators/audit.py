"""Integrity audit of all tables.

Parquet enforces no keys, references or length limits, so this audit states
them: repeated keys, user names repeated ignoring case, dangling references,
over-long text and broken activity rules. Each violation is one row
``(table_name, rule, key_text, rows)`` where ``key_text`` joins the key
values with ``|`` and ``rows`` counts the rows carrying that key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.maintenance import broken_rules
from rollcall.schemas import TEXT_LIMITS

KEYS = {
    "users": ["user_id"],
    "rosters": ["list_id"],
    "memberships": ["list_id", "user_id"],
    "activities": ["checkin_id"],
    "records": ["checkin_id", "user_id"],
    "period_stats": ["checkin_id", "user_id", "period_type", "period_start"],
    "attempts": ["attempt_id"],
    "change_requests": ["request_id"],
}

AUDIT_COLS = ["table_name", "rule", "key_text", "rows"]


def key_text(cols: list[str]):
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def _violations(df: DataFrame, table: str, rule: str, cols: list[str], min_rows: int = 1) -> DataFrame:
    """Group the offending rows of ``df`` by key and count them."""
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") >= min_rows)
        .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), key_text(cols).alias("key_text"), "rows")
    )


def _missing(df: DataFrame, ref: DataFrame, on: list[str], ref_cols: list[str] | None = None) -> DataFrame:
    """Rows of ``df`` whose ``on`` columns have no match in ``ref``."""
    keys = ref.select(*[F.col(r).alias(o) for r, o in zip(ref_cols or on, on)]).dropDuplicates()
    return df.join(keys, on, "left_anti")


def audit(tables: dict[str, DataFrame]) -> DataFrame:
    """All violations across ``tables`` (a dict of table name to frame)."""
    t = tables
    parts: list[DataFrame] = []
    for name, cols in KEYS.items():
        parts.append(_violations(t[name], name, "duplicate_key", cols, min_rows=2))
    parts.append(
        _violations(t["users"].withColumn("lname", F.lower("username")), "users", "duplicate_name", ["lname"], 2)
    )
    mk = KEYS["memberships"]
    parts.append(_violations(_missing(t["memberships"], t["rosters"], ["list_id"]), "memberships", "orphan_roster", mk))
    parts.append(
        _violations(_missing(t["activities"], t["rosters"], ["list_id"]), "activities", "orphan_roster",
                    KEYS["activities"])
    )
    parts.append(_violations(_missing(t["memberships"], t["users"], ["user_id"]), "memberships", "orphan_user", mk))
    for name in ("records", "period_stats"):
        parts.append(
            _violations(_missing(t[name], t["activities"], ["checkin_id"]), name, "orphan_activity", KEYS[name])
        )
    parts.append(
        _violations(_missing(t["records"], t["memberships"], ["list_id", "user_id"]), "records", "orphan_membership",
                    KEYS["records"])
    )
    for (name, col), limit in TEXT_LIMITS.items():
        long_rows = t[name].filter(F.length(col) > limit)
        parts.append(_violations(long_rows, name, f"too_long:{col}", KEYS[name]))
    rules = t["activities"].select("checkin_id", F.explode(broken_rules()).alias("rule"))
    parts.append(
        rules.groupBy("rule", "checkin_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("activities").alias("table_name"), "rule", key_text(["checkin_id"]).alias("key_text"), "rows")
    )
    return reduce(DataFrame.unionByName, parts)
