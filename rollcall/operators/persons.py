"""Operations on all that the tables hold about a person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.reports import email_owners
from rollcall.operators.stats import STATS_COLS, STATS_KEY

# The columns that name a person, by table.
PERSON_COLUMNS = {
    "rosters": "author_id",
    "memberships": "user_id",
    "activities": "author_id",
    "records": "user_id",
    "period_stats": "user_id",
    "attempts": "user_id",
}


def merged_accounts(users: DataFrame) -> DataFrame:
    """(user_id, kept_id, accounts) for every account that is merged into an older one with the same email.

    ``accounts`` counts those that become one, the kept one included.
    """
    owners = email_owners(users).filter(F.col("accounts") > 1).select("email", F.col("user_id").alias("kept_id"), "accounts")
    held = users.filter(F.col("email") != "").select(F.lower("email").alias("email"), "user_id")
    return held.join(owners, "email").filter(F.col("user_id") != F.col("kept_id")).select("user_id", "kept_id", "accounts")


def renamed(df: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """``df`` with merged accounts in ``column`` replaced by the kept ones."""
    ids = merged.select(F.col("user_id").alias(column), F.col("kept_id").alias("_kept"))
    return df.join(ids, column, "left").withColumn(column, F.coalesce("_kept", column)).select(*df.columns)


def one_per_key(df: DataFrame, keys: list[str], owners: DataFrame, *values: Column) -> DataFrame:
    """``df`` with rows of the ``owners`` (user_id) that share ``keys`` made one, by the aggregates ``values``."""
    theirs = df.join(owners, "user_id", "left_semi").groupBy(*keys).agg(*values).select(*df.columns)
    return df.join(owners, "user_id", "left_anti").select(*df.columns).unionByName(theirs)


def merge_records(records: DataFrame, owners: DataFrame) -> DataFrame:
    """A person is checked in if any of their accounts was; the latest time of those counts."""
    best = F.max(F.struct("is_checked", "check_time"))
    return one_per_key(
        records, ["checkin_id", "user_id"], owners,
        F.min("list_id").alias("list_id"), best["is_checked"].alias("is_checked"), best["check_time"].alias("check_time"),
    )


def merge_stats(period_stats: DataFrame, owners: DataFrame) -> DataFrame:
    """Counts are added up, but to the days of the period at most: a person checks in once a day."""
    days = F.datediff(F.max("period_end"), F.max("period_start")) + 1
    return one_per_key(
        period_stats.select(*STATS_COLS), STATS_KEY, owners,
        F.max("period_end").alias("period_end"),
        F.least(F.sum("checkin_count"), days.cast("bigint")).alias("checkin_count"),
        F.max("last_checkin_time").alias("last_checkin_time"),
    )


# What a person's document lists: the table, its column that names the person, and the fields shown.
# Codes, passwords and request bodies are never among them.
LISTS = {
    "owned_rosters": ("rosters", "author_id", ["list_id"]),
    "joined_rosters": ("memberships", "user_id", ["list_id"]),
    "created_activities": ("activities", "author_id", ["checkin_id"]),
    "records": ("records", "user_id", ["checkin_id", "is_checked", "check_time"]),
    "statistics": ("period_stats", "user_id", ["checkin_id", "period_type", "period_start", "period_end", "checkin_count", "last_checkin_time"]),
    "attempts": ("attempts", "user_id", ["attempt_id", "ts", "checkin_id", "way_id", "lat", "lng"]),
    "requests": ("change_requests", "user_id", ["request_id", "ts", "route"]),
}


def personal_data(tables: dict[str, DataFrame], user_id: int | None = None) -> DataFrame:
    """One row per person that any table names, with everything held about them; or for ``user_id`` only.

    All tables meet in one grouping by person, so each row is moved once.
    """
    parts = [tables["users"].select("user_id", "username", "email")]
    for name, (table, person, fields) in LISTS.items():
        shown = F.struct(*fields) if len(fields) > 1 else F.col(fields[0])
        parts.append(tables[table].select(F.col(person).alias("user_id"), shown.alias(name)))
    if user_id is not None:
        parts = [p.filter(F.col("user_id") == user_id) for p in parts]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).filter(F.col("user_id").isNotNull())
    lists = [F.array_sort(F.collect_set(name)).alias(name) for name in LISTS]
    return rows.groupBy("user_id").agg(F.max("username").alias("username"), F.max("email").alias("email"), *lists)
