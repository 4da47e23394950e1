"""Member records: seeding, backfill, derivation from attendance, head counts.

A record is one (activity, roster member) pair with ``is_checked`` and
``check_time``. Records fan out as activities x roster size, and one campus
roster can hold a third of all users, so the fan-out is only built where the
result itself is that fan-out; counts are computed from per-roster and
per-activity aggregates instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.joins import broadcast_if_small
from rollcall.functions.schedule import ONE_OFF, RECURRING, midnight
from rollcall.operators.admission import accepted_slots

RECORD_COLS = ["checkin_id", "list_id", "user_id", "is_checked", "check_time"]


def distinct_members(memberships: DataFrame) -> DataFrame:
    """(list_id, user_id) pairs, repeated rows once."""
    return memberships.select("list_id", "user_id").dropDuplicates()


def roster_sizes(memberships: DataFrame) -> DataFrame:
    """(list_id, members): distinct members per roster."""
    return distinct_members(memberships).groupBy("list_id").agg(F.count(F.lit(1)).alias("members"))


def activity_members(activities: DataFrame, memberships: DataFrame) -> DataFrame:
    """(checkin_id, list_id, user_id) for every activity and distinct roster member.

    The activity side is small and broadcast after a size check; a hot roster
    then fans out inside the map tasks that scan its memberships.
    """
    act = broadcast_if_small(activities.select("checkin_id", "list_id"))
    return distinct_members(memberships).join(act, "list_id").select("checkin_id", "list_id", "user_id")


def seed_records(activities: DataFrame, memberships: DataFrame) -> DataFrame:
    """The unchecked record every member should have in every activity of their roster."""
    return activity_members(activities, memberships).select(
        "checkin_id",
        "list_id",
        "user_id",
        F.lit(0).alias("is_checked"),
        F.lit(None).cast("timestamp_ntz").alias("check_time"),
    )


def backfill_records(activities: DataFrame, memberships: DataFrame, records: DataFrame) -> DataFrame:
    """Seed rows whose (checkin_id, user_id) has no stored record."""
    have = records.select("checkin_id", "user_id")
    return seed_records(activities, memberships).join(have, ["checkin_id", "user_id"], "left_anti").select(*RECORD_COLS)


def accepted_as_of(attempts: DataFrame, activities: DataFrame, memberships: DataFrame, as_of: Column) -> DataFrame:
    """(checkin_id, user_id, check_time) of those checked in to the current occurrence at ``as_of``.

    Only attempts received by ``as_of`` count. The current occurrence of a recurring activity is that day, so its
    earlier attempts are left out as they are read; a one-off has a single occurrence.
    """
    known = attempts.filter((F.col("received_at") <= as_of) & (F.col("ts") <= as_of))
    recurring = activities.filter(F.col("type_id") == RECURRING)
    today = accepted_slots(known.filter(F.col("ts") >= midnight(F.to_date(as_of))), recurring, memberships)
    once = accepted_slots(known, activities.filter(F.col("type_id") == ONE_OFF), memberships)
    return today.unionByName(once).select("checkin_id", "user_id", "check_time")


def member_records(activities: DataFrame, memberships: DataFrame, checked: DataFrame) -> DataFrame:
    """A record for every activity and member; checked for those in ``checked`` (checkin_id, user_id, check_time)."""
    return (
        activity_members(activities, memberships)
        .join(checked.withColumn("hit", F.lit(True)), ["checkin_id", "user_id"], "left")
        .select(
            "checkin_id",
            "list_id",
            "user_id",
            F.when(F.col("hit"), F.lit(1)).otherwise(F.lit(0)).alias("is_checked"),
            "check_time",
        )
    )


def apply_attendance(attempts: DataFrame, activities: DataFrame, memberships: DataFrame, as_of: Column) -> DataFrame:
    """Every member record of every activity as of ``as_of``, derived from accepted attempts."""
    return member_records(activities, memberships, accepted_as_of(attempts, activities, memberships, as_of))


def headcount_as_of(attempts: DataFrame, activities: DataFrame, memberships: DataFrame, as_of: Column) -> DataFrame:
    """Per activity: roster members, members checked in to the current occurrence, and the rest.

    Equal to counting :func:`apply_attendance`, but computed from two
    aggregates (members per roster, accepted slots per activity) so the
    activity x member fan-out is never built.
    """
    sizes = roster_sizes(memberships)
    checked = (
        accepted_as_of(attempts, activities, memberships, as_of)
        .groupBy("checkin_id")
        .agg(F.count(F.lit(1)).alias("checked"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        activities.select("checkin_id", "list_id")
        .join(sizes, "list_id", "left")
        .join(checked, "checkin_id", "left")
        .select(
            "checkin_id",
            F.coalesce(F.col("members"), zero).alias("members"),
            F.coalesce(F.col("checked"), zero).alias("checked"),
        )
        .withColumn("unchecked", F.col("members") - F.col("checked"))
    )
