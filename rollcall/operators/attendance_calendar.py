"""Who was due at each past occurrence of an activity, and who came."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.joins import broadcast_if_small
from rollcall.functions.schedule import ONE_OFF, RECURRING, one_off_end
from rollcall.operators.admission import SLOT, open_and_proven
from rollcall.operators.records import distinct_members


def past_occurrences(activities: DataFrame, as_of: Column) -> DataFrame:
    """(checkin_id, list_id, occurrence) for each occurrence that was over at ``as_of``.

    A one-off is over when its time has run out; a recurring activity has one
    occurrence on each day of its dates, over when the next day begins.
    """
    last = F.least("end_date", F.date_sub(F.to_date(as_of), 1))
    days = F.when(
        (F.col("type_id") == ONE_OFF) & (one_off_end() < as_of), F.array(F.to_date("start_time"))
    ).when(
        (F.col("type_id") == RECURRING) & F.col("end_date").isNotNull() & (F.col("start_date") <= last),
        F.sequence("start_date", last),
    )
    return activities.select("checkin_id", "list_id", F.explode(days).alias("occurrence"))


def roll_call(attempts: DataFrame, activities: DataFrame, memberships: DataFrame, users: DataFrame,
              as_of: Column) -> DataFrame:
    """One row per past occurrence and roster member: present with the time of the check-in, or absent.

    Filter the inputs to ask for one activity, user or roster.
    """
    due = distinct_members(memberships).join(broadcast_if_small(past_occurrences(activities, as_of)), "list_id")
    # Only members are due, so the join below also settles who may check in.
    came = (
        open_and_proven(attempts.filter(F.col("ts") < as_of), activities)
        .groupBy(*SLOT)
        .agg(F.min("ts").alias("check_time"))
    )
    names = users.select("user_id", "username")
    return (
        due.join(came, SLOT, "left")
        .join(names, "user_id", "left")
        .select(
            "checkin_id",
            "occurrence",
            "user_id",
            "list_id",
            "username",
            F.col("check_time").isNotNull().alias("present"),
            "check_time",
        )
    )
