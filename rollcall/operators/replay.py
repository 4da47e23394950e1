"""Check-ins judged by a membership that changes.

A user may leave a roster and come back. Removal drops the member's records, so
whoever returns starts clean and may check in again to the same occurrence, and
nobody can check in while away. Of all that happened to a pair of roster and
user, only one instant decides what still counts at the end: when its present
stay began. Attempts before it were made in an earlier stay, which the removal
wiped out, or while away. So the changes of a pair shrink to one row, and the
attempts are joined with it by key, however often the pair changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.joins import broadcast_if_small
from rollcall.functions.ordering import order_key
from rollcall.functions.schedule import current_occurrence
from rollcall.operators.admission import open_and_proven, slot_holders
from rollcall.operators.records import member_records


def present_stays(decided: DataFrame, memberships: DataFrame) -> DataFrame:
    """(list_id, user_id, since) of every member after the ``decided`` roster requests.

    ``since`` is the time of the request that began the present stay, or null for
    members from the beginning who were never removed.
    """
    pair = ["list_id", "user_id"]
    changed = (
        decided.filter(F.col("verdict").isin("added", "removed"))
        .groupBy("list_id", F.col("member_id").alias("user_id"))
        .agg(F.max_by(F.when(F.col("verdict") == "added", F.col("ts")), order_key("ts", "request_id")).alias("since"))
    )
    untouched = memberships.select(*pair).distinct().join(changed, pair, "left_anti")
    return changed.filter(F.col("since").isNotNull()).unionByName(
        untouched.withColumn("since", F.lit(None).cast("timestamp_ntz"))
    )


def attendance_of_stays(attempts: DataFrame, activities: DataFrame, stays: DataFrame) -> DataFrame:
    """The attendance log of the present ``stays``: the first valid attempt of each slot since the stay began.

    A request comes before attempts of the same second.
    """
    members = stays.withColumnRenamed("list_id", "a_list_id")
    return slot_holders(
        open_and_proven(attempts, activities)
        .join(members, ["a_list_id", "user_id"])
        .filter(F.col("since").isNull() | (F.col("ts") >= F.col("since")))
    )


def records_of_stays(attendance: DataFrame, activities: DataFrame, stays: DataFrame, as_of: Column) -> DataFrame:
    """Every member's record of every activity at ``as_of``, from the attendance of the present ``stays``."""
    current = broadcast_if_small(activities.select("checkin_id", current_occurrence(as_of).alias("occurrence")))
    checked = attendance.join(current, ["checkin_id", "occurrence"]).select("checkin_id", "user_id", "check_time")
    return member_records(activities, stays, checked)
