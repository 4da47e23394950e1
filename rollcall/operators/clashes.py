"""One-off activities that are open at the same time and share members.

Intervals are compared per member, so only activities that share one ever meet.
Those of at most a day are joined by (member, day): each is open on two days at
most, and a pair is taken on the day on which the later one starts. The few longer
ones are compared with all activities of their members. The members of each pair
are counted within each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.schedule import ONE_OFF, one_off_end
from rollcall.operators.admission import open_and_proven
from rollcall.operators.records import activity_members


def schedule_clashes(attempts: DataFrame, activities: DataFrame, memberships: DataFrame) -> DataFrame:
    """One row per pair of overlapping activities: their common time, shared members and those checked in to both."""
    planned = activities.filter(
        (F.col("type_id") == ONE_OFF) & F.col("start_time").isNotNull() & (F.col("duration_minutes") >= 0)
    )
    times = planned.select("checkin_id", F.col("start_time").alias("start"), one_off_end().alias("end"))
    attended = open_and_proven(attempts, planned).select("checkin_id", "user_id").distinct()
    visits = (
        activity_members(planned, memberships)
        .select("checkin_id", "user_id")
        .join(times, "checkin_id")
        .join(attended.withColumn("attended", F.lit(1)), ["checkin_id", "user_id"], "left")
        .withColumn("is_short", F.timestamp_diff("HOUR", F.col("start"), F.col("end")) < 24)
    )
    short = visits.filter("is_short").withColumn(
        "day", F.explode(F.sequence(F.to_date("start"), F.to_date("end")))
    )
    long = visits.filter("not is_short")
    a, b = F.col("a.checkin_id"), F.col("b.checkin_id")
    same_day = (
        short.alias("a")
        .join(short.alias("b"), ["user_id", "day"])
        .filter((a < b) & overlap() & (F.col("day") == F.to_date(later_start())))
    )
    with_long = (
        long.alias("a")
        .join(visits.alias("b"), "user_id")
        .filter((F.col("b.is_short") | (a < b)) & overlap())
    )
    pair = [
        F.least(a, b).alias("checkin_a"),
        F.greatest(a, b).alias("checkin_b"),
        later_start().alias("overlap_start"),
        F.least("a.end", "b.end").alias("overlap_end"),
        F.coalesce(F.col("a.attended") * F.col("b.attended"), F.lit(0)).alias("both"),
    ]
    return (
        same_day.select(*pair)
        .unionByName(with_long.select(*pair))
        .groupBy("checkin_a", "checkin_b", "overlap_start", "overlap_end")
        .agg(F.count(F.lit(1)).alias("members"), F.sum("both").alias("attended_both"))
    )


def overlap() -> Column:
    """Whether ``a`` and ``b`` have an instant in common, ends included."""
    return (F.col("a.start") <= F.col("b.end")) & (F.col("b.start") <= F.col("a.end"))


def later_start() -> Column:
    return F.greatest("a.start", "b.start")
