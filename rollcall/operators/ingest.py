"""Verdicts kept up to date as attempts arrive day by day, without judging the past again.

Everything in the ladder but the last rung depends on the attempt alone. On the
last rung, the earliest valid attempt of a slot is accepted, so all that the days
before have to pass on is who holds each slot: the attendance log. New arrivals can
change an earlier verdict in one way only: they bring an attempt that was made
before the one that holds the slot. That one becomes a duplicate.

The log is only ever added to. Of several holders of a slot, the earliest counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.admission import ACCEPTED, DUPLICATE, SLOT, screen_attempts


def screen_arrivals(attempts: DataFrame, activities: DataFrame, memberships: DataFrame) -> DataFrame:
    """Distinct attempts with their ``arrival_date`` and the verdict of every rung but the last (null if they passed)."""
    return screen_attempts(attempts, activities, memberships).distinct().withColumn("arrival_date", F.to_date("received_at"))


def settle_slots(screened: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """``screened`` with the last rung decided, as of the end of the day on which each attempt arrived.

    ``held`` is the attendance log of the days before, if there are any. Several
    days may be given at once. An accepted attempt also names the one that held
    its slot until that day (``replaced``, or null).
    """
    first = F.when(F.col("verdict").isNull(), F.struct("ts", "attempt_id"))
    rows = screened.withColumn("_held", F.lit(None).cast("struct<ts: timestamp_ntz, attempt_id: bigint>"))
    if held is not None:
        holder = held.groupBy(*SLOT).agg(F.min(F.struct(F.col("check_time").alias("ts"), "attempt_id")).alias("_held"))
        rows = screened.join(holder, SLOT, "left")
    # An activity has one roster: attempts that were brought together by roster and user stay where they are.
    days = Window.partitionBy("list_id", "user_id", "checkin_id", "occurrence").orderBy(F.unix_date("arrival_date").cast("bigint"))
    won = F.col("_first") == F.least("_best", "_held")
    return (
        rows.withColumn("_first", first)
        .withColumn("_best", F.min("_first").over(days.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_until", F.min("_first").over(days.rangeBetween(Window.unboundedPreceding, -1)))
        .withColumn("replaced", F.when(won, F.least("_until", "_held")["attempt_id"]))
        .withColumn("verdict", F.coalesce("verdict", F.when(won, F.lit(ACCEPTED)), F.lit(DUPLICATE)))
        .select(*screened.columns, "replaced")
    )


def new_holders(settled: DataFrame) -> DataFrame:
    """Who takes a slot on which day, and the attempt that held it until then; a row for each day on which the holder changes."""
    return settled.filter(F.col("verdict") == ACCEPTED).select(
        *SLOT, "arrival_date", F.col("ts").alias("check_time"), "attempt_id", "replaced"
    )


def corrections(holders: DataFrame) -> DataFrame:
    """The verdicts of earlier days that each day changes."""
    return holders.filter(F.col("replaced").isNotNull()).select(
        F.col("replaced").alias("attempt_id"),
        "checkin_id",
        "user_id",
        "arrival_date",
        F.lit(ACCEPTED).alias("old_verdict"),
        F.lit(DUPLICATE).alias("new_verdict"),
    )


def day_report(settled: DataFrame, attended: int) -> DataFrame:
    """Per arrival date: attempts, those accepted, earlier verdicts corrected, and all attended slots after the day.

    ``attended`` is their number before the first day.
    """
    # One row a day, so a single window holds them all.
    so_far = Window.partitionBy(F.lit(0)).orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        settled.groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("arrived"),
            F.count_if(F.col("verdict") == ACCEPTED).alias("accepted"),
            F.count("replaced").alias("corrected"),
        )
        .withColumn("attended", F.sum(F.col("accepted") - F.col("corrected")).over(so_far) + F.lit(attended))
    )
