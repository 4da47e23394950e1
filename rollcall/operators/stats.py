"""Period statistics of recurring activities: day, week, month and year.

Statistics count accepted check-ins per (activity, user, period) with the
latest check-in time; absentees produce no row. The attempt table is
aggregated once, to days; weeks, months and years are rolled up from the
day rows, which are far fewer than attempts. Storing is an upsert: new rows
replace stored rows with the same key, all other stored rows stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.calendar import GRAINS, period_end, period_start
from rollcall.functions.schedule import RECURRING
from rollcall.operators.admission import ACCEPTED
from rollcall.sources.sinks import shared_root

STATS_COLS = [
    "checkin_id", "user_id", "period_type", "period_start", "period_end", "checkin_count", "last_checkin_time",
]
STATS_KEY = ["checkin_id", "user_id", "period_type", "period_start"]


def accepted_recurring(verdicts: DataFrame) -> DataFrame:
    """Accepted verdicts of recurring activities: (checkin_id, user_id, day, ts)."""
    return verdicts.filter((F.col("verdict") == ACCEPTED) & (F.col("type_id") == RECURRING)).select(
        "checkin_id", "user_id", F.to_date("ts").alias("day"), "ts"
    )


def daily_counts(accepted: DataFrame) -> DataFrame:
    """(checkin_id, user_id, day, checkin_count, last_checkin_time)."""
    return accepted.groupBy("checkin_id", "user_id", "day").agg(
        F.count(F.lit(1)).alias("checkin_count"), F.max("ts").alias("last_checkin_time")
    )


def roll_up(daily: DataFrame, *grains: str) -> DataFrame:
    """Statistics rows of the ``grains`` from daily counts.

    Several grains are summed by one aggregate on the key of the stored rows, so
    that they can be matched with stored rows without another shuffle.
    """
    rows = reduce(DataFrame.unionByName, [
        daily.select(
            "checkin_id",
            "user_id",
            F.lit(g).alias("period_type"),
            period_start(F.col("day"), g).alias("period_start"),
            "checkin_count",
            "last_checkin_time",
        )
        for g in grains
    ])
    if grains != ("day",):
        rows = rows.groupBy(*STATS_KEY).agg(
            F.sum("checkin_count").alias("checkin_count"), F.max("last_checkin_time").alias("last_checkin_time")
        )
    end = F.coalesce(*[F.when(F.col("period_type") == g, period_end(F.col("period_start"), g)) for g in grains])
    return rows.withColumn("period_end", end).select(*STATS_COLS)


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed under ``spark.checkpoint.dir``, cutting its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def period_stats(verdicts: DataFrame, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Statistics rows of the given grains from verdicts.

    With several grains the day rows (far fewer than attempts) are computed
    once and checkpointed, and every grain rolls up from them. All days of a
    person and activity are in one part of the checkpoint, so that weeks and
    longer periods are summed before they move.
    """
    accepted = accepted_recurring(verdicts)
    if len(grains) == 1:
        return roll_up(daily_counts(accepted), *grains)
    # A slot is accepted once, so there is nothing to sum before this shuffle.
    daily = daily_counts(accepted.repartition("checkin_id", "user_id"))
    return roll_up(materialized(daily), *grains)


def upsert_stats(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Replace stored rows whose key has a new row; keep all others."""
    kept = stored.select(*STATS_COLS).join(new.select(*STATS_KEY), STATS_KEY, "left_anti")
    return kept.select(*STATS_COLS).unionByName(new.select(*STATS_COLS))


def stats_drift(stored: DataFrame, fresh: DataFrame, grains: tuple[str, ...] = ("day", "week", "month")) -> DataFrame:
    """Keys missing from, extra in, or stale in the stored statistics."""
    s = stored.filter(F.col("period_type").isin(*grains)).select(
        *STATS_KEY,
        F.col("period_end").alias("s_end"),
        F.col("checkin_count").alias("stored_count"),
        F.col("last_checkin_time").alias("s_last"),
        F.lit(True).alias("s_here"),
    )
    f = fresh.filter(F.col("period_type").isin(*grains)).select(
        *STATS_KEY,
        F.col("period_end").alias("f_end"),
        F.col("checkin_count").alias("fresh_count"),
        F.col("last_checkin_time").alias("f_last"),
        F.lit(True).alias("f_here"),
    )
    both = s.join(f, STATS_KEY, "full_outer")
    same = (
        F.col("stored_count").eqNullSafe(F.col("fresh_count"))
        & F.col("s_end").eqNullSafe(F.col("f_end"))
        & F.col("s_last").eqNullSafe(F.col("f_last"))
    )
    drift = (
        F.when(F.col("s_here").isNull(), F.lit("missing"))
        .when(F.col("f_here").isNull(), F.lit("extra"))
        .when(~same, F.lit("stale"))
    )
    return both.withColumn("drift", drift).filter(F.col("drift").isNotNull()).select(
        *STATS_KEY, "drift", "stored_count", "fresh_count"
    ).select("checkin_id", "user_id", "period_type", "period_start", "drift", "stored_count", "fresh_count")
