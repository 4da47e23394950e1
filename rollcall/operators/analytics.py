"""Attendance analytics built on verdicts and rosters.

None of these builds the activity x member x day fan-out unless it is the
result: expected slots are computed from roster sizes and per-week day
counts, absence runs from the gaps between attended days, distinct counts
from mergeable sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.joins import broadcast_if_small
from rollcall.functions.schedule import ONE_OFF, RECURRING
from rollcall.operators.admission import ACCEPTED
from rollcall.operators.records import distinct_members, roster_sizes

# Size of the distinct-count sketch (DataSketches HLL, 2^16 registers): about
# 0.4% relative error, so a 3% miss is some seven standard deviations away.
# Small sets are held as exact coupon lists before the sketch switches mode.
HLL_LG_K = 16
# Groups whose estimate is below this are counted exactly.
EXACT_BELOW = 200
# Rank accuracy of approximate percentiles: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10000


def _accepted(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(F.col("verdict") == ACCEPTED)


def _valid_recurring(activities: DataFrame) -> DataFrame:
    return activities.filter(
        (F.col("type_id") == RECURRING)
        & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("start_date") <= F.col("end_date"))
    )


def attendance_rate_by_roster_week(verdicts: DataFrame, activities: DataFrame, memberships: DataFrame) -> DataFrame:
    """Per roster and Monday week: expected recurring slots, attended slots and the rate."""
    acts = _valid_recurring(activities).select("checkin_id", "list_id", "start_date", "end_date")
    weeks = acts.select(
        "checkin_id",
        "list_id",
        "start_date",
        "end_date",
        F.explode(
            F.sequence(F.trunc("start_date", "week"), F.trunc("end_date", "week"), F.expr("INTERVAL 7 DAYS"))
        ).alias("week_start"),
    ).withColumn(
        "days",
        F.datediff(F.least(F.col("end_date"), F.date_add("week_start", 6)), F.greatest("start_date", "week_start"))
        + 1,
    )
    expected = (
        weeks.join(roster_sizes(memberships), "list_id")
        .groupBy("list_id", "week_start")
        .agg(F.sum(F.col("days") * F.col("members")).cast("bigint").alias("expected"))
        .filter(F.col("expected") > 0)
    )
    attended = (
        _accepted(verdicts)
        .join(broadcast_if_small(acts.select("checkin_id")), "checkin_id", "left_semi")
        .groupBy("list_id", F.trunc(F.to_date("ts"), "week").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("attended"))
    )
    return (
        expected.join(attended, ["list_id", "week_start"], "left")
        .select(
            "list_id",
            "week_start",
            "expected",
            F.coalesce(F.col("attended"), F.lit(0).cast("bigint")).alias("attended"),
        )
        .withColumn("rate", F.col("attended").cast("double") / F.col("expected").cast("double"))
    )


def absence_streaks(verdicts: DataFrame, activities: DataFrame, memberships: DataFrame, as_of: Column) -> DataFrame:
    """Per recurring activity and member: days, attended days, longest and current absence run.

    Days run from ``start_date`` to the earlier of ``end_date`` and the day
    before ``as_of``. Runs are read off the gaps between consecutive attended
    days, so only attended days are materialised.
    """
    acts = (
        activities.filter(
            (F.col("type_id") == RECURRING) & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
        )
        .select(
            "checkin_id",
            "list_id",
            "start_date",
            F.least(F.col("end_date"), F.date_sub(F.to_date(as_of), 1)).alias("last_day"),
        )
        .filter(F.col("start_date") <= F.col("last_day"))
    )
    acts_b = broadcast_if_small(acts)
    attended = (
        _accepted(verdicts)
        .select("checkin_id", "user_id", F.to_date("ts").alias("day"))
        .join(acts_b, "checkin_id")
        .filter((F.col("day") >= F.col("start_date")) & (F.col("day") <= F.col("last_day")))
        .select("checkin_id", "user_id", "day", "start_date")
        .dropDuplicates(["checkin_id", "user_id", "day"])
    )
    w = Window.partitionBy("checkin_id", "user_id").orderBy("day")
    gaps = attended.withColumn(
        "gap", F.datediff("day", F.coalesce(F.date_add(F.lag("day").over(w), 1), F.col("start_date")))
    )
    per_pair = gaps.groupBy("checkin_id", "user_id").agg(
        F.count(F.lit(1)).alias("attended_days"), F.max("gap").alias("max_gap"), F.max("day").alias("last_seen")
    )
    pairs = distinct_members(memberships).join(acts_b, "list_id")
    days = (F.datediff("last_day", "start_date") + 1).cast("bigint")
    tail = F.datediff("last_day", "last_seen").cast("bigint")
    return pairs.join(per_pair, ["checkin_id", "user_id"], "left").select(
        "checkin_id",
        "user_id",
        days.alias("days"),
        F.coalesce(F.col("attended_days"), F.lit(0).cast("bigint")).alias("attended_days"),
        F.when(F.col("last_seen").isNull(), days)
        .otherwise(F.greatest(F.col("max_gap").cast("bigint"), tail))
        .alias("longest_absence"),
        F.when(F.col("last_seen").isNull(), days).otherwise(tail).alias("current_absence"),
    )


def verdict_summary_daily(verdicts: DataFrame) -> DataFrame:
    """Per day of ``ts``, attempt method and verdict: the number of attempts."""
    return verdicts.groupBy(F.to_date("ts").alias("day"), "way_id", "verdict").agg(
        F.count(F.lit(1)).alias("attempts")
    )


def _one_off_delays(verdicts: DataFrame, activities: DataFrame) -> DataFrame:
    starts = broadcast_if_small(
        activities.filter(F.col("type_id") == ONE_OFF).select("checkin_id", "list_id", "start_time")
    )
    return (
        _accepted(verdicts)
        .select("checkin_id", "ts")
        .join(starts, "checkin_id")
        .withColumn("delay", F.timestamp_diff("SECOND", F.col("start_time"), F.col("ts")))
    )


def punctuality_by_activity(verdicts: DataFrame, activities: DataFrame, memberships: DataFrame) -> DataFrame:
    """Per one-off activity with accepted check-ins: count, mean and longest delay, share of members."""
    per = _one_off_delays(verdicts, activities).groupBy("checkin_id", "list_id").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.avg(F.col("delay").cast("double")).alias("avg_delay_s"),
        F.max("delay").alias("max_delay_s"),
    )
    members = F.coalesce(F.col("members"), F.lit(0).cast("bigint"))
    return per.join(roster_sizes(memberships), "list_id", "left").select(
        "checkin_id",
        "accepted",
        members.alias("members"),
        "avg_delay_s",
        "max_delay_s",
        F.when(members > 0, F.col("accepted").cast("double") / members.cast("double")).alias("share"),
    )


def approx_checkin_delay_quantiles(verdicts: DataFrame, activities: DataFrame) -> DataFrame:
    """Per one-off activity: exact n and approximate median and 90th percentile delay."""
    return (
        _one_off_delays(verdicts, activities)
        .groupBy("checkin_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("delay", [0.5, 0.9], PERCENTILE_ACCURACY).alias("q"),
        )
        .select("checkin_id", "n", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"))
    )


def geofence_failure_report(checks: DataFrame) -> DataFrame:
    """Per position activity: attempts, outside, without position, worst miss, and the radius."""
    outside = ~F.col("inside")
    return checks.groupBy("checkin_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(outside, F.lit(1))).alias("outside"),
        F.count(F.when(F.col("distance_m").isNull(), F.lit(1))).alias("no_position"),
        F.max(F.when(outside, F.col("distance_m"))).alias("max_outside_m"),
        F.first("radius").alias("radius"),
    )


def user_engagement_summary(users, memberships, records, verdicts) -> DataFrame:
    """Per user: rosters, enrolled records, attempts, accepted, first and last attempt."""
    rosters = distinct_members(memberships).groupBy("user_id").agg(F.count(F.lit(1)).alias("rosters"))
    enrolled = records.groupBy("user_id").agg(F.count(F.lit(1)).alias("enrolled"))
    tries = verdicts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("verdict") == ACCEPTED, F.lit(1))).alias("accepted"),
        F.min("ts").alias("first_attempt"),
        F.max("ts").alias("last_attempt"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        users.select("user_id")
        .join(rosters, "user_id", "left")
        .join(enrolled, "user_id", "left")
        .join(tries, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("rosters", zero).alias("rosters"),
            F.coalesce("enrolled", zero).alias("enrolled"),
            F.coalesce("attempts", zero).alias("attempts"),
            F.coalesce("accepted", zero).alias("accepted"),
            "first_attempt",
            "last_attempt",
        )
    )


def roster_overlap(memberships: DataFrame, min_shared: int = 5) -> DataFrame:
    """Pairs of rosters sharing at least ``min_shared`` members, with the Jaccard similarity.

    Co-membership is counted by an equi-join of memberships with itself on
    ``user_id``; each map task pre-aggregates its pairs before the shuffle,
    so the shuffle carries distinct roster pairs per task, not one row per
    shared member. Adaptive execution splits a user key that is too hot.
    """
    m = distinct_members(memberships)
    a = m.select(F.col("list_id").alias("list_a"), "user_id")
    b = m.select(F.col("list_id").alias("list_b"), "user_id")
    shared = (
        a.join(b, "user_id")
        .filter(F.col("list_a") < F.col("list_b"))
        .groupBy("list_a", "list_b")
        .agg(F.count(F.lit(1)).alias("shared"))
        .filter(F.col("shared") >= int(min_shared))
    )
    sizes = roster_sizes(memberships)
    sa = sizes.select(F.col("list_id").alias("list_a"), F.col("members").alias("size_a"))
    sb = sizes.select(F.col("list_id").alias("list_b"), F.col("members").alias("size_b"))
    return (
        shared.join(sa, "list_a")
        .join(sb, "list_b")
        .select(
            "list_a",
            "list_b",
            "shared",
            (F.col("shared").cast("double") / (F.col("size_a") + F.col("size_b") - F.col("shared")).cast("double"))
            .alias("jaccard"),
        )
    )


def busiest_slots(verdicts: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` (activity, occurrence) pairs with the most accepted check-ins."""
    counts = _accepted(verdicts).groupBy("checkin_id", "occurrence").agg(F.count(F.lit(1)).alias("checked"))
    order = [F.col("checked").desc(), F.col("checkin_id").asc(), F.col("occurrence").asc()]
    best = counts.orderBy(*order).limit(int(top))
    # The window runs over at most ``top`` rows, after the global top-k.
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "checkin_id", "occurrence", "checked"
    )


def approx_distinct_daily_users(attempts: DataFrame) -> DataFrame:
    """Per day and method: distinct users who tried, by sketch; exact where it is small.

    The sketch (DataSketches HyperLogLog) merges map-side, so cost does not
    grow with the number of users. Groups estimated below ``EXACT_BELOW``
    are then counted exactly from their own rows only.
    """
    keyed = attempts.select(F.to_date("ts").alias("day"), "way_id", "user_id")
    # One row per (day, method): materialised once, so the size check and the
    # exact pass below do not recompute the sketches.
    est = keyed.groupBy("day", "way_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).alias("estimate")
    ).checkpoint(eager=True)
    small = broadcast_if_small(est.filter(F.col("estimate") < EXACT_BELOW).select("day", "way_id"))
    exact = (
        keyed.join(small, ["day", "way_id"], "left_semi")
        .dropDuplicates()
        .groupBy("day", "way_id")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return est.join(exact, ["day", "way_id"], "left").select(
        "day", "way_id", F.coalesce(F.col("exact"), F.col("estimate")).alias("users_estimate")
    )


def method_funnel_weekly(verdicts: DataFrame) -> DataFrame:
    """Per Monday week of ``ts`` and attempt method: where attempts end on the admission ladder.

    Counts attempts, accepted ones and each rejection rung (unknown activity,
    closed, failed proof, not a member, duplicate), and the acceptance rate.
    """
    v = F.col("verdict")
    proof = v.isin("bad_code", "token_expired", "out_of_range", "bad_method")

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return (
        verdicts.groupBy(F.trunc(F.to_date("ts"), "week").alias("week_start"), "way_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            n(v == ACCEPTED).alias("accepted"),
            n(v == "unknown_activity").alias("unknown_activity"),
            n(v == "closed").alias("closed"),
            n(proof).alias("failed_proof"),
            n(v == "not_member").alias("not_member"),
            n(v == "duplicate").alias("duplicate"),
        )
        .withColumn("acceptance_rate", F.col("accepted").cast("double") / F.col("attempts").cast("double"))
    )
