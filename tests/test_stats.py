"""Statistics grains, their laws, the upsert, and the approximate queries' guarantees."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from rollcall.plans import analytics, statistics
from rollcall.sources.tables import Tables
from tests.builders import attempt, recurring, write_tables


def test_week_and_month_boundaries(spark):
    acts = [recurring(1, 10, "2024-01-01", "2024-03-31", 86399, way_id=1, code="C")]
    atts = [
        attempt(1, 1, 5, "2024-01-07 10:00:00", 1, code="C"),   # a Sunday
        attempt(2, 1, 5, "2024-01-08 10:00:00", 1, code="C"),   # the next Monday
        attempt(3, 1, 5, "2024-02-29 10:00:00", 1, code="C"),   # leap day
    ]
    data = write_tables(spark, {"activities": acts, "attempts": atts, "memberships": [dict(list_id=10, user_id=5)]})
    weeks = {(r["period_start"], r["period_end"]) for r in statistics.stats_weekly(spark, data).collect()}
    assert weeks == {(dt.date(2024, 1, 1), dt.date(2024, 1, 7)), (dt.date(2024, 1, 8), dt.date(2024, 1, 14)),
                     (dt.date(2024, 2, 26), dt.date(2024, 3, 3))}
    months = {r["period_start"]: r["period_end"] for r in statistics.stats_monthly(spark, data).collect()}
    assert months[dt.date(2024, 2, 1)] == dt.date(2024, 2, 29)
    years = statistics.stats_yearly(spark, data).collect()
    assert [(r["period_start"], r["period_end"], r["checkin_count"]) for r in years] == [
        (dt.date(2024, 1, 1), dt.date(2024, 12, 31), 3)
    ]


def test_grains_reconcile(spark, sf_dir):
    full = statistics.stats_full_rebuild(spark, sf_dir)
    sums = full.groupBy("checkin_id", "user_id").pivot("period_type", ["day", "week", "month", "year"]).agg(
        F.sum("checkin_count")
    )
    bad = sums.filter(~((F.col("day") == F.col("week")) & (F.col("week") == F.col("month"))
                        & (F.col("month") == F.col("year"))))
    assert bad.count() == 0


def test_drift_of_repeated_and_incomplete_rows(spark):
    days = {k: dt.date(2024, 1, k) for k in (1, 2, 7, 8, 14, 31)}
    came = {k: dt.datetime(2024, 1, k, 9) for k in (1, 2, 8)}

    def row(user, kind, start, end, count, last):
        return dict(checkin_id=1, user_id=user, period_type=kind, period_start=days.get(start), period_end=days[end], checkin_count=count,
                    last_checkin_time=came.get(last))

    right, stale = row(5, "day", 1, 1, 1, 1), row(5, "week", 1, 7, 1, 1)
    data = write_tables(spark, {
        "activities": [recurring(1, 10, "2024-01-01", "2024-03-31", 86399, way_id=1, code="C")] * 2,
        "attempts": [attempt(k, 1, 5, f"2024-01-0{k} 09:00:00", 1, code="C") for k in came],
        "memberships": [dict(list_id=10, user_id=5)],
        "period_stats": [right, right, stale, stale, row(5, "day", 2, 2, 1, None), row(None, "day", 8, 8, 1, 8), row(5, "day", None, 8, 0, 8),
                         row(5, "year", 1, 31, 9, 1)],
    })
    found = [tuple(r)[1:] for r in statistics.stats_drift(spark, data).collect()]
    assert sorted(found, key=str) == sorted([
        (5, "week", days[1], "stale", 1, 2), (5, "week", days[1], "stale", 1, 2), (5, "day", days[2], "stale", 1, 1),
        (None, "day", days[8], "extra", 1, None), (5, "day", None, "extra", 0, None),
        (5, "day", days[8], "missing", None, 1), (5, "week", days[8], "missing", None, 1), (5, "month", days[1], "missing", None, 3),
    ], key=str)


def test_nightly_upsert_is_idempotent(spark, sf_dir, out_dir):
    import os
    import shutil

    first = statistics.nightly_stats_run(spark, sf_dir, out_dir=os.path.join(out_dir, "a"))
    # Rerun with the output as the stored statistics.
    second_dir = os.path.join(out_dir, "data")
    os.makedirs(second_dir)
    for name in ("attempts", "activities", "memberships"):
        os.symlink(os.path.join(sf_dir, f"{name}.parquet"), os.path.join(second_dir, f"{name}.parquet"))
    first.write.parquet(os.path.join(second_dir, "period_stats.parquet"))
    second = statistics.nightly_stats_run(spark, second_dir, out_dir=os.path.join(out_dir, "b"))
    a = sorted(map(tuple, first.collect()), key=str)
    b = sorted(map(tuple, second.collect()), key=str)
    assert a == b
    shutil.rmtree(second_dir)


def test_approx_distinct_within_bounds(spark, sf_dir):
    est = {(r["day"], r["way_id"]): r["users_estimate"]
           for r in analytics.approx_distinct_daily_users(spark, sf_dir).collect()}
    att = Tables(spark, sf_dir).attempts
    exact = {(r[0], r[1]): r[2] for r in att.groupBy(F.to_date("ts"), "way_id").agg(F.countDistinct("user_id"))
             .collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert est[k] == n
        assert abs(est[k] - n) <= 0.03 * n


def test_delay_quantile_ranks(spark, sf_dir):
    from rollcall.operators import admission

    t = Tables(spark, sf_dir)
    q = {r["checkin_id"]: r for r in analytics.approx_checkin_delay_quantiles(spark, sf_dir).collect()}
    v = admission.judge_attempts(t.attempts, t.activities, t.memberships).filter("verdict = 'accepted'")
    delays = (
        v.join(t.activities.filter("type_id = 1").select("checkin_id", "start_time"), "checkin_id")
        .groupBy("checkin_id")
        .agg(F.sort_array(F.collect_list(F.timestamp_diff("SECOND", F.col("start_time"), F.col("ts")))).alias("d"))
        .collect()
    )
    assert len(delays) == len(q)
    for r in delays:
        d, n = r["d"], len(r["d"])
        got = q[r["checkin_id"]]
        assert got["n"] == n
        for qq, val in ((0.5, got["p50_s"]), (0.9, got["p90_s"])):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, x in enumerate(d) if x == val]
            slack = max(1, 0.01 * n)
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack
