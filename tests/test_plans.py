"""Plan checks: no Python UDFs, no Cartesian products, no unbounded single-partition windows."""

from __future__ import annotations

import pytest

from rollcall.plans import analytics, checkins, reports, statistics
from rollcall.sources.tables import Tables

QUERIES = [
    checkins.admit_attempts, checkins.apply_attendance, checkins.headcount_as_of, reports.unchecked_members,
    reports.pending_activities, reports.checkin_history, statistics.stats_weekly, analytics.absence_streaks,
    analytics.attendance_rate_by_roster_week, analytics.roster_overlap, analytics.user_engagement_summary,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_plan_is_jvm_only_and_partitioned(spark, small_dir, fn):
    plan = _plan(fn(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan


def test_scans_are_pruned(spark, small_dir):
    plan = _plan(checkins.admit_attempts(spark, small_dir))
    # The activity side reads only the columns the ladder needs: never the long content text.
    assert "content" not in plan


def test_paging_limits_each_key_before_the_shuffle(spark, small_dir):
    plan = _plan(reports.unchecked_members(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_a_head_count_reads_todays_attempts_of_recurring_activities(spark, small_dir):
    plan = checkins.headcount_as_of(spark, small_dir, "2026-01-15 10:30:00")._jdf.queryExecution().optimizedPlan().toString()
    assert "ts#" in plan and ">= 2026-01-15 00:00:00" in plan


def test_nightly_statistics_read_no_attempts_before_their_periods(spark, small_dir):
    attempts = statistics.attempts_of_periods(Tables(spark, small_dir), "2026-01-15 00:05:00")
    assert "GreaterThanOrEqual(ts,2026-01-01T00:00)" in _plan(attempts)
