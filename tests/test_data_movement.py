"""How often the rows of large tables move between tasks."""

from __future__ import annotations

import os

import pytest

from rollcall.functions.schedule import ts_lit
from rollcall.operators import admission, attendance_calendar, ingest, stats
from rollcall.plans import statistics
from rollcall.sources.tables import Tables
from rollcall.streaming import admission as sa


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def large(spark):
    """Plans as for tables that are too large to broadcast without a hint."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_first_batch_moves_attempts_once(spark, small_dir, large):
    t = Tables(spark, small_dir)
    plan = _plan(sa.judge_batch(t.attempts, t.activities, t.memberships))
    # One is for the attempts, one for the memberships.
    assert plan.count("Exchange hashpartitioning") == 2


def test_live_verdict_counts_need_no_ids(spark, out_dir):
    log = spark.read.schema(sa.VERDICT_LOG).parquet(out_dir)
    touched = log.select(sa.verdict_window().start.alias("window_start"), "day")
    assert "attempt_id" not in _plan(sa.count_verdicts(log, touched))


def test_live_head_counts_need_no_ids(spark, out_dir):
    log = spark.read.schema(sa.ATTENDANCE_LOG).parquet(out_dir)
    assert "user_id" not in _plan(sa.count_heads(log, log.select("checkin_id", "occurrence")))


def test_daily_ingestion_moves_attempts_once_to_settle_slots(spark, small_dir, large):
    t = Tables(spark, small_dir)
    plan = _plan(ingest.settle_slots(ingest.screen_arrivals(t.attempts, t.activities, t.memberships)))
    assert plan.count("Exchange hashpartitioning") == 2


def test_judging_moves_attempts_once(spark, small_dir, large):
    t = Tables(spark, small_dir)
    plan = _plan(admission.judge_attempts(t.attempts, t.activities, t.memberships))
    assert plan.count("Exchange hashpartitioning") == 2


def test_statistics_move_no_refused_attempts(spark, small_dir, large):
    plan = _plan(statistics.stats_daily(spark, small_dir))
    assert admission.NOT_MEMBER in plan and admission.OUT_OF_RANGE not in plan


def test_fresh_statistics_move_once_to_meet_stored_ones(spark, small_dir, large):
    t = Tables(spark, small_dir)
    verdicts = admission.judge_attempts(t.attempts, t.activities, t.memberships)
    plan = _plan(stats.stats_drift(t.period_stats, stats.period_stats(verdicts, ("day", "week", "month"))))
    # One is for all fresh rows, one for the stored rows.
    assert plan.count("Exchange hashpartitioning") == 2
