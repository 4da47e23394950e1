"""Activities published, deleted and refreshed: reports and every snapshot, on rows made up for the test."""

from __future__ import annotations

import json

from rollcall.plans import checkins, maintenance
from rollcall.plans.admission_jobs import checkin_admission_run
from tests.builders import attempt, d, one_off, recurring, ts, write_tables


def bodies(route: str, *requests: dict) -> list[dict]:
    return [dict(request_id=k, ts=ts("2026-01-05 12:00:00"), route=route, user_id=1, body=json.dumps(r)) for k, r in enumerate(requests, 1)]


def test_status_refresh(spark, out_dir):
    data = write_tables(spark, {"activities": [
        one_off(1, 1, "2026-01-05 08:00:00", 60, status=0), one_off(2, 1, "2026-01-05 07:59:59", 60), one_off(3, 1, "2026-01-05 09:00:00", 60),
        recurring(4, 1, "2026-01-05", "2026-01-06", 32_401, status=0), recurring(5, 1, "2026-01-01", "2026-01-05", 40_000),
        one_off(6, 1, "2026-01-05 08:00:00", 60, status=None), recurring(7, 1, "2026-01-01", "2026-01-09", 32_400, status=0),
    ]})
    changed = {tuple(r) for r in maintenance.status_refresh_run(spark, data, "2026-01-05 09:00:00", out_dir + "/run").collect()}
    assert changed == {(1, 0, 1), (2, 1, 0), (4, 0, 1), (5, 1, 0), (6, None, 1)}
    stored = {r.checkin_id: r.status for r in spark.read.parquet(out_dir + "/run/activities").collect()}
    assert stored == {1: 1, 2: 0, 3: 1, 4: 1, 5: 0, 6: 1, 7: 0}


def test_each_rule_of_activities(spark):
    good_once, good_daily = one_off(1, 1, "2026-01-05 08:00:00", 60, code=""), recurring(2, 1, "2026-01-05", "2026-01-05", 0)
    broken = {
        "unknown_type": good_once | dict(type_id=3),
        "unknown_way": good_once | dict(way_id=4),
        "one_off_fields": good_once | dict(end_date=d("2026-01-05")),
        "recurring_fields": good_daily | dict(daily_deadline_s=None),
        "code_missing": good_once | dict(code=None),
        "position_missing": good_daily | dict(way_id=3, latitude=0.0, longitude=0.0),
        "date_order": good_daily | dict(start_date=d("2026-01-06")),
        "duration": good_once | dict(duration_minutes=0),
    }
    rows = [good_once, good_daily] + [row | dict(checkin_id=k) for k, row in enumerate(broken.values(), 10)]
    found = {tuple(r) for r in maintenance.validate_activities(spark, write_tables(spark, {"activities": rows})).collect()}
    assert found == {(k, rule) for k, rule in enumerate(broken, 10)}


def test_records_as_of_an_instant(spark, out_dir):
    data = write_tables(spark, {
        "memberships": [dict(list_id=1, user_id=u) for u in (1, 2, 3, 3)],
        "activities": [recurring(1, 1, "2026-01-01", "2026-02-01", 40_000, way_id=1, code="a"), one_off(2, 1, "2026-01-04 23:50:00", 20, code="a")],
        "attempts": [
            attempt(1, 1, 1, "2026-01-04 08:00:00", 1, code="a"),  # yesterday's occurrence
            attempt(2, 1, 2, "2026-01-05 08:00:00", 1, code="a"), attempt(3, 1, 2, "2026-01-05 07:00:00", 1, "2026-01-05 12:00:00", code="a"),
            attempt(4, 2, 3, "2026-01-05 00:05:00", 1, code="a"),  # past midnight, the same occurrence
            attempt(5, 2, 1, "2026-01-05 00:05:00", 1, code="b"),
        ],
    })
    found = {(r.checkin_id, r.user_id): r.check_time for r in checkins.apply_attendance(spark, data, "2026-01-05 09:00:00").collect()}
    assert found == {(1, 1): None, (1, 2): ts("2026-01-05 08:00:00"), (1, 3): None, (2, 1): None, (2, 2): None, (2, 3): ts("2026-01-05 00:05:00")}
    assert {r.is_checked for r in checkins.seed_records(spark, data).collect()} == {0} and checkins.seed_records(spark, data).count() == 6
    verdicts = {r.attempt_id: r.verdict for r in checkin_admission_run(spark, data, "2026-01-05 12:00:00", out_dir + "/run").collect()}
    assert verdicts == {1: "accepted", 2: "duplicate", 3: "accepted", 4: "accepted", 5: "bad_code"}
