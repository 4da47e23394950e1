"""Roll calls, clashes of schedules, pages of long member lists, and loading under constraints."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from rollcall.plans import analytics, maintenance, reports
from tests.builders import attempt, d, one_off, recurring, ts, write_tables


@pytest.fixture(scope="module")
def clashing(spark):
    """Short, touching, day-long and month-long activities of rosters that share members."""
    rng = random.Random(5)
    start = dt.datetime(2026, 1, 1)
    activities = [
        one_off(k, rng.randrange(6), str(start + dt.timedelta(minutes=30 * rng.randrange(300))),
                rng.choice([0, 30, 30, 60, 90, 1440, 1441, 40_000]), code="a")
        for k in range(1, 60)
    ]
    activities += [one_off(100, 1, "2026-01-02 00:00:00", None), one_off(101, 1, "2026-01-02 00:00:00", -5)]
    activities += [one_off(102, 1, "2026-01-02 00:00:00", 60, start_time=None), recurring(103, 1, "2026-01-01", "2026-02-01", 9)]
    members = {(rng.randrange(6), rng.randrange(12)) for _ in range(25)}
    tries = [attempt(k, a["checkin_id"], user, str(a["start_time"]), 1, code="a")
             for k, (a, user) in enumerate((a, u) for a in activities[:59] for u in range(12)) if rng.random() < 0.4]
    tables = {
        "activities": activities,
        "memberships": [dict(list_id=m, user_id=u) for m, u in sorted(members)] * 2,
        "attempts": tries,
    }
    return write_tables(spark, tables), tables, members


def test_clashes_equal_a_nested_loop(spark, clashing):
    data, tables, members = clashing
    came = {(a["checkin_id"], a["user_id"]) for a in tables["attempts"]}
    planned = [(a["checkin_id"], a["list_id"], a["start_time"], a["start_time"] + dt.timedelta(minutes=a["duration_minutes"]))
               for a in tables["activities"][:59]]
    expected = set()
    for a, list_a, start_a, end_a in planned:
        for b, list_b, start_b, end_b in planned:
            shared = {u for u in range(12) if (list_a, u) in members and (list_b, u) in members}
            if a < b and start_a <= end_b and start_b <= end_a and shared:
                both = sum((a, u) in came and (b, u) in came for u in shared)
                expected.add((a, b, max(start_a, start_b), min(end_a, end_b), len(shared), both))
    found = [tuple(r) for r in analytics.schedule_clashes(spark, data).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert any(start == end for _, _, start, end, _, _ in expected)


def test_roll_call(spark):
    data = write_tables(spark, {
        "users": [dict(user_id=1, username="ann")],
        "memberships": [dict(list_id=1, user_id=1), dict(list_id=1, user_id=1), dict(list_id=1, user_id=2), dict(list_id=2, user_id=1)],
        "activities": [
            recurring(10, 1, "2026-01-01", "2026-01-03", 40_000, way_id=1, code="a"),
            recurring(11, 2, "2026-01-09", "2026-02-01", 40_000, way_id=1, code="a"),
            recurring(12, 2, "2026-01-05", "2026-01-04", 40_000), recurring(13, 2, "2026-01-10", "2026-01-12", 40_000),
            one_off(20, 2, "2026-01-10 08:00:00", 10, code="a"), one_off(21, 2, "2026-01-10 08:00:01", 10, code="a"),
            one_off(22, 2, "2026-01-09 08:00:00", None),
        ],
        "attempts": [
            attempt(1, 10, 1, "2026-01-02 08:00:00", 1, code="a"), attempt(2, 10, 1, "2026-01-02 07:00:00", 1, code="a"),
            attempt(3, 10, 2, "2026-01-01 07:00:00", 1, code="b"), attempt(4, 20, 1, "2026-01-10 08:10:00", 1, code="a"),
            attempt(5, 20, 3, "2026-01-10 08:01:00", 1, code="a"),
        ],
    })
    as_of = "2026-01-10 08:10:01"
    rows = {tuple(r) for r in reports.roll_call(spark, data, as_of).collect()}
    present = {(10, d("2026-01-02"), 1): ts("2026-01-02 07:00:00"), (20, d("2026-01-10"), 1): ts("2026-01-10 08:10:00")}
    due = [(10, d(f"2026-01-0{k}"), user, 1) for k in (1, 2, 3) for user in (1, 2)] + [(11, d("2026-01-09"), 1, 2), (20, d("2026-01-10"), 1, 2)]
    assert rows == {(c, day, u, m, "ann" if u == 1 else None, (c, day, u) in present, present.get((c, day, u))) for c, day, u, m in due}
    for wanted in (dict(checkin_id=10), dict(user_id=2), dict(list_id=2), dict(checkin_id=10, user_id=1), dict(list_id=2, user_id=2), dict(checkin_id=99)):
        place = {"checkin_id": 0, "user_id": 2, "list_id": 3}
        expected = {r for r in rows if all(r[place[k]] == v for k, v in wanted.items())}
        assert {tuple(r) for r in reports.roll_call(spark, data, as_of, **wanted).collect()} == expected


def test_filters_of_a_roll_call_reach_the_scan(spark, small_dir):
    plan = reports.roll_call(spark, small_dir, checkin_id=7, user_id=8)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert scans and all("EqualTo(checkin_id,7)" in s or "EqualTo(user_id,8)" in s for s in scans)


def test_every_page_of_a_long_list(spark):
    n = 2503
    data = write_tables(spark, {
        "users": [dict(user_id=k, username=f"u{k}") for k in range(n)],
        "memberships": [dict(list_id=1, user_id=k) for k in range(n + 5)],
        "activities": [one_off(1, 1, "2026-01-01 08:00:00", 5, code="secret"), one_off(2, 9, "2026-01-01 08:00:00", 5)],
        "records": [dict(checkin_id=1, list_id=1, user_id=k, is_checked=int(k % 5 == 0)) for k in range(n)],
    })
    pages = {(r.checkin_id, r.page): r for r in reports.activity_detail_page(spark, data, size=4).collect()}
    absent = [k for k in range(n) if k % 5]
    assert set(pages) == {(1, k + 1) for k in range(-(-len(absent) // 4))} | {(2, 1)}
    last = pages[1, 500]
    assert [m.user_id for m in last.un_checked_members] == absent[499 * 4 : 500 * 4] and last.checked_members == []
    assert (last.un_checked_members[0].user_name, last.checked_count, last.un_checked_count) == (f"u{absent[1996]}", 501, 2002)
    assert [m.user_id for m in pages[1, 2].checked_members] == [20, 25, 30, 35]
    for page in (1, 500, 9000):
        one = {r.checkin_id: r for r in reports.activity_detail_page(spark, data, page=page, size=4).collect()}
        assert set(one) == {1, 2} and one[2].un_checked_members == [] and one[1].page == page
        assert page == 9000 or one[1] == pages[1, page]
    with pytest.raises(ValueError):
        reports.activity_detail_page(spark, data, page=0)


def test_loading_leaves_out_what_depends_on_broken_rows(spark, out_dir):
    data = write_tables(spark, {
        "users": [dict(user_id=3, username="Bo"), dict(user_id=2, username="bO"), dict(user_id=1, username="bo", email="x" * 65), dict(user_id=4, username="cy")],
        "rosters": [dict(list_id=1, list_name="a"), dict(list_id=2, list_name="a" * 129)],
        "memberships": [dict(list_id=1, user_id=k) for k in (2, 2, 3, 4)] + [dict(list_id=2, user_id=3), dict(list_id=1, user_id=77)],
        "activities": [one_off(10, 1, "2026-01-01 08:00:00", 5, code="a"), one_off(11, 1, "2026-01-01 08:00:00", 0, code="a"), one_off(12, 2, "2026-01-01 08:00:00", 0)],
        "records": [dict(checkin_id=10, list_id=1, user_id=k, is_checked=0) for k in (2, 3)] + [dict(checkin_id=11, list_id=1, user_id=3, is_checked=0)],
        "period_stats": [dict(checkin_id=c, user_id=3, period_type="day", period_start=d("2026-01-01")) for c in (10, 12)],
    })
    first = maintenance.constraint_load_run(spark, data, out_dir + "/first")
    assert sorted(tuple(r) for r in first.collect()) == [
        ("activities", "11", "invalid"), ("activities", "12", "orphan_roster"),
        ("memberships", "1|3", "orphan_user"), ("memberships", "1|77", "orphan_user"), ("memberships", "2|3", "orphan_roster"),
        ("period_stats", "12|3|day|2026-01-01", "orphan_activity"),
        ("records", "10|3", "orphan_membership"), ("records", "11|3", "orphan_activity"),
        ("rosters", "2", "too_long"), ("users", "1", "too_long"), ("users", "3", "duplicate_name"),
    ]
    kept_out = spark.read.parquet(out_dir + "/first/quarantine/users").filter("user_id = 1").first()
    assert (kept_out.email, kept_out.reason) == ("x" * 65, "too_long")
    assert maintenance.constraint_load_run(spark, out_dir + "/first/tables", out_dir + "/second").collect() == []
