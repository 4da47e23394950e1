"""Reports on a small built campus, second pages included; every expected row is written out."""

from __future__ import annotations

import json

import pytest

from rollcall.plans import checkins, reports
from tests.builders import attempt, d, one_off, recurring, ts, write_tables

NOW = "2026-01-10 09:00:00"


@pytest.fixture(scope="module")
def campus(spark):
    """Roster 1 has users 1 to 5 and 9 (no account), listed twice; roster 2 has user 1; roster 3 is empty."""
    checked = {10: {1: "08:01:00", 2: "08:02:00", 4: "08:03:00"}, 11: {1: "07:00:00"}, 12: {3: "06:00:00"}, 13: {1: "08:01:00"}}
    records = [
        dict(checkin_id=c, list_id=1, user_id=u, is_checked=int(u in checked.get(c, {})),
             check_time=ts(f"2026-01-10 {checked[c][u]}") if u in checked.get(c, {}) else None)
        for c in (10, 11) for u in (1, 2, 3, 4)
    ]
    # A user who has left roster 2 since.
    records += [dict(checkin_id=12, list_id=2, user_id=3, is_checked=1, check_time=ts("2026-01-10 06:00:00")),
                dict(checkin_id=13, list_id=2, user_id=1, is_checked=1, check_time=ts("2026-01-10 08:01:00"))]
    members = [dict(list_id=1, user_id=u) for u in (1, 2, 3, 4, 5, 9)]
    joins = [("2", 3), ("1", 2), ("2", 3), ("7", 99)]
    return write_tables(spark, {
        "users": [dict(user_id=u, username=f"u{u}", email=e) for u, e in ((1, "a@x.org"), (2, "A@x.org"), (3, None), (4, ""), (5, "c@x.org"))],
        "activity_types": [dict(type_id=1, type_name="one_off"), dict(type_id=2, type_name="recurring")],
        "methods": [dict(way_id=1, way_name="code"), dict(way_id=2, way_name="qr")],
        "rosters": [
            dict(list_id=1, author_id=1, list_name="first", member_count=6, create_time=ts("2026-01-02 00:00:00")),
            dict(list_id=2, author_id=1, list_name="second", member_count=5, create_time=ts("2026-01-01 00:00:00")),
            dict(list_id=3, author_id=1, list_name="third", member_count=0, create_time=ts("2026-01-02 00:00:00")),
        ],
        "memberships": members * 2 + [dict(list_id=2, user_id=1)],
        "activities": [
            one_off(10, 1, "2026-01-10 08:00:00", 60, code="s3", create_time=ts("2026-01-09 00:00:00")),
            recurring(11, 1, "2026-01-01", "2026-02-01", 40_000, create_time=ts("2026-01-09 00:00:00")),
            one_off(12, 2, "2026-01-10 05:00:00", 60, author_id=5, create_time=ts("2026-01-08 00:00:00")),
            recurring(13, 2, "2026-01-01", "2026-02-01", 40_000, create_time=ts("2026-01-08 00:00:00"), start_time=ts(NOW)),
            recurring(14, 2, "2026-01-01", "2026-02-01", 40_000, author_id=77, create_time=ts("2026-01-07 00:00:00")),
        ],
        "records": records,
        "period_stats": [
            dict(checkin_id=11, user_id=u, period_type=p, period_start=d("2026-01-05"), period_end=d("2026-01-11"), checkin_count=3)
            for u, p in ((1, "week"), (9, "week"), (1, "day"))
        ],
        "attempts": [attempt(1, 10, 1, NOW, 1), attempt(2, 10, 1, NOW, 1), attempt(3, 10, 5, NOW, 1), attempt(4, 99, 9, NOW, 1)],
        "change_requests": [
            dict(request_id=k, ts=ts(NOW), route="join", user_id=u, body=json.dumps({"list_id": i})) for k, (i, u) in enumerate(joins)
        ],
    })


def rows(df, *columns):
    return sorted(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def test_member_lists(spark, campus):
    assert rows(reports.unchecked_members(spark, campus, size=2), "checkin_id", "user_id", "username", "rank") == [
        (10, 3, "u3", 1), (10, 5, "u5", 2), (11, 2, "u2", 1), (11, 3, "u3", 2), (12, 1, "u1", 1), (14, 1, "u1", 1)]
    assert rows(reports.unchecked_members(spark, campus, page=2, size=2), "checkin_id", "user_id", "rank") == [(11, 4, 3), (11, 5, 4)]
    assert rows(reports.checked_members(spark, campus, size=2), "checkin_id", "user_id", "username", "rank") == [
        (10, 1, "u1", 1), (10, 2, "u2", 2), (11, 1, "u1", 1), (13, 1, "u1", 1)]
    assert rows(reports.checked_members(spark, campus, page=2, size=2), "checkin_id", "user_id", "rank") == [(10, 4, 3)]
    assert rows(reports.attendance_counts(spark, campus)) == [(10, 3, 1), (11, 1, 3), (12, 1, 0), (13, 1, 0), (14, 0, 0)]


def test_lists_of_a_user(spark, campus):
    pending = ["user_id", "checkin_id", "author_name", "rank"]
    assert rows(reports.pending_activities(spark, campus, NOW, size=1), *pending) == [
        (1, 14, None, 1), (2, 11, "u1", 1), (3, 10, "u1", 1), (4, 11, "u1", 1), (5, 10, "u1", 1)]
    assert rows(reports.pending_activities(spark, campus, NOW, page=2, size=1), *pending) == [(3, 11, "u1", 2), (5, 11, "u1", 2)]
    created = ["author_id", "checkin_id", "list_name", "rank"]
    assert rows(reports.created_activities(spark, campus, size=2), *created) == [
        (1, 10, "first", 1), (1, 11, "first", 2), (5, 12, "second", 1), (77, 14, "second", 1)]
    assert rows(reports.created_activities(spark, campus, page=2, size=2), *created) == [(1, 13, "second", 3)]
    history = ["user_id", "checkin_id", "author_name", "rank"]
    assert rows(reports.checkin_history(spark, campus, size=2), *history) == [
        (1, 10, "u1", 1), (1, 13, "u1", 2), (2, 10, "u1", 1), (4, 10, "u1", 1)]
    assert rows(reports.checkin_history(spark, campus, page=2, size=2), *history) == [(1, 11, "u1", 3)]


def test_cards_and_statistics(spark, campus):
    cards = {r.title: r for r in reports.activity_cards(spark, campus).collect()}
    assert "code" not in cards["A10"].asDict()
    ten, thirteen, fourteen = cards["A10"], cards["R13"], cards["R14"]
    assert (ten.author_name, ten.type_name, ten.way_name, ten.list_name, ten.duration_minutes, ten.start_date) == ("u1", "one_off", "code", "first", 60, None)
    assert (thirteen.start_time, thirteen.end_date, thirteen.way_name) == (None, d("2026-02-01"), "qr")
    assert fourteen.author_name is None
    weeks = {(r.user_id, r.username, r.checkin_count) for r in reports.stats_report(spark, campus).collect()}
    assert weeks == {(1, "u1", 3), (9, None, 3)}


def test_accounts(spark, campus):
    assert {tuple(r) for r in checkins.check_permission(spark, campus).collect()} == {
        (10, 1, True, "u1"), (10, 5, False, "u5"), (99, 9, False, None)}
    found = {r.user_id: (r.username, r.found) for r in reports.lookup_users(spark, campus).collect()}
    assert found == {**{u: (f"u{u}", True) for u in range(1, 6)}, 9: (None, False), 77: (None, False), 99: (None, False)}
    owners = {tuple(r)[:2] for r in reports.email_owners(spark, campus).collect()}
    assert owners == {("a@x.org", 1), ("c@x.org", 5)}
