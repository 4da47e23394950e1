"""Nightly maintenance on hand-built rows: reset, purge and cascades leave no orphans."""

from __future__ import annotations

import os

from rollcall.plans import maintenance
from tests.builders import d, one_off, recurring, ts, write_tables


def test_reset_purge_and_cascade(spark, out_dir):
    acts = [
        one_off(1, 10, "2025-11-01 09:00:00", 60),                       # ended long ago: purged
        recurring(2, 10, "2026-01-01", "2026-01-31", 79200),              # open at 00:05: kept, records reset
        one_off(3, 10, "2025-12-21 00:00:00", 5),                         # ends 00:05, 30 days before: kept
        dict(one_off(4, 10, "2025-01-01 09:00:00", 60), type_id=3),       # unknown type: never expires
    ]
    records = [
        dict(checkin_id=1, list_id=10, user_id=5, is_checked=1, check_time=ts("2025-11-01 09:10:00")),
        dict(checkin_id=2, list_id=10, user_id=5, is_checked=1, check_time=ts("2026-01-19 08:00:00")),
        dict(checkin_id=2, list_id=10, user_id=6, is_checked=1, check_time=ts("2026-01-20 00:01:00")),
        dict(checkin_id=2, list_id=10, user_id=7, is_checked=0, check_time=None),
    ]
    stats = [
        dict(checkin_id=1, user_id=5, period_type="day", period_start=d("2025-11-01"), period_end=d("2025-11-01"),
             checkin_count=1, last_checkin_time=ts("2025-11-01 09:10:00")),
        dict(checkin_id=2, user_id=5, period_type="day", period_start=d("2026-01-19"), period_end=d("2026-01-19"),
             checkin_count=1, last_checkin_time=ts("2026-01-19 08:00:00")),
    ]
    data = write_tables(spark, {"activities": acts, "records": records, "period_stats": stats})
    report = {r["checkin_id"]: (r["action"], r["new_status"], r["reset_records"])
              for r in maintenance.nightly_maintenance_run(spark, data, out_dir=out_dir).collect()}
    assert report == {1: ("purged", None, 0), 2: ("kept", 1, 1), 3: ("kept", 0, 0), 4: ("kept", 0, 0)}
    acts_out = spark.read.parquet(os.path.join(out_dir, "activities"))
    recs_out = spark.read.parquet(os.path.join(out_dir, "records"))
    stats_out = spark.read.parquet(os.path.join(out_dir, "period_stats"))
    assert sorted(r["checkin_id"] for r in acts_out.collect()) == [2, 3, 4]
    assert {r["checkin_id"] for r in recs_out.collect()} == {2}
    assert {r["checkin_id"] for r in stats_out.collect()} == {2}
    flags = {r["user_id"]: (r["is_checked"], r["check_time"]) for r in recs_out.collect()}
    assert flags[5] == (0, ts("2026-01-19 08:00:00"))     # checked yesterday: reset, time kept
    assert flags[6] == (1, ts("2026-01-20 00:01:00"))     # checked today: kept


def test_integrity_audit_finds_each_kind(spark, out_dir):
    users = [dict(user_id=1, username="Ann"), dict(user_id=2, username="ann"), dict(user_id=3, username="x" * 65)]
    rosters = [dict(list_id=10, author_id=1, list_name="L", member_count=1)]
    memberships = [dict(list_id=10, user_id=1), dict(list_id=10, user_id=1), dict(list_id=99, user_id=4)]
    acts = [one_off(1, 10, "2026-01-01 09:00:00", 0)]
    records = [dict(checkin_id=1, list_id=10, user_id=2, is_checked=0), dict(checkin_id=7, list_id=10, user_id=1,
                                                                                is_checked=0)]
    data = write_tables(spark, {"users": users, "rosters": rosters, "memberships": memberships,
                                "activities": acts, "records": records})
    got = {(r["table_name"], r["rule"], r["key_text"]): r["rows"]
           for r in maintenance.integrity_audit_run(spark, data, out_dir=out_dir).collect()}
    assert got == {
        ("memberships", "duplicate_key", "10|1"): 2,
        ("users", "duplicate_name", "ann"): 2,
        ("users", "too_long:username", "3"): 1,
        ("memberships", "orphan_roster", "99|4"): 1,
        ("memberships", "orphan_user", "99|4"): 1,
        ("records", "orphan_activity", "7|1"): 1,
        ("records", "orphan_membership", "1|2"): 1,
        ("activities", "duration", "1"): 1,
        ("activities", "code_missing", "1"): 1,
    }
