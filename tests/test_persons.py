"""Merged accounts, personal data, and the feed of a night's changes."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from rollcall.operators.audit import KEYS
from rollcall.plans import maintenance, persons
from rollcall.sources.tables import Tables
from tests.builders import d, one_off, ts, write_tables


def test_accounts_of_one_person_become_one(spark, out_dir):
    def record(user: int, checked: int, at: str | None) -> dict:
        return dict(checkin_id=1, list_id=1, user_id=user, is_checked=checked, check_time=at and ts(f"2026-01-05 {at}"))

    def week(user: int, count: int) -> dict:
        return dict(checkin_id=1, user_id=user, period_type="week", period_start=d("2026-01-05"), period_end=d("2026-01-11"), checkin_count=count)

    data = write_tables(spark, {
        "users": [dict(user_id=u, username=f"u{u}", email=e) for u, e in ((3, "A@x.org"), (5, "a@X.org"), (7, "a@x.org"), (8, ""), (9, ""), (10, None))],
        "rosters": [dict(list_id=1, author_id=7)],
        "memberships": [dict(list_id=1, user_id=u) for u in (3, 5, 8)],
        "activities": [one_off(1, 1, "2026-01-05 08:00:00", 5, author_id=5)],
        "records": [record(3, 0, "09:00:00"), record(5, 1, "08:00:00"), record(7, 1, None), record(8, 1, "07:00:00")],
        "period_stats": [week(3, 4), week(5, 5), week(8, 2)],
    })
    found = persons.account_merge_run(spark, data, out_dir + "/first").collect()
    assert [tuple(r) for r in found] == [(1, 3, 1, ts("2026-01-05 08:00:00"), 3)]
    new = Tables(spark, out_dir + "/first/tables")
    assert {r.user_id: r.username for r in new.users.collect()} == {3: "u3", 8: "u8", 9: "u9", 10: "u10"}
    assert sorted(r.user_id for r in new.memberships.collect()) == [3, 8]
    assert (new.rosters.first().author_id, new.activities.first().author_id) == (3, 3)
    assert {r.user_id: r.checkin_count for r in new.period_stats.collect()} == {3: 7, 8: 2}
    assert persons.account_merge_run(spark, out_dir + "/first/tables", out_dir + "/second").count() == 0
    again = Tables(spark, out_dir + "/second/tables")
    for name in ("users", *persons.persons.PERSON_COLUMNS):
        assert sorted(new.read(name).collect(), key=str) == sorted(again.read(name).collect(), key=str)


def test_personal_data_of_one_person(spark, small_dir, out_dir):
    everyone = persons.personal_data_export(spark, small_dir, out_dir=out_dir + "/all")
    one = everyone.filter("size(requests) > 0 and size(attempts) > 1").first()
    assert persons.personal_data_export(spark, small_dir, user_id=one.user_id).collect() == [one]
    assert persons.personal_data_export(spark, small_dir, user_id=5).collect() == []
    sizes = everyone.agg(*[F.sum(F.size(name)).alias(name) for name in persons.persons.LISTS]).first()
    t = Tables(spark, small_dir)
    assert sizes.attempts == t.attempts.distinct().count() and sizes.joined_rosters == t.memberships.distinct().count()
    documents = [json.loads(r.value) for r in spark.read.text(out_dir + "/all/documents").collect()]
    assert len(documents) == everyone.count() and not any("body" in r or "code" in r for doc in documents for r in doc["requests"] + doc["attempts"])


def test_the_feed_of_a_night_turns_the_old_tables_into_the_new_ones(spark, small_dir, out_dir):
    feed = maintenance.nightly_change_feed(spark, small_dir, out_dir=out_dir + "/first")
    assert {r.change for r in feed.collect()} == {"added", "changed", "removed"}
    old, new = Tables(spark, small_dir), Tables(spark, out_dir + "/first/tables")
    for name in ("activities", "records", "period_stats"):
        rows = spark.read.parquet(f"{out_dir}/first/feed/{name}")
        columns = old.read(name).columns
        copy = old.read(name).join(rows, KEYS[name], "left_anti").select(columns).union(rows.filter("change <> 'removed'").select(columns))
        assert copy.exceptAll(new.read(name)).count() == 0 and copy.count() == new.read(name).count()
    # The attempts and rosters stay as they were, so a second night has nothing to change.
    for name in ("attempts", "memberships"):
        old.read(name).write.parquet(f"{out_dir}/first/tables/{name}.parquet")
    assert maintenance.nightly_change_feed(spark, out_dir + "/first/tables").collect() == []
