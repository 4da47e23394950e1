"""Exported documents parse back to the activity, its counts and its member pages."""

from __future__ import annotations

import json
from pathlib import Path

from rollcall.plans import checkins, exports, reports
from rollcall.sources.tables import Tables


def test_activity_documents_round_trip(spark, small_dir):
    docs = {r["checkin_id"]: json.loads(r["doc"]) for r in exports.activity_report_export(spark, small_dir).collect()}
    t = Tables(spark, small_dir)
    acts = {r["checkin_id"]: r for r in t.activities.collect()}
    assert set(docs) == {str(k) for k in acts}
    counts = {r["checkin_id"]: r for r in reports.attendance_counts(spark, small_dir).collect()}
    checked, unchecked = {}, {}
    for r in sorted(reports.checked_members(spark, small_dir).collect(), key=lambda r: r["rank"]):
        checked.setdefault(r["checkin_id"], []).append({"user_id": r["user_id"], "user_name": r["username"]})
    for r in sorted(reports.unchecked_members(spark, small_dir).collect(), key=lambda r: r["rank"]):
        unchecked.setdefault(r["checkin_id"], []).append({"user_id": r["user_id"], "user_name": r["username"]})
    for cid, a in acts.items():
        doc = docs[str(cid)]
        assert doc["checkin_id"] == str(cid)
        assert "code" not in doc and "password" not in doc
        assert (doc["type_id"], doc["way_id"], doc["title"], doc["content"]) == (a["type_id"], a["way_id"], a["title"],
                                                                                a["content"])
        fmt = a["create_time"].strftime("%Y-%m-%d %H:%M:%S") if a["create_time"] else None
        assert doc["create_time"] == fmt
        if a["type_id"] == 1:
            assert set(doc) >= {"start_time", "duration_minutes"} and "start_date" not in doc
        elif a["type_id"] == 2:
            assert set(doc) >= {"start_date", "end_date", "daily_deadline_s"} and "start_time" not in doc
        assert doc["checked_count"] == counts[cid]["checked_count"]
        assert doc["un_checked_count"] == counts[cid]["unchecked_count"]
        assert doc["checked_members"] == checked.get(cid, [])
        assert doc["un_checked_members"] == unchecked.get(cid, [])


def test_each_exported_line_is_a_document(spark, small_dir, out_dir):
    docs = {r["checkin_id"]: r["doc"] for r in exports.activity_report_export(spark, small_dir, out_dir=out_dir).collect()}
    lines = [line for f in Path(out_dir, "activities").glob("*.txt") for line in f.read_text("utf-8").split("\n") if line]
    assert {json.loads(line)["checkin_id"]: line for line in lines} == docs


def test_user_lists_match_the_pages(spark, small_dir):
    lists = {r["user_id"]: r for r in exports.user_lists_export(spark, small_dir).collect()}
    pending = {}
    for r in sorted(reports.pending_activities(spark, small_dir).collect(), key=lambda r: r["rank"]):
        pending.setdefault(r["user_id"], []).append(str(r["checkin_id"]))
    users = Tables(spark, small_dir).users.count()
    assert len(lists) == users
    for uid, row in lists.items():
        assert list(row["pending"]) == pending.get(uid, [])
        assert row["created"] is not None and row["history"] is not None
    assert checkins.DEFAULT_AS_OF
