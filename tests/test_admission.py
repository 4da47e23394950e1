"""The verdict ladder on hand-built rows, including redelivered copies and odd proofs."""

from __future__ import annotations

from rollcall.operators import admission
from rollcall.plans import checkins
from tests.builders import attempt, frame, one_off, recurring, ts, write_tables

ROSTER = 10
MEMBER, OUTSIDER = 100, 200


def _verdicts(spark, acts, atts, members=((ROSTER, MEMBER),)):
    data = write_tables(spark, {
        "activities": acts,
        "attempts": atts,
        "memberships": [dict(list_id=lst, user_id=u) for lst, u in members],
    })
    return {r["attempt_id"]: r["verdict"] for r in checkins.admit_attempts(spark, data).collect()}


def test_ladder_order(spark):
    acts = [
        one_off(1, ROSTER, "2024-01-01 09:00:00", 30, way_id=1, code="ABC"),
        recurring(2, ROSTER, "2024-01-01", "2024-01-05", 36000, way_id=2),
        one_off(3, ROSTER, "2024-01-01 09:00:00", 30, way_id=3, latitude=0.0, longitude=0.0, radius=200.0),
    ]
    atts = [
        attempt(1, 99, MEMBER, "2024-01-01 09:10:00", 1, code="ABC"),             # unknown activity
        attempt(2, 1, MEMBER, "2024-01-01 10:10:00", 1, code="ABC"),              # closed
        attempt(3, 1, MEMBER, "2024-01-01 09:10:00", 1, code="abc"),              # case counts
        attempt(4, 1, MEMBER, "2024-01-01 09:11:00", 1, code="ABC "),             # trailing space counts
        attempt(5, 1, MEMBER, "2024-01-01 09:12:00", 1, code=None),               # missing proof
        attempt(6, 1, OUTSIDER, "2024-01-01 09:13:00", 1, code="ABC"),            # not a member
        attempt(7, 1, MEMBER, "2024-01-01 09:14:00", 1, code="ABC"),              # first valid
        attempt(8, 1, MEMBER, "2024-01-01 09:15:00", 1, code="ABC"),              # second valid
        attempt(9, 2, MEMBER, "2024-01-02 09:00:00", 2, token_exp=None),          # missing pass
        attempt(10, 2, MEMBER, "2024-01-02 09:00:00", 2, token_exp=ts(
            "2024-01-02 08:59:59")),                                              # expired pass
        attempt(11, 2, MEMBER, "2024-01-02 09:01:00", 2, token_exp=ts(
            "2024-01-02 09:01:00")),                                              # valid at equality
        attempt(12, 2, MEMBER, "2024-01-03 09:01:00", 2, token_exp=ts(
            "2024-01-03 09:30:00")),                                              # next day: new slot
        attempt(13, 3, MEMBER, "2024-01-01 09:01:00", 3, lat=0.001, lng=0.0),     # 111 m inside 200 m
        attempt(14, 3, MEMBER, "2024-01-01 09:02:00", 3, lat=0.01, lng=0.0),      # 1.1 km outside
        attempt(15, 3, MEMBER, "2024-01-01 09:03:00", 3, lat=None, lng=0.0),      # missing position
        attempt(16, 1, MEMBER, "2024-01-01 09:16:00", 7, code="ABC"),             # unknown method
        attempt(17, 2, MEMBER, "2024-01-02 09:05:00", 1, code="X"),               # route decides proof
    ]
    got = _verdicts(spark, acts, atts)
    assert got == {
        1: "unknown_activity", 2: "closed", 3: "bad_code", 4: "bad_code", 5: "bad_code", 6: "not_member",
        7: "accepted", 8: "duplicate", 9: "token_expired", 10: "token_expired", 11: "accepted", 12: "accepted",
        13: "accepted", 14: "out_of_range", 15: "out_of_range", 16: "bad_method", 17: "bad_code",
    }
    # Position 13 took the one-off slot of activity 3, so nothing else there is accepted.


def test_rejected_attempt_never_uses_the_slot(spark):
    acts = [one_off(1, ROSTER, "2024-01-01 09:00:00", 30, way_id=1, code="ABC")]
    atts = [
        attempt(1, 1, MEMBER, "2024-01-01 09:01:00", 1, code="bad"),
        attempt(2, 1, MEMBER, "2024-01-01 09:02:00", 1, code="ABC"),
        attempt(3, 1, MEMBER, "2024-01-01 09:03:00", 1, code="ABC"),
    ]
    assert _verdicts(spark, acts, atts) == {1: "bad_code", 2: "accepted", 3: "duplicate"}


def test_redelivered_copies_count_once_and_ties_break_on_id(spark):
    acts = [one_off(1, ROSTER, "2024-01-01 09:00:00", 30, way_id=1, code="ABC")]
    same = attempt(5, 1, MEMBER, "2024-01-01 09:05:00", 1, code="ABC")
    atts = [same, dict(same), dict(same), attempt(4, 1, MEMBER, "2024-01-01 09:05:00", 1, code="ABC")]
    data = write_tables(spark, {"activities": acts, "attempts": atts,
                                "memberships": [dict(list_id=ROSTER, user_id=MEMBER)] * 2})
    rows = checkins.admit_attempts(spark, data).collect()
    assert sorted((r["attempt_id"], r["verdict"]) for r in rows) == [(4, "accepted"), (5, "duplicate")]


def test_one_off_second_day_is_duplicate_recurring_is_not(spark):
    # A one-off spanning midnight has one occurrence; a recurring one has one per day.
    acts = [
        one_off(1, ROSTER, "2024-01-01 23:00:00", 180, way_id=1, code="A"),
        recurring(2, ROSTER, "2024-01-01", "2024-01-05", 86399, way_id=1, code="B"),
    ]
    atts = [
        attempt(1, 1, MEMBER, "2024-01-01 23:30:00", 1, code="A"),
        attempt(2, 1, MEMBER, "2024-01-02 00:30:00", 1, code="A"),
        attempt(3, 2, MEMBER, "2024-01-01 23:30:00", 1, code="B"),
        attempt(4, 2, MEMBER, "2024-01-02 00:30:00", 1, code="B"),
    ]
    assert _verdicts(spark, acts, atts) == {1: "accepted", 2: "duplicate", 3: "accepted", 4: "accepted"}


def test_headcount_law(spark, small_dir):
    from pyspark.sql import functions as F

    heads = checkins.headcount_as_of(spark, small_dir)
    recs = checkins.apply_attendance(spark, small_dir)
    per = recs.groupBy("checkin_id").agg(F.count(F.lit(1)).alias("m"), F.sum("is_checked").alias("c"))
    joined = heads.join(per, "checkin_id", "left").collect()
    for r in joined:
        assert r["members"] == (r["m"] or 0)
        assert r["checked"] == (r["c"] or 0)
        assert r["unchecked"] == r["members"] - r["checked"]


def test_leaving_out_refused_attempts_changes_no_other_verdict(spark):
    acts = [recurring(1, ROSTER, "2024-01-01", "2024-01-05", 36000, way_id=1, code="A"), one_off(2, None, "2024-01-01 09:00:00", 30, code="A")]
    again = attempt(3, 1, MEMBER, "2024-01-02 09:01:00", 1, code="A")
    atts = [
        attempt(1, 1, MEMBER, "2024-01-02 09:00:00", 1, code="B"), attempt(2, 1, MEMBER, "2024-01-02 09:02:00", 1, code="A"), again, again,
        attempt(4, 1, OUTSIDER, "2024-01-02 09:00:00", 1, code="A"), attempt(5, 1, None, "2024-01-02 09:00:00", 1, code="A"),
        attempt(6, 2, MEMBER, "2024-01-01 09:00:00", 1, code="A"), attempt(7, 2, MEMBER, "2024-01-01 10:00:00", 1, code="A"),
        attempt(8, 99, MEMBER, "2024-01-02 09:00:00", 1, code="A"), attempt(9, 1, MEMBER, "2024-01-03 09:00:00", None, code="A"),
    ]
    tables = (frame(spark, "attempts", atts), frame(spark, "activities", acts), frame(spark, "memberships", [dict(list_id=ROSTER, user_id=MEMBER)]))
    rest = admission.judge_attempts(*tables, refused=False).collect()
    assert {r.attempt_id: r.verdict for r in rest} == {2: "duplicate", 3: "accepted", 4: "not_member", 5: "not_member", 6: "not_member"}
    assert set(rest) == set(admission.judge_attempts(*tables).filter("verdict in ('accepted', 'duplicate', 'not_member')").collect()) and len(rest) == 5
