"""Attempts taken in day by day give the verdicts of judging them all at once."""

from __future__ import annotations

from rollcall.plans import admission_jobs, checkins
from tests.builders import attempt, recurring, ts, write_tables


def test_late_arrivals_take_their_slots_back(spark, out_dir):
    def seen(attempt_id: int, user: int, at: str, landed: str) -> dict:
        return attempt(attempt_id, 1, user, f"2026-01-05 {at}", 1, landed, code="a")

    tries = [
        seen(1, 7, "09:00:00", "2026-01-05 09:00:00"),
        seen(2, 7, "08:00:00", "2026-01-07 00:00:00"),  # takes the slot from 1
        seen(3, 7, "07:30:00", "2026-01-07 23:59:59"),  # the same day, so 2 never held it
        seen(4, 7, "07:00:00", "2026-01-08 10:00:00"),  # takes it from 3
        seen(5, 7, "08:30:00", "2026-01-08 10:00:00"),
        seen(6, 8, "08:30:00", "2026-01-08 10:00:00") | dict(code="wrong"),
    ]
    data = write_tables(spark, {
        "memberships": [dict(list_id=1, user_id=7), dict(list_id=1, user_id=8)],
        "activities": [recurring(1, 1, "2026-01-01", "2026-02-01", 80_000, way_id=1, code="a")],
        "attempts": tries + tries[:3],
    })
    days = [tuple(str(v) for v in r) for r in admission_jobs.daily_ingest_run(spark, data, out_dir=out_dir + "/run").orderBy("arrival_date").collect()]
    assert days == [("2026-01-05", "1", "1", "0", "1"), ("2026-01-07", "2", "1", "1", "1"), ("2026-01-08", "3", "1", "1", "1")]
    changed = spark.read.parquet(out_dir + "/run/corrections").orderBy("attempt_id").collect()
    assert [(r.attempt_id, r.old_verdict, r.new_verdict) for r in changed] == [(1, "accepted", "duplicate"), (3, "accepted", "duplicate")]
    late = admission_jobs.late_attempt_reprocess(spark, data, "2026-01-07 12:00:00", "2026-01-09 00:00:00").collect()
    assert [tuple(r) for r in late] == [(2, 1, 7, "accepted", "duplicate")]


def test_ingest_goes_on_where_it_stopped(spark, small_dir, out_dir):
    run = out_dir + "/run"
    whole = admission_jobs.daily_ingest_run(spark, small_dir)
    admission_jobs.daily_ingest_run(spark, small_dir, "2025-11-02", run)
    half = admission_jobs.daily_ingest_run(spark, small_dir, "2025-11-20", run)
    assert half.exceptAll(whole).count() == 0 and half.count() < whole.count()
    # What a run leaves behind that stopped before it finished a day: a holder that the next run must not believe.
    day = "2025-11-21"
    stray = spark.createDataFrame([(1, 1, ts("2025-11-21 08:00:00"), 5, None)], "checkin_id long, user_id long, check_time timestamp_ntz, attempt_id long, replaced long")
    stray.selectExpr("*", "date'2025-11-21' as occurrence").write.parquet(f"{run}/attendance/arrival_date={day}", mode="overwrite")
    for _ in range(2):
        rest = admission_jobs.daily_ingest_run(spark, small_dir, out_dir=run)
        assert rest.exceptAll(whole).count() == 0 and rest.count() == whole.count()
    stored = admission_jobs.stored_verdicts(spark, run)
    judged = checkins.admit_attempts(spark, small_dir).select("attempt_id", "verdict")
    assert stored.exceptAll(judged).count() == 0 and stored.count() == judged.count()
