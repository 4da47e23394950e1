"""Batch admission jobs: judge attempts received by a cutoff, and re-judge after late arrivals.

Verdicts are written to a new folder; the attendance log (accepted attempts,
one per slot) is written partitioned by ``occurrence`` so readers of a day
prune every other day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.schedule import ts_lit
from rollcall.operators import admission, ingest
from rollcall.plans.checkins import DEFAULT_AS_OF, VERDICT_COLS, verdicts_sql
from rollcall.schemas import HOLDERS, INGEST_DAYS
from rollcall.sources.sinks import cluster_by_partition, new_run_dir, write_snapshot
from rollcall.sources.tables import Tables
from rollcall.streaming.common import read_log

DEFAULT_CUTOFF = "2026-01-10 00:00:00"


def judge_received_by(t: Tables, as_of: str) -> DataFrame:
    """Verdicts of the distinct attempts received by ``as_of``."""
    received = t.attempts.filter(F.col("received_at") <= ts_lit(as_of))
    return admission.judge_attempts(received, t.activities, t.memberships)


def write_admission(verdicts: DataFrame, run: str) -> DataFrame:
    """Write verdicts and the attendance log under ``run``; return the written verdicts."""
    written = write_snapshot(verdicts, f"{run}/verdicts")
    write_snapshot(admission.accepted_attendance(written), f"{run}/attendance", partition_by=["occurrence"])
    return written


def checkin_admission_run(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """Judge every distinct attempt received by ``as_of``; write verdicts and attendance."""
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "checkin_admission_run", out_dir)
    return write_admission(judge_received_by(t, as_of), run).select(*VERDICT_COLS)


def late_attempt_reprocess(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                           as_of: str = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Attempts whose verdict changed between the run at ``cutoff`` and the run at ``as_of``.

    Of the attempts before ``cutoff``, only those of members who tried again since then are looked at. Writes the
    verdicts of the attempts that landed in between, the new holders of slots (to add to the attendance log), and
    the changed verdicts, which are returned.
    """
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "late_attempt_reprocess", out_dir)
    received = F.col("received_at")
    late = t.attempts.filter((received > ts_lit(cutoff)) & (received <= ts_lit(as_of)))
    # All of them form one batch.
    day = F.to_date(ts_lit(as_of))
    screened = ingest.screen_arrivals(late, t.activities, t.memberships).withColumn("arrival_date", day)
    screened = write_snapshot(screened, f"{run}/screened")
    passed = screened.filter(F.col("verdict").isNull())
    # Whoever passed is a member, so their earlier attempts need no look at the roster.
    earlier = t.attempts.filter(received <= ts_lit(cutoff)).join(
        passed.select("checkin_id", "user_id").distinct(), ["checkin_id", "user_id"], "left_semi"
    )
    held = admission.slot_holders(admission.open_and_proven(earlier, t.activities))
    settled = write_snapshot(ingest.settle_slots(screened, held).drop("arrival_date"), f"{run}/verdicts")
    holders = ingest.new_holders(settled.withColumn("arrival_date", day))
    holders = write_snapshot(holders, f"{run}/attendance", partition_by=["occurrence"])
    return write_snapshot(ingest.corrections(holders).drop("arrival_date"), f"{run}/changed")


def _write_days(df: DataFrame, path: str) -> DataFrame:
    """Write rows by arrival date, in place of what an interrupted run left of those days; read them back."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrival_date").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def daily_ingest_run(spark: SparkSession, data_dir: str, until: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Take in newly arrived attempts by arrival date, on top of the verdicts and attendance of the days before.

    With the ``out_dir`` of an earlier run, it goes on after the last finished day. ``until`` names the last day to
    take in (default: all). A backlog of days is taken in by one plan, with the same result as one day after another.

    The run folder has, by ``arrival_date``: ``verdicts`` as of the end of that day, ``corrections`` to verdicts of
    earlier days, ``attendance`` (new holders of slots), and ``days``, the report that is returned. ``days`` is
    written last: a day that is in it is finished.
    """
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "daily_ingest_run", out_dir)
    done = read_log(spark, f"{run}/days", INGEST_DAYS)
    last, attended = done.agg(F.max("arrival_date"), F.max_by("attended", "arrival_date")).first()
    new = t.attempts
    if last is not None:
        new = new.filter(F.col("received_at") >= ts_lit(f"{last + timedelta(days=1)} 00:00:00"))
    if until is not None:
        new = new.filter(F.col("received_at") < ts_lit(f"{date.fromisoformat(until) + timedelta(days=1)} 00:00:00"))
    days = new.agg(F.to_date(F.min("received_at")), F.to_date(F.max("received_at"))).first()
    if days[0] is None:
        return done.select(INGEST_DAYS.names)
    held = None
    if last is not None:
        held = read_log(spark, f"{run}/attendance", HOLDERS).filter(F.col("arrival_date") < F.lit(days[0]))
    settled = ingest.settle_slots(ingest.screen_arrivals(new, t.activities, t.memberships), held)
    settled = _write_days(cluster_by_partition(settled, ["arrival_date"]), f"{run}/verdicts")
    # All that follows is read from there by day, so no row has to move again.
    settled = settled.filter(F.col("arrival_date").between(*days))
    holders = ingest.new_holders(settled)
    _write_days(holders, f"{run}/attendance")
    _write_days(ingest.corrections(holders), f"{run}/corrections")
    _write_days(ingest.day_report(settled, attended or 0), f"{run}/days")
    return read_log(spark, f"{run}/days", INGEST_DAYS).select(INGEST_DAYS.names)


def stored_verdicts(spark: SparkSession, run: str) -> DataFrame:
    """The verdicts that :func:`daily_ingest_run` stored under ``run``, with all corrections: attempt_id, verdict."""
    verdicts, corrected = (spark.read.parquet(f"{run}/{name}") for name in ("verdicts", "corrections"))
    return verdicts.join(corrected.select("attempt_id", "new_verdict"), "attempt_id", "left").select(
        "attempt_id", F.coalesce("new_verdict", "verdict").alias("verdict")
    )


CHECKIN_ADMISSION_RUN_SQL = (
    "WITH"
    + verdicts_sql("received_at <= TIMESTAMP '2026-01-15 10:30:00'")
    + "\nSELECT attempt_id, checkin_id, user_id, ts, occurrence, verdict FROM verdicts"
)

LATE_ATTEMPT_REPROCESS_SQL = (
    "WITH"
    + verdicts_sql("received_at <= TIMESTAMP '2026-01-10 00:00:00'", prefix="old_")
    + ","
    + verdicts_sql("received_at <= TIMESTAMP '2026-01-15 10:30:00'", prefix="new_")
    + """
SELECT n.attempt_id, n.checkin_id, n.user_id, o.verdict AS old_verdict, n.verdict AS new_verdict
FROM new_verdicts n JOIN old_verdicts o ON o.attempt_id = n.attempt_id WHERE o.verdict <> n.verdict
"""
)

# An attempt is accepted on its day unless an earlier one of the slot is there, and corrected when one comes later.
DAILY_INGEST_RUN_SQL = (
    "WITH"
    + verdicts_sql()
    + """,
passed AS (SELECT *, CAST(received_at AS DATE) AS day FROM verdicts WHERE verdict IN ('accepted', 'duplicate')),
held AS (
  SELECT a.day, (SELECT min(b.day) FROM passed b WHERE b.checkin_id = a.checkin_id AND b.user_id = a.user_id
                   AND b.occurrence = a.occurrence AND (b.ts, b.attempt_id) < (a.ts, a.attempt_id)) AS rival_day
  FROM passed a),
days AS (SELECT CAST(received_at AS DATE) AS arrival_date, count(*) AS arrived FROM verdicts GROUP BY ALL),
counts AS (
  SELECT arrival_date, arrived,
         (SELECT count(*) FROM held WHERE day = arrival_date AND (rival_day IS NULL OR rival_day > day)) AS accepted,
         (SELECT count(*) FROM held WHERE rival_day = arrival_date AND rival_day > day) AS corrected
  FROM days)
SELECT arrival_date, arrived, accepted, corrected,
       CAST(sum(accepted - corrected) OVER (ORDER BY arrival_date) AS BIGINT) AS attended
FROM counts
"""
)
