"""Period statistics queries and jobs over one data folder.

``stats_*`` compute one grain from the full attempt history;
``stats_full_rebuild`` writes all four grains as a new snapshot;
``nightly_stats_run`` recomputes the periods that contain yesterday and
upserts them into the stored statistics; ``stats_drift`` compares the stored
table with a rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.calendar import GRAINS, period_start
from rollcall.functions.schedule import RECURRING, midnight, ts_lit
from rollcall.operators import admission, stats
from rollcall.plans.checkins import verdicts_sql
from rollcall.sources.sinks import new_run_dir, write_snapshot
from rollcall.sources.tables import Tables

DEFAULT_NIGHTLY_AS_OF = "2026-01-15 00:05:00"


def _verdicts(t: Tables, attempts: DataFrame | None = None) -> DataFrame:
    """Verdicts of the attempts that statistics may count: with a valid proof for an open, recurring activity."""
    recurring = t.activities.filter(F.col("type_id") == RECURRING)
    return admission.judge_attempts(attempts if attempts is not None else t.attempts, recurring, t.memberships, refused=False)


def stats_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recurring activity, user and day: accepted check-ins and the last time."""
    return stats.period_stats(_verdicts(Tables(spark, data_dir)), ("day",))


def stats_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recurring activity, user and Monday-to-Sunday week."""
    return stats.period_stats(_verdicts(Tables(spark, data_dir)), ("week",))


def stats_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recurring activity, user and calendar month."""
    return stats.period_stats(_verdicts(Tables(spark, data_dir)), ("month",))


def stats_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recurring activity, user and calendar year."""
    return stats.period_stats(_verdicts(Tables(spark, data_dir)), ("year",))


def stats_full_rebuild(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild all four grains from the full history and write them as a new snapshot.

    The snapshot is partitioned by ``period_type`` so a reader of one grain
    prunes the others. Returns the written table.
    """
    fresh = stats.period_stats(_verdicts(Tables(spark, data_dir)), GRAINS)
    run = new_run_dir(spark, "stats_full_rebuild", out_dir)
    written = write_snapshot(fresh, f"{run}/period_stats", partition_by=["period_type"])
    return written.select(*stats.STATS_COLS)


def stats_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored day, week and month statistics that are missing, extra or stale."""
    t = Tables(spark, data_dir)
    fresh = stats.period_stats(_verdicts(t), ("day", "week", "month"))
    return stats.stats_drift(t.period_stats, fresh)


def attempts_of_periods(t: Tables, as_of: str) -> DataFrame:
    """Attempts before ``as_of`` since the start of the week or month, whichever is earlier, that contains the day before."""
    at = ts_lit(as_of)
    yesterday = F.date_sub(F.to_date(at), 1)
    start = F.least(period_start(yesterday, "week"), period_start(yesterday, "month"))
    return t.attempts.filter((F.col("ts") >= midnight(start)) & (F.col("ts") < at))


def nightly_new_rows(t: Tables, as_of: str) -> DataFrame:
    """Statistics of the day, week and month containing the day before ``as_of``.

    Day rows are computed once for the span covering all three periods and
    checkpointed; each grain rolls up from them. Only attempts of that span are
    read: a slot of a recurring activity is one day, so earlier ones can't matter.
    """
    yesterday = F.date_sub(F.to_date(ts_lit(as_of)), 1)
    recurring = t.activities.filter(F.col("type_id") == RECURRING)
    accepted = admission.accepted_slots(attempts_of_periods(t, as_of), recurring, t.memberships).select(
        "checkin_id", "user_id", F.col("occurrence").alias("day"), F.col("check_time").alias("ts")
    )
    daily = stats.materialized(stats.daily_counts(accepted))
    out = None
    for grain in ("day", "week", "month"):
        inside = daily.filter(period_start(F.col("day"), grain) == period_start(yesterday, grain))
        part = stats.roll_up(inside, grain)
        out = part if out is None else out.unionByName(part)
    return out


def nightly_stats_run(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_NIGHTLY_AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """Upsert the periods containing yesterday into the stored statistics; write a new snapshot.

    Idempotent: running again with the written table as the stored one gives
    the same rows.
    """
    t = Tables(spark, data_dir)
    merged = stats.upsert_stats(t.period_stats, nightly_new_rows(t, as_of))
    run = new_run_dir(spark, "nightly_stats_run", out_dir)
    return write_snapshot(merged, f"{run}/period_stats", partition_by=["period_type"]).select(*stats.STATS_COLS)


# ---------------------------------------------------------------------------
# The same results in plain SQL.
# ---------------------------------------------------------------------------

_PERIOD_SQL = {
    "day": ("day", "day"),
    "week": ("CAST(date_trunc('week', day) AS DATE)", "CAST(date_trunc('week', day) + INTERVAL 6 DAY AS DATE)"),
    "month": ("CAST(date_trunc('month', day) AS DATE)", "last_day(day)"),
    "year": ("CAST(date_trunc('year', day) AS DATE)", "make_date(year(day), 12, 31)"),
}


def _grain_sql(grain: str, source: str = "acc") -> str:
    start, end = _PERIOD_SQL[grain]
    return f"""SELECT checkin_id, user_id, '{grain}' AS period_type, {start} AS period_start, {end} AS period_end,
       CAST(count(*) AS BIGINT) AS checkin_count, max(ts) AS last_checkin_time
FROM {source} GROUP BY checkin_id, user_id, {start}, {end}"""


_ACC_SQL = (
    "WITH"
    + verdicts_sql()
    + """,
acc AS (SELECT checkin_id, user_id, CAST(ts AS DATE) AS day, ts FROM verdicts
        WHERE verdict = 'accepted' AND type_id = 2)
"""
)

STATS_DAILY_SQL = _ACC_SQL + _grain_sql("day")
STATS_WEEKLY_SQL = _ACC_SQL + _grain_sql("week")
STATS_MONTHLY_SQL = _ACC_SQL + _grain_sql("month")
STATS_YEARLY_SQL = _ACC_SQL + _grain_sql("year")
STATS_FULL_REBUILD_SQL = _ACC_SQL + "\nUNION ALL\n".join(_grain_sql(g) for g in GRAINS)

STATS_DRIFT_SQL = (
    _ACC_SQL
    + """, fresh AS ("""
    + "\nUNION ALL\n".join(_grain_sql(g) for g in ("day", "week", "month"))
    + """), stored AS (SELECT * FROM period_stats WHERE period_type IN ('day', 'week', 'month'))
SELECT COALESCE(s.checkin_id, f.checkin_id) AS checkin_id, COALESCE(s.user_id, f.user_id) AS user_id,
       COALESCE(s.period_type, f.period_type) AS period_type, COALESCE(s.period_start, f.period_start) AS period_start,
       CASE WHEN s.checkin_id IS NULL THEN 'missing' WHEN f.checkin_id IS NULL THEN 'extra' ELSE 'stale' END AS drift,
       s.checkin_count AS stored_count, f.checkin_count AS fresh_count
FROM stored s FULL OUTER JOIN fresh f
  ON s.checkin_id = f.checkin_id AND s.user_id = f.user_id AND s.period_type = f.period_type
 AND s.period_start = f.period_start
WHERE s.checkin_id IS NULL OR f.checkin_id IS NULL
   OR s.checkin_count IS DISTINCT FROM f.checkin_count OR s.period_end IS DISTINCT FROM f.period_end
   OR s.last_checkin_time IS DISTINCT FROM f.last_checkin_time
"""
)

_NIGHTLY_ACC_SQL = (
    "WITH"
    + verdicts_sql("ts < TIMESTAMP '2026-01-15 00:05:00'")
    + """,
acc AS (SELECT checkin_id, user_id, CAST(ts AS DATE) AS day, ts FROM verdicts
        WHERE verdict = 'accepted' AND type_id = 2),
acc_day AS (SELECT * FROM acc WHERE day = DATE '2026-01-14'),
acc_week AS (SELECT * FROM acc WHERE date_trunc('week', day) = date_trunc('week', DATE '2026-01-14')),
acc_month AS (SELECT * FROM acc WHERE date_trunc('month', day) = date_trunc('month', DATE '2026-01-14')),
new_rows AS (
"""
)

NIGHTLY_STATS_RUN_SQL = (
    _NIGHTLY_ACC_SQL
    + "\nUNION ALL\n".join(_grain_sql(g, f"acc_{g}") for g in ("day", "week", "month"))
    + """)
SELECT * FROM new_rows
UNION ALL
SELECT s.* FROM period_stats s
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.checkin_id = s.checkin_id AND n.user_id = s.user_id
                  AND n.period_type = s.period_type AND n.period_start = s.period_start)
"""
)
