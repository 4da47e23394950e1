"""Maintenance jobs and checks over one data folder.

Jobs write every output table to a new folder of a run directory (by
default under the shared ``spark.checkpoint.dir``) and return their report
read back from it; inputs are never rewritten.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.schedule import ts_lit
from rollcall.operators import audit, loading, maintenance
from rollcall.operators.audit import KEYS, key_text
from rollcall.operators.feed import row_changes
from rollcall.operators.stats import upsert_stats
from rollcall.plans.checkins import DEFAULT_AS_OF, OPEN_AT_FRAGMENT
from rollcall.plans.statistics import nightly_new_rows
from rollcall.schemas import TEXT_LIMITS
from rollcall.sources import layout
from rollcall.sources.sinks import new_run_dir, write_snapshot
from rollcall.sources.tables import Tables, table_path

DEFAULT_PURGE_AS_OF = "2026-01-20 00:05:00"


def status_refresh_run(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """Recompute every activity's open flag; write a refreshed snapshot; return the changes."""
    t = Tables(spark, data_dir)
    at = ts_lit(as_of)
    run = new_run_dir(spark, "status_refresh_run", out_dir)
    write_snapshot(maintenance.refresh_status(t.activities, at), f"{run}/activities")
    return write_snapshot(maintenance.status_changes(t.activities, at), f"{run}/status_changes")


def nightly_maintenance_run(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_PURGE_AS_OF,
                            out_dir: str | None = None) -> DataFrame:
    """Refresh statuses, reset recurring records for the new day, purge past retention.

    Writes new snapshots of activities, records and period_stats with the
    purge cascaded; returns one row per activity with its action.
    """
    t = Tables(spark, data_dir)
    report, acts, recs, stats = maintenance.nightly_maintenance(t.activities, t.records, t.period_stats, ts_lit(as_of))
    run = new_run_dir(spark, "nightly_maintenance_run", out_dir)
    write_snapshot(acts, f"{run}/activities")
    write_snapshot(recs, f"{run}/records")
    write_snapshot(stats, f"{run}/period_stats", partition_by=["period_type"])
    return write_snapshot(report, f"{run}/report")


def nightly_change_feed(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_PURGE_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Statistics, then maintenance, and a feed of every stored row that the night adds, changes or removes.

    Copies kept elsewhere apply ``feed/<table>``, which has the new values. The new tables are under
    ``tables/<table>.parquet`` in the run folder.
    """
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "nightly_change_feed", out_dir)
    stats = write_snapshot(upsert_stats(t.period_stats, nightly_new_rows(t, as_of)), f"{run}/statistics")
    _, *tables = maintenance.nightly_maintenance(t.activities, t.records, stats, ts_lit(as_of))
    changes = []
    for name, new in zip(("activities", "records", "period_stats"), tables):
        new = write_snapshot(new, table_path(f"{run}/tables", name))
        rows = write_snapshot(row_changes(t.read(name), new, KEYS[name]), f"{run}/feed/{name}")
        changes.append(rows.select(F.lit(name).alias("table_name"), key_text(KEYS[name]).alias("key_text"), "change", "changed_columns"))
    return reduce(DataFrame.unionByName, changes)


def retention_preview(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_PURGE_AS_OF) -> DataFrame:
    """Activities past retention and how many dependent rows a purge would remove."""
    t = Tables(spark, data_dir)
    return maintenance.retention_preview(t.activities, t.records, t.period_stats, ts_lit(as_of))


def validate_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule each stored activity breaks."""
    return maintenance.validate_activities(Tables(spark, data_dir).activities)


def integrity_audit_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit every table and write the violations to a new folder."""
    t = Tables(spark, data_dir)
    frames = {name: t.read(name) for name in audit.KEYS}
    run = new_run_dir(spark, "integrity_audit_run", out_dir)
    return write_snapshot(audit.audit(frames), f"{run}/violations")


def constraint_load_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load six tables under the constraints of the schema; one row per row left out, with the first test it failed.

    The clean tables are under ``tables/<table>.parquet`` in the run folder, which can be read like any data
    folder, and the rows left out under ``quarantine``, with all their columns.
    """
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "constraint_load_run", out_dir)
    kept, report = {}, []
    for name, screen in loading.SCREENS.items():
        table = t.read(name)
        # Kept in memory, or on disk, so that the table is screened once for both outputs.
        screened = screen(table, kept).select(*table.columns, loading.REASON).persist()
        try:
            clean = screened.filter(F.col(loading.REASON).isNull()).drop(loading.REASON)
            kept[name] = write_snapshot(clean, table_path(f"{run}/tables", name))
            left_out = write_snapshot(screened.filter(F.col(loading.REASON).isNotNull()), f"{run}/quarantine/{name}")
        finally:
            screened.unpersist()
        report.append(left_out.select(F.lit(name).alias("table_name"), key_text(KEYS[name]).alias("key_text"), loading.REASON))
    return reduce(DataFrame.unionByName, report)


def bucket_layout_run(spark: SparkSession, data_dir: str, buckets: int = layout.BUCKETS,
                      out_dir: str | None = None) -> DataFrame:
    """Store the tables that are joined most in buckets of their keys; per table its rows and its largest bucket.

    Later jobs open ``<run folder>/<table>`` with ``rollcall.sources.layout.open_bucketed`` and join without a shuffle.
    """
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "bucket_layout_run", out_dir)
    sizes = []
    for name, keys in layout.BUCKET_KEYS.items():
        stored = layout.write_bucketed(t.read(name), f"{run}/{name}", f"{name}_{uuid.uuid4().hex}", keys, buckets)
        by_bucket = stored.groupBy(F.pmod(F.hash(*keys), F.lit(buckets)).alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
        sizes.append(by_bucket.agg(F.lit(name).alias("table_name"), F.sum("n").alias("rows"), F.max("n").alias("largest_bucket")))
    return write_snapshot(reduce(DataFrame.unionByName, sizes), f"{run}/report")


# ---------------------------------------------------------------------------
# The same results in plain SQL.
# ---------------------------------------------------------------------------

STATUS_REFRESH_RUN_SQL = f"""
SELECT checkin_id, status AS old_status, new_status FROM (
  SELECT checkin_id, status,
         CASE WHEN {OPEN_AT_FRAGMENT.format(t="TIMESTAMP '2026-01-15 10:30:00'")} THEN 1 ELSE 0 END AS new_status
  FROM activities)
WHERE status IS DISTINCT FROM new_status
"""

_EXPIRED = """COALESCE(CASE
    WHEN type_id = 1 THEN TIMESTAMP '2026-01-20 00:05:00' > start_time + to_minutes(duration_minutes) + INTERVAL 30 DAY
    WHEN type_id = 2 THEN DATE '2026-01-20' > end_date + INTERVAL 30 DAY
  END, FALSE)"""

RETENTION_PREVIEW_SQL = f"""
SELECT c.checkin_id, c.type_id,
  (SELECT CAST(count(*) AS BIGINT) FROM records r WHERE r.checkin_id = c.checkin_id) AS records,
  (SELECT CAST(count(*) AS BIGINT) FROM period_stats s WHERE s.checkin_id = c.checkin_id) AS stats
FROM activities c WHERE {_EXPIRED}
"""

NIGHTLY_MAINTENANCE_RUN_SQL = f"""
SELECT c.checkin_id,
  CASE WHEN {_EXPIRED} THEN 'purged' ELSE 'kept' END AS action,
  CASE WHEN {_EXPIRED} THEN NULL
       WHEN {OPEN_AT_FRAGMENT.format(t="TIMESTAMP '2026-01-20 00:05:00'")} THEN 1 ELSE 0 END AS new_status,
  CASE WHEN NOT {_EXPIRED} AND c.type_id = 2 THEN
    (SELECT CAST(count(*) AS BIGINT) FROM records r WHERE r.checkin_id = c.checkin_id AND r.is_checked = 1
       AND CAST(r.check_time AS DATE) < DATE '2026-01-20')
  ELSE CAST(0 AS BIGINT) END AS reset_records
FROM activities c
"""

VALIDATE_ACTIVITIES_SQL = """
SELECT checkin_id, rule FROM (
  SELECT checkin_id, 'unknown_type' AS rule FROM activities WHERE type_id IS NULL OR type_id NOT IN (1, 2)
  UNION ALL SELECT checkin_id, 'unknown_way' FROM activities WHERE way_id IS NULL OR way_id NOT IN (1, 2, 3)
  UNION ALL SELECT checkin_id, 'one_off_fields' FROM activities WHERE type_id = 1 AND (start_time IS NULL
    OR duration_minutes IS NULL OR start_date IS NOT NULL OR end_date IS NOT NULL OR daily_deadline_s IS NOT NULL)
  UNION ALL SELECT checkin_id, 'recurring_fields' FROM activities WHERE type_id = 2 AND (start_date IS NULL
    OR end_date IS NULL OR daily_deadline_s IS NULL OR start_time IS NOT NULL OR duration_minutes IS NOT NULL)
  UNION ALL SELECT checkin_id, 'code_missing' FROM activities WHERE way_id = 1 AND code IS NULL
  UNION ALL SELECT checkin_id, 'position_missing' FROM activities
    WHERE way_id = 3 AND (longitude IS NULL OR latitude IS NULL OR radius IS NULL)
  UNION ALL SELECT checkin_id, 'date_order' FROM activities WHERE start_date > end_date
  UNION ALL SELECT checkin_id, 'duration' FROM activities WHERE duration_minutes <= 0
)
"""

INTEGRITY_AUDIT_RUN_SQL = f"""
WITH v AS (
  SELECT 'users' AS table_name, 'duplicate_key' AS rule, CAST(user_id AS VARCHAR) AS key_text, count(*) AS rows
    FROM users GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'rosters', 'duplicate_key', CAST(list_id AS VARCHAR), count(*) FROM rosters GROUP BY 3
    HAVING count(*) > 1
  UNION ALL SELECT 'memberships', 'duplicate_key', list_id || '|' || user_id, count(*) FROM memberships GROUP BY 3
    HAVING count(*) > 1
  UNION ALL SELECT 'activities', 'duplicate_key', CAST(checkin_id AS VARCHAR), count(*) FROM activities GROUP BY 3
    HAVING count(*) > 1
  UNION ALL SELECT 'records', 'duplicate_key', checkin_id || '|' || user_id, count(*) FROM records GROUP BY 3
    HAVING count(*) > 1
  UNION ALL SELECT 'period_stats', 'duplicate_key',
    checkin_id || '|' || user_id || '|' || period_type || '|' || strftime(period_start, '%Y-%m-%d'), count(*)
    FROM period_stats GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'attempts', 'duplicate_key', CAST(attempt_id AS VARCHAR), count(*) FROM attempts GROUP BY 3
    HAVING count(*) > 1
  UNION ALL SELECT 'change_requests', 'duplicate_key', CAST(request_id AS VARCHAR), count(*) FROM change_requests
    GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'users', 'duplicate_name', lower(username), count(*) FROM users GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'memberships', 'orphan_roster', list_id || '|' || user_id, count(*) FROM memberships
    WHERE list_id NOT IN (SELECT list_id FROM rosters) GROUP BY 3
  UNION ALL SELECT 'activities', 'orphan_roster', CAST(checkin_id AS VARCHAR), count(*) FROM activities
    WHERE list_id NOT IN (SELECT list_id FROM rosters) GROUP BY 3
  UNION ALL SELECT 'memberships', 'orphan_user', list_id || '|' || user_id, count(*) FROM memberships
    WHERE user_id NOT IN (SELECT user_id FROM users) GROUP BY 3
  UNION ALL SELECT 'records', 'orphan_activity', checkin_id || '|' || user_id, count(*) FROM records
    WHERE checkin_id NOT IN (SELECT checkin_id FROM activities) GROUP BY 3
  UNION ALL SELECT 'period_stats', 'orphan_activity',
    checkin_id || '|' || user_id || '|' || period_type || '|' || strftime(period_start, '%Y-%m-%d'), count(*)
    FROM period_stats WHERE checkin_id NOT IN (SELECT checkin_id FROM activities) GROUP BY 3
  UNION ALL SELECT 'records', 'orphan_membership', r.checkin_id || '|' || r.user_id, count(*) FROM records r
    WHERE NOT EXISTS (SELECT 1 FROM memberships m WHERE m.list_id = r.list_id AND m.user_id = r.user_id) GROUP BY 3
  UNION ALL SELECT 'users', 'too_long:username', CAST(user_id AS VARCHAR), count(*) FROM users
    WHERE length(username) > 64 GROUP BY 3
  UNION ALL SELECT 'users', 'too_long:email', CAST(user_id AS VARCHAR), count(*) FROM users
    WHERE length(email) > 64 GROUP BY 3
  UNION ALL SELECT 'rosters', 'too_long:list_name', CAST(list_id AS VARCHAR), count(*) FROM rosters
    WHERE length(list_name) > 128 GROUP BY 3
  UNION ALL SELECT 'activities', 'too_long:title', CAST(checkin_id AS VARCHAR), count(*) FROM activities
    WHERE length(title) > 128 GROUP BY 3
  UNION ALL SELECT 'activities', 'too_long:content', CAST(checkin_id AS VARCHAR), count(*) FROM activities
    WHERE length(content) > 8192 GROUP BY 3
  UNION ALL SELECT 'activities', rule, CAST(checkin_id AS VARCHAR), count(*) FROM ({VALIDATE_ACTIVITIES_SQL})
    GROUP BY 2, 3
)
SELECT table_name, rule, key_text, CAST(rows AS BIGINT) AS rows FROM v
"""

_TOO_LONG = {
    table: " OR ".join(f"COALESCE(length({c}) > {n}, FALSE)" for (t, c), n in TEXT_LIMITS.items() if t == table)
    for table in ("users", "rosters", "activities")
}

CONSTRAINT_LOAD_RUN_SQL = f"""
WITH u AS (SELECT *, {_TOO_LONG['users']} AS long FROM users),
u2 AS (SELECT *, CASE WHEN long THEN 'too_long'
                      WHEN user_id > min(user_id) OVER (PARTITION BY lower(username), long) THEN 'duplicate_name' END AS reason
       FROM u),
l AS (SELECT *, CASE WHEN {_TOO_LONG['rosters']} THEN 'too_long' END AS reason FROM rosters),
m AS (SELECT *, CASE WHEN list_id NOT IN (SELECT list_id FROM l WHERE reason IS NULL) THEN 'orphan_roster'
                     WHEN user_id NOT IN (SELECT user_id FROM u2 WHERE reason IS NULL) THEN 'orphan_user' END AS reason
      FROM (SELECT DISTINCT * FROM memberships)),
c AS (SELECT *, CASE WHEN {_TOO_LONG['activities']} THEN 'too_long'
                     WHEN list_id NOT IN (SELECT list_id FROM l WHERE reason IS NULL) THEN 'orphan_roster'
                     WHEN checkin_id IN (SELECT checkin_id FROM ({VALIDATE_ACTIVITIES_SQL})) THEN 'invalid' END AS reason
      FROM activities),
r AS (SELECT *, CASE WHEN checkin_id NOT IN (SELECT checkin_id FROM c WHERE reason IS NULL) THEN 'orphan_activity'
                     WHEN NOT EXISTS (SELECT 1 FROM m WHERE m.reason IS NULL AND m.list_id = records.list_id
                                      AND m.user_id = records.user_id) THEN 'orphan_membership' END AS reason
      FROM records),
s AS (SELECT *, CASE WHEN checkin_id NOT IN (SELECT checkin_id FROM c WHERE reason IS NULL) THEN 'orphan_activity' END
                AS reason FROM period_stats)
SELECT * FROM (
  SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_text, reason FROM u2
  UNION ALL SELECT 'rosters', CAST(list_id AS VARCHAR), reason FROM l
  UNION ALL SELECT 'memberships', concat_ws('|', list_id, user_id), reason FROM m
  UNION ALL SELECT 'activities', CAST(checkin_id AS VARCHAR), reason FROM c
  UNION ALL SELECT 'records', concat_ws('|', checkin_id, user_id), reason FROM r
  UNION ALL SELECT 'period_stats', concat_ws('|', checkin_id, user_id, period_type, period_start), reason FROM s
) WHERE reason IS NOT NULL
"""
