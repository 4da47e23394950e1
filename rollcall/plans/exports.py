"""JSON document exports and the record drift check.

Documents are built with ``to_json(struct(...))`` on the executors. Member
lists are paged per activity before they are collected, so each document
holds at most one page of each list whatever the roster size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.schedule import ONE_OFF, RECURRING, ts_lit
from rollcall.operators import records as rec_ops
from rollcall.operators import reports
from rollcall.plans.checkins import DEFAULT_AS_OF, verdicts_sql
from rollcall.plans.reports import CHECKIN_HISTORY_SQL, CREATED_ACTIVITIES_SQL, PENDING_ACTIVITIES_SQL
from rollcall.sources.sinks import export_json, new_run_dir
from rollcall.sources.tables import Tables

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"


def _paged_members(paged: DataFrame, name: str) -> DataFrame:
    """Per activity, its page of members as an array of {user_id, user_name} in rank order."""
    return paged.groupBy("checkin_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "user_id", "username"))),
            lambda m: F.struct(m["user_id"].alias("user_id"), m["username"].alias("user_name")),
        ).alias(name)
    )


def _doc(fields: list[Column]) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def activity_documents(t: Tables, page: int = 1, size: int = 10) -> DataFrame:
    """(checkin_id as string, doc) per activity."""
    acts = t.activities
    counts = reports.attendance_counts(acts, t.records)
    checked = _paged_members(
        reports.checked_members(acts, t.memberships, t.records, t.users, page, size), "checked_members"
    )
    unchecked = _paged_members(
        reports.unchecked_members(acts, t.memberships, t.records, t.users, page, size), "un_checked_members"
    )
    empty = F.array().cast("array<struct<user_id:bigint,user_name:string>>")
    joined = (
        acts.join(counts, "checkin_id", "left")
        .join(checked, "checkin_id", "left")
        .join(unchecked, "checkin_id", "left")
    )
    common = [
        F.col("checkin_id").cast("string").alias("checkin_id"),
        F.col("type_id"),
        F.col("way_id"),
        F.col("title"),
        F.col("content"),
        F.date_format("create_time", TS_FORMAT).alias("create_time"),
        F.date_format("update_time", TS_FORMAT).alias("update_time"),
    ]
    tail = [
        F.col("checked_count"),
        F.col("unchecked_count").alias("un_checked_count"),
        F.coalesce(F.col("checked_members"), empty).alias("checked_members"),
        F.coalesce(F.col("un_checked_members"), empty).alias("un_checked_members"),
    ]
    one_off = [F.date_format("start_time", TS_FORMAT).alias("start_time"), F.col("duration_minutes")]
    recurring = [
        F.date_format("start_date", DATE_FORMAT).alias("start_date"),
        F.date_format("end_date", DATE_FORMAT).alias("end_date"),
        F.col("daily_deadline_s"),
    ]
    doc = (
        F.when(F.col("type_id") == ONE_OFF, _doc(common + one_off + tail))
        .when(F.col("type_id") == RECURRING, _doc(common + recurring + tail))
        .otherwise(_doc(common + tail))
    )
    return joined.select(F.col("checkin_id").cast("string").alias("checkin_id"), doc.alias("doc"))


def activity_report_export(spark: SparkSession, data_dir: str, page: int = 1, size: int = 10,
                           out_dir: str | None = None) -> DataFrame:
    """One JSON document per activity, written as JSON lines to a new folder."""
    docs = activity_documents(Tables(spark, data_dir), page, size)
    run = new_run_dir(spark, "activity_report_export", out_dir)
    docs.select("doc").write.mode("errorifexists").text(f"{run}/activities")
    written = spark.read.schema("doc string").text(f"{run}/activities")
    return written.select(F.get_json_object("doc", "$.checkin_id").alias("checkin_id"), "doc")


def _id_list(paged: DataFrame, key: str, name: str) -> DataFrame:
    return paged.groupBy(key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "checkin_id"))), lambda r: r["checkin_id"].cast("string")
        ).alias(name)
    )


def user_lists(t: Tables, as_of: Column, page: int = 1, size: int = 10) -> DataFrame:
    """Per user: the first page of their pending, created and history lists, as id strings."""
    pending = _id_list(
        reports.pending_activities(t.activities, t.memberships, t.records, t.users, as_of, page, size),
        "user_id", "pending",
    )
    created = _id_list(
        reports.created_activities(t.activities, t.rosters, page, size).withColumnRenamed("author_id", "user_id"),
        "user_id", "created",
    )
    history = _id_list(
        reports.checkin_history(t.activities, t.records, t.memberships, t.users, page, size), "user_id", "history"
    )
    empty = F.array().cast("array<string>")
    return (
        t.users.select("user_id")
        .join(pending, "user_id", "left")
        .join(created, "user_id", "left")
        .join(history, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("pending", empty).alias("pending"),
            F.coalesce("created", empty).alias("created"),
            F.coalesce("history", empty).alias("history"),
        )
    )


def user_lists_export(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, page: int = 1,
                      size: int = 10, out_dir: str | None = None) -> DataFrame:
    """One JSON document per user with their pending, created and history pages."""
    lists = user_lists(Tables(spark, data_dir), ts_lit(as_of), page, size)
    run = new_run_dir(spark, "user_lists_export", out_dir)
    export_json(lists, f"{run}/users")
    return spark.read.schema(lists.schema).json(f"{run}/users")


def records_drift(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stored records missing, orphaned or wrongly flagged against records derived at ``as_of``."""
    t = Tables(spark, data_dir)
    derived = rec_ops.apply_attendance(t.attempts, t.activities, t.memberships, ts_lit(as_of)).select(
        "checkin_id", "user_id", F.col("is_checked").alias("derived_checked"), F.lit(True).alias("_d")
    )
    stored = t.records.select(
        "checkin_id", "user_id", F.col("is_checked").alias("stored_checked"), F.lit(True).alias("_s")
    )
    both = stored.join(derived, ["checkin_id", "user_id"], "full_outer")
    drift = (
        F.when(F.col("_s").isNull(), F.lit("missing"))
        .when(F.col("_d").isNull(), F.lit("orphan"))
        .when(~F.col("stored_checked").eqNullSafe(F.col("derived_checked")), F.lit("flag"))
    )
    return both.withColumn("drift", drift).filter(F.col("drift").isNotNull()).select(
        "checkin_id", "user_id", "drift", "stored_checked", "derived_checked"
    )


RECORDS_DRIFT_SQL = (
    "WITH"
    + verdicts_sql("received_at <= TIMESTAMP '2026-01-15 10:30:00'")
    + """,
acc AS (
  SELECT v.checkin_id, v.user_id FROM verdicts v JOIN activities c ON c.checkin_id = v.checkin_id
  WHERE v.verdict = 'accepted' AND v.ts <= TIMESTAMP '2026-01-15 10:30:00'
    AND v.occurrence = CASE WHEN c.type_id = 2 THEN DATE '2026-01-15'
                            WHEN c.type_id = 1 THEN CAST(c.start_time AS DATE) END
),
derived AS (
  SELECT c.checkin_id, m.user_id,
         CASE WHEN EXISTS (SELECT 1 FROM acc WHERE acc.checkin_id = c.checkin_id AND acc.user_id = m.user_id)
              THEN 1 ELSE 0 END AS is_checked
  FROM activities c JOIN (SELECT DISTINCT list_id, user_id FROM memberships) m ON m.list_id = c.list_id
)
SELECT COALESCE(s.checkin_id, d.checkin_id) AS checkin_id, COALESCE(s.user_id, d.user_id) AS user_id,
       CASE WHEN s.checkin_id IS NULL THEN 'missing' WHEN d.checkin_id IS NULL THEN 'orphan' ELSE 'flag' END AS drift,
       s.is_checked AS stored_checked, d.is_checked AS derived_checked
FROM records s FULL OUTER JOIN derived d ON s.checkin_id = d.checkin_id AND s.user_id = d.user_id
WHERE s.checkin_id IS NULL OR d.checkin_id IS NULL OR s.is_checked <> d.is_checked
"""
)

USER_LISTS_EXPORT_SQL = f"""
WITH pending AS ({PENDING_ACTIVITIES_SQL}),
created AS ({CREATED_ACTIVITIES_SQL}),
history AS ({CHECKIN_HISTORY_SQL}),
p AS (SELECT user_id, list(CAST(checkin_id AS VARCHAR) ORDER BY rank) AS ids FROM pending GROUP BY user_id),
c AS (SELECT author_id AS user_id, list(CAST(checkin_id AS VARCHAR) ORDER BY rank) AS ids FROM created
      GROUP BY author_id),
h AS (SELECT user_id, list(CAST(checkin_id AS VARCHAR) ORDER BY rank) AS ids FROM history GROUP BY user_id)
SELECT u.user_id, COALESCE(p.ids, CAST([] AS VARCHAR[])) AS pending, COALESCE(c.ids, CAST([] AS VARCHAR[])) AS created,
       COALESCE(h.ids, CAST([] AS VARCHAR[])) AS history
FROM users u LEFT JOIN p ON p.user_id = u.user_id LEFT JOIN c ON c.user_id = u.user_id
LEFT JOIN h ON h.user_id = u.user_id
"""
