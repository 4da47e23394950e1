"""Report queries over one data folder: member lists, counts, cards, per-user lists, rosters.

Each function takes ``(spark, data_dir)`` plus keyword parameters; the
``*_SQL`` constants state the default result in plain SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.paging import check_page
from rollcall.functions.ranking import rank_rows
from rollcall.functions.schedule import ts_lit
from rollcall.operators import attendance_calendar as calendar
from rollcall.operators import reports
from rollcall.plans.checkins import DEFAULT_AS_OF, OPEN_AT_FRAGMENT, verdicts_sql
from rollcall.sources.sinks import new_run_dir, write_snapshot
from rollcall.sources.tables import Tables


def unchecked_members(spark: SparkSession, data_dir: str, page: int = 1, size: int = 10) -> DataFrame:
    """Per activity, a page of roster members who have not checked in."""
    t = Tables(spark, data_dir)
    return reports.unchecked_members(t.activities, t.memberships, t.records, t.users, page, size)


def checked_members(spark: SparkSession, data_dir: str, page: int = 1, size: int = 10) -> DataFrame:
    """Per activity, a page of roster members whose stored record is checked."""
    t = Tables(spark, data_dir)
    return reports.checked_members(t.activities, t.memberships, t.records, t.users, page, size)


def attendance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per activity: distinct checked and unchecked users in the stored records."""
    t = Tables(spark, data_dir)
    return reports.attendance_counts(t.activities, t.records)


def activity_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per activity: a display card with names and its own schedule fields."""
    t = Tables(spark, data_dir)
    return reports.activity_cards(t.activities, t.users, t.activity_types, t.methods, t.rosters)


def pending_activities(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                       page: int = 1, size: int = 10) -> DataFrame:
    """Per user, a page of open activities not yet checked in to, newest first."""
    t = Tables(spark, data_dir)
    return reports.pending_activities(t.activities, t.memberships, t.records, t.users, ts_lit(as_of), page, size)


def created_activities(spark: SparkSession, data_dir: str, page: int = 1, size: int = 10) -> DataFrame:
    """Per author, a page of the activities they created."""
    t = Tables(spark, data_dir)
    return reports.created_activities(t.activities, t.rosters, page, size)


def checkin_history(spark: SparkSession, data_dir: str, page: int = 1, size: int = 10) -> DataFrame:
    """Per user, a page of activities they checked in to, latest first."""
    t = Tables(spark, data_dir)
    return reports.checkin_history(t.activities, t.records, t.memberships, t.users, page, size)


def stats_report(spark: SparkSession, data_dir: str, period_type: str = "week") -> DataFrame:
    """Stored statistics of one period type with user names."""
    t = Tables(spark, data_dir)
    return reports.stats_report(t.period_stats, t.users, period_type)


def roster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per roster: the true member count."""
    t = Tables(spark, data_dir)
    return reports.roster_counts(t.rosters, t.memberships)


def member_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rosters whose stored counter is wrong."""
    t = Tables(spark, data_dir)
    return reports.member_count_drift(t.rosters, t.memberships)


def rosters_by_author(spark: SparkSession, data_dir: str, page: int = 1, size: int = 10) -> DataFrame:
    """Per author, a page of rosters with true counts, oldest first."""
    t = Tables(spark, data_dir)
    return reports.rosters_by_author(t.rosters, t.memberships, page, size)


def roster_members(spark: SparkSession, data_dir: str, page: int = 1, size: int = 10) -> DataFrame:
    """Per roster, a page of member ids and names."""
    t = Tables(spark, data_dir)
    return reports.roster_members(t.rosters, t.memberships, t.users, page, size)


def email_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lower-case email: the owning account and how many accounts share it."""
    return reports.email_owners(Tables(spark, data_dir).users)


def user_references(t: Tables) -> DataFrame:
    """Every place a table names a user: (user_id, source)."""
    parts = [
        t.memberships.select("user_id", F.lit("memberships").alias("source")),
        t.records.select("user_id", F.lit("records").alias("source")),
        t.attempts.select("user_id", F.lit("attempts").alias("source")),
        t.activities.select(F.col("author_id").alias("user_id"), F.lit("activities").alias("source")),
        t.rosters.select(F.col("author_id").alias("user_id"), F.lit("rosters").alias("source")),
        t.period_stats.select("user_id", F.lit("period_stats").alias("source")),
        t.change_requests.select("user_id", F.lit("change_requests").alias("source")),
    ]
    return reduce(DataFrame.unionByName, parts).filter(F.col("user_id").isNotNull())


def lookup_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user id referenced by any table, resolved to its account, with a found flag."""
    t = Tables(spark, data_dir)
    return reports.lookup_users(t.users, user_references(t))


def activity_detail_page(spark: SparkSession, data_dir: str, page: int | None = None, size: int = 10,
                         out_dir: str | None = None) -> DataFrame:
    """The activity document for every page of its member lists, or for one page number.

    Members are ranked across tasks, so neither a deep page nor a campus-wide roster needs one task for a list.
    The member lists and their ranks are written to the run folder.
    """
    check_page(1 if page is None else page, size)
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "activity_detail_page", out_dir)
    lists = write_snapshot(reports.member_lists(t.activities, t.memberships, t.records, t.users), f"{run}/members")
    ranked = rank_rows(lists, ["checkin_id", "checked"], [F.col("user_id")], f"{run}/ranked")
    return reports.activity_pages(t.activities, t.records, t.users, ranked, size, page)


def roll_call(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, checkin_id: int | None = None,
              user_id: int | None = None, list_id: int | None = None) -> DataFrame:
    """Per past occurrence and member: who was due and who came, for all or for one activity, user or roster."""
    t = Tables(spark, data_dir)
    wanted = {"checkin_id": checkin_id, "user_id": user_id, "list_id": list_id}

    def only(df: DataFrame) -> DataFrame:
        """The rows of the ids asked for, by those id columns that ``df`` has."""
        for name, value in wanted.items():
            if value is not None and name in df.columns:
                df = df.filter(F.col(name) == value)
        return df

    tables = (only(df) for df in (t.attempts, t.activities, t.memberships, t.users))
    return calendar.roll_call(*tables, ts_lit(as_of))


# ---------------------------------------------------------------------------
# The same results in plain SQL, at the default parameters.
# ---------------------------------------------------------------------------

_MEMBERS = """(SELECT DISTINCT m.list_id, m.user_id FROM memberships m
               WHERE m.user_id IN (SELECT user_id FROM users))"""

UNCHECKED_MEMBERS_SQL = f"""
WITH p AS (
  SELECT c.checkin_id, m.user_id
  FROM activities c JOIN {_MEMBERS} m ON m.list_id = c.list_id
  WHERE NOT EXISTS (SELECT 1 FROM records r WHERE r.checkin_id = c.checkin_id AND r.user_id = m.user_id
                    AND r.is_checked = 1)
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY checkin_id ORDER BY user_id) AS INTEGER) AS rank FROM p
)
SELECT r.checkin_id, r.user_id, u.username, r.rank FROM r JOIN users u ON u.user_id = r.user_id
WHERE r.rank BETWEEN 1 AND 10
"""

CHECKED_MEMBERS_SQL = f"""
WITH p AS (
  SELECT c.checkin_id, m.user_id
  FROM activities c JOIN {_MEMBERS} m ON m.list_id = c.list_id
  WHERE EXISTS (SELECT 1 FROM records r WHERE r.checkin_id = c.checkin_id AND r.user_id = m.user_id
                AND r.is_checked = 1)
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY checkin_id ORDER BY user_id) AS INTEGER) AS rank FROM p
)
SELECT r.checkin_id, r.user_id, u.username, r.rank FROM r JOIN users u ON u.user_id = r.user_id
WHERE r.rank BETWEEN 1 AND 10
"""

ATTENDANCE_COUNTS_SQL = """
SELECT c.checkin_id,
  (SELECT CAST(count(DISTINCT r.user_id) AS BIGINT) FROM records r
   WHERE r.checkin_id = c.checkin_id AND r.is_checked = 1) AS checked_count,
  (SELECT CAST(count(DISTINCT r.user_id) AS BIGINT) FROM records r
   WHERE r.checkin_id = c.checkin_id AND r.is_checked = 0) AS unchecked_count
FROM activities c
"""

ACTIVITY_CARDS_SQL = """
SELECT c.checkin_id, c.title, c.content, u.username AS author_name, t.type_name, w.way_name, l.list_name,
       c.create_time, c.update_time,
       CASE WHEN c.type_id = 1 THEN c.start_time END AS start_time,
       CASE WHEN c.type_id = 1 THEN c.duration_minutes END AS duration_minutes,
       CASE WHEN c.type_id = 2 THEN c.start_date END AS start_date,
       CASE WHEN c.type_id = 2 THEN c.end_date END AS end_date,
       CASE WHEN c.type_id = 2 THEN c.daily_deadline_s END AS daily_deadline_s
FROM activities c
LEFT JOIN users u ON u.user_id = c.author_id
LEFT JOIN activity_types t ON t.type_id = c.type_id
LEFT JOIN methods w ON w.way_id = c.way_id
LEFT JOIN rosters l ON l.list_id = c.list_id
"""

PENDING_ACTIVITIES_SQL = f"""
WITH o AS (SELECT * FROM activities WHERE {OPEN_AT_FRAGMENT.format(t="TIMESTAMP '2026-01-15 10:30:00'")}),
p AS (
  SELECT m.user_id, o.checkin_id, o.title, o.author_id, o.create_time
  FROM o JOIN {_MEMBERS} m ON m.list_id = o.list_id
  WHERE NOT EXISTS (SELECT 1 FROM records r WHERE r.checkin_id = o.checkin_id AND r.user_id = m.user_id
                    AND r.is_checked = 1)
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY create_time DESC NULLS LAST, checkin_id)
                 AS INTEGER) AS rank FROM p
)
SELECT r.user_id, r.checkin_id, r.title, u.username AS author_name, r.create_time, r.rank
FROM r LEFT JOIN users u ON u.user_id = r.author_id WHERE r.rank <= 10
"""

CREATED_ACTIVITIES_SQL = """
WITH r AS (
  SELECT c.author_id, c.checkin_id, c.title, c.list_id, c.status,
         CAST(row_number() OVER (PARTITION BY c.author_id ORDER BY c.checkin_id) AS INTEGER) AS rank
  FROM activities c
)
SELECT r.author_id, r.checkin_id, r.title, l.list_name, r.status, r.rank
FROM r LEFT JOIN rosters l ON l.list_id = r.list_id WHERE r.rank <= 10
"""

CHECKIN_HISTORY_SQL = """
WITH p AS (
  SELECT r.user_id, r.checkin_id, max(r.check_time) AS check_time
  FROM records r JOIN activities c ON c.checkin_id = r.checkin_id
  WHERE r.is_checked = 1
    AND EXISTS (SELECT 1 FROM memberships m WHERE m.list_id = c.list_id AND m.user_id = r.user_id)
  GROUP BY r.user_id, r.checkin_id
), r AS (
  SELECT p.*, c.title, c.author_id,
         CAST(row_number() OVER (PARTITION BY p.user_id ORDER BY p.check_time DESC NULLS LAST, p.checkin_id)
              AS INTEGER) AS rank
  FROM p JOIN activities c ON c.checkin_id = p.checkin_id
)
SELECT r.user_id, r.checkin_id, r.title, u.username AS author_name, r.check_time, r.rank
FROM r LEFT JOIN users u ON u.user_id = r.author_id WHERE r.rank <= 10
"""

STATS_REPORT_SQL = """
SELECT s.checkin_id, s.user_id, u.username, s.period_type, s.period_start, s.period_end,
       s.checkin_count, s.last_checkin_time
FROM period_stats s LEFT JOIN users u ON u.user_id = s.user_id
WHERE s.period_type = 'week'
"""

ROSTER_COUNTS_SQL = """
SELECT l.list_id, (SELECT CAST(count(DISTINCT m.user_id) AS BIGINT) FROM memberships m
                   WHERE m.list_id = l.list_id) AS member_count
FROM rosters l
"""

MEMBER_COUNT_DRIFT_SQL = f"""
SELECT l.list_id, l.member_count AS stored, a.member_count AS actual, l.member_count - a.member_count AS diff
FROM rosters l JOIN ({ROSTER_COUNTS_SQL}) a ON a.list_id = l.list_id
WHERE l.member_count IS DISTINCT FROM a.member_count
"""

ROSTERS_BY_AUTHOR_SQL = f"""
WITH r AS (
  SELECT l.author_id, l.list_id, l.list_name, a.member_count, l.create_time,
         CAST(row_number() OVER (PARTITION BY l.author_id ORDER BY l.create_time ASC NULLS FIRST, l.list_id)
              AS INTEGER) AS rank
  FROM rosters l JOIN ({ROSTER_COUNTS_SQL}) a ON a.list_id = l.list_id
)
SELECT * FROM r WHERE rank <= 10
"""

ROSTER_MEMBERS_SQL = f"""
WITH r AS (
  SELECT m.list_id, m.user_id,
         CAST(row_number() OVER (PARTITION BY m.list_id ORDER BY m.user_id) AS INTEGER) AS rank
  FROM {_MEMBERS} m WHERE m.list_id IN (SELECT list_id FROM rosters)
)
SELECT r.list_id, r.user_id, u.username, r.rank FROM r JOIN users u ON u.user_id = r.user_id WHERE r.rank <= 10
"""

EMAIL_OWNERS_SQL = """
SELECT lower(email) AS email, min(user_id) AS user_id, arg_min(username, user_id) AS username,
       CAST(count(*) AS BIGINT) AS accounts
FROM users WHERE email IS NOT NULL AND email <> ''
GROUP BY lower(email)
"""

LOOKUP_USERS_SQL = """
WITH refs AS (
  SELECT user_id, 'memberships' AS source FROM memberships
  UNION ALL SELECT user_id, 'records' FROM records
  UNION ALL SELECT user_id, 'attempts' FROM attempts
  UNION ALL SELECT author_id, 'activities' FROM activities
  UNION ALL SELECT author_id, 'rosters' FROM rosters
  UNION ALL SELECT user_id, 'period_stats' FROM period_stats
  UNION ALL SELECT user_id, 'change_requests' FROM change_requests
), per AS (
  SELECT user_id, count(*) AS n, list_sort(list_distinct(list(source))) AS sources
  FROM refs WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT p.user_id, u.username, u.email, u.user_id IS NOT NULL AS found, CAST(p.n AS BIGINT) AS references, p.sources
FROM per p LEFT JOIN users u ON u.user_id = p.user_id
"""

ROLL_CALL_SQL = (
    "WITH"
    + verdicts_sql("ts < TIMESTAMP '2026-01-15 10:30:00'")
    + """,
days AS (
  SELECT checkin_id, list_id, CAST(start_time AS DATE) AS occurrence FROM activities
  WHERE type_id = 1 AND start_time + to_minutes(duration_minutes) < TIMESTAMP '2026-01-15 10:30:00'
  UNION ALL
  SELECT checkin_id, list_id,
         CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP),
                                     CAST(least(end_date, DATE '2026-01-14') AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
  FROM activities WHERE type_id = 2 AND start_date IS NOT NULL AND end_date IS NOT NULL)
SELECT d.checkin_id, d.occurrence, m.user_id, d.list_id, u.username, v.ts IS NOT NULL AS present, v.ts AS check_time
FROM days d JOIN (SELECT DISTINCT list_id, user_id FROM memberships) m ON m.list_id = d.list_id
LEFT JOIN users u ON u.user_id = m.user_id
LEFT JOIN verdicts v ON v.checkin_id = d.checkin_id AND v.user_id = m.user_id AND v.occurrence = d.occurrence
  AND v.verdict = 'accepted'
"""
)

ACTIVITY_DETAIL_PAGE_SQL = f"""
WITH m AS (
  SELECT c.checkin_id, u.user_id, u.username AS user_name,
         EXISTS (SELECT 1 FROM records r WHERE r.checkin_id = c.checkin_id AND r.user_id = u.user_id AND r.is_checked = 1) AS checked
  FROM activities c JOIN (SELECT DISTINCT list_id, user_id FROM memberships) l ON l.list_id = c.list_id
  JOIN users u ON u.user_id = l.user_id),
k AS (SELECT *, CAST(ceil(row_number() OVER (PARTITION BY checkin_id, checked ORDER BY user_id) / 10.0) AS INTEGER) AS page FROM m),
p AS (SELECT checkin_id, page,
             COALESCE(list((user_id, user_name) ORDER BY user_id) FILTER (WHERE checked), []) AS present,
             COALESCE(list((user_id, user_name) ORDER BY user_id) FILTER (WHERE NOT checked), []) AS absent
      FROM k GROUP BY ALL)
SELECT c.checkin_id, COALESCE(p.page, 1) AS page, c.type_id, c.way_id, c.title, c.content, c.create_time, c.update_time,
       CASE WHEN type_id = 1 THEN start_time END AS start_time, CASE WHEN type_id = 1 THEN duration_minutes END AS duration_minutes,
       CASE WHEN type_id = 2 THEN start_date END AS start_date, CASE WHEN type_id = 2 THEN end_date END AS end_date,
       CASE WHEN type_id = 2 THEN daily_deadline_s END AS daily_deadline_s,
       n.checked_count, n.unchecked_count AS un_checked_count,
       COALESCE(p.present, []) AS checked_members, COALESCE(p.absent, []) AS un_checked_members
FROM activities c JOIN ({ATTENDANCE_COUNTS_SQL}) n ON n.checkin_id = c.checkin_id LEFT JOIN p ON p.checkin_id = c.checkin_id
"""
