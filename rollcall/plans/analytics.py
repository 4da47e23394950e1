"""Attendance analytics over one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.schedule import ts_lit
from rollcall.operators import admission, analytics, clashes
from rollcall.plans.checkins import DEFAULT_AS_OF, POSITION_CHECKS_SQL, verdicts_sql
from rollcall.sources.sinks import shared_root
from rollcall.sources.tables import Tables


def _verdicts(t: Tables, attempts: DataFrame | None = None) -> DataFrame:
    return admission.judge_attempts(attempts if attempts is not None else t.attempts, t.activities, t.memberships)


def attendance_rate_by_roster_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per roster and week: expected and attended recurring slots."""
    t = Tables(spark, data_dir)
    return analytics.attendance_rate_by_roster_week(_verdicts(t), t.activities, t.memberships)


def absence_streaks(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per recurring activity and member: longest and current run of missed days."""
    t = Tables(spark, data_dir)
    at = ts_lit(as_of)
    verdicts = _verdicts(t, t.attempts.filter(F.col("ts") < at))
    return analytics.absence_streaks(verdicts, t.activities, t.memberships, at)


def verdict_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and method: attempts per verdict."""
    return analytics.verdict_summary_daily(_verdicts(Tables(spark, data_dir)))


def punctuality_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per one-off activity: how soon after the start members checked in."""
    t = Tables(spark, data_dir)
    return analytics.punctuality_by_activity(_verdicts(t), t.activities, t.memberships)


def approx_checkin_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per one-off activity: approximate median and 90th percentile check-in delay."""
    t = Tables(spark, data_dir)
    return analytics.approx_checkin_delay_quantiles(_verdicts(t), t.activities)


def geofence_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per position activity: attempts outside the fence and how far."""
    t = Tables(spark, data_dir)
    return analytics.geofence_failure_report(admission.position_checks(t.attempts, t.activities))


def user_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rosters, records, attempts, accepted, first and last attempt."""
    t = Tables(spark, data_dir)
    return analytics.user_engagement_summary(t.users, t.memberships, t.records, _verdicts(t))


def roster_overlap(spark: SparkSession, data_dir: str, min_shared: int = 5) -> DataFrame:
    """Roster pairs sharing at least ``min_shared`` members."""
    return analytics.roster_overlap(Tables(spark, data_dir).memberships, min_shared)


def busiest_slots(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The activity occurrences with the most accepted check-ins."""
    return analytics.busiest_slots(_verdicts(Tables(spark, data_dir)), top)


def approx_distinct_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and method: approximately how many distinct users tried."""
    shared_root(spark)  # the per-group estimates are checkpointed under spark.checkpoint.dir
    return analytics.approx_distinct_daily_users(Tables(spark, data_dir).attempts)


def method_funnel_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and check-in method: attempts, accepted, and rejections by ladder rung."""
    return analytics.method_funnel_weekly(_verdicts(Tables(spark, data_dir)))


def schedule_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of one-off activities that overlap in time and share members, and how many attended both."""
    t = Tables(spark, data_dir)
    return clashes.schedule_clashes(t.attempts, t.activities, t.memberships)


# ---------------------------------------------------------------------------
# The same results in plain SQL (exact queries only).
# ---------------------------------------------------------------------------

_V = "WITH" + verdicts_sql()

ATTENDANCE_RATE_BY_ROSTER_WEEK_SQL = (
    _V
    + """,
acts AS (SELECT checkin_id, list_id, start_date, end_date FROM activities
         WHERE type_id = 2 AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date),
days AS (SELECT a.checkin_id, a.list_id, CAST(d AS DATE) AS day
         FROM acts a, generate_series(CAST(a.start_date AS TIMESTAMP), CAST(a.end_date AS TIMESTAMP),
                                      INTERVAL 1 DAY) g(d)),
sizes AS (SELECT list_id, count(DISTINCT user_id) AS members FROM memberships GROUP BY list_id),
expected AS (SELECT d.list_id, CAST(date_trunc('week', d.day) AS DATE) AS week_start, sum(s.members) AS expected
             FROM days d JOIN sizes s ON s.list_id = d.list_id GROUP BY 1, 2),
attended AS (SELECT v.list_id, CAST(date_trunc('week', v.ts) AS DATE) AS week_start, count(*) AS attended
             FROM verdicts v WHERE v.verdict = 'accepted' AND v.checkin_id IN (SELECT checkin_id FROM acts)
             GROUP BY 1, 2)
SELECT e.list_id, e.week_start, CAST(e.expected AS BIGINT) AS expected,
       CAST(COALESCE(a.attended, 0) AS BIGINT) AS attended,
       CAST(COALESCE(a.attended, 0) AS DOUBLE) / e.expected AS rate
FROM expected e LEFT JOIN attended a ON a.list_id = e.list_id AND a.week_start = e.week_start
WHERE e.expected > 0
"""
)

ABSENCE_STREAKS_SQL = (
    "WITH"
    + verdicts_sql("ts < TIMESTAMP '2026-01-15 10:30:00'")
    + """,
acts AS (SELECT checkin_id, list_id, start_date, least(end_date, DATE '2026-01-14') AS last_day FROM activities
         WHERE type_id = 2 AND start_date IS NOT NULL AND end_date IS NOT NULL),
grid AS (SELECT a.checkin_id, m.user_id, CAST(g.d AS DATE) AS day
         FROM acts a JOIN (SELECT DISTINCT list_id, user_id FROM memberships) m ON m.list_id = a.list_id,
              generate_series(CAST(a.start_date AS TIMESTAMP), CAST(a.last_day AS TIMESTAMP), INTERVAL 1 DAY) g(d)
         WHERE a.start_date <= a.last_day),
hit AS (SELECT DISTINCT checkin_id, user_id, CAST(ts AS DATE) AS day FROM verdicts WHERE verdict = 'accepted'),
marked AS (SELECT g.*, h.day IS NOT NULL AS present FROM grid g
           LEFT JOIN hit h ON h.checkin_id = g.checkin_id AND h.user_id = g.user_id AND h.day = g.day),
runs AS (SELECT *, sum(CASE WHEN present THEN 1 ELSE 0 END)
                     OVER (PARTITION BY checkin_id, user_id ORDER BY day) AS island FROM marked),
lens AS (SELECT checkin_id, user_id, island, count(*) FILTER (WHERE NOT present) AS len, max(day) AS run_end
         FROM runs GROUP BY 1, 2, 3),
agg AS (SELECT checkin_id, user_id, count(*) AS days, count(*) FILTER (WHERE present) AS attended_days,
               max(day) AS last_day FROM marked GROUP BY 1, 2)
SELECT a.checkin_id, a.user_id, CAST(a.days AS BIGINT) AS days, CAST(a.attended_days AS BIGINT) AS attended_days,
       CAST((SELECT max(len) FROM lens l WHERE l.checkin_id = a.checkin_id AND l.user_id = a.user_id) AS BIGINT)
         AS longest_absence,
       CAST((SELECT len FROM lens l WHERE l.checkin_id = a.checkin_id AND l.user_id = a.user_id
             AND l.run_end = a.last_day) AS BIGINT) AS current_absence
FROM agg a
"""
)

VERDICT_SUMMARY_DAILY_SQL = (
    _V
    + """
SELECT CAST(ts AS DATE) AS day, way_id, verdict, CAST(count(DISTINCT attempt_id) AS BIGINT) AS attempts
FROM verdicts GROUP BY 1, 2, 3
"""
)

PUNCTUALITY_BY_ACTIVITY_SQL = (
    _V
    + """,
d AS (SELECT v.checkin_id, c.list_id, date_diff('second', c.start_time, v.ts) AS delay
      FROM verdicts v JOIN activities c ON c.checkin_id = v.checkin_id
      WHERE v.verdict = 'accepted' AND c.type_id = 1),
sizes AS (SELECT list_id, count(DISTINCT user_id) AS members FROM memberships GROUP BY list_id)
SELECT d.checkin_id, CAST(count(*) AS BIGINT) AS accepted, CAST(COALESCE(max(s.members), 0) AS BIGINT) AS members,
       avg(d.delay) AS avg_delay_s, CAST(max(d.delay) AS BIGINT) AS max_delay_s,
       CASE WHEN COALESCE(max(s.members), 0) > 0 THEN count(*) / max(s.members) END AS share
FROM d LEFT JOIN sizes s ON s.list_id = d.list_id GROUP BY d.checkin_id
"""
)

GEOFENCE_FAILURE_REPORT_SQL = f"""
WITH pc AS ({POSITION_CHECKS_SQL})
SELECT pc.checkin_id, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE NOT inside) AS BIGINT) AS outside,
       CAST(count(*) FILTER (WHERE distance_m IS NULL) AS BIGINT) AS no_position,
       max(distance_m) FILTER (WHERE NOT inside) AS max_outside_m,
       max(c.radius) AS radius
FROM pc JOIN activities c ON c.checkin_id = pc.checkin_id GROUP BY pc.checkin_id
"""

USER_ENGAGEMENT_SUMMARY_SQL = (
    _V
    + """
SELECT u.user_id,
  (SELECT CAST(count(DISTINCT list_id) AS BIGINT) FROM memberships m WHERE m.user_id = u.user_id) AS rosters,
  (SELECT CAST(count(*) AS BIGINT) FROM records r WHERE r.user_id = u.user_id) AS enrolled,
  (SELECT CAST(count(DISTINCT attempt_id) AS BIGINT) FROM attempts a WHERE a.user_id = u.user_id) AS attempts,
  (SELECT CAST(count(*) AS BIGINT) FROM verdicts v WHERE v.user_id = u.user_id AND v.verdict = 'accepted')
    AS accepted,
  (SELECT min(ts) FROM attempts a WHERE a.user_id = u.user_id) AS first_attempt,
  (SELECT max(ts) FROM attempts a WHERE a.user_id = u.user_id) AS last_attempt
FROM users u
"""
)

ROSTER_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT list_id, user_id FROM memberships),
sizes AS (SELECT list_id, count(*) AS n FROM m GROUP BY list_id),
pairs AS (SELECT a.list_id AS list_a, b.list_id AS list_b, count(*) AS shared
          FROM m a JOIN m b ON a.user_id = b.user_id AND a.list_id < b.list_id GROUP BY 1, 2)
SELECT p.list_a, p.list_b, CAST(p.shared AS BIGINT) AS shared,
       CAST(p.shared AS DOUBLE) / (sa.n + sb.n - p.shared) AS jaccard
FROM pairs p JOIN sizes sa ON sa.list_id = p.list_a JOIN sizes sb ON sb.list_id = p.list_b
WHERE p.shared >= 5
"""

BUSIEST_SLOTS_SQL = (
    _V
    + """,
c AS (SELECT checkin_id, occurrence, count(*) AS checked FROM verdicts WHERE verdict = 'accepted' GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY checked DESC, checkin_id, occurrence) AS INTEGER) AS rank,
       checkin_id, occurrence, CAST(checked AS BIGINT) AS checked
FROM c ORDER BY rank LIMIT 20
"""
)

METHOD_FUNNEL_WEEKLY_SQL = (
    _V
    + """
SELECT CAST(date_trunc('week', ts) AS DATE) AS week_start, way_id, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE verdict = 'accepted') AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE verdict = 'unknown_activity') AS BIGINT) AS unknown_activity,
       CAST(count(*) FILTER (WHERE verdict = 'closed') AS BIGINT) AS closed,
       CAST(count(*) FILTER (WHERE verdict IN ('bad_code', 'token_expired', 'out_of_range', 'bad_method')) AS BIGINT)
         AS failed_proof,
       CAST(count(*) FILTER (WHERE verdict = 'not_member') AS BIGINT) AS not_member,
       CAST(count(*) FILTER (WHERE verdict = 'duplicate') AS BIGINT) AS duplicate,
       count(*) FILTER (WHERE verdict = 'accepted') / count(*) AS acceptance_rate
FROM verdicts GROUP BY 1, 2
"""
)

SCHEDULE_CLASHES_SQL = (
    "WITH"
    + verdicts_sql()
    + """,
o AS (SELECT checkin_id, list_id, start_time AS s, start_time + to_minutes(duration_minutes) AS e FROM activities
      WHERE type_id = 1 AND start_time IS NOT NULL AND duration_minutes >= 0),
m AS (SELECT DISTINCT list_id, user_id FROM memberships),
acc AS (SELECT DISTINCT checkin_id, user_id FROM verdicts WHERE verdict = 'accepted')
SELECT a.checkin_id AS checkin_a, b.checkin_id AS checkin_b, greatest(a.s, b.s) AS overlap_start,
       least(a.e, b.e) AS overlap_end, count(*) AS members, count(x.user_id + y.user_id) AS attended_both
FROM o a JOIN o b ON a.checkin_id < b.checkin_id AND a.s <= b.e AND b.s <= a.e
JOIN m ma ON ma.list_id = a.list_id JOIN m mb ON mb.list_id = b.list_id AND mb.user_id = ma.user_id
LEFT JOIN acc x ON x.checkin_id = a.checkin_id AND x.user_id = ma.user_id
LEFT JOIN acc y ON y.checkin_id = b.checkin_id AND y.user_id = ma.user_id
GROUP BY ALL
"""
)
