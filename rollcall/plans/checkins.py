"""Check-in queries over one data folder: proofs, verdicts, records, head counts.

Each function takes ``(spark, data_dir)`` plus keyword parameters and
returns a lazy DataFrame with the documented columns. The ``*_SQL``
constants state the same results in plain SQL over tables registered under
their own names; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.schedule import is_open_at, remaining_minutes as remaining_minutes_col, ts_lit
from rollcall.operators import admission, records
from rollcall.sources.tables import Tables

DEFAULT_AS_OF = "2026-01-15 10:30:00"

VERDICT_COLS = ["attempt_id", "checkin_id", "user_id", "ts", "occurrence", "verdict"]
RECORD_COLS = ["checkin_id", "list_id", "user_id", "is_checked", "check_time"]


def admit_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per distinct attempt by the admission ladder."""
    t = Tables(spark, data_dir)
    return admission.judge_attempts(t.attempts, t.activities, t.memberships).select(*VERDICT_COLS)


def code_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code attempt: whether the submitted code matches exactly."""
    t = Tables(spark, data_dir)
    return admission.code_checks(t.attempts, t.activities)


def qr_token_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per QR attempt: whether the decoded pass was valid at the attempt's time."""
    return admission.qr_token_checks(Tables(spark, data_dir).attempts)


def position_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per position attempt of a known activity: distance to the centre and fence test."""
    t = Tables(spark, data_dir)
    return admission.position_checks(t.attempts, t.activities).drop("radius")


def open_status(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per activity: whether its schedule is open at ``as_of`` (stored status ignored)."""
    acts = Tables(spark, data_dir).activities
    return acts.select("checkin_id", "type_id", is_open_at(ts_lit(as_of)).alias("is_open"))


def remaining_minutes(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per activity: whole minutes left at ``as_of`` and the expiry of a QR pass issued then."""
    t = ts_lit(as_of)
    acts = Tables(spark, data_dir).activities
    return acts.select("checkin_id", remaining_minutes_col(t).alias("remaining")).withColumn(
        "pass_expires_at", F.timestamp_add("MINUTE", F.col("remaining"), t)
    )


def check_permission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (activity, user) that attempted: does the user hold a record, and their name."""
    t = Tables(spark, data_dir)
    pairs = t.attempts.select("checkin_id", "user_id").dropDuplicates()
    held = t.records.select("checkin_id", "user_id").dropDuplicates().withColumn("permitted", F.lit(True))
    return (
        pairs.join(held, ["checkin_id", "user_id"], "left")
        .join(t.users.select("user_id", "username"), "user_id", "left")
        .select("checkin_id", "user_id", F.coalesce(F.col("permitted"), F.lit(False)).alias("permitted"), "username")
    )


def seed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unchecked record every roster member should have for every activity."""
    t = Tables(spark, data_dir)
    return records.seed_records(t.activities, t.memberships)


def backfill_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed records missing from the stored records."""
    t = Tables(spark, data_dir)
    return records.backfill_records(t.activities, t.memberships, t.records)


def apply_attendance(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every member record as of ``as_of``, derived from accepted attempts."""
    t = Tables(spark, data_dir)
    return records.apply_attendance(t.attempts, t.activities, t.memberships, ts_lit(as_of))


def headcount_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per activity: members, checked in to the current occurrence, and not yet."""
    t = Tables(spark, data_dir)
    return records.headcount_as_of(t.attempts, t.activities, t.memberships, ts_lit(as_of))


# ---------------------------------------------------------------------------
# The same results in plain SQL (tables registered under their own names).
# ---------------------------------------------------------------------------


def verdicts_sql(attempt_filter: str = "TRUE", prefix: str = "", slot_order: str = "ts, attempt_id") -> str:
    """SQL CTEs ending in ``{prefix}verdicts`` for the attempts matching ``attempt_filter``.

    ``slot_order`` decides which passer of a slot is accepted.
    """
    p = prefix
    return f"""
{p}att AS (SELECT DISTINCT * FROM attempts WHERE {attempt_filter}),
{p}joined AS (
  SELECT a.attempt_id, a.checkin_id, a.user_id, a.ts, a.received_at, a.way_id,
         c.checkin_id IS NOT NULL AS known, c.list_id, c.type_id,
         CASE WHEN c.type_id = 2 THEN CAST(a.ts AS DATE)
              WHEN c.type_id = 1 THEN CAST(c.start_time AS DATE) END AS occurrence,
         COALESCE(CASE
           WHEN c.type_id = 1 THEN c.start_time <= a.ts AND a.ts <= c.start_time + to_minutes(c.duration_minutes)
           WHEN c.type_id = 2 THEN CAST(c.start_date AS TIMESTAMP) <= a.ts AND a.ts <= CAST(c.end_date AS TIMESTAMP)
                AND hour(a.ts) * 3600 + minute(a.ts) * 60 + second(a.ts) < c.daily_deadline_s
         END, FALSE) AS is_open,
         CASE
           WHEN a.way_id = 1 THEN COALESCE(a.code = c.code, FALSE)
           WHEN a.way_id = 2 THEN COALESCE(a.ts <= a.token_exp, FALSE)
           WHEN a.way_id = 3 THEN COALESCE(2 * 6371000 * atan2(sqrt(h.x), sqrt(1 - h.x)) <= c.radius, FALSE)
           ELSE FALSE END AS proof_ok,
         EXISTS (SELECT 1 FROM memberships m WHERE m.list_id = c.list_id AND m.user_id = a.user_id) AS member
  FROM {p}att a
  LEFT JOIN activities c ON c.checkin_id = a.checkin_id
  LEFT JOIN LATERAL (
    SELECT CASE WHEN v < 0 THEN 0.0 WHEN v > 1 THEN 1.0 ELSE v END AS x FROM (
      SELECT pow(sin(radians(c.latitude - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(c.latitude)) * pow(sin(radians(c.longitude - a.lng) / 2), 2) AS v)
  ) h ON TRUE
),
{p}screened AS (
  SELECT *, CASE
      WHEN NOT known THEN 'unknown_activity'
      WHEN NOT is_open THEN 'closed'
      WHEN NOT proof_ok THEN CASE way_id WHEN 1 THEN 'bad_code' WHEN 2 THEN 'token_expired'
                                          WHEN 3 THEN 'out_of_range' ELSE 'bad_method' END
      WHEN NOT member THEN 'not_member' END AS pre
  FROM {p}joined
),
{p}verdicts AS (
  SELECT attempt_id, checkin_id, user_id, ts, received_at, way_id, list_id, type_id, occurrence,
         CASE WHEN pre IS NOT NULL THEN pre
              WHEN row_number() OVER (PARTITION BY checkin_id, user_id, occurrence, pre IS NULL
                                      ORDER BY {slot_order}) = 1 THEN 'accepted'
              ELSE 'duplicate' END AS verdict
  FROM {p}screened
)"""


ADMIT_ATTEMPTS_SQL = (
    "WITH" + verdicts_sql() + "\nSELECT attempt_id, checkin_id, user_id, ts, occurrence, verdict FROM verdicts"
)

CODE_CHECKS_SQL = """
SELECT a.attempt_id, a.checkin_id, COALESCE(a.code = c.code, FALSE) AS code_ok
FROM (SELECT DISTINCT attempt_id, checkin_id, code FROM attempts WHERE way_id = 1) a
LEFT JOIN activities c ON c.checkin_id = a.checkin_id
"""

QR_TOKEN_CHECKS_SQL = """
SELECT attempt_id, checkin_id, COALESCE(ts <= token_exp, FALSE) AS token_ok,
       CAST(date_diff('second', ts, token_exp) AS BIGINT) AS seconds_left
FROM (SELECT DISTINCT attempt_id, checkin_id, ts, token_exp FROM attempts WHERE way_id = 2)
"""

POSITION_CHECKS_SQL = """
WITH p AS (
  SELECT a.attempt_id, a.checkin_id, c.radius,
         pow(sin(radians(c.latitude - a.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(c.latitude)) * pow(sin(radians(c.longitude - a.lng) / 2), 2) AS v
  FROM (SELECT DISTINCT attempt_id, checkin_id, lat, lng FROM attempts WHERE way_id = 3) a
  JOIN activities c ON c.checkin_id = a.checkin_id
), d AS (
  SELECT attempt_id, checkin_id, radius,
         2 * 6371000 * atan2(sqrt(CASE WHEN v < 0 THEN 0 WHEN v > 1 THEN 1 ELSE v END),
                             sqrt(1 - CASE WHEN v < 0 THEN 0 WHEN v > 1 THEN 1 ELSE v END)) AS distance_m
  FROM p
)
SELECT attempt_id, checkin_id, distance_m, COALESCE(distance_m <= radius, FALSE) AS inside FROM d
"""

OPEN_AT_FRAGMENT = """COALESCE(CASE
    WHEN type_id = 1 THEN start_time <= {t} AND {t} <= start_time + to_minutes(duration_minutes)
    WHEN type_id = 2 THEN CAST(start_date AS TIMESTAMP) <= {t} AND {t} <= CAST(end_date AS TIMESTAMP)
         AND hour({t}) * 3600 + minute({t}) * 60 + second({t}) < daily_deadline_s
  END, FALSE)"""

OPEN_STATUS_SQL = f"""
SELECT checkin_id, type_id, {OPEN_AT_FRAGMENT.format(t="TIMESTAMP '2026-01-15 10:30:00'")} AS is_open FROM activities
"""

REMAINING_MINUTES_SQL = f"""
WITH r AS (
  SELECT checkin_id, CAST(CASE
      WHEN type_id = 1 AND start_time IS NOT NULL AND duration_minutes IS NOT NULL THEN
        greatest(0, ceil(date_diff('second', TIMESTAMP '2026-01-15 10:30:00',
                                   start_time + to_minutes(duration_minutes)) / 60.0))
      WHEN type_id = 2 AND {OPEN_AT_FRAGMENT.format(t="TIMESTAMP '2026-01-15 10:30:00'")} THEN
        ceil(date_diff('second', TIMESTAMP '2026-01-15 10:30:00',
                       TIMESTAMP '2026-01-15 00:00:00' + to_seconds(daily_deadline_s)) / 60.0)
      ELSE 0 END AS BIGINT) AS remaining
  FROM activities
)
SELECT checkin_id, remaining, TIMESTAMP '2026-01-15 10:30:00' + to_minutes(remaining) AS pass_expires_at FROM r
"""

CHECK_PERMISSION_SQL = """
SELECT p.checkin_id, p.user_id,
       EXISTS (SELECT 1 FROM records r WHERE r.checkin_id = p.checkin_id AND r.user_id = p.user_id) AS permitted,
       u.username
FROM (SELECT DISTINCT checkin_id, user_id FROM attempts) p
LEFT JOIN users u ON u.user_id = p.user_id
"""

SEED_RECORDS_SQL = """
SELECT c.checkin_id, c.list_id, m.user_id, 0 AS is_checked, CAST(NULL AS TIMESTAMP) AS check_time
FROM activities c JOIN (SELECT DISTINCT list_id, user_id FROM memberships) m ON m.list_id = c.list_id
"""

BACKFILL_RECORDS_SQL = f"""
SELECT s.* FROM ({SEED_RECORDS_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM records r WHERE r.checkin_id = s.checkin_id AND r.user_id = s.user_id)
"""

_ACCEPTED_AS_OF_SQL = (
    "WITH"
    + verdicts_sql("received_at <= TIMESTAMP '2026-01-15 10:30:00'")
    + """,
acc AS (
  SELECT v.checkin_id, v.user_id, v.ts AS check_time
  FROM verdicts v JOIN activities c ON c.checkin_id = v.checkin_id
  WHERE v.verdict = 'accepted' AND v.ts <= TIMESTAMP '2026-01-15 10:30:00'
    AND v.occurrence = CASE WHEN c.type_id = 2 THEN DATE '2026-01-15'
                            WHEN c.type_id = 1 THEN CAST(c.start_time AS DATE) END
),
mem AS (
  SELECT c.checkin_id, c.list_id, m.user_id
  FROM activities c JOIN (SELECT DISTINCT list_id, user_id FROM memberships) m ON m.list_id = c.list_id
)"""
)

APPLY_ATTENDANCE_SQL = (
    _ACCEPTED_AS_OF_SQL
    + """
SELECT mem.checkin_id, mem.list_id, mem.user_id,
       CASE WHEN acc.check_time IS NULL THEN 0 ELSE 1 END AS is_checked, acc.check_time
FROM mem LEFT JOIN acc ON acc.checkin_id = mem.checkin_id AND acc.user_id = mem.user_id
"""
)

HEADCOUNT_AS_OF_SQL = (
    _ACCEPTED_AS_OF_SQL
    + """,
rec AS (
  SELECT mem.checkin_id, CASE WHEN acc.check_time IS NULL THEN 0 ELSE 1 END AS is_checked
  FROM mem LEFT JOIN acc ON acc.checkin_id = mem.checkin_id AND acc.user_id = mem.user_id
)
SELECT c.checkin_id,
       CAST(count(rec.checkin_id) AS BIGINT) AS members,
       CAST(COALESCE(sum(rec.is_checked), 0) AS BIGINT) AS checked,
       CAST(count(rec.checkin_id) - COALESCE(sum(rec.is_checked), 0) AS BIGINT) AS unchecked
FROM activities c LEFT JOIN rec ON rec.checkin_id = c.checkin_id
GROUP BY c.checkin_id
"""
)
