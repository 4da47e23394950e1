"""Explicit schemas of the attendance tables.

Every table is read with one of these schemas, never by inference, so a file
written by another tool with a wider type fails loudly instead of changing a
column's meaning. Timestamps are wall-clock times without a zone
(``TimestampNTZType``); ids are 64-bit and never pass through a double.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_DATE = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USERS = _struct(
    ("user_id", _L), ("username", _S), ("email", _S), ("create_time", _TS), ("update_time", _TS)
)

ACTIVITY_TYPES = _struct(("type_id", _L), ("type_name", _S))

METHODS = _struct(("way_id", _L), ("way_name", _S))

ROSTERS = _struct(
    ("list_id", _L), ("author_id", _L), ("list_name", _S), ("member_count", _L), ("create_time", _TS)
)

MEMBERSHIPS = _struct(("list_id", _L), ("user_id", _L))

ACTIVITIES = _struct(
    ("checkin_id", _L),
    ("author_id", _L),
    ("title", _S),
    ("content", _S),
    ("list_id", _L),
    ("type_id", _L),
    ("way_id", _L),
    ("status", _I),
    ("create_time", _TS),
    ("update_time", _TS),
    ("code", _S),
    ("longitude", _D),
    ("latitude", _D),
    ("radius", _D),
    ("start_date", _DATE),
    ("end_date", _DATE),
    ("daily_deadline_s", _I),
    ("start_time", _TS),
    ("duration_minutes", _L),
)

RECORDS = _struct(
    ("checkin_id", _L), ("list_id", _L), ("user_id", _L), ("is_checked", _I), ("check_time", _TS)
)

PERIOD_STATS = _struct(
    ("checkin_id", _L),
    ("user_id", _L),
    ("period_type", _S),
    ("period_start", _DATE),
    ("period_end", _DATE),
    ("checkin_count", _L),
    ("last_checkin_time", _TS),
)

ATTEMPTS = _struct(
    ("attempt_id", _L),
    ("ts", _TS),
    ("user_id", _L),
    ("checkin_id", _L),
    ("way_id", _L),
    ("code", _S),
    ("token_exp", _TS),
    ("lat", _D),
    ("lng", _D),
    ("received_at", _TS),
)

CHANGE_REQUESTS = _struct(
    ("request_id", _L), ("ts", _TS), ("route", _S), ("user_id", _L), ("body", _S)
)

# The append-only log of accepted check-ins written by the admission jobs.
ATTENDANCE = _struct(
    ("checkin_id", _L), ("user_id", _L), ("occurrence", _DATE), ("check_time", _TS), ("attempt_id", _L)
)

# The same log as daily ingestion keeps it: with the attempt that held the slot before, by arrival date.
HOLDERS = T.StructType([*ATTENDANCE.fields, *_struct(("replaced", _L), ("arrival_date", _DATE)).fields])

# The report of daily ingestion.
INGEST_DAYS = _struct(("arrival_date", _DATE), ("arrived", _L), ("accepted", _L), ("corrected", _L), ("attended", _L))

TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "activity_types": ACTIVITY_TYPES,
    "methods": METHODS,
    "rosters": ROSTERS,
    "memberships": MEMBERSHIPS,
    "activities": ACTIVITIES,
    "records": RECORDS,
    "period_stats": PERIOD_STATS,
    "attempts": ATTEMPTS,
    "change_requests": CHANGE_REQUESTS,
}

# Length limits of the text columns, in characters.
TEXT_LIMITS = {
    ("users", "username"): 64,
    ("users", "email"): 64,
    ("rosters", "list_name"): 128,
    ("activities", "title"): 128,
    ("activities", "content"): 8192,
}
