"""Column expressions for activity schedules.

An activity is *one-off* (type 1: ``start_time`` plus ``duration_minutes``)
or *recurring* (type 2: ``start_date`` to ``end_date``, open each day until
``daily_deadline_s`` seconds after midnight). All functions here build
JVM-side ``Column`` expressions over the activity's columns, so they stay
inside whole-stage code generation. Time is always an argument; nothing reads
the wall clock.

Calendar dates compare with timestamps as midnight, so a recurring activity
is open on its end date only at 00:00:00 exactly. This follows the stored
schedule semantics and is deliberate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_OFF = 1
RECURRING = 2

# Days after an activity ends before it may be purged.
RETENTION_DAYS = 30


def ts_lit(value: str | dt.datetime | Column) -> Column:
    """A wall-clock timestamp literal (``timestamp_ntz``)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp_ntz(F.lit(value))


def col(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def seconds_of_day(t: Column) -> Column:
    """Seconds after midnight of a timestamp."""
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def midnight(d: Column) -> Column:
    """A date as the timestamp of its midnight."""
    return d.cast("timestamp_ntz")


def one_off_end(prefix: str = "") -> Column:
    """``start_time + duration_minutes`` minutes."""
    return F.timestamp_add("MINUTE", F.col(f"{prefix}duration_minutes"), F.col(f"{prefix}start_time"))


def is_open_at(t: Column, prefix: str = "") -> Column:
    """Whether the activity is open at ``t``; never null.

    One-off: ``start_time <= t <= start_time + duration`` (both ends included).
    Recurring: ``start_date 00:00 <= t <= end_date 00:00`` and the time of day
    before ``daily_deadline_s``. Other types, or a needed field that is null,
    are closed.
    """
    p = prefix
    type_id = F.col(f"{p}type_id")
    one_off = (F.col(f"{p}start_time") <= t) & (t <= one_off_end(p))
    recurring = (
        (midnight(F.col(f"{p}start_date")) <= t)
        & (t <= midnight(F.col(f"{p}end_date")))
        & (seconds_of_day(t) < F.col(f"{p}daily_deadline_s"))
    )
    return F.coalesce(
        F.when(type_id == ONE_OFF, one_off).when(type_id == RECURRING, recurring),
        F.lit(False),
    )


def occurrence_of(t: Column, prefix: str = "") -> Column:
    """The occurrence an attempt at ``t`` belongs to.

    The calendar date of ``t`` for a recurring activity, the date of
    ``start_time`` for a one-off, else null.
    """
    type_id = F.col(f"{prefix}type_id")
    return F.when(type_id == RECURRING, F.to_date(t)).when(
        type_id == ONE_OFF, F.to_date(F.col(f"{prefix}start_time"))
    )


def current_occurrence(as_of: Column, prefix: str = "") -> Column:
    """The occurrence that is current at ``as_of``."""
    type_id = F.col(f"{prefix}type_id")
    return F.when(type_id == RECURRING, F.to_date(as_of)).when(
        type_id == ONE_OFF, F.to_date(F.col(f"{prefix}start_time"))
    )


def _ceil_minutes(seconds: Column) -> Column:
    return F.ceil(seconds / F.lit(60.0)).cast("bigint")


def remaining_minutes(as_of: Column, prefix: str = "") -> Column:
    """Whole minutes left at ``as_of`` until the activity closes.

    One-off: ``max(0, ceil((end - as_of) / 60 s))``, which includes any wait
    before the start. Recurring and open: minutes until today's deadline.
    Anything else: 0.
    """
    p = prefix
    type_id = F.col(f"{p}type_id")
    one_off_secs = F.timestamp_diff("SECOND", as_of, one_off_end(p))
    deadline = F.timestamp_add("SECOND", F.col(f"{p}daily_deadline_s"), midnight(F.to_date(as_of)))
    recurring_secs = F.timestamp_diff("SECOND", as_of, deadline)
    return F.coalesce(
        F.when(
            (type_id == ONE_OFF) & F.col(f"{p}start_time").isNotNull() & F.col(f"{p}duration_minutes").isNotNull(),
            F.greatest(F.lit(0).cast("bigint"), _ceil_minutes(one_off_secs)),
        ).when(
            (type_id == RECURRING) & is_open_at(as_of, p),
            _ceil_minutes(recurring_secs),
        ),
        F.lit(0).cast("bigint"),
    )


def is_expired_at(t: Column, prefix: str = "") -> Column:
    """Whether the activity is past its retention at ``t``; never null.

    One-off: ``t > end + 30 days``. Recurring: ``date(t) > end_date + 30 days``.
    A needed field that is null, or another type, never expires. Exactly
    30 days after the end is kept.
    """
    p = prefix
    type_id = F.col(f"{p}type_id")
    one_off = t > F.timestamp_add("DAY", F.lit(RETENTION_DAYS), one_off_end(p))
    recurring = F.to_date(t) > F.date_add(F.col(f"{p}end_date"), RETENTION_DAYS)
    return F.coalesce(
        F.when(type_id == ONE_OFF, one_off).when(type_id == RECURRING, recurring),
        F.lit(False),
    )
