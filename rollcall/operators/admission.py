"""Check-in admission: proof checks and the verdict ladder.

Every attempt gets exactly one verdict; the first matching rung wins:

1. ``unknown_activity`` - the activity does not exist;
2. ``closed`` - the activity is not open at the attempt's own ``ts``;
3. the proof of the attempt's own method: ``bad_code`` (1), ``token_expired``
   (2), ``out_of_range`` (3), ``bad_method`` (anything else); missing proof
   fails;
4. ``not_member`` - the user is not on the activity's roster;
5. ``duplicate`` - an earlier attempt (by ``ts, attempt_id``) of the same slot
   ``(checkin_id, user_id, occurrence)`` passed rungs 1-4;
6. ``accepted``.

Plan shape (what to expect in ``explain``): the activity columns needed are
joined with a size-checked broadcast, and rungs 1-3 are decided on the spot, so
that the proofs go no further. What is left of an attempt moves once, by
``(list_id, user_id)``: for the roster check, to drop redelivered copies, and to
find the first passer of each slot. An activity has one roster, so all attempts
for a slot are there, and a busy activity is spread over its members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.geo import haversine_m, within_radius
from rollcall.functions.joins import broadcast_if_small
from rollcall.functions.ordering import order_key
from rollcall.functions.schedule import is_open_at, occurrence_of

UNKNOWN_ACTIVITY = "unknown_activity"
CLOSED = "closed"
BAD_CODE = "bad_code"
TOKEN_EXPIRED = "token_expired"
OUT_OF_RANGE = "out_of_range"
BAD_METHOD = "bad_method"
NOT_MEMBER = "not_member"
DUPLICATE = "duplicate"
ACCEPTED = "accepted"

VERDICTS = (UNKNOWN_ACTIVITY, CLOSED, BAD_CODE, TOKEN_EXPIRED, OUT_OF_RANGE, BAD_METHOD, NOT_MEMBER, DUPLICATE, ACCEPTED)

METHOD_CODE = 1
METHOD_QR = 2
METHOD_POSITION = 3

SLOT = ["checkin_id", "user_id", "occurrence"]

# Attempt columns the ladder reads.
ATTEMPT_COLS = ["attempt_id", "checkin_id", "user_id", "ts", "received_at", "way_id", "code", "token_exp", "lat", "lng"]

# Activity columns the ladder reads, renamed so they never clash with the
# attempt's own columns.
_ACTIVITY_COLS = {
    "checkin_id": "checkin_id",
    "list_id": "a_list_id",
    "type_id": "a_type_id",
    "start_time": "a_start_time",
    "duration_minutes": "a_duration_minutes",
    "start_date": "a_start_date",
    "end_date": "a_end_date",
    "daily_deadline_s": "a_daily_deadline_s",
    "code": "a_code",
    "latitude": "a_latitude",
    "longitude": "a_longitude",
    "radius": "a_radius",
}


def activity_side(activities: DataFrame) -> DataFrame:
    """The pruned, prefixed activity columns the ladder needs, broadcast when small."""
    pruned = activities.select(*[F.col(c).alias(a) for c, a in _ACTIVITY_COLS.items()]).withColumn(
        "a_known", F.lit(True)
    )
    return broadcast_if_small(pruned)


def code_ok(code: Column, expected: Column) -> Column:
    """Exact, case- and space-sensitive equality; null on either side fails."""
    return F.coalesce(code == expected, F.lit(False))


def token_ok(ts: Column, token_exp: Column) -> Column:
    """The decoded pass is valid iff it expires at or after the attempt."""
    return F.coalesce(ts <= token_exp, F.lit(False))


def distance_col() -> Column:
    return haversine_m(F.col("lat"), F.col("lng"), F.col("a_latitude"), F.col("a_longitude"))


def dedupe_attempts(attempts: DataFrame) -> DataFrame:
    """One row per ``attempt_id``; redelivered copies are identical rows, so a hash ``distinct`` suffices."""
    return attempts.distinct()


def code_checks(attempts: DataFrame, activities: DataFrame) -> DataFrame:
    """For each distinct code attempt: does the code match the activity's exactly?"""
    act = activity_side(activities)
    att = dedupe_attempts(attempts.filter(F.col("way_id") == METHOD_CODE).select("attempt_id", "checkin_id", "code"))
    return att.join(act, "checkin_id", "left").select(
        "attempt_id", "checkin_id", code_ok(F.col("code"), F.col("a_code")).alias("code_ok")
    )


def qr_token_checks(attempts: DataFrame) -> DataFrame:
    """For each distinct QR attempt: was the pass still valid at ``ts``?"""
    att = dedupe_attempts(
        attempts.filter(F.col("way_id") == METHOD_QR).select("attempt_id", "checkin_id", "ts", "token_exp")
    )
    return att.select(
        "attempt_id",
        "checkin_id",
        token_ok(F.col("ts"), F.col("token_exp")).alias("token_ok"),
        F.timestamp_diff("SECOND", F.col("ts"), F.col("token_exp")).alias("seconds_left"),
    )


def position_checks(attempts: DataFrame, activities: DataFrame) -> DataFrame:
    """For each distinct position attempt of a known activity: distance and fence test."""
    act = activity_side(activities)
    att = dedupe_attempts(
        attempts.filter(F.col("way_id") == METHOD_POSITION).select("attempt_id", "checkin_id", "lat", "lng")
    )
    return (
        att.join(act, "checkin_id", "inner")
        .withColumn("distance_m", distance_col())
        .select(
            "attempt_id",
            "checkin_id",
            "distance_m",
            within_radius(F.col("distance_m"), F.col("a_radius")).alias("inside"),
            F.col("a_radius").alias("radius"),
        )
    )


def proof_ok() -> Column:
    """Whether the attempt's proof, chosen by its own ``way_id``, is valid."""
    way = F.col("way_id")
    return (
        F.when(way == METHOD_CODE, code_ok(F.col("code"), F.col("a_code")))
        .when(way == METHOD_QR, token_ok(F.col("ts"), F.col("token_exp")))
        .when(way == METHOD_POSITION, within_radius(distance_col(), F.col("a_radius")))
        .otherwise(F.lit(False))
    )


def failed_proof_verdict() -> Column:
    way = F.col("way_id")
    return (
        F.when(way == METHOD_CODE, F.lit(BAD_CODE))
        .when(way == METHOD_QR, F.lit(TOKEN_EXPIRED))
        .when(way == METHOD_POSITION, F.lit(OUT_OF_RANGE))
        .otherwise(F.lit(BAD_METHOD))
    )


def screen_attempts(attempts: DataFrame, activities: DataFrame, memberships: DataFrame,
                    act: DataFrame | None = None, refused: bool = True) -> DataFrame:
    """Attempts with their activity facts and the verdict of rungs 1-4.

    ``verdict`` is null for attempts that pass rungs 1-4; those compete for
    their slot. Copies of an attempt are not removed here. Output columns:
    attempt_id, checkin_id, user_id, ts, received_at, way_id, list_id, type_id,
    occurrence, verdict. ``act`` is the prepared activity side, when the caller
    already has it. Without ``refused``, attempts that fail rungs 1-3 are left
    out before any attempt moves.
    """
    screened = screen_proofs(attempts, activities, act)
    if not refused:
        # The null is stated again, or the proofs would be checked a second time to compute it.
        screened = screened.filter(F.col("verdict").isNull()).withColumn("verdict", F.lit(None).cast("string"))
    return check_members(screened, memberships)


def screen_proofs(attempts: DataFrame, activities: DataFrame, act: DataFrame | None = None) -> DataFrame:
    """:func:`screen_attempts` up to rung 3, which moves no attempt if the activities are broadcast."""
    act = act if act is not None else activity_side(activities)
    verdict = (
        F.when(F.col("a_known").isNull(), F.lit(UNKNOWN_ACTIVITY))
        .when(~is_open_at(F.col("ts"), prefix="a_"), F.lit(CLOSED))
        .when(~proof_ok(), failed_proof_verdict())
    )
    return attempts.select(*ATTEMPT_COLS).join(act, "checkin_id", "left").select(
        "attempt_id",
        "checkin_id",
        "user_id",
        "ts",
        "received_at",
        "way_id",
        F.col("a_list_id").alias("list_id"),
        F.col("a_type_id").alias("type_id"),
        occurrence_of(F.col("ts"), prefix="a_").alias("occurrence"),
        verdict.alias("verdict"),
    )


def check_members(screened: DataFrame, memberships: DataFrame) -> DataFrame:
    """Rung 4 for the attempts of :func:`screen_proofs` that have no verdict yet."""
    members = memberships.select("list_id", "user_id").distinct().withColumn("_member", F.lit(True))
    verdict = F.coalesce("verdict", F.when(F.col("_member").isNull(), F.lit(NOT_MEMBER)))
    return screened.join(members, ["list_id", "user_id"], "left").select(
        *[verdict.alias(c) if c == "verdict" else F.col(c) for c in screened.columns]
    )


def open_and_proven(attempts: DataFrame, activities: DataFrame, act: DataFrame | None = None) -> DataFrame:
    """Attempts made while their activity was open and with a valid proof, copies included.

    Columns: those of the attempt, of the activity side (``a_``), and ``occurrence``.
    """
    act = act if act is not None else activity_side(activities)
    return (
        attempts.select(*ATTEMPT_COLS)
        .join(act, "checkin_id", "inner")
        .filter(is_open_at(F.col("ts"), prefix="a_") & proof_ok())
        .withColumn("occurrence", occurrence_of(F.col("ts"), prefix="a_"))
    )


def slot_holders(valid: DataFrame) -> DataFrame:
    """The attendance log of ``valid`` attempts: the earliest of each slot."""
    return valid.groupBy(*SLOT).agg(
        F.min("ts").alias("check_time"), F.min_by("attempt_id", order_key("ts", "attempt_id")).alias("attempt_id")
    )


def accepted_slots(attempts: DataFrame, activities: DataFrame, memberships: DataFrame) -> DataFrame:
    """The attendance log of ``attempts`` without a verdict for each: (checkin_id, user_id, occurrence, check_time, attempt_id).

    Equal to the accepted ones of :func:`judge_attempts`. Slots don't affect each other, so attempts outside
    the wanted occurrences may be filtered out first.
    """
    members = memberships.select(F.col("list_id").alias("a_list_id"), "user_id").distinct()
    return slot_holders(open_and_proven(attempts, activities).join(members, ["a_list_id", "user_id"], "left_semi"))


def decide_slots(screened: DataFrame, arrival: str = "ts") -> DataFrame:
    """The last rung for ``screened`` attempts, without copies: the first of each slot by ``arrival, attempt_id`` is accepted.

    The rows are already together by roster and user after the roster check, so
    they are only sorted here. Those that compete come first in their slot;
    copies of an attempt are neighbours.
    """
    slot = Window.partitionBy("list_id", "user_id", "checkin_id", "occurrence").orderBy(
        F.asc_nulls_first("verdict"), arrival, "attempt_id"
    )
    place = F.when(F.row_number().over(slot) == 1, F.lit(ACCEPTED)).otherwise(F.lit(DUPLICATE))
    return (
        screened.withColumn("_before", F.lag("attempt_id").over(slot))
        .withColumn("verdict", F.coalesce("verdict", place))
        .filter(~F.col("_before").eqNullSafe(F.col("attempt_id")))
        .drop("_before")
    )


def judge_attempts(attempts: DataFrame, activities: DataFrame, memberships: DataFrame, refused: bool = True) -> DataFrame:
    """One verdict per distinct ``attempt_id`` by the full ladder.

    Columns: attempt_id, checkin_id, user_id, ts, received_at, way_id, list_id,
    type_id, occurrence, verdict. Without ``refused``, only attempts that pass
    rungs 1-3 are judged: they alone compete for slots, and Spark can't apply a
    filter on the verdict before slots are decided.
    """
    return decide_slots(screen_attempts(attempts, activities, memberships, refused=refused))


def accepted_attendance(verdicts: DataFrame) -> DataFrame:
    """The attendance log rows of accepted verdicts: one per slot."""
    return verdicts.filter(F.col("verdict") == ACCEPTED).select(
        "checkin_id", "user_id", "occurrence", F.col("ts").alias("check_time"), "attempt_id"
    )
