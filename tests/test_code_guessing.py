"""Runs of wrong codes, reported as attempts arrive in any order."""

from __future__ import annotations

import itertools

from rollcall.operators.guessing import code_tries, guessing_runs
from tests.builders import attempt, frame, one_off, ts


def at(clock: str) -> str:
    return f"2026-01-05 {clock}"


def tries(user: int, first_id: int, *sent: tuple[str, str | None]) -> list[dict]:
    """Code attempts on activity 1, whose right code is made up for the test."""
    return [attempt(first_id + k, 1, user, at(clock), 1, code=code) for k, (clock, code) in enumerate(sent)]


ACTIVITY = one_off(1, 1, at("08:00:00"), 60, code="K7")
SOLVED = tries(1, 10, ("08:00:00", "a"), ("08:10:00", "A"), ("08:20:00", None), ("08:30:00", "K7"))
APART = tries(2, 20, ("08:00:00", "a"), ("08:01:00", "a"), ("08:12:01", "b"), ("08:13:00", "b"))
TOO_LATE = tries(3, 30, ("08:58:00", "a"), ("08:59:00", "b"), ("09:00:00", "c"), ("09:00:01", "d"), ("09:10:01", "K7"))
BRIDGE = tries(2, 40, ("08:06:00", "c"))


def rows(df) -> list[tuple]:
    return sorted((r.user_id, r.first_ts, r.last_ts, r.failures, r.codes, r.solved) for r in df.collect())


def test_gaps_copies_and_solutions(spark):
    sent = SOLVED + SOLVED[:2] + APART + TOO_LATE + [attempt(50 + k, 9, 4, at("08:00:00"), 1, code="x") for k in range(5)]
    found = guessing_runs(code_tries(frame(spark, "attempts", sent), frame(spark, "activities", [ACTIVITY])), 600, 3)
    assert rows(found) == [
        (1, ts(at("08:00:00")), ts(at("08:20:00")), 3, 2, True),
        (3, ts(at("08:58:00")), ts(at("09:00:00")), 3, 3, False),
    ]
