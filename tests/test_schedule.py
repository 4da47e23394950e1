"""Schedule boundaries: open windows, remaining minutes, retention, distance."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rollcall.functions.geo import haversine_m
from rollcall.functions.schedule import is_expired_at, is_open_at, remaining_minutes, ts_lit
from tests.builders import frame, one_off, recurring


def _open(spark, row, at):
    df = frame(spark, "activities", [row])
    return df.select(is_open_at(ts_lit(at)).alias("o")).first()["o"]


@pytest.mark.parametrize(
    "at,expected",
    [("2024-01-01 08:59:59", False), ("2024-01-01 09:00:00", True), ("2024-01-01 09:30:00", True),
     ("2024-01-01 09:30:01", False)],
)
def test_one_off_window_includes_both_ends(spark, at, expected):
    assert _open(spark, one_off(1, 1, "2024-01-01 09:00:00", 30), at) is expected


@pytest.mark.parametrize("at,expected", [("2024-01-02 09:59:59", True), ("2024-01-02 10:00:00", False)])
def test_recurring_deadline_is_exclusive(spark, at, expected):
    assert _open(spark, recurring(1, 1, "2024-01-01", "2024-01-05", 36000), at) is expected


@pytest.mark.parametrize("at,expected", [("2024-01-05 00:00:00", True), ("2024-01-05 00:00:01", False)])
def test_end_date_is_open_only_at_midnight(spark, at, expected):
    assert _open(spark, recurring(1, 1, "2024-01-01", "2024-01-05", 36000), at) is expected


def test_unknown_type_or_missing_field_is_closed(spark):
    assert _open(spark, dict(one_off(1, 1, "2024-01-01 09:00:00", 30), type_id=3), "2024-01-01 09:10:00") is False
    assert _open(spark, dict(one_off(1, 1, "2024-01-01 09:00:00", 30), duration_minutes=None),
                 "2024-01-01 09:00:00") is False


@pytest.mark.parametrize(
    "at,expected",
    [("2024-01-01 09:28:59", 2), ("2024-01-01 09:29:00", 1), ("2024-01-01 09:29:59", 1),
     ("2024-01-01 09:30:00", 0), ("2024-01-01 10:00:00", 0), ("2024-01-01 08:00:00", 90)],
)
def test_remaining_minutes_round_up(spark, at, expected):
    df = frame(spark, "activities", [one_off(1, 1, "2024-01-01 09:00:00", 30)])
    assert df.select(remaining_minutes(ts_lit(at)).alias("r")).first()["r"] == expected


def test_remaining_minutes_recurring_counts_to_todays_deadline(spark):
    df = frame(spark, "activities", [recurring(1, 1, "2024-01-01", "2024-01-05", 36000)])
    assert df.select(remaining_minutes(ts_lit("2024-01-02 09:58:30")).alias("r")).first()["r"] == 2
    assert df.select(remaining_minutes(ts_lit("2024-01-02 10:00:00")).alias("r")).first()["r"] == 0


def test_retention_keeps_exactly_thirty_days(spark):
    rows = [one_off(1, 1, "2024-01-01 09:00:00", 30), recurring(2, 1, "2024-01-01", "2024-01-05", 36000)]
    df = frame(spark, "activities", rows)

    def expired(at):
        return {r["checkin_id"]: r["e"] for r in df.select("checkin_id", is_expired_at(ts_lit(at)).alias("e")).collect()}

    assert expired("2024-01-31 09:30:00") == {1: False, 2: False}
    assert expired("2024-01-31 09:30:01")[1] is True
    assert expired("2024-02-04 23:59:59")[2] is False
    assert expired("2024-02-05 00:00:00")[2] is True


def test_haversine_reference_distances(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0), (0.0, 0.0, 0.001, 0.0), (0.0, 0.0, 1.0, 0.0)],
                               "a double, b double, c double, e double")
    got = [round(r["m"], 3) for r in df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("e")).alias("m"))
           .collect()]
    assert got == [0.0, 111.195, 111194.927]
