"""Calendar periods for statistics: day, Monday-to-Sunday week, month, year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "year")


def period_start(d: Column, grain: str) -> Column:
    """First day of the period of ``grain`` that contains date ``d``."""
    if grain == "day":
        return d
    if grain == "week":
        # trunc(..., 'week') gives the Monday of the ISO week.
        return F.trunc(d, "week")
    if grain == "month":
        return F.trunc(d, "month")
    if grain == "year":
        return F.trunc(d, "year")
    raise ValueError(f"unknown grain {grain!r}")


def period_end(start: Column, grain: str) -> Column:
    """Last day of the period that starts on ``start``."""
    if grain == "day":
        return start
    if grain == "week":
        return F.date_add(start, 6)
    if grain == "month":
        return F.last_day(start)
    if grain == "year":
        return F.date_add(F.add_months(start, 12), -1)
    raise ValueError(f"unknown grain {grain!r}")
