"""Great-circle distance as a native Column expression (no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used by the haversine formula.
EARTH_RADIUS_M = 6371000.0


def haversine_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in metres between two points given in degrees.

    ``a = sin^2(dphi / 2) + cos(phi1) * cos(phi2) * sin^2(dlambda / 2)`` and
    ``d = 2 * R * atan2(sqrt(a), sqrt(1 - a))``. Rounding can push ``a`` just
    outside ``[0, 1]``, which would give NaN (and NaN compares greater than
    any radius), so it is clamped with ``when``; ``least``/``greatest`` would
    skip a NULL and hide a missing coordinate. Null in, null out.
    """
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    a = F.when(a < 0, F.lit(0.0)).when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def within_radius(distance: Column, radius: Column) -> Column:
    """True iff both are known and ``distance <= radius``; never null."""
    return F.coalesce(distance <= radius, F.lit(False))
