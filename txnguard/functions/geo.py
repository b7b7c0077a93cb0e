"""Distances and coarse geographic risk."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km: 2R·atan2(√a, √(1−a)); null if a coordinate is null.

    ``a`` is capped at 1 (keeping nulls) so rounding never takes the square root of a
    negative number.
    """
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def geo_risk_score(lat: Column) -> Column:
    """2.0 beyond 60° of latitude, 1.0 beyond 40°, else 0.5 (null latitude counts as 0)."""
    x = F.abs(F.coalesce(lat, F.lit(0.0)))
    return F.when(x > 60, 2.0).when(x > 40, 1.0).otherwise(0.5)
