"""Nearby places on the globe, found through cells of space instead of all pairs.

Latitude and longitude become a point of the unit sphere. Points within a given distance lie in the
same cube of a grid or in neighbouring ones, also across the 180th meridian and around the poles.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
NEIGHBOUR_KM = 200.0

_PLACE = ["station_id", "latitude", "longitude"]


def _with_cube(places: DataFrame, edge: float) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return places.withColumns({axis: F.floor(at / edge) for axis, at in axes.items()})


def _kilometres() -> F.Column:
    """Great-circle distance between two places, by the haversine formula."""
    lat, other = F.radians("latitude"), F.radians("other_latitude")
    half = (F.pow(F.sin((other - lat) / 2), 2)
            + F.cos(lat) * F.cos(other) * F.pow(F.sin(F.radians(F.col("other_longitude") - F.col("longitude")) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def nearby_places(places: DataFrame, kilometres: float = NEIGHBOUR_KM) -> DataFrame:
    """Pairs of places of different stations at most ``kilometres`` apart, in both directions.

    ``places`` has distinct rows of station_id, latitude and longitude. The second place's columns
    start with ``other_``.
    """
    # A little wider than the chord, so that rounding never puts a neighbour two cubes away.
    edge = 2 * math.sin(min(kilometres / EARTH_RADIUS_KM, math.pi) / 2) * 1.000001 + 1e-9
    cubes = _with_cube(places, edge)
    around = F.array(*(F.struct(*((F.col(axis) + step).alias(axis) for axis, step in zip("xyz", steps)))
                       for steps in ((i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1))))
    others = cubes.select(*(F.col(c).alias(f"other_{c}") for c in _PLACE), F.inline(around))
    return (cubes.join(others, ["x", "y", "z"])
            .where((F.col("station_id") != F.col("other_station_id")) & (_kilometres() <= kilometres))
            .select(*_PLACE, *(f"other_{c}" for c in _PLACE)))


def compare_with_neighbours(station_year: DataFrame, kilometres: float = NEIGHBOUR_KM) -> DataFrame:
    """Each station-year's mean beside the plain mean of nearby stations' means in the same year.

    ``station_year`` is the final station-year rollup, read more than once. Rows without a year, a
    mean or valid coordinates are left out. Which places are near each other is found once for all
    years; a station's own other locations are never its neighbours.
    """
    rows = station_year.where(F.col("year").isNotNull() & F.col("avg_value").isNotNull() & F.col("latitude").between(-90, 90)
                              & F.col("longitude").between(-180, 180)).select(*_PLACE, "year", "elevation", "avg_value")
    # Locations that differ in elevation alone count one by one.
    means = rows.groupBy(*(F.col(c).alias(f"other_{c}") for c in _PLACE), "year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("avg_value").alias("total"))
    near = (nearby_places(rows.select(*_PLACE).distinct(), kilometres).join(means, [f"other_{c}" for c in _PLACE])
            .groupBy(*_PLACE, "year").agg(F.sum("n").alias("neighbours"), F.sum("total").alias("total")))
    return rows.join(near, [*_PLACE, "year"], "left").select(
        "station_id", "year", "latitude", "longitude", "elevation", "avg_value",
        F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours"),
        (F.col("total") / F.col("neighbours")).alias("neighbour_avg"))
