"""Nearby places against all pairs, also across the 180th meridian and around the poles."""

import itertools
import math
import random

import pytest

from rainledger.operators.neighbours import compare_with_neighbours, nearby_places


def _apart(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = ((math.radians(x) for x in p) for p in (a, b))
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(half)))


@pytest.mark.parametrize("kilometres", [200, 1500, 30000])
def test_pairs_equal_all_pairs(spark, kilometres):
    rng = random.Random(5)
    near = [(89.5, 10.0), (-89.9, 0.0), (0.0, 179.9), (0.0, 0.0), (60.0, -180.0)]
    places = [(f"S{i % 70}", max(-90.0, min(90.0, lat + rng.uniform(-2, 2))), (lon + rng.uniform(-2, 2) + 180) % 360 - 180)
              for i, (lat, lon) in enumerate(near * 20)]
    places += [("P1", 90.0, 0.0), ("P2", 90.0, 120.0), ("P3", 60.0, 180.0)]
    found = {tuple(r) for r in nearby_places(spark.createDataFrame(places, "station_id string, latitude double, longitude double"), kilometres).collect()}
    assert found == {(*a, *b) for a, b in itertools.permutations(places, 2) if a[0] != b[0] and _apart(a[1:], b[1:]) <= kilometres}


def test_relocated_stations_count_once_per_location(spark):
    rows = [("A", 2000, 10.0, 10.0, 5.0, 3.0), ("A", 2000, 10.0, 10.0, None, 4.0), ("B", 2000, 10.5, 10.0, 1.0, 10.0),
            ("B", 2001, 10.5, 10.0, 1.0, 99.0), ("C", 2000, 95.0, 10.0, 1.0, 1.0), ("C", None, 10.0, 10.0, 1.0, 1.0)]
    table = spark.createDataFrame(rows, "station_id string, year int, latitude double, longitude double, elevation double, avg_value double")
    found = {tuple(r)[:2] + tuple(r)[4:] for r in compare_with_neighbours(table).collect()}
    assert found == {("A", 2000, 5.0, 3.0, 1, 10.0), ("A", 2000, None, 4.0, 1, 10.0), ("B", 2000, 1.0, 10.0, 2, 3.5),
                     ("B", 2001, 1.0, 99.0, 0, None)}
