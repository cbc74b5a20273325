"""Tests for the grid-based neighbour search against brute-force pairwise distances."""

import itertools
import math
import random

import pytest

from seafret.operators.neighbours import EARTH_RADIUS_KM, find_nearby_pairs
from seafret.session import create_local_dataframe


def to_unit_vector(latitude: float, longitude: float) -> tuple[float, float, float]:
    lat = math.radians(latitude)
    lon = math.radians(longitude)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def test_finds_each_nearby_pair_once_at_pole_antimeridian_and_in_dense_cluster(spark):
    rng = random.Random(6)
    coordinates = [(rng.uniform(89.6, 90), rng.uniform(-180, 180)) for _ in range(50)]
    coordinates += [
        (rng.gauss(0, 0.2), rng.gauss(0, 0.2) % 360 - 180) for _ in range(50)
    ]
    coordinates += [(rng.gauss(37.5, 0.3), rng.gauss(-122.5, 0.3)) for _ in range(80)]
    coordinates += [(37.5, -122.5)] * 40
    stations = [(f"S{index:03d}", *point) for index, point in enumerate(coordinates)]
    half_angles = {
        (a[0], b[0]): math.asin(
            math.dist(to_unit_vector(*a[1:]), to_unit_vector(*b[1:])) / 2
        )
        for a, b in itertools.combinations(stations, 2)
    }
    distances_km = {
        pair: 2 * EARTH_RADIUS_KM * angle for pair, angle in half_angles.items()
    }
    expected = {pair: km for pair, km in distances_km.items() if km <= 25}

    stations_df = create_local_dataframe(
        spark, stations, "station_id string, latitude double, longitude double"
    )
    pairs = find_nearby_pairs(stations_df, 25, shard_size=7).collect()
    assert len(pairs) == len(expected)
    actual = {
        (pair.a.station_id, pair.b.station_id): pair.distance_km for pair in pairs
    }
    assert actual == pytest.approx(expected)
