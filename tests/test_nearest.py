"""Nearest places against brute force, with the poles, the 180th meridian and ties."""

from __future__ import annotations

import math
import random

import pytest

from sluice.operators.nearest import is_place, nearest_places
from sluice.plans import wildfires
from tests.oracle import assert_same, duck


def point(lat: float, lng: float) -> tuple[float, float, float]:
    a, b = math.radians(lat), math.radians(lng)
    return math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a)


def km(a: tuple, b: tuple) -> float:
    a, b = point(*a), point(*b)
    return 2 * 6371 * math.atan2(math.dist(a, b), math.dist(a, [-x for x in b]))


def expected(places, targets) -> dict:
    out = {}
    for place in places:
        measured = [(km(place, target), i) for i, *target in targets]
        least = min(measured)[0]
        out[place] = min((i, d) for d, i in measured if d <= least + 1e-6)
    return out


@pytest.mark.parametrize("spread", [180, 1])
def test_nearest_places_match_brute_force(spark, spread):
    draw = random.Random(spread)
    somewhere = lambda: (draw.uniform(-1, 1) * min(spread, 90), draw.uniform(-1, 1) * spread)
    special = [(90.0, 0.0), (-90.0, 12.0), (0.0, 180.0), (0.0, -180.0), (0.0, 179.999), (10.0, -179.999), (0.0, 0.0)]
    targets = [(i, *somewhere()) for i in range(150)]
    # Two ids on one spot, and two spots equally far from the equator.
    targets += [(500, *targets[3][1:]), (501, 0.5, 60.0), (502, -0.5, 60.0), (503, 0.0, 179.9), (504, 89.9, 77.0)]
    places = special + [somewhere() for _ in range(200)] + [(0.0, 60.0), (-70.0, -120.0)]
    found = nearest_places(spark, spark.createDataFrame(places + places[:5], "lat double, lng double"),
                           spark.createDataFrame(targets, "target long, lat double, lng double")).collect()
    want = expected(places, targets)
    assert len(found) == len(want)
    for row in found:
        target, distance = want[row.lat, row.lng]
        assert row.target == target and row.distance_km == pytest.approx(distance, abs=1e-6)


def test_nothing_to_find(spark):
    places = spark.createDataFrame([(1.0, 2.0)], "lat double, lng double")
    assert nearest_places(spark, places, places.selectExpr("1L as target", "lat", "lng").where("false")).count() == 0
    odd = spark.createDataFrame([(None, 1.0), (float("nan"), 1.0), (91.0, 0.0), (0.0, -180.5), (90.0, 180.0)], "lat double, lng double")
    assert [r[0] for r in odd.select(is_place("lat", "lng")).collect()] == [False] * 4 + [True]


def test_every_fire_has_its_nearest_city(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        assert_same(wildfires.fire_nearest_city(spark, folder), duck(folder), wildfires.NEAREST_CITY_SQL)


def test_cells_are_joined_without_sending_them_to_every_task(spark, capsys):
    places = spark.range(50).selectExpr("id as target", "id / 1.0 as lat", "id / 2.0 as lng")
    nearest_places(spark, places, places).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [level" in plan and "BroadcastHashJoin [level" not in plan
