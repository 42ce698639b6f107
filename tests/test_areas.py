"""Areas of species on the globe, against shapes of known size and a hull found by trying all sides."""

from __future__ import annotations

import numpy as np
import pytest

from paleoframe.operators.areas import EARTH_RADIUS_KM, species_range_area

GLOBE = 4 * np.pi * EARTH_RADIUS_KM**2
EQUATOR = [(0.0, 0.0), (0.0, 90.0), (0.0, 180.0), (0.0, -90.0)]
SHAPES = {
    "eighth": ([(0.0, 0.0), (0.0, 90.0), (90.0, 0.0), (30.0, 40.0)], 1 / 8),
    "wedge between opposite places": ([(0.0, 0.0), (0.0, 180.0), (90.0, 0.0), (45.0, 90.0)], 1 / 8),
    "equator": (EQUATOR, 0),
    "half": ([*EQUATOR, (20.0, 20.0)], 1 / 2),
    "globe": ([*EQUATOR, (20.0, 20.0), (-1.0, 3.0)], 1),
    "one place": ([(5.0, 5.0)] * 3, 0),
    "opposite places": ([(5.0, 5.0), (-5.0, -175.0)], 0),
    "less than 1 km2": ([(5.0, 5.0), (5.001, 5.0), (5.0, 5.001)], 0),
}


def _areas(spark, places: dict[str, list[tuple[float, float]]]) -> dict[str, tuple[int, float]]:
    rows = [("Plantae", name, "species", *map(float, at)) for name, all_at in places.items() for at in all_at]
    rows += [("Plantae", "no place", "species", None, 1.0), ("Plantae", "no place", "species", 999.0, 1.0), ("Plantae", "genus", "genus", 1.0, 1.0)]
    clean = spark.createDataFrame(rows, "dataset_type string, accepted_name string, accepted_rank string, lat double, lng double")
    return {r.accepted_name: (r.n_places, r.area_km2) for r in species_range_area(clean).collect()}


def test_known_shapes(spark):
    found = _areas(spark, {name: at for name, (at, _) in SHAPES.items()})
    assert {n: f[0] for n, f in found.items()} == {n: len(set(at)) for n, (at, _) in SHAPES.items()}
    assert {n: f[1] for n, f in found.items()} == pytest.approx({n: share * GLOBE for n, (_, share) in SHAPES.items()}, rel=1e-9)


def _by_all_sides(places: np.ndarray) -> float:
    """The hull's sides are the pairs that have all places on one side; angles at its corners give the area."""
    lat, lng = np.radians(places).T
    p = np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=1)
    to, sides = {}, {}
    for i in range(len(p)):
        for j in range(len(p)):
            n = np.cross(p[i], p[j])
            if i != j and (np.delete(p, [i, j], axis=0) @ n > 0).all():
                to[i], sides[i] = j, n / np.linalg.norm(n)
    turns = sum(np.arccos(np.clip(sides[i] @ sides[to[i]], -1, 1)) for i in to)
    return (2 * np.pi - turns) * EARTH_RADIUS_KM**2 if to else GLOBE


def test_random_places_match_a_search_of_all_sides(spark):
    """Around the date line and both poles, and spread so far that some cover the globe."""
    random, places = np.random.default_rng(7), {}
    for i in range(60):
        at = random.uniform([-90, -180], [90, 180], (5, 2)) if i % 2 else random.uniform([60, -180], [90, 180], (40, 2)) * [(-1) ** (i // 2), 1]
        if i % 6 == 0:
            at = np.column_stack([random.uniform(-20, 20, 40), (random.uniform(150, 210, 40) + 180) % 360 - 180])
        places[str(i)] = [tuple(map(float, a)) for a in at]
    found = _areas(spark, places)
    assert {n: f[1] for n, f in found.items()} == pytest.approx({n: _by_all_sides(np.array(at)) for n, at in places.items()}, rel=1e-6)


def test_hulls_of_parts_give_the_hull_of_all(spark):
    """Tasks see a few places each, some of them on one circle or all round the globe."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        random = np.random.default_rng(3)
        cap = [tuple(map(float, a)) for a in random.uniform([-40, -60], [50, 30], (300, 2))]
        ring = [(0.0, float(x)) for x in range(-180, 180, 7)]
        found = _areas(spark, {"cap": cap, "ring": ring, "half": [*ring, (50.0, 1.0)], "globe": [*ring, (50.0, 1.0), (-50.0, 1.0)]})
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {"cap": _by_all_sides(np.array(cap)), "ring": 0, "half": GLOBE / 2, "globe": GLOBE}
    assert {n: f[1] for n, f in found.items()} == pytest.approx(want, rel=1e-6)
    assert found["cap"][0] == 300 and found["ring"][0] == len(ring)
