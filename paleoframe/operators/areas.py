"""The area that the finds of a species cover on the globe."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
#: Sines of angles below this count as zero; on the globe they are far less than a millimetre.
_FLAT = 1e-12


def _points(lat: np.ndarray, lng: np.ndarray) -> np.ndarray:
    """Unit vectors of places given in degrees."""
    lat, lng = np.radians(lat), np.radians(lng)
    return np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=1)


def _normals(corners: np.ndarray) -> np.ndarray:
    """For every side of a polygon the unit vector that points to its inner half of the globe."""
    across = np.cross(corners, np.roll(corners, -1, axis=0) - corners)
    return across / np.linalg.norm(across, axis=1, keepdims=True)


def _on_one_circle(points: np.ndarray, first: np.ndarray, normal: np.ndarray) -> np.ndarray:
    """Which places on a great circle reach as far along it as all of them: steps of less than half of it."""
    angle = np.arctan2(points @ np.cross(normal, first), points @ first) % (2 * np.pi)
    order = np.argsort(angle)
    gaps = np.diff(angle[order], append=angle[order[0]] + 2 * np.pi)
    order = np.roll(order, -1 - int(gaps.argmax()))
    along = (angle[order] - angle[order[0]]) % (2 * np.pi)
    kept = [0]
    while kept[-1] < len(order) - 1:
        kept.append(max(kept[-1] + 1, int(np.searchsorted(along, along[kept[-1]] + np.pi - 1e-9)) - 1))
    return order[kept]


def convex_hull(points: np.ndarray) -> tuple[np.ndarray, float]:
    """Which of the unit vectors span the convex hull of all, and its area on the unit sphere.

    The hull grows from a triangle: the place farthest outside becomes a corner, in place of the sides
    that it lies beyond, until none is outside. A place beyond all sides leaves no half of the globe
    that holds every place, so the hull is the whole globe. The triangle is returned with the corners:
    the corners of half a globe all lie on its edge and don't tell which half it is.
    """
    first = points[0]
    across = np.cross(first, points - first)
    second = int(np.linalg.norm(across, axis=1).argmax())
    length = np.linalg.norm(across[second])
    if length < _FLAT:  # one place, perhaps with the one opposite
        return np.unique([0, int((points @ first).argmin())]), 0.0
    height = points @ (across[second] / length)
    third = int(np.abs(height).argmax())
    if abs(height[third]) < _FLAT:
        return _on_one_circle(points, first, across[second] / length), 0.0
    hull = start = np.array([0, second, third] if height[third] > 0 else [0, third, second])
    left = np.arange(len(points))
    while True:
        inside = points[left] @ _normals(points[hull]).T
        outside = inside.min(axis=1) < -_FLAT
        if not outside.any():
            break
        farthest = int(inside.min(axis=1).argmin())
        beyond, new = inside[farthest] < -_FLAT, left[farthest]
        outside[farthest] = False
        left = left[outside]
        if beyond.all():
            return np.unique([*start, *hull, new]), 4 * np.pi
        turn = -int(np.flatnonzero(beyond & ~np.roll(beyond, 1))[0])
        hull, beyond = np.roll(hull, turn), np.roll(beyond, turn)
        hull = np.concatenate([hull[int(np.flatnonzero(beyond)[-1]) + 1:], hull[:1], [new]])
    return np.union1d(start, hull), _area(points[hull])


def _area(corners: np.ndarray) -> float:
    if (corners @ corners[0]).min() > 0.5:  # triangles from one corner, exact for the smallest areas too
        a, b, c = corners[0], corners[1:-1], corners[2:]
        volume = np.cross(b - a, c - a) @ a
        return float(2 * np.arctan2(volume, 1 + b @ a + c @ a + (b * c).sum(axis=1)).sum())
    normal = _normals(corners)
    before = np.roll(normal, 1, axis=0)
    turns = np.arctan2((np.cross(before, normal) * corners).sum(axis=1), (before * normal).sum(axis=1))
    return float(2 * np.pi - turns.sum())


def species_range_area(clean: DataFrame) -> DataFrame:
    """Per dataset and species, its distinct places and the area in km2 of their convex hull on the globe.

    Neither the date line nor a pole is a border. One or two places, places on one great circle and
    areas below 1 km2 give 0; places that no half of the globe can hold give the whole globe. Rows
    without a place on the globe are left out.

    Every task first reduces the places of each of its species to the corners of their hull. Only
    these meet, so a species found nearly everywhere is not gathered in one task.
    """
    keys = ["dataset_type", "accepted_name"]
    places = (clean.where("accepted_rank = 'species' AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180")
              .select(*keys, "lat", "lng").distinct().sortWithinPartitions(*keys))

    def corners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points, n = _points(batch.lat.to_numpy(), batch.lng.to_numpy()), np.zeros(len(batch), np.int64)
            kept = np.zeros(len(batch), bool)
            for at in batch.groupby(keys, sort=False).indices.values():
                corner = at if len(at) < 4 else at[convex_hull(points[at])[0]]
                kept[corner], n[corner[0]] = True, len(at)
            yield batch.assign(n=n)[kept]

    @F.pandas_udf("double")
    def area(lat: pd.Series, lng: pd.Series) -> pd.Series:
        km2 = [convex_hull(_points(*at))[1] * EARTH_RADIUS_KM**2 if len(at[0]) > 2 else 0.0 for at in zip(lat, lng, strict=True)]
        return pd.Series([a if a >= 1 else 0.0 for a in km2], dtype="float64")

    reduced = places.mapInPandas(corners, "dataset_type string, accepted_name string, lat double, lng double, n long")
    gathered = reduced.groupBy(*keys).agg(F.sum("n").alias("n_places"), F.collect_list(F.struct("lat", "lng")).alias("at"))
    return gathered.select(*keys, "n_places", area("at.lat", "at.lng").alias("area_km2"))
