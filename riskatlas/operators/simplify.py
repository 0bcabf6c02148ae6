"""Thin boundaries to the detail a map can show."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskatlas.functions.geometry import MULTIPOLYGON

#: How far a dropped point may lie from what replaces it, in coordinate units.
DISTANCE = 0.01


def _squares(points: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Squared distances of points from the straight piece between two others."""
    way = end - begin
    length = way @ way
    part = np.clip((points - begin) @ way / length, 0, 1) if length else np.zeros(len(points))
    away = points - (begin + part[:, None] * way)
    return (away * away).sum(axis=1)


def _farthest(squares: np.ndarray) -> int:
    """The first of the largest; a hair of rounding doesn't break a tie."""
    return int(np.argmax(squares >= squares.max() * (1 - 1e-12)))


def kept_points(ring: np.ndarray, distance: float) -> list[int]:
    """The points of a ring that stay.

    Rings of up to four points stay whole.  Otherwise the first and last point
    stay, then the one farthest from the first, then the one farthest from the
    pieces between these; after that, the farthest point between two kept ones
    while it is more than ``distance`` away.  Ties go to the earlier point.
    """
    last = len(ring) - 1
    if last < 4:
        return list(range(last + 1))
    far = 1 + _farthest(_squares(ring[1:last], ring[0], ring[0]))
    away = np.full(last + 1, -1.0)
    for a, b in ((0, far), (far, last)):
        away[a + 1:b] = _squares(ring[a + 1:b], ring[a], ring[b])
    kept = sorted({0, far, _farthest(away), last})
    open_parts = list(zip(kept, kept[1:]))
    while open_parts:
        a, b = open_parts.pop()
        if b - a < 2:
            continue
        squares = _squares(ring[a + 1:b], ring[a], ring[b])
        farthest = _farthest(squares)
        if np.sqrt(squares[farthest]) > distance:
            middle = a + 1 + farthest
            kept.append(middle)
            open_parts += [(a, middle), (middle, b)]
    return sorted(kept)


def simplify_boundaries(boundaries: DataFrame, distance: float = DISTANCE) -> DataFrame:
    """Each feature's shape with fewer points, and their numbers before and after.

    Every ring stays, and every dropped point lies within ``distance`` of the
    straight piece that replaces it.  A null shape gives nulls.
    """
    names = ["feature_id", "area_code", "n_points", "n_kept", "geometry"]
    schema = f"feature_id long, area_code string, n_points long, n_kept long, geometry {MULTIPOLYGON}"
    shape = pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))

    def thin(ring: list) -> list:
        return [ring[i] for i in kept_points(np.array([p[:2] for p in ring], float), distance)]

    def count(shapes: list) -> pa.Array:
        return pa.array([None if s is None else sum(len(r) for p in s for r in p) for s in shapes], pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = batch.column("geometry").to_pylist()
            after = [None if s is None else [[thin(r) for r in p] for p in s] for s in before]
            yield pa.RecordBatch.from_arrays(
                [batch.column("feature_id"), batch.column("area_code"), count(before), count(after),
                 pa.array(after, shape)], names=names)

    return boundaries.select("feature_id", "area_code", "geometry").mapInArrow(run, schema)
