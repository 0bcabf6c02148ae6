"""Geometry and map jobs: hand-built shapes, brute-force versions, round trips."""

from __future__ import annotations

import json
import math
import unicodedata

import pandas as pd
import pytest
from pyspark.sql import types as T
from riskatlas.functions.text import name_key_value
from tests.compare import duck

SQUARE = [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]
HOLED = [[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]]
TWO_PART = [SQUARE, [[[4, 0], [4, 1], [5, 1], [5, 0], [4, 0]]]]


def _features(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                 "_i int, geometry_type string, coordinates string")


def _shoelace(geom):
    a = x = y = 0.0
    for poly in geom:
        for i, ring in enumerate(poly):
            ra = rx = ry = 0.0
            for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
                c = x1 * y2 - x2 * y1
                ra += c
                rx += (x1 + x2) * c
                ry += (y1 + y2) * c
            s = math.copysign(1.0, ra) if ra else 0.0
            s = s if i == 0 else -s
            a, x, y = a + s * ra, x + s * rx, y + s * ry
    if abs(a / 2) < 1e-12:
        return None
    return x / (3 * a), y / (3 * a)


def _brute_centroids(base):
    feats = duck(base, "SELECT * FROM area_features")
    out = {}
    for r in feats.itertuples():
        geom = None
        if r.geometry_type is not None and r.coordinates is not None:
            try:
                parsed = json.loads(r.coordinates)
                geom = [parsed] if r.geometry_type == "Polygon" else parsed
            except ValueError:
                geom = None
        out[r.feature_id] = (None if geom is None else _shoelace(geom), r.region_id)
    return out


def test_name_key_rules():
    # Made-up names for the test.
    nfd = unicodedata.normalize("NFD", "San José")
    assert name_key_value(nfd) == name_key_value("san  josé ")
    assert name_key_value("SAN JOSE") != name_key_value("San José")
