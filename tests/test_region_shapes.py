"""Region outlines, simplified rings and hotspots against plain versions on small shapes."""

from __future__ import annotations

import json
import math
import random

import numpy as np
import pytest
from riskatlas.operators.hotspots import risk_hotspots
from riskatlas.operators.simplify import kept_points

FEATURE = ("feature_id long, area_code string, area_name string, region_id int,"
           " geometry_type string, coordinates string")


def square(x: float, y: float, side: float) -> list[list[float]]:
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]


def holds(ring: list, x: float, y: float) -> bool:
    """Whether a line upwards crosses the closed ring an odd number of times."""
    return sum((a[0] > x) != (b[0] > x)
               and a[1] + (x - a[0]) * (b[1] - a[1]) / (b[0] - a[0]) > y
               for a, b in zip(ring, ring[1:] + ring[:1])) % 2 == 1


def covering(polygons: list, x: float, y: float) -> int:
    return sum(holds(p[0], x, y) and not any(holds(h, x, y) for h in p[1:]) for p in polygons)


def plain_distance(p, a, b) -> float:
    way = (b[0] - a[0], b[1] - a[1])
    length = way[0] ** 2 + way[1] ** 2
    t = 0 if not length else min(1, max(0, ((p[0] - a[0]) * way[0] + (p[1] - a[1]) * way[1]) / length))
    return math.hypot(p[0] - a[0] - t * way[0], p[1] - a[1] - t * way[1])


def plain_kept(ring: list, distance: float) -> list[int]:
    """Add one point at a time, each time looking at all of them."""
    last = len(ring) - 1
    if last < 4:
        return list(range(last + 1))
    kept = [0, max(range(1, last), key=lambda i: (round(math.dist(ring[i], ring[0]), 12), -i)), last]
    while True:
        away = [(round(plain_distance(ring[i], ring[a], ring[b]), 12), -i)
                for a, b in zip(kept, kept[1:]) for i in range(a + 1, b)]
        if not away or max(away)[0] <= distance and len(kept) > 3:
            return kept
        kept = sorted([*kept, -max(away)[1]])


def test_kept_points_equal_a_plain_version():
    rng = random.Random(2)
    for _ in range(300):
        ring = [(rng.randrange(9) / 4, rng.randrange(9) / 4) for _ in range(rng.randint(3, 30))]
        ring.append(ring[0])
        distance = rng.choice([0.1, 0.6, 5.0])
        kept = kept_points(np.array(ring), distance)
        for a, b in zip(kept, kept[1:]):
            assert all(plain_distance(ring[i], ring[a], ring[b]) <= distance for i in range(a + 1, b))
        if distance == 5.0:
            assert kept == plain_kept(ring, distance)


def plain_hotspots(rows: list[tuple], size: int = 9) -> dict:
    """Each group by the distances to all areas."""
    n, mean = len(rows), sum(r[1] for r in rows) / len(rows)
    spread = math.sqrt(sum((r[1] - mean) ** 2 for r in rows) / n)
    found = {}
    for code, rate, x, y in rows:
        others = sorted(((a[2] - x) ** 2 + (a[3] - y) ** 2, a[0], a[1]) for a in rows if a[0] != code)
        group = [rate] + [o[2] for o in others[:size - 1]]
        k, local = len(group), sum(group) / len(group)
        same = k == n or len({r[1] for r in rows}) == 1
        found[code] = (local, None if same else
                       k * (local - mean) / (spread * math.sqrt((n * k - k * k) / (n - 1))))
    return found


@pytest.mark.parametrize("case", ["grid", "crowded", "few", "equal"])
def test_hotspots_equal_a_plain_version(spark, case):
    rng = random.Random(len(case))
    rows = {"grid": [(f"{i:03}", rng.random(), rng.randrange(9) / 4, rng.randrange(9) / 4) for i in range(300)],
            "crowded": [(f"{i:03}", rng.random(), 1.0 if i % 3 else rng.random() * 50, 1.0) for i in range(200)],
            "few": [(f"{i:03}", rng.random(), rng.random(), 2.0) for i in range(5)],
            "equal": [(f"{i:03}", 0.25, rng.random(), 2.0) for i in range(12)]}[case]
    found = risk_hotspots(spark.createDataFrame(rows, "area_code string, rate double, x double, y double"))
    want = plain_hotspots(rows)
    found = found.collect()
    assert len(found) == len(rows)
    for row in found:
        local, z = want[row.area_code]
        assert row.local_rate == pytest.approx(local)
        assert row.z == (None if z is None else pytest.approx(z, abs=1e-9))
        assert row.cluster == (None if z is None or abs(z) < 1.96 else "high" if z > 0 else "low")
