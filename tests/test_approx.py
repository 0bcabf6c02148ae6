"""Approximate queries checked against exact values within their stated error."""

from __future__ import annotations

import bisect

import pytest

from riskatlas.plans import children
from tests.compare import duck

CLEAN = f"WITH {children._LATEST} SELECT * FROM clean"


def _rank_ok(sorted_vals, q, p, e=0.01, slack=None):
    n = len(sorted_vals)
    below = bisect.bisect_left(sorted_vals, q)
    at_most = bisect.bisect_right(sorted_vals, q)
    if slack is not None:
        return below <= p * n + slack and at_most >= p * n - slack
    return below <= (p + e) * n and at_most >= (p - e) * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_score_quantiles_within_rank_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    clean = duck(base, CLEAN)
    groups = {0: sorted(clean["score"])}
    for r, g in clean.dropna(subset=["region_id"]).groupby("region_id"):
        groups[int(r)] = sorted(g["score"])
    rows = children.approx_score_quantiles(spark, base).collect()
    assert {r.scope_id for r in rows} == set(groups)
    for r in rows:
        vals = groups[r.scope_id]
        assert r.n_records == len(vals)
        for name, p in (("p10", .1), ("p25", .25), ("p50", .5), ("p75", .75), ("p90", .9)):
            q = getattr(r, name)
            assert q in set(vals)
            assert _rank_ok(vals, q, p), (r.scope_id, name, q)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_area_quartiles_within_rank_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    clean = duck(base, CLEAN)
    groups = {a: sorted(g["score"]) for a, g in clean.groupby("area_code")}
    rows = children.approx_area_score_quartiles(spark, base).collect()
    assert {r.area_code for r in rows} == set(groups)
    for r in rows:
        vals = groups[r.area_code]
        assert r.n_records == len(vals)
        assert r.min_score == vals[0] and r.max_score == vals[-1]
        slack = 1 if len(vals) < 100 else None
        for name, p in (("q1", .25), ("median", .5), ("q3", .75)):
            q = getattr(r, name)
            assert q in set(vals)
            assert _rank_ok(vals, q, p, slack=slack), (r.area_code, name, q, len(vals))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_households_within_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    clean = duck(base, CLEAN)
    exact = clean.groupby("area_code").agg(n=("record_id", "size"),
                                           hh=("household_id", "nunique"))
    rows = {r.area_code: r for r in children.approx_households_per_area(spark, base).collect()}
    assert set(rows) == set(exact.index)
    tight = 0
    for code, ex in exact.iterrows():
        r = rows[code]
        assert r.n_records == ex.n
        assert r.n_households <= r.n_records
        err = abs(r.n_households - ex.hh)
        assert err <= max(0.10 * ex.hh, 3)
        tight += err <= max(0.05 * ex.hh, 2)
    assert tight >= 0.99 * len(exact)
