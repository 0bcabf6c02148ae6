"""Survey weights, odds and class confidence against independent calculations."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskatlas.functions.normal import upper_tail
from riskatlas.operators.quality import class_confidence
from riskatlas.operators.survey import PROFILE_COUNTS, level_weights, logistic_fit
from riskatlas.plans import children, models
from riskatlas.sources import tables


def fitted_proportionally(levels, records, targets, rounds: int = 3_000):
    """Scale the weights of one level after the other until nothing changes."""
    weights = np.ones(len(records))
    for _ in range(rounds):
        for level, target in zip(levels.T, targets):
            total = (level * records * weights).sum()
            if total > 0:
                weights[level > 0] *= target / total
    return weights


def test_level_weights_equal_proportional_fitting():
    rng = random.Random(1)
    found = {True: 0, False: 0}
    for _ in range(80):
        sizes = [2, 2, 3]
        cells = [c for c in itertools.product(*map(range, sizes)) if rng.random() < 0.6] or [(0, 0, 0)]
        levels = np.array([[float(c[d] == v) for d in range(3) for v in range(sizes[d])] for c in cells])
        records = np.array([rng.randint(1, 5) for _ in cells], float)
        if rng.random() < 0.5:
            factors = np.array([rng.uniform(-2, 2) for _ in range(7)])
            targets = levels.T @ (records * np.exp(levels @ factors))
        else:
            total = rng.randint(50, 5_000)
            cuts = [sorted(rng.sample(range(1, total), size - 1)) for size in sizes]
            targets = np.concatenate([np.diff([0, *c, total]) for c in cuts]).astype(float)
        weights = level_weights(levels, records, targets)
        plain = fitted_proportionally(levels, records, targets)
        reached = (np.abs(levels.T @ (records * plain) - targets) <= 1e-6 * targets).all()
        # Weights that shrink for ever reach the totals only in the limit.
        possible = bool(reached and plain.min() > 1e-9 * plain.max())
        assert (weights is not None) == possible
        if possible:
            assert np.allclose(weights, plain, rtol=1e-4)
        found[possible] += 1
    assert min(found.values()) > 10


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_weighted_records_have_the_profiles_counts(spark, request, folder):
    base = request.getfixturevalue(folder)
    weights = models.calibrate_survey_weights(spark, base)
    clean = children.load_clean(spark, base).drop("region_id")
    joined = weights.join(clean, "record_id").toPandas()
    assert len(joined) == weights.count() > 0
    profile = {r.scope_id: r for r in tables.population_profile(spark, base).collect()}
    for region, rows in joined.groupby("region_id"):
        if rows["weight"].isna().any():
            assert rows["weight"].isna().all()
            continue
        for dimension, levels in PROFILE_COUNTS.items():
            for level, count in levels.items():
                total = rows.loc[rows[dimension] == level, "weight"].sum()
                assert total == pytest.approx(profile[region][count], rel=1e-6)


def test_logistic_fit_recovers_known_effects_and_rejects_separated_data():
    rng = np.random.default_rng(5)
    terms = np.column_stack([np.ones(60_000), rng.integers(0, 2, 60_000), rng.integers(5, 18, 60_000)])
    true = np.array([-2.0, 0.7, 0.1])
    works = (rng.random(60_000) < 1 / (1 + np.exp(-terms @ true))).astype(float)
    fit, errors = logistic_fit(terms, works, np.ones(60_000))
    assert (np.abs(fit - true) < 4 * errors).all() and (errors < 0.1).all()
    chance = 1 / (1 + np.exp(-terms @ fit))
    assert np.allclose(terms.T @ (works - chance), 0, atol=1e-4)
    assert np.allclose(errors, np.sqrt(np.diag(np.linalg.inv((terms.T * chance * (1 - chance)) @ terms))))
    assert logistic_fit(terms, terms[:, 1], np.ones(60_000)) is None
    assert logistic_fit(np.column_stack([terms, terms[:, 1]]), works, np.ones(60_000)) is None


def test_odds_have_one_row_per_term(spark, sf001):
    rows = models.risk_factor_odds(spark, sf001).collect()
    assert len(rows) == 10 and len({r.n_records for r in rows}) == 1
    for row in rows:
        assert row.lower < row.odds_ratio < row.upper
        assert row.odds_ratio == pytest.approx(math.exp(row.coefficient))


def test_upper_tail_is_accurate_far_out(spark):
    values = [i / 7 for i in range(250)]
    frame = spark.createDataFrame([(z,) for z in values], "z double")
    for z, tail in frame.select("z", upper_tail(F.col("z"))).collect():
        assert tail == pytest.approx(math.erfc(z / math.sqrt(2)) / 2, rel=1e-11)


def test_class_confidence_of_known_rows(spark):
    rows = [("1", 0.0, 0.1, 100), ("2", 0.5, 1.0, 25), ("3", 1.0, 0.1, 100), ("4", 0.5, 0.0, 9),
            ("5", None, 0.1, 9), ("6", float("nan"), 0.1, 9), ("7", 0.3, None, 9), ("8", 0.3, -1.0, 9),
            ("9", 0.3, 0.1, 0), ("9", 0.4, 0.4, 16)]
    frame = spark.createDataFrame(rows, "area_code string, rate double, rate_sd double, n long")
    found = class_confidence(frame).orderBy("area_code", "rate").collect()

    def below(z: float) -> float:
        return math.erfc(-z / math.sqrt(2)) / 2

    want = [below(0.2 / 0.01), below(0.1 / 0.2) - below(-0.1 / 0.2), below(0.2 / 0.01), 1.0,
            None, None, None, None, None, below(0) - below(-0.2 / 0.1)]
    assert [r.confidence for r in found] == [None if w is None else pytest.approx(w) for w in want]
    assert found[0].area_code == "00000001" and found[0].computed_class == "Muy baja"
    same = class_confidence(frame.where("rate = 0.5")).collect()
    assert [r.confidence for r in same] == [1.0, 1.0]
