"""Model jobs: held-out style checks of the risk model and brute-force shrinkage."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from riskatlas.plans import children, models
from tests.compare import duck

CLEAN = f"WITH {children._LATEST} SELECT * FROM clean"


def _auc(y, p):
    order = np.argsort(p, kind="mergesort")
    ranks = pd.Series(p[order]).rank(method="average").to_numpy()
    pos = y[order] == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


@pytest.fixture(scope="module")
def sf01():
    from tests.conftest import data_root
    return os.path.join(data_root(), "sf0.1")


def test_work_risk_model_discriminates_and_is_calibrated(spark, sf01):
    scored = models.train_work_risk_model(spark, sf01).toPandas()
    clean = duck(sf01, CLEAN)
    assert len(scored) == len(clean) and scored.record_id.is_unique
    assert scored.prob.between(0, 1).all()
    train = clean[(clean.source == "survey") & clean.works.notna()].merge(scored, on="record_id")
    assert len(train) >= 5000
    assert _auc(train.works.to_numpy(), train.prob.to_numpy()) >= 0.60
    assert abs(train.prob.mean() - train.works.mean()) <= 0.01


def test_mixed_model_predicts_every_record(spark, sf001):
    pred = models.fit_area_model(spark, sf001).toPandas()
    clean = duck(sf001, CLEAN)
    assert len(pred) == len(clean) and pred.record_id.is_unique
    assert pred.prob.between(0, 1).all()
    train = clean[(clean.source == "survey") & clean.works.notna()].merge(
        pred[["record_id", "prob"]], on="record_id")
    assert abs(train.prob.mean() - train.works.mean()) <= 0.02
    assert _auc(train.works.to_numpy(), train.prob.to_numpy()) >= 0.55
    # Effects are constant within an area.
    assert (pred.groupby("area_code").area_effect.nunique() == 1).all()


def test_model_area_rates_are_area_means(spark, sf001):
    rates = models.model_area_rates(spark, sf001).toPandas().set_index("area_code")
    clean = duck(sf001, CLEAN)
    assert set(rates.index) == set(clean.area_code)
    assert (rates.n == clean.groupby("area_code").size().reindex(rates.index)).all()
    assert rates.rate.between(0, 1).all()
    assert (rates.rate_lower <= rates.rate).all() and (rates.rate <= rates.rate_upper).all()


def _fay_herriot(y, psi, x, iters=50):
    a = 0.0
    m, p = x.shape
    for _ in range(iters):
        w = 1 / (a + psi)
        beta = np.linalg.lstsq((x * w[:, None]).T @ x, (x * w[:, None]).T @ y, rcond=None)[0]
        r2 = (y - x @ beta) ** 2
        f, df = (r2 * w).sum() - (m - p), (r2 * w * w).sum()
        new = max(0.0, a + f / df)
        if abs(new - a) < 1e-10:
            a = new
            break
        a = new
    w = 1 / (a + psi)
    beta = np.linalg.lstsq((x * w[:, None]).T @ x, (x * w[:, None]).T @ y, rcond=None)[0]
    return a, beta


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_shrinkage_matches_numpy(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = models.shrink_area_rates(spark, base).toPandas()
    fit = got[got.direct_rate.notna() & got.delivered_rate.notna()]
    x = np.column_stack([np.ones(len(fit)), fit.delivered_rate.to_numpy()])
    a, beta = _fay_herriot(fit.direct_rate.to_numpy(), fit.direct_var.to_numpy(), x)
    assert got.model_var.iloc[0] == pytest.approx(a, rel=1e-6, abs=1e-12)
    syn = beta[0] + beta[1] * fit.delivered_rate.to_numpy()
    assert fit.synthetic.to_numpy() == pytest.approx(syn, rel=1e-6)
    assert got.gamma.between(0, 1).all()
    lo = np.minimum(fit.direct_rate, fit.synthetic) - 1e-12
    hi = np.maximum(fit.direct_rate, fit.synthetic) + 1e-12
    assert ((fit.shrunk_rate >= lo) & (fit.shrunk_rate <= hi)).all()


def test_area_rate_comparison_lines_up_sources(spark, odd):
    got = models.area_rate_comparison(spark, odd).toPandas().set_index("area_code")
    built = duck(odd, children.BUILD_AREA_ESTIMATES_SQL).set_index("area_code")
    shrunk = models.shrink_area_rates(spark, odd).toPandas().set_index("area_code")
    assert got.index.is_unique
    assert set(built.index) <= set(got.index)
    common = built.index
    assert got.loc[common, "built_rate"].to_numpy() == pytest.approx(
        built.loc[common, "rate"].to_numpy(), rel=1e-9)
    assert (got.loc[common, "built_class"] == built.loc[common, "risk_class"]).all()
    with_shrunk = got[got.shrunk_rate.notna()]
    assert with_shrunk.shrunk_rate.to_numpy() == pytest.approx(
        shrunk.loc[with_shrunk.index, "shrunk_rate"].to_numpy(), rel=1e-6)
    rates = got[["delivered_rate", "built_rate", "direct_rate", "shrunk_rate"]]
    spread = rates.max(axis=1) - rates.min(axis=1)
    assert got.spread.to_numpy() == pytest.approx(spread.to_numpy(), abs=1e-12, nan_ok=True)
