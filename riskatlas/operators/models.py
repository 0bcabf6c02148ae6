"""Model-based estimates: person-level risk models and area-level shrinkage.

* ``fit_work_risk`` learns P(works) from child and household attributes with
  Spark ML logistic regression, trained on surveyed children.
* ``fit_mixed_logistic`` adds an area random effect (a mixed logistic model)
  by penalized quasi-likelihood: a binomial GLM with the current area
  effects as offset, then one Newton step per area on the penalized
  likelihood, and a variance update, repeated.  Every step is a distributed
  fit or a group-by over areas.
* ``fay_herriot`` shrinks direct survey estimates toward a regression on
  area covariates, weighting by sampling variance.  Its normal equations
  are sums over areas, computed by Spark; only the p-by-p systems are solved
  locally.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.operators.estimates import surveyed
from riskatlas.sources.workspace import cut_lineage

CATEGORICAL = ("sex", "zone", "head_sex", "head_education", "piped_water", "farmland",
               "overcrowded", "region")
MISSING = "missing"


def model_inputs(clean: DataFrame) -> DataFrame:
    """Clean records with categorical features as text (null as ``missing``) and age terms."""
    cats = {c: F.coalesce(F.col(c if c != "region" else "region_id").cast("string"),
                          F.lit(MISSING)) for c in CATEGORICAL}
    return clean.withColumns({f"f_{c}": e for c, e in cats.items()}).withColumns({
        "f_age": F.col("age").cast("double"),
        "f_age2": (F.col("age") * F.col("age")).cast("double"),
        "label": F.col("works").cast("double"),
    })


def feature_stages():
    idx = StringIndexer(inputCols=[f"f_{c}" for c in CATEGORICAL],
                        outputCols=[f"i_{c}" for c in CATEGORICAL], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"i_{c}" for c in CATEGORICAL],
                        outputCols=[f"o_{c}" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"o_{c}" for c in CATEGORICAL] + ["f_age", "f_age2"],
                          outputCol="features")
    return [idx, ohe, vec]


def fit_work_risk(clean: DataFrame):
    """Logistic regression of works on child and household attributes (survey rows)."""
    train = model_inputs(surveyed(clean))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                            regParam=0.0, standardization=True)
    return Pipeline(stages=[*feature_stages(), lr]).fit(train)


def score_records(model, clean: DataFrame) -> DataFrame:
    """Every clean record with its predicted probability of working as ``prob``."""
    scored = model.transform(model_inputs(clean))
    return scored.withColumn("prob", vector_to_array("probability")[1])


def fit_mixed_logistic(clean: DataFrame, iterations: int = 8, sigma2: float = 0.25):
    """Mixed logistic model with area random effects, fitted by penalized quasi-likelihood.

    Returns (feature model, GLM, area effects DataFrame, sigma2).  Area
    effects are one row per surveyed area (lineage cut every round).
    """
    train_raw = model_inputs(surveyed(clean))
    features = Pipeline(stages=feature_stages()).fit(train_raw)
    train = cut_lineage(features.transform(train_raw).select(
        "area_code", "features", "label"))
    effects = cut_lineage(train.select("area_code").distinct().withColumn("u", F.lit(0.0)))
    glm = None
    for _ in range(iterations):
        data = train.join(effects, "area_code", "left").fillna(0.0, ["u"])
        glm = GeneralizedLinearRegression(family="binomial", link="logit", offsetCol="u",
                                          labelCol="label", featuresCol="features",
                                          maxIter=25, regParam=0.0).fit(data)
        pred = glm.transform(data)
        per_area = pred.groupBy("area_code").agg(
            F.sum(F.col("label") - F.col("prediction")).alias("g"),
            F.sum(F.col("prediction") * (F.lit(1.0) - F.col("prediction"))).alias("h"),
            F.first("u").alias("u"))
        prec = F.lit(1.0 / sigma2)
        h = F.col("h") + prec
        step = (F.col("g") - F.col("u") * prec) / h
        effects = cut_lineage(per_area.select(
            "area_code", (F.col("u") + step).alias("u"), (F.lit(1.0) / h).alias("var_u")))
        stats = effects.agg(F.avg(F.col("u") * F.col("u")), F.avg("var_u")).first()
        sigma2 = max(float(stats[0]) + float(stats[1]), 1e-6)
    return features, glm, effects, sigma2


def predict_mixed(features, glm, effects: DataFrame, clean: DataFrame) -> DataFrame:
    """Probability of every clean record: fixed part plus its area's effect (0 if unseen)."""
    data = features.transform(model_inputs(clean)).join(
        effects.select("area_code", "u"), "area_code", "left").fillna(0.0, ["u"])
    return glm.transform(data).withColumnRenamed("prediction", "prob")


def _solve_wls(areas: DataFrame, xcols: list[str], y: str, w) -> np.ndarray:
    """Weighted least squares β from sums over areas (p-by-p system solved locally)."""
    p = len(xcols)
    aggs = [F.sum(w * F.col(a) * F.col(b)) for a in xcols for b in xcols]
    aggs += [F.sum(w * F.col(a) * F.col(y)) for a in xcols]
    row = areas.agg(*aggs).first()
    xtx = np.array(row[:p * p], dtype=float).reshape(p, p)
    xty = np.array(row[p * p:], dtype=float)
    return np.linalg.lstsq(xtx, xty, rcond=None)[0]


def fay_herriot(areas: DataFrame, y: str, psi: str, xcols: list[str],
                iterations: int = 50, tol: float = 1e-10):
    """Fay-Herriot model fit: returns (A, β) with A the random-effect variance.

    ``areas`` has one row per area with the direct estimate ``y``, its
    sampling variance ``psi`` and covariates ``xcols`` (include a constant
    column for an intercept).  A solves the moment equation
    Σ (y - xβ)² / (A + ψ) = m - p by Fay and Herriot's iteration.
    """
    m = areas.count()
    p = len(xcols)
    a = 0.0
    beta = np.zeros(p)
    for _ in range(iterations):
        w = F.lit(1.0) / (F.lit(a) + F.col(psi))
        beta = _solve_wls(areas, xcols, y, w)
        fit = sum((F.col(c) * F.lit(float(b)) for c, b in zip(xcols, beta)), F.lit(0.0))
        r2 = (F.col(y) - fit) * (F.col(y) - fit)
        s = areas.agg(F.sum(r2 * w), F.sum(r2 * w * w)).first()
        f, df = float(s[0]) - (m - p), float(s[1])
        new_a = max(0.0, a + f / df) if df > 0 else 0.0
        if abs(new_a - a) < tol:
            a = new_a
            break
        a = new_a
    w = F.lit(1.0) / (F.lit(a) + F.col(psi))
    beta = _solve_wls(areas, xcols, y, w)
    return a, beta
