"""Survey analysis: weights that represent the population, and what raises the odds of work."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.functions.newton import minimum
from riskatlas.operators.estimates import Z_95, surveyed

#: The column of the population profile that counts each level of each dimension.
PROFILE_COUNTS = {
    "sex": {"M": "n_boys", "F": "n_girls"},
    "zone": {"urbano": "zone_urban_n", "rural": "zone_rural_n"},
    "head_sex": {"F": "head_female_n", "M": "head_male_n"},
    "head_education": {"primaria_o_menos": "edu_primary_n", "secundaria": "edu_secondary_n",
                       "terciaria": "edu_tertiary_n"},
    "piped_water": {False: "water_none_n", True: "water_piped_n"},
    "farmland": {False: "land_none_n", True: "land_farm_n"},
    "overcrowded": {False: "crowd_no_n", True: "crowd_yes_n"},
}
#: How closely weighted counts must meet the profile's.
CLOSE = 1e-7


def level_weights(levels: np.ndarray, records: np.ndarray, targets: np.ndarray) -> np.ndarray | None:
    """One weight per combination of levels, such that all level totals meet their targets.

    ``levels`` has a 0/1 column per level, ``records`` the records of each
    combination.  A weight is a product of one positive factor per level; this
    is what iterative proportional fitting converges to.  None if no positive
    weights meet the targets.
    """
    if targets.sum() <= 0:
        return None
    start = targets.sum() / levels.sum() / records.mean()
    share = records * start / targets.sum()
    wanted = targets / targets.sum()

    def function(x: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        with np.errstate(over="ignore"):
            counts = share * np.exp(np.minimum(levels @ x, 700))
        return counts.sum() - wanted @ x, levels.T @ counts - wanted, (levels.T * counts) @ levels

    found = minimum(function, levels.shape[1])
    if found is None:
        return None
    weights = start * np.exp(levels @ found)
    totals = levels.T @ (records * weights)
    return weights if (np.abs(totals - targets) <= CLOSE * targets).all() else None


def calibrate_survey_weights(clean: DataFrame, profile: DataFrame) -> DataFrame:
    """Weight surveyed children so that each region's levels have the profile's counts.

    Takes the surveyed records that have a profiled region and a known level in
    all seven dimensions.  Only the counts of each combination of levels, under
    200 a region, are fitted; records with equal levels get equal weights.  All
    weights of a region are null if no positive ones reach all its counts.
    """
    dimensions = list(PROFILE_COUNTS)
    counts = [c for levels in PROFILE_COUNTS.values() for c in levels.values()]
    known = clean.where("source = 'survey' and region_id != 0")
    for dimension, levels in PROFILE_COUNTS.items():
        known = known.where(F.col(dimension).isin(*levels))
    known = known.select("record_id", "region_id", *dimensions)
    profiles = profile.select(F.col("scope_id").alias("region_id"), *counts)
    cells = known.groupBy("region_id", *dimensions).agg(F.count("*").alias("records"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        levels = np.column_stack([(rows[d] == level).to_numpy(float)
                                  for d, of in PROFILE_COUNTS.items() for level in of])
        weights = level_weights(levels, rows["records"].to_numpy(float),
                                rows[counts].iloc[0].to_numpy(float))
        return rows[["region_id", *dimensions]].assign(
            weight=np.full(len(rows), np.nan) if weights is None else weights)

    schema = known.drop("record_id").schema.add("weight", "double")
    fitted = cells.join(profiles, "region_id").groupBy("region_id").applyInPandas(fit, schema)
    fitted = fitted.withColumn("weight", F.nanvl("weight", F.lit(None).cast("double")))
    # One row per region and combination of levels.
    return known.join(F.broadcast(fitted), ["region_id", *dimensions]).select(
        "record_id", "region_id", "weight")


#: The terms of the odds model: the attribute, and the value for which a term is 1.
ODDS_TERMS = {
    "sex=M": ("sex", "M"), "age": ("age", None), "zone=rural": ("zone", "rural"),
    "head_sex=F": ("head_sex", "F"), "head_education=secundaria": ("head_education", "secundaria"),
    "head_education=terciaria": ("head_education", "terciaria"), "piped_water": ("piped_water", True),
    "farmland": ("farmland", True), "overcrowded": ("overcrowded", True),
}
_ODDS = ("term string, coefficient double, std_error double, odds_ratio double, lower double,"
         " upper double, n_records long")


def logistic_fit(terms: np.ndarray, positive: np.ndarray,
                 records: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and standard errors that maximise the likelihood of grouped outcomes.

    None if there is no single finite maximum: terms that determine one another,
    or outcomes that they separate.
    """
    if not len(terms) or np.linalg.matrix_rank(terms) < terms.shape[1]:
        return None
    scale = np.abs(terms).max(axis=0)
    scaled, total = terms / scale, records.sum()

    def function(x: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        score = scaled @ x
        chance = 1 / (1 + np.exp(-score))
        value = (records * np.logaddexp(0, score) - positive * score).sum() / total
        return (value, scaled.T @ (records * chance - positive) / total,
                (scaled.T * (records * chance * (1 - chance))) @ scaled / total)

    found = minimum(function, terms.shape[1])
    if found is None:
        return None
    errors = np.sqrt(np.diag(np.linalg.inv(function(found)[2] * total)))
    return found / scale, errors / scale


def risk_factor_odds(clean: DataFrame) -> DataFrame:
    """How each attribute changes the odds that a surveyed child works, the others held constant.

    A logistic regression without penalty on records whose attributes are all
    known, with 95% intervals.  Spark counts the outcomes of each combination of
    terms; there are a few thousand at most, so the fit itself needs no second
    pass.  Without a single finite maximum all figures but ``n_records`` are null.
    """
    attributes = {attribute for attribute, _ in ODDS_TERMS.values()}
    known = surveyed(clean).where("works in (0, 1)").dropna(subset=sorted(attributes))
    terms = [(F.col(a) if value is None else (F.col(a) == value)).cast("int").alias(f"term_{i}")
             for i, (a, value) in enumerate(ODDS_TERMS.values())]
    groups = known.groupBy(*terms).agg(F.sum("works").alias("positive"), F.count("*").alias("n")).collect()
    table = np.array([tuple(g) for g in groups], float).reshape(-1, len(terms) + 2)
    records = int(table[:, -1].sum())
    fit = logistic_fit(np.column_stack([np.ones(len(table)), table[:, :-2]]), table[:, -2], table[:, -1])
    rows = []
    for i, term in enumerate(["intercept", *ODDS_TERMS]):
        figures = [None] * 5
        if fit is not None:
            b, error = float(fit[0][i]), float(fit[1][i])
            figures = [b, error, *(float(np.exp(b + z * error)) for z in (0, -Z_95, Z_95))]
        rows.append((term, *figures, records))
    return clean.sparkSession.createDataFrame(rows, _ODDS)
