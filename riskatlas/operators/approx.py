"""Approximate distributions and distinct counts for census-scale inputs.

Quantiles use KLL sketches: each task builds a small sketch per group,
sketches merge in the shuffle, and national sketches merge from the regional
ones, so no group is ever sorted in one place.  Returned quantiles are
always values that occur in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.operators.scopes import scope_array

# KLL accuracy parameter; rank error is about 0.3% of n at this size.
KLL_K = 1000

# Relative standard deviation of the distinct-count estimate.
DISTINCT_RSD = 0.01


def _quantile(sketch: str, p: float):
    return F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(p))


def score_quantiles_by_scope(clean: DataFrame, probs=(0.1, 0.25, 0.5, 0.75, 0.9),
                             k: int = KLL_K) -> DataFrame:
    """Exact record counts and approximate score quantiles per region and nation."""
    per_region = clean.groupBy(F.col("region_id").cast("int").alias("region_id")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.kll_sketch_agg_double("score", F.lit(k)).alias("_sketch"))
    # Each small regional row goes to its region and to the nation; the
    # nation's sketch is the merge of the regional ones.
    scoped = per_region.select("*", F.explode(scope_array(F.col("region_id"))).alias(
        "scope_id")).groupBy("scope_id").agg(
        F.sum("n_records").alias("n_records"),
        F.kll_merge_agg_double("_sketch").alias("_sketch"))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return scoped.select(F.col("scope_id").cast("int"), "n_records",
                         *[_quantile("_sketch", p).alias(n) for n, p in zip(names, probs)])


def area_score_quartiles(clean: DataFrame, k: int = KLL_K) -> DataFrame:
    """Per area: exact count, extremes, and approximate quartiles of scores."""
    agg = clean.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.kll_sketch_agg_double("score", F.lit(k)).alias("_sketch"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"))
    return agg.select("area_code", "n_records", _quantile("_sketch", 0.25).alias("q1"),
                      _quantile("_sketch", 0.5).alias("median"),
                      _quantile("_sketch", 0.75).alias("q3"), "min_score", "max_score")


def approx_households(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per area: exact record count and estimated distinct households (never above it)."""
    agg = clean.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.approx_count_distinct("household_id", rsd).alias("_hh"))
    return agg.select("area_code", "n_records",
                      F.least(F.col("_hh"), F.col("n_records")).alias("n_households"))
