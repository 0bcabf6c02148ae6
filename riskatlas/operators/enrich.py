"""Normalization of delivered area tables and the start-up enrichment join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.functions.classes import normalize_class
from riskatlas.functions.codes import nan_to_null, normalize_code

ENRICHED_COLUMNS = (
    "area_code", "rate", "rate_sd", "n", "region_id", "rate_lower", "rate_upper",
    "risk_class", "expected_cases", "rate_male", "rate_female", "gap", "area_name",
)


def clean_estimates(estimates: DataFrame) -> DataFrame:
    """Delivered estimates with padded codes, NaN rates as null and missing classes as null."""
    return (estimates
            .withColumn("area_code", normalize_code("area_code"))
            .withColumn("rate", nan_to_null("rate"))
            .withColumn("risk_class", normalize_class("risk_class")))


def clean_sex_rates(rates: DataFrame) -> DataFrame:
    """Delivered rates by sex with padded codes and NaN rates as null."""
    return (rates
            .withColumn("area_code", normalize_code("area_code"))
            .withColumn("rate_male", nan_to_null("rate_male"))
            .withColumn("rate_female", nan_to_null("rate_female")))


def enrich_areas(estimates: DataFrame, rates: DataFrame, features: DataFrame,
                 more: tuple[str, ...] = ()) -> DataFrame:
    """Estimates left-joined to rates by sex (same code and region) and to area names.

    Repeated keys multiply rows and null keys match nothing, as an equi-join
    does.  Spark picks the join strategy from table sizes; none is forced,
    because every side grows with the number of areas.  ``more`` names further
    columns to take from the matched features.
    """
    est = clean_estimates(estimates)
    sr = clean_sex_rates(rates).select(
        F.col("area_code").alias("_sr_code"), F.col("region_id").alias("_sr_region"),
        "rate_male", "rate_female", "gap")
    names = features.select(normalize_code("area_code").alias("_nm_code"), "area_name", *more)
    joined = (est
              .join(sr, (est["area_code"] == sr["_sr_code"])
                    & (est["region_id"] == sr["_sr_region"]), "left")
              .join(names, F.col("area_code") == F.col("_nm_code"), "left"))
    return joined.select(*ENRICHED_COLUMNS, *more)
