"""Load the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskatlas.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``base_dir`` (one Parquet dataset each)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(base_dir, name))


def children(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "children")


def area_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "area_estimates")


def estimate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "estimate_deliveries")


def sex_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sex_rates")


def area_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "area_features")


def region_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "region_features")


def population_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "population_profile")
