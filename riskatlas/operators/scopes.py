"""Scopes: the nation (scope 0) and each region.

Two ways to evaluate "per scope":

* ``explode_scopes`` copies each row once to scope 0 and once to its region.
  It suits area-level tables and per-scope windows.
* ``aggregate_by_scope`` aggregates once per region and derives the nation
  from the regional partial results, so person-level rows are read and
  shuffled once and the national row costs a few rows of extra work.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NATION = 0


def scope_array(region: Column) -> Column:
    """``[0]`` for rows without a region, else ``[0, region]``."""
    return F.when(region.isNull() | (region == NATION), F.array(F.lit(NATION))).otherwise(
        F.array(F.lit(NATION), region))


def explode_scopes(df: DataFrame, region_col: str = "region_id",
                   scope_col: str = "scope_id") -> DataFrame:
    """One copy of each row per scope it belongs to."""
    region = F.col(region_col).cast("int")
    return df.select("*", F.explode(scope_array(region)).alias(scope_col))


_MERGE = {"sum": F.sum, "min": F.min, "max": F.max}


def aggregate_by_scope(df: DataFrame, partials: Sequence[tuple[str, Column, str]],
                       keys: Iterable[str] = (), region_col: str = "region_id",
                       scope_col: str = "scope_id") -> DataFrame:
    """Aggregate per region and for the nation in one scan and one chain.

    ``partials`` holds ``(name, aggregate, merge)`` where ``merge`` is
    ``"sum"``, ``"min"`` or ``"max"``: how regional results combine into the
    national one.  Rows are aggregated once per region (partially before
    the shuffle); each small regional row is then copied to its scopes and
    merged, so the input is read and shuffled once.  Rows with a null region
    count only in scope 0.  Sums are returned as they combine; callers
    divide afterwards.
    """
    keys = list(keys)
    per_region = df.groupBy(F.col(region_col).cast("int").alias("_region"), *keys).agg(
        *[agg.alias(name) for name, agg, _ in partials])
    scoped = per_region.select("*", F.explode(scope_array(F.col("_region"))).alias(scope_col))
    return scoped.groupBy(scope_col, *keys).agg(
        *[_MERGE[merge](F.col(name)).alias(name) for name, _, merge in partials])
