"""Rankings of areas per scope: by measure, and by the boys-minus-girls gap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.operators.ranking import rank_within_groups, top_k_per_group
from riskatlas.operators.scopes import explode_scopes
from riskatlas.operators.summaries import MEASURES

def _area_order():
    """Value descending (nulls last), then code and name ascending (nulls last)."""
    return [F.col("value").desc_nulls_last(), F.col("area_code").asc_nulls_last(),
            F.col("area_name").asc_nulls_last()]


def measure_rows(areas: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (scope, measure, area row) with the measure's value."""
    scoped = explode_scopes(areas)
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(c).alias("value"))
                     for m, c in MEASURES.items()])
    return scoped.select("scope_id", "area_code", "area_name", *keep, F.inline(rows))


def rank_all_areas(areas: DataFrame) -> DataFrame:
    """Rank 1..n of every area row within each scope and measure."""
    rows = measure_rows(areas)
    ranked = rank_within_groups(rows, ["scope_id", "measure"], _area_order(),
                                rank_col="rank", size_col="n_in_scope")
    return ranked.select("scope_id", "measure", "rank", "area_code", "area_name", "value",
                         "n_in_scope")


def top_areas(areas: DataFrame, k: int = 20) -> DataFrame:
    """The k highest rows per scope and measure, with the overall class and n."""
    rows = measure_rows(areas, keep=("risk_class", "n"))
    top = top_k_per_group(rows, ["scope_id", "measure"], _area_order(), k)
    return top.select("scope_id", "measure", F.col("rank").cast("int").alias("rank"),
                      "area_code", "area_name", "value", "risk_class", "n")


def top_gaps(areas: DataFrame, k: int = 15) -> DataFrame:
    """The k rows per scope with the largest signed gap (boys minus girls)."""
    scoped = explode_scopes(areas).select(
        "scope_id", "area_code", (F.col("rate_male") - F.col("rate_female")).alias("gap"))
    order = [F.col("gap").desc_nulls_last(), F.col("area_code").asc_nulls_last()]
    top = top_k_per_group(scoped, ["scope_id"], order, k)
    return top.select("scope_id", F.col("rank").cast("int").alias("rank"), "area_code", "gap")
