"""Publishing and refreshing the report's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.operators import area_rankings, distribution, estimates, geo, profile, summaries
from riskatlas.operators.ranking import rank_within_groups
from riskatlas.plans import children as children_sql
from riskatlas.plans.children import built_estimates, load_clean
from riskatlas.plans.panels import load_enriched
from riskatlas.sources import tables
from riskatlas.sources.schemas import BUILT_AREA_ESTIMATES
from riskatlas.sources.workspace import cut_lineage, job_dir
from riskatlas.sources.writers import write_delimited_files, write_table

SEX_FILE_COLUMNS = ("area_code", "region_id", "rate_male", "rate_female", "gap")


def _estimate_order():
    return [F.col("rate").desc_nulls_last(), F.col("area_code").asc_nulls_last()]


def publish_estimate_files(spark: SparkSession, base_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Write the built estimates and rates by sex as the report's two CSV files.

    The estimates file is sorted by prevalence (then code).  Returns the
    estimates file read back with its declared types and a 1-based ``line``.
    """
    out = out_dir or job_dir(spark, "published")
    # One pass over the records gives both files' rows (area-level, stored once).
    stats = cut_lineage(estimates.area_statistics(load_clean(spark, base_dir)))
    est = estimates.finish_estimates(estimates.estimates_from_statistics(stats))
    sex = estimates.sex_rates_from_statistics(stats).select(*SEX_FILE_COLUMNS)
    est_file, sex_file = f"{out}/area_estimates.csv", f"{out}/sex_rates.csv"
    write_delimited_files(spark, {est_file: (est, _estimate_order()),
                                  sex_file: (sex, [F.col("area_code")])})
    back = spark.read.schema(BUILT_AREA_ESTIMATES).option("header", True).csv(est_file)
    # Where each row stands in the file, not where its values would sort.
    back = back.select("*", F.col("_metadata.file_block_start").alias("block"),
                       F.monotonically_increasing_id().alias("place"))
    lined = rank_within_groups(back, [], [F.col("block"), F.col("place")], rank_col="line")
    return lined.select("line", *BUILT_AREA_ESTIMATES.names)


def refresh_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild and write every report table from the raw inputs in one run.

    Inputs are read once: the enriched areas, clean records and parsed
    boundaries are written first and every panel is computed from those
    copies.  Returns one row per written table: its name, rows and path.
    """
    out = out_dir or job_dir(spark, "report")

    def save(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, spark, name, path=f"{out}/{name}")

    areas = save("enriched_areas", load_enriched(spark, base_dir))
    clean = save("children_clean", load_clean(spark, base_dir))
    bounds = save("boundaries", geo.load_boundaries(tables.area_features(spark, base_dir)))
    delivered = tables.area_estimates(spark, base_dir)
    cents = save("area_centroids", geo.area_centroids(bounds))
    written = {
        "enriched_areas": areas, "children_clean": clean, "boundaries": bounds,
        "area_centroids": cents,
        "scope_kpis": save("scope_kpis", summaries.kpis_by_scope(areas)),
        "region_summary": save("region_summary", summaries.region_summary(delivered)),
        "population_by_class": save("population_by_class",
                                    summaries.population_by_class(delivered)),
        "class_distribution": save("class_distribution", summaries.class_distribution(areas)),
        "class_legend": save("class_legend", summaries.class_legend(delivered)),
        "gap_summary": save("gap_summary", summaries.gap_summary(areas)),
        "region_options": save("region_options", summaries.region_options(
            delivered, tables.region_features(spark, base_dir))),
        "top_areas": save("top_areas", area_rankings.top_areas(areas, 20)),
        "top_gaps": save("top_gaps", area_rankings.top_gaps(areas, 15)),
        "rank_all_areas": save("rank_all_areas", area_rankings.rank_all_areas(areas)),
        "sex_distribution": save("sex_distribution", distribution.sex_distribution(areas)),
        "map_center": save("map_center", geo.map_centers(cents)),
        "choropleth_layer": save("choropleth_layer", geo.choropleth_layer(areas, bounds)),
        "bubble_layer": save("bubble_layer", geo.bubble_layer(areas, bounds)),
        "profile_card": save("profile_card", profile.profile_card(
            tables.population_profile(spark, base_dir))),
        "built_area_estimates": save("built_area_estimates", built_estimates(clean)),
        "built_sex_rates": save("built_sex_rates", estimates.build_sex_rates(clean)),
        "built_population_profile": save("built_population_profile",
                                         profile.build_population_profile(clean)),
    }
    written["scope_kpi_labels"] = save("scope_kpi_labels",
                                       summaries.kpi_labels(written["scope_kpis"]))
    counts = None
    for name, df in written.items():
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(f"{out}/{name}").alias("path"))
        counts = one if counts is None else counts.unionByName(one)
    return counts


# --------------------------------------------------------------------------
# Expected result in DuckDB SQL over the input tables (used by the tests).

PUBLISH_ESTIMATE_FILES_SQL = f"""
WITH {children_sql._BUILT}
SELECT row_number() OVER (ORDER BY rate DESC NULLS LAST, area_code)::BIGINT AS line, *
FROM built
"""
