"""Area estimates built from clean child records.

Person-level rows are aggregated by area with partial (map-side)
aggregation, so a hot area holding a large share of all children costs one
partial row per task rather than one oversized task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskatlas.functions.classes import equal_interval_class
from riskatlas.operators.scopes import aggregate_by_scope
from riskatlas.sources.workspace import cut_lineage

Z_95 = 1.96

ESTIMATE_COLUMNS = ("area_code", "rate", "rate_sd", "n", "region_id", "rate_lower",
                    "rate_upper", "risk_class", "expected_cases")


def _pick_region(counts: DataFrame, count_col: str) -> DataFrame:
    """From (area_code, region_id, count) rows: the most frequent non-null region per area."""
    best = counts.where(F.col("region_id").isNotNull()).groupBy("area_code").agg(
        F.max(F.struct(F.col(count_col), (-F.col("region_id")).alias("neg"))).alias("_best"))
    return best.select("area_code", (-F.col("_best.neg")).cast("int").alias("region_id"))


def area_rollup(records: DataFrame, partials, keys: tuple[str, ...] = ()) -> DataFrame:
    """Aggregate records per area in one chain of aggregations, with each area's region.

    Records are first aggregated per (area, region) - partial aggregation
    makes a hot area cost one row per task - and one aggregation of that
    small table merges ``partials`` (``(name, agg, merge)`` with merge
    ``sum``/``min``/``max``) and picks the most frequent non-null region
    (ties to the smallest).  The records are shuffled once.
    """
    merge = {"sum": F.sum, "min": F.min, "max": F.max}
    fine = records.groupBy("area_code", "region_id", *keys).agg(
        F.count(F.lit(1)).alias("_rows"), *[a.alias(n) for n, a, _ in partials])
    best = F.max(F.when(F.col("region_id").isNotNull(), F.struct(
        F.col("_rows"), (-F.col("region_id")).alias("neg"))))
    per_area = fine.groupBy("area_code").agg(
        *[merge[m](F.col(n)).alias(n) for n, _, m in partials], best.alias("_best"))
    return per_area.withColumn("region_id", (-F.col("_best.neg")).cast("int")).drop("_best")


def area_statistics(clean: DataFrame) -> DataFrame:
    """Per area: count, mean and sample sd of scores, and mean score by sex.

    Group variances merge exactly: with group sums s_g, counts n_g and
    centred sums of squares m_g, the area's centred sum of squares is
    sum(m_g + s_g^2 / n_g) - (sum s_g)^2 / n.  Equal scores give exactly 0.
    """
    male, female = F.col("sex") == "M", F.col("sex") == "F"
    partials = [
        ("n", F.count(F.lit(1)), "sum"),
        ("_s", F.sum("score"), "sum"),
        ("_q", F.var_pop("score") * F.count(F.lit(1)) + F.sum("score") * F.avg("score"), "sum"),
        ("_low", F.min("score"), "min"),
        ("_high", F.max("score"), "max"),
        ("_sm", F.sum(F.when(male, F.col("score"))), "sum"),
        ("n_male", F.count_if(male), "sum"),
        ("_sf", F.sum(F.when(female, F.col("score"))), "sum"),
        ("n_female", F.count_if(female), "sum"),
    ]
    per_area = area_rollup(clean, partials)
    n = F.col("n").cast("double")
    m2 = F.when(F.col("_low") < F.col("_high"), F.greatest(
        F.col("_q") - F.col("_s") * F.col("_s") / n, F.lit(0.0))).otherwise(F.lit(0.0))
    return per_area.select(
        "area_code", "region_id", "n", (F.col("_s") / n).alias("rate"),
        F.when(F.col("n") > 1, F.sqrt(m2 / (n - F.lit(1.0)))).alias("rate_sd"),
        F.try_divide(F.col("_sm"), F.col("n_male").cast("double")).alias("rate_male"),
        F.try_divide(F.col("_sf"), F.col("n_female").cast("double")).alias("rate_female"),
        "n_male", "n_female")


def with_interval(stats: DataFrame, z: float = Z_95) -> DataFrame:
    """``rate ∓ z·rate_sd/√n`` and expected cases ``rate·n`` rounded half to even."""
    half = F.lit(z) * F.col("rate_sd") / F.sqrt(F.col("n").cast("double"))
    return stats.withColumns({
        "rate_lower": F.col("rate") - half,
        "rate_upper": F.col("rate") + half,
        "expected_cases": F.bround(F.col("rate") * F.col("n"), 0).cast("long"),
    })


def classify(stats: DataFrame, value: str = "rate", out: str = "risk_class") -> DataFrame:
    """Equal-interval class of every row, edges from the min and max over all rows.

    The extremes are scalar subqueries: one aggregate, no join.
    """
    lo = stats.select(F.min(value)).scalar()
    hi = stats.select(F.max(value)).scalar()
    return stats.withColumn(out, equal_interval_class(F.col(value), lo, hi))


def estimates_from_statistics(stats: DataFrame) -> DataFrame:
    """Area estimates (before classification) from ``area_statistics``."""
    return with_interval(stats.select("area_code", "rate", "rate_sd", "n", "region_id"))


def build_area_estimates(clean: DataFrame) -> DataFrame:
    """Area estimates before classification (everything but risk_class)."""
    return estimates_from_statistics(area_statistics(clean))


def finish_estimates(unclassified: DataFrame) -> DataFrame:
    """Classify built estimates and order the columns."""
    return classify(unclassified).select(*ESTIMATE_COLUMNS)


def sex_rates_from_statistics(stats: DataFrame) -> DataFrame:
    """Rates by sex per area, with the gap, from ``area_statistics``."""
    return stats.select("area_code", "region_id", "rate_male", "rate_female",
                        (F.col("rate_male") - F.col("rate_female")).alias("gap"),
                        "n_male", "n_female")


def build_sex_rates(clean: DataFrame) -> DataFrame:
    """Mean score for boys and for girls per area, the gap and the counts."""
    return sex_rates_from_statistics(area_statistics(clean))


def surveyed(clean: DataFrame) -> DataFrame:
    """Records with an observed working status (survey rows with non-null works)."""
    return clean.where((F.col("source") == "survey") & F.col("works").isNotNull())


def direct_survey_estimates(clean: DataFrame) -> DataFrame:
    """Direct estimates per area from the surveyed children's observed status."""
    obs = surveyed(clean)
    stats = _household_rollup(obs, [
        ("n_obs", F.count(F.lit(1)), "sum"),
        ("n_working", F.count_if(F.col("works") == 1), "sum"),
        ("_s", F.sum("score"), "sum"),
    ]).withColumn("mean_score", F.col("_s") / F.col("n_obs").cast("double")).drop("_s")
    rate = F.col("n_working").cast("double") / F.col("n_obs").cast("double")
    out = stats.withColumn("direct_rate", rate)
    return out.select(
        "area_code", "region_id", "n_obs", "n_working", "direct_rate",
        F.sqrt(F.col("direct_rate") * (F.lit(1.0) - F.col("direct_rate"))
               / F.col("n_obs").cast("double")).alias("direct_se"),
        "mean_score", "n_households")


def benchmark_area_rates(built: DataFrame, clean: DataFrame) -> DataFrame:
    """Scale built area rates so that each region's mean equals its survey rate.

    ``factor`` is the mean observed status of the surveyed children in a region's
    areas, divided by the region's mean rate weighted by ``n``.  Areas without a
    region keep their rate, as do regions without surveyed children or with zero
    rates only; their ``factor`` is null.
    """
    observed = surveyed(clean).groupBy("area_code").agg(
        F.sum("works").alias("working"), F.count("works").alias("surveyed"))
    regions = (built.where("region_id is not null").join(observed, "area_code", "left")
               .groupBy("region_id").agg(
                   F.try_divide(F.sum("working"), F.sum("surveyed")).alias("survey_rate"),
                   F.try_divide(F.sum(F.col("n") * F.col("rate")), F.sum("n")).alias("mean_rate")))
    factors = regions.select("region_id", F.try_divide("survey_rate", "mean_rate").alias("factor"))
    return built.join(factors, "region_id", "left").select(
        "area_code", "region_id", "n", "rate", "factor",
        (F.col("rate") * F.coalesce("factor", F.lit(1.0))).alias("benchmarked_rate"))


def score_bands(clean: DataFrame, bands: int = 10) -> DataFrame:
    """Calibration of scores against observed status by score band."""
    obs = surveyed(clean)
    band = F.least(F.floor(F.col("score") * F.lit(bands)), F.lit(bands - 1)).cast("int")
    out = obs.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_records"), F.avg("score").alias("mean_score"),
        F.avg(F.col("works").cast("double")).alias("observed_rate"))
    return out.withColumn("difference", F.col("observed_rate") - F.col("mean_score"))


def households_per_area(clean: DataFrame) -> DataFrame:
    """Records and distinct households per area."""
    out = _household_rollup(clean, [("n_records", F.count(F.lit(1)), "sum")])
    return out.select("area_code", "region_id", "n_records", "n_households",
                      (F.col("n_records") / F.col("n_households").cast("double"))
                      .alias("children_per_household"))


def _household_rollup(records: DataFrame, partials) -> DataFrame:
    """``area_rollup`` plus the number of distinct households per area.

    Records are grouped once per (area, region, household); households are
    then counted per area from that stored table, and regions picked from it.
    """
    merge = {"sum": F.sum, "min": F.min, "max": F.max}
    # Materialized once: both branches below read it, so records shuffle once.
    fine = cut_lineage(records.groupBy("area_code", "region_id", "household_id").agg(
        F.count(F.lit(1)).alias("_rows"), *[a.alias(n) for n, a, _ in partials]))
    per_area = fine.groupBy("area_code").agg(
        *[merge[m](F.col(n)).alias(n) for n, _, m in partials],
        F.count_distinct("household_id").alias("n_households"))
    regions = _pick_region(fine.groupBy("area_code", "region_id").agg(
        F.sum("_rows").alias("_rows")), "_rows")
    return per_area.join(regions, "area_code", "left")


def scope_prevalence(clean: DataFrame) -> DataFrame:
    """Person-weighted prevalence per scope, overall and by sex, and expected working."""
    male, female = F.col("sex") == "M", F.col("sex") == "F"
    partials = [
        ("n_records", F.count(F.lit(1)), "sum"),
        ("_sum", F.sum("score"), "sum"),
        ("_sum_m", F.sum(F.when(male, F.col("score"))), "sum"),
        ("_n_m", F.count_if(male), "sum"),
        ("_sum_f", F.sum(F.when(female, F.col("score"))), "sum"),
        ("_n_f", F.count_if(female), "sum"),
    ]
    agg = aggregate_by_scope(clean, partials)

    def mean(s: str, n: str) -> Column:
        return F.try_divide(F.col(s), F.col(n).cast("double"))

    return agg.select("scope_id", "n_records", mean("_sum", "n_records").alias("mean_score"),
                      mean("_sum_m", "_n_m").alias("mean_boys"),
                      mean("_sum_f", "_n_f").alias("mean_girls"),
                      F.col("_sum").alias("expected_working"))


# Profile dimensions and their levels, as labelled in the output.
DIMENSION_LEVELS = (
    ("sex", "sex", ("M", "F")),
    ("zone", "zone", ("urbano", "rural")),
    ("head_sex", "head_sex", ("M", "F")),
    ("head_education", "head_education", ("primaria_o_menos", "secundaria", "terciaria")),
    ("piped_water", "piped_water", (True, False)),
    ("farmland", "farmland", (True, False)),
    ("overcrowded", "overcrowded", (True, False)),
)


def prevalence_by_dimension(clean: DataFrame) -> DataFrame:
    """Mean score per scope, dimension and level (levels with records only).

    All levels are counted in one aggregate (two sums per level), then the
    small per-scope result is turned into rows.
    """
    partials, cells = [], []
    for i, (dim, col, levels) in enumerate(DIMENSION_LEVELS):
        for j, level in enumerate(levels):
            pred = F.col(col) == F.lit(level)
            key = f"{i}_{j}"
            partials += [(f"_n_{key}", F.count_if(pred), "sum"),
                         (f"_s_{key}", F.sum(F.when(pred, F.col("score"))), "sum")]
            label = str(level).lower() if isinstance(level, bool) else level
            cells.append(F.struct(F.lit(dim).alias("dimension"), F.lit(label).alias("level"),
                                  F.col(f"_n_{key}").alias("n_records"),
                                  F.try_divide(F.col(f"_s_{key}"),
                                               F.col(f"_n_{key}").cast("double"))
                                  .alias("mean_score")))
    agg = aggregate_by_scope(clean, partials)
    return agg.select("scope_id", F.inline(F.array(*cells))).where(F.col("n_records") > 0)
