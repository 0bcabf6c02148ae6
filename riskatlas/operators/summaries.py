"""Per-scope summaries of area tables: KPIs, class counts, gaps, legends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.functions import formatting as fmt
from riskatlas.functions.classes import CLASS_KEYS, CLASS_LABELS, normalize_class
from riskatlas.functions.codes import nan_to_null
from riskatlas.operators.scopes import aggregate_by_scope

MEASURES = {"total": "rate", "hombre": "rate_male", "mujer": "rate_female"}


def measure_column(measure: str) -> str:
    """Column behind a measure name; an unknown measure is an error."""
    try:
        return MEASURES[measure]
    except KeyError:
        raise ValueError(f"unknown measure {measure!r}; expected one of {sorted(MEASURES)}")


def _mean_partials(col: str, name: str):
    return [(f"_sum_{name}", F.sum(col), "sum"), (f"_cnt_{name}", F.count(col), "sum")]


def _mean(name: str):
    return F.try_divide(F.col(f"_sum_{name}"), F.col(f"_cnt_{name}").cast("double"))


def kpis_by_scope(areas: DataFrame, with_unclassified: bool = True) -> DataFrame:
    """Headline indicators per scope over area rows.

    Unweighted means of rate, rate_male and rate_female (nulls skipped), the
    number of rows, the rows per class (exact label; 0 when none) and the
    rows with a null class.  A row with any other label counts only in the
    total.
    """
    partials = [
        *_mean_partials("rate", "rate"),
        *_mean_partials("rate_male", "male"),
        *_mean_partials("rate_female", "female"),
        ("n_areas", F.count(F.lit(1)), "sum"),
        *[(f"n_{key}", F.count_if(F.col("risk_class") == label), "sum")
          for key, label in zip(CLASS_KEYS, CLASS_LABELS)],
    ]
    if with_unclassified:
        partials.append(("n_unclassified", F.count_if(F.col("risk_class").isNull()), "sum"))
    agg = aggregate_by_scope(areas, partials)
    cols = ["scope_id", _mean("rate").alias("mean_rate"), _mean("male").alias("mean_male"),
            _mean("female").alias("mean_female"), "n_areas",
            *[f"n_{key}" for key in CLASS_KEYS]]
    if with_unclassified:
        cols.append("n_unclassified")
    return agg.select(*cols)


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """Report-card texts of the headline indicators."""
    return kpis.select(
        "scope_id",
        fmt.percent_text("mean_rate").alias("rate_text"),
        fmt.percent_text("mean_male").alias("male_text"),
        fmt.percent_text("mean_female").alias("female_text"),
        fmt.count_label("n_areas").alias("total_text"),
        *[fmt.count_label(f"n_{key}").alias(f"{key}_text") for key in CLASS_KEYS],
        fmt.count_label("n_unclassified").alias("unclassified_text"),
    )


def region_summary(estimates: DataFrame) -> DataFrame:
    """Areas, children, expected cases and unweighted/weighted prevalence per scope."""
    rate = nan_to_null("rate")
    est = estimates.withColumn("rate", rate)
    partials = [
        ("n_areas", F.count(F.lit(1)), "sum"),
        ("n_children", F.sum("n"), "sum"),
        ("expected_cases", F.sum("expected_cases"), "sum"),
        *_mean_partials("rate", "rate"),
        ("_wsum", F.sum(F.col("rate") * F.col("n")), "sum"),
        ("_wn", F.sum(F.when(F.col("rate").isNotNull(), F.col("n"))), "sum"),
        ("min_rate", F.min("rate"), "min"),
        ("max_rate", F.max("rate"), "max"),
    ]
    agg = aggregate_by_scope(est, partials)
    return agg.select(
        "scope_id", "n_areas", "n_children", "expected_cases",
        _mean("rate").alias("mean_rate"),
        F.when(F.col("_wn") != 0, F.col("_wsum") / F.col("_wn").cast("double"))
        .alias("weighted_rate"),
        "min_rate", "max_rate")


def _unpivot_classes(df: DataFrame, fields: list[str], include_unclassified: bool,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Turn per-class columns ``<field>_<i>`` into one row per class."""
    n = len(CLASS_LABELS) + (1 if include_unclassified else 0)
    rows = []
    for i in range(n):
        label = F.lit(CLASS_LABELS[i]) if i < len(CLASS_LABELS) else F.lit(None).cast("string")
        rows.append(F.struct(F.lit(i + 1).alias("class_order"), label.alias("risk_class"),
                             *[F.col(f"{f}_{i}").alias(f) for f in fields]))
    return df.select("scope_id", *carry, F.inline(F.array(*rows)))


def population_by_class(estimates: DataFrame) -> DataFrame:
    """Areas, children and expected cases per scope and class, plus unclassified."""
    est = estimates.withColumn("_cls", normalize_class("risk_class"))
    preds = [F.col("_cls") == label for label in CLASS_LABELS] + [F.col("_cls").isNull()]
    partials = []
    for i, p in enumerate(preds):
        partials += [
            (f"n_areas_{i}", F.count_if(p), "sum"),
            (f"n_children_{i}", F.sum(F.when(p, F.col("n")).otherwise(F.lit(0))), "sum"),
            (f"expected_cases_{i}",
             F.sum(F.when(p, F.col("expected_cases")).otherwise(F.lit(0))), "sum"),
        ]
    agg = aggregate_by_scope(est, partials)
    out = _unpivot_classes(agg, ["n_areas", "n_children", "expected_cases"], True)
    return out.select("scope_id", "class_order", "risk_class", "n_areas",
                      F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                      F.coalesce("expected_cases", F.lit(0)).cast("long").alias("expected_cases"))


def class_distribution(areas: DataFrame) -> DataFrame:
    """Five rows per scope: areas per class (null when none) and share of the classified."""
    partials = [(f"n_areas_{i}", F.count_if(F.col("risk_class") == label), "sum")
                for i, label in enumerate(CLASS_LABELS)]
    agg = aggregate_by_scope(areas, partials)
    total = sum((F.col(f"n_areas_{i}") for i in range(len(CLASS_LABELS))), F.lit(0))
    out = _unpivot_classes(agg.withColumn("_total", total), ["n_areas"], False, ("_total",))
    n = F.when(F.col("n_areas") > 0, F.col("n_areas"))
    return out.select("scope_id", "class_order", "risk_class", n.alias("n_areas"),
                      F.try_divide(n.cast("double"), F.col("_total").cast("double"))
                      .alias("share"))


def gap_summary(areas: DataFrame) -> DataFrame:
    """Per scope: areas with boys higher, girls higher, equal, missing; gap statistics."""
    gap = F.col("rate_male") - F.col("rate_female")
    df = areas.withColumn("_gap", gap)
    partials = [
        ("n_boys_higher", F.count_if(F.col("_gap") > 0), "sum"),
        ("n_girls_higher", F.count_if(F.col("_gap") < 0), "sum"),
        ("n_equal", F.count_if(F.col("_gap") == 0), "sum"),
        ("n_missing", F.count_if(F.col("_gap").isNull()), "sum"),
        *_mean_partials("_gap", "gap"),
        ("min_gap", F.min("_gap"), "min"),
        ("max_gap", F.max("_gap"), "max"),
    ]
    agg = aggregate_by_scope(df, partials)
    return agg.select("scope_id", "n_boys_higher", "n_girls_higher", "n_equal", "n_missing",
                      _mean("gap").alias("mean_gap"), "min_gap", "max_gap")


def rate_range(df: DataFrame, col: str = "rate") -> DataFrame:
    """One row (lo, hi): min and max of a rate over all rows, NaN and null skipped."""
    v = nan_to_null(col)
    return df.agg(F.min(v).alias("lo"), F.max(v).alias("hi"))


def class_legend(estimates: DataFrame, k: int = 5) -> DataFrame:
    """Equal-interval edges over all delivered rates and the legend labels."""
    rng = rate_range(estimates)
    w = (F.col("hi") - F.col("lo")) / F.lit(float(k))
    rows = [F.struct(F.lit(i + 1).alias("class_order"), F.lit(CLASS_LABELS[i]).alias("risk_class"),
                     (F.col("lo") + w * F.lit(float(i))).alias("lower"),
                     (F.col("lo") + w * F.lit(float(i + 1))).alias("upper"))
            for i in range(k)]
    out = rng.select(F.inline(F.array(*rows)))
    return out.withColumn("label", fmt.class_label(F.col("risk_class"), F.col("lower"),
                                                   F.col("upper")))


def region_names(region_features: DataFrame) -> DataFrame:
    """The name of each region; of repeated features the last one counts."""
    code = F.trim(F.col("region_code"))
    as_int = code.cast("int")
    checked = F.when(as_int.isNull(), F.raise_error(
        F.concat(F.lit("region_code is not an integer: "), F.col("region_code")))
    ).otherwise(as_int)
    return (region_features
            .select(checked.alias("region_id"), "feature_id", "region_name")
            .groupBy("region_id")
            .agg(F.max_by("region_name", "feature_id").alias("region_name")))


def region_options(estimates: DataFrame, region_features: DataFrame) -> DataFrame:
    """The all-regions entry plus one labelled entry per region in the estimates."""
    names = region_names(region_features)
    regions = estimates.where(F.col("region_id").isNotNull()).select("region_id").distinct()
    labelled = regions.join(names, "region_id", "left").select(
        F.col("region_id").cast("int").alias("region_id"),
        fmt.region_label(F.col("region_id"), F.col("region_name")).alias("label"))
    spark = estimates.sparkSession
    everything = spark.createDataFrame([(0, fmt.ALL_REGIONS_LABEL)], "region_id int, label string")
    return everything.unionByName(labelled)
