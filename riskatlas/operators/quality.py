"""Data-quality checks across the delivered area tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskatlas.functions.classes import (CLASS_LABELS, class_order, equal_interval_class,
                                         normalize_class)
from riskatlas.functions.codes import nan_to_null, normalize_code
from riskatlas.functions.normal import between
from riskatlas.operators.estimates import Z_95


def unmatched_area_keys(estimates: DataFrame, rates: DataFrame, features: DataFrame,
                        clean_children: DataFrame) -> DataFrame:
    """Codes present in some but not all of the four sources, with where they appear.

    Each source contributes its distinct codes (pre-aggregated per task), and
    one grouping on the code combines the flags.
    """
    flags = ("in_estimates", "in_sex_rates", "in_features", "in_children")
    sources = [estimates.select(normalize_code("area_code").alias("area_code")),
               rates.select(normalize_code("area_code").alias("area_code")),
               features.select(normalize_code("area_code").alias("area_code")),
               clean_children.select("area_code")]
    tagged = None
    for i, src in enumerate(sources):
        part = src.where(F.col("area_code").isNotNull()).distinct().select(
            "area_code", *[F.lit(i == j).alias(f) for j, f in enumerate(flags)])
        tagged = part if tagged is None else tagged.unionByName(part)
    out = tagged.groupBy("area_code").agg(*[F.max(f).alias(f) for f in flags])
    everywhere = F.col(flags[0])
    for f in flags[1:]:
        everywhere = everywhere & F.col(f)
    return out.where(~everywhere)


def duplicate_area_keys(estimates: DataFrame, rates: DataFrame,
                        features: DataFrame) -> DataFrame:
    """Codes with more than one row in an area table: rows and distinct rows."""
    parts = []
    for name, df, skip in (("area_estimates", estimates, ()), ("sex_rates", rates, ()),
                           ("area_features", features, ("feature_id",))):
        cols = [c for c in df.columns if c not in skip]
        part = df.groupBy(normalize_code("area_code").alias("area_code")).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(*cols)).alias("n_distinct"))
        parts.append(part.where(F.col("n_rows") > 1).select(
            F.lit(name).alias("source_table"), "area_code", "n_rows", "n_distinct"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def region_mismatches(estimates: DataFrame, rates: DataFrame,
                      features: DataFrame) -> DataFrame:
    """Codes whose non-null regions disagree across the three area tables."""
    srcs = (("est_regions", estimates), ("sex_regions", rates), ("feature_regions", features))
    tagged = None
    for name, df in srcs:
        part = df.select(normalize_code("area_code").alias("area_code"),
                         F.col("region_id").cast("int").alias("region_id"),
                         F.lit(name).alias("src")).where(
            F.col("area_code").isNotNull() & F.col("region_id").isNotNull()).distinct()
        tagged = part if tagged is None else tagged.unionByName(part)
    per_src = [F.array_sort(F.collect_set(F.when(F.col("src") == name, F.col("region_id"))))
               .alias(name) for name, _ in srcs]
    out = tagged.groupBy("area_code").agg(
        F.array_sort(F.collect_set("region_id")).alias("regions"), *per_src)
    return out.where(F.size("regions") >= 2).select(
        "area_code", "regions", *[name for name, _ in srcs])


def _within(a, b, tol: float):
    return F.coalesce(F.abs(a - b) <= F.lit(tol), F.lit(False))


def cases_match(expected, rate, n, tol: float = 1e-9):
    """expected == rate·n rounded half to even; either neighbour within ``tol`` of a tie."""
    x = rate * n.cast("double")
    frac = x - F.floor(x)
    at_tie = F.abs(frac - F.lit(0.5)) <= F.lit(tol)
    exact = expected == F.bround(x, 0).cast("long")
    neighbour = (expected == F.floor(x).cast("long")) | (expected == F.ceil(x).cast("long"))
    return F.coalesce(exact | (at_tie & neighbour), F.lit(False))


def validate_area_estimates(estimates: DataFrame, tol: float = 1e-9) -> DataFrame:
    """Row-level checks of delivered estimates: rate, interval, cases, class, repeats."""
    df = estimates.withColumns({"area_code": normalize_code("area_code"),
                                "rate": nan_to_null("rate")})
    half = F.try_divide(F.lit(Z_95) * F.col("rate_sd"), F.sqrt(F.col("n").cast("double")))
    present = (F.col("rate").isNotNull() & F.col("rate_sd").isNotNull()
               & F.col("rate_lower").isNotNull() & F.col("rate_upper").isNotNull()
               & (F.col("n") > 0))
    interval_ok = F.coalesce(present & _within(F.col("rate_lower"), F.col("rate") - half, tol)
                             & _within(F.col("rate_upper"), F.col("rate") + half, tol),
                             F.lit(False))
    # Rows per code as a (partially aggregated) count joined back: a code
    # holding a large share of the rows is split by the skew-join handling,
    # where a window would sort the whole group in one task.
    per_code = df.groupBy("area_code").agg(F.count(F.lit(1)).alias("key_rows"))
    key_rows = F.col("key_rows")
    df = df.join(per_code, df["area_code"].eqNullSafe(per_code["area_code"]), "left").drop(
        per_code["area_code"])
    out = df.select(
        "area_code", "region_id", "rate",
        F.col("rate").isNull().alias("rate_missing"),
        interval_ok.alias("interval_ok"),
        cases_match(F.col("expected_cases"), F.col("rate"), F.col("n"), tol).alias("cases_ok"),
        F.coalesce(F.col("risk_class").isin(*CLASS_LABELS), F.lit(False)).alias("class_known"),
        key_rows.alias("key_rows"))
    valid = (~F.col("rate_missing") & F.col("interval_ok") & F.col("cases_ok")
             & F.col("class_known") & (F.col("key_rows") == 1))
    return out.withColumn("valid", valid)


def classify_delivered(estimates: DataFrame) -> DataFrame:
    """Recomputed equal-interval class of each delivered row next to the delivered label."""
    df = estimates.select(normalize_code("area_code").alias("area_code"),
                          nan_to_null("rate").alias("rate"),
                          normalize_class("risk_class").alias("delivered_class"))
    lo = df.select(F.min("rate")).scalar()
    hi = df.select(F.max("rate")).scalar()
    out = df.withColumn("computed_class", equal_interval_class(F.col("rate"), lo, hi))
    agrees = F.coalesce(F.col("delivered_class") == F.col("computed_class"), F.lit(False))
    return out.withColumn("agrees", agrees)


def class_confidence(estimates: DataFrame) -> DataFrame:
    """How certain each delivered row's computed class is, given the error of its rate.

    ``confidence`` is the probability that a normal variable around the rate,
    with ``std_error`` as its standard deviation, lies between the edges of the
    class; the lowest and the highest class are open to their side.  It is 1
    without an error or if all rates are equal, and null without a rate or a
    usable ``rate_sd`` and ``n``.
    """
    sd = nan_to_null("rate_sd")
    df = estimates.select(
        normalize_code("area_code").alias("area_code"), nan_to_null("rate").alias("rate"),
        F.when((sd >= 0) & (F.col("n") >= 1), sd / F.sqrt(F.col("n").cast("double"))).alias("std_error"))
    lo, hi = (df.select(f("rate")).scalar() for f in (F.min, F.max))
    df = df.withColumns({"computed_class": equal_interval_class(F.col("rate"), lo, hi),
                         "_lo": lo, "_width": (hi - lo) / len(CLASS_LABELS)})
    df = df.withColumn("_place", class_order("computed_class"))

    def edge(below: int, open_class: int) -> Column:
        place = F.when(F.col("_place") != open_class, F.col("_place") - below)
        return F.col("_lo") + F.col("_width") * place

    # Rounding can put a rate on an edge a hair beyond it.
    zero = F.lit(0.0)
    df = df.withColumns({
        "_down": F.when(F.col("std_error") > 0, (F.col("rate") - edge(1, 1)) / F.col("std_error")),
        "_up": F.when(F.col("std_error") > 0, (edge(0, len(CLASS_LABELS)) - F.col("rate")) / F.col("std_error"))})
    df = df.withColumns({c: F.when(F.col(c).isNotNull(), F.greatest(c, zero)) for c in ("_down", "_up")})
    sure = (F.col("std_error") == 0) | (F.col("_width") == 0)
    known = F.col("rate").isNotNull() & F.col("std_error").isNotNull()
    return df.select("area_code", "rate", "std_error", "computed_class", F.when(
        known, F.when(sure, 1.0).otherwise(between(F.col("_down"), F.col("_up")))).alias("confidence"))


def class_transitions(deliveries: DataFrame) -> DataFrame:
    """Areas whose class differs from that of their previous delivery.

    A delivery is all rows with one ``delivered_at``; of an area's rows in it,
    that with the greatest ``estimate_id`` counts.  Deliveries that lack the area
    are skipped, and its first one gives no row.  A missing class differs from
    every label and equals another missing one.
    """
    rows = deliveries.select(
        normalize_code("area_code").alias("area_code"), "delivered_at", "estimate_id",
        F.struct("delivered_at", normalize_class("risk_class").alias("class"),
                 nan_to_null("rate").alias("rate")).alias("new"))
    counting = rows.groupBy("area_code", "delivered_at").agg(F.max_by("new", "estimate_id").alias("new"))
    before = F.lag("new").over(Window.partitionBy("area_code").orderBy("delivered_at"))
    return (counting.withColumn("old", before)
            .where(F.col("old").isNotNull() & ~F.col("old.class").eqNullSafe(F.col("new.class")))
            .select("area_code", F.col("old.delivered_at").alias("from_delivery"),
                    F.col("new.delivered_at").alias("to_delivery"), F.col("old.class").alias("old_class"),
                    F.col("new.class").alias("new_class"), F.col("old.rate").alias("old_rate"),
                    F.col("new.rate").alias("new_rate")))


def estimate_reconciliation(estimates: DataFrame, built: DataFrame) -> DataFrame:
    """Delivered vs built estimates per code (full outer match)."""
    delivered = estimates.groupBy(normalize_code("area_code").alias("area_code")).agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.avg(nan_to_null("rate")).alias("delivered_rate"),
        F.avg(F.col("n").cast("double")).alias("delivered_n"))
    b = built.select("area_code", F.col("rate").alias("built_rate"),
                     F.col("n").alias("built_n"))
    out = delivered.join(b, "area_code", "full_outer")
    return out.select(
        "area_code", F.coalesce("delivered_rows", F.lit(0)).cast("long").alias("delivered_rows"),
        "delivered_rate", "delivered_n", "built_rate", "built_n",
        (F.col("built_rate") - F.col("delivered_rate")).alias("rate_diff"),
        (F.col("built_n").cast("double") - F.col("delivered_n")).alias("n_diff"))
