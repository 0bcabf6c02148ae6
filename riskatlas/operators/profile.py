"""Population profiles: build from child records, validate, and format as cards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskatlas.functions import formatting as fmt
from riskatlas.operators.scopes import aggregate_by_scope
from riskatlas.sources.schemas import PROFILE_STEMS


def profile_levels() -> tuple[tuple[str, Column], ...]:
    """(stem, predicate) of every profile level.

    A record falls in a level when the predicate holds; a null attribute
    puts it in no level of that dimension.
    """
    return (
        ("head_female", F.col("head_sex") == "F"),
        ("head_male", F.col("head_sex") == "M"),
        ("edu_primary", F.col("head_education") == "primaria_o_menos"),
        ("edu_secondary", F.col("head_education") == "secundaria"),
        ("edu_tertiary", F.col("head_education") == "terciaria"),
        ("water_none", F.col("piped_water") == F.lit(False)),
        ("water_piped", F.col("piped_water") == F.lit(True)),
        ("land_none", F.col("farmland") == F.lit(False)),
        ("land_farm", F.col("farmland") == F.lit(True)),
        ("zone_urban", F.col("zone") == "urbano"),
        ("zone_rural", F.col("zone") == "rural"),
        ("crowd_no", F.col("overcrowded") == F.lit(False)),
        ("crowd_yes", F.col("overcrowded") == F.lit(True)),
    )


# Pairs of levels that partition a dimension, for the consistency check.
PROFILE_DIMENSIONS = (
    ("n_boys", "n_girls"),
    ("head_female_n", "head_male_n"),
    ("edu_primary_n", "edu_secondary_n", "edu_tertiary_n"),
    ("water_none_n", "water_piped_n"),
    ("land_none_n", "land_farm_n"),
    ("zone_urban_n", "zone_rural_n"),
    ("crowd_no_n", "crowd_yes_n"),
)

PROFILE_COUNT_COLUMNS = ("n_total", "n_boys", "n_girls", *[f"{s}_n" for s in PROFILE_STEMS])


def _profile_partials():
    return [
        ("n_total", F.count(F.lit(1)), "sum"),
        ("n_boys", F.count_if(F.col("sex") == "M"), "sum"),
        ("n_girls", F.count_if(F.col("sex") == "F"), "sum"),
        *[(f"{stem}_n", F.count_if(pred), "sum") for stem, pred in profile_levels()],
        ("_enrol_true", F.count_if(F.col("enrolled") == F.lit(True)), "sum"),
        ("_enrol_known", F.count("enrolled"), "sum"),
    ]


def _profile_columns(key: str) -> list[Column]:
    total = F.col("n_total").cast("double")
    cols = [F.col(key), F.col("n_total"),
            F.col("n_boys"), F.col("n_girls"),
            F.try_divide(F.col("n_boys").cast("double"), total).alias("pct_boys"),
            F.try_divide(F.col("n_girls").cast("double"), total).alias("pct_girls")]
    for stem in PROFILE_STEMS:
        cols += [F.col(f"{stem}_n"),
                 F.try_divide(F.col(f"{stem}_n").cast("double"), total).alias(f"{stem}_pct")]
    cols.append(F.try_divide(F.col("_enrol_true").cast("double"),
                             F.col("_enrol_known").cast("double")).alias("enrol_sec_mean"))
    return cols


def build_population_profile(clean: DataFrame) -> DataFrame:
    """Counts and shares of the seven dimensions plus enrolment, per region and nation.

    Person-level rows are aggregated once per region; the national row is the
    sum of the regional partial counts (null-region records included).
    """
    agg = aggregate_by_scope(clean, _profile_partials())
    return agg.select(*_profile_columns("scope_id"))


def area_profile(clean: DataFrame) -> DataFrame:
    """The same profile per area, with each area's most frequent region."""
    from riskatlas.operators.estimates import area_rollup

    out = area_rollup(clean, _profile_partials())
    cols = _profile_columns("area_code")
    return out.select(cols[0], F.col("region_id"), *cols[1:])


def profile_card(profile: DataFrame) -> DataFrame:
    """Formatted card per scope: counts with thousands commas, shares as percent text."""
    card = [("total", "n_total", None), ("boys", "n_boys", "pct_boys"),
            ("girls", "n_girls", "pct_girls"), ("urban", "zone_urban_n", "zone_urban_pct"),
            ("rural", "zone_rural_n", "zone_rural_pct")]
    card += [(stem, f"{stem}_n", f"{stem}_pct") for stem in (
        "head_female", "head_male", "water_piped", "water_none", "crowd_no", "crowd_yes",
        "edu_primary", "edu_secondary", "edu_tertiary", "land_farm", "land_none")]
    cols = [F.col("scope_id")]
    for name, count_col, pct_col in card:
        cols.append(fmt.count_text(count_col).alias(name))
        if pct_col:
            cols.append(fmt.percent_text(pct_col).alias(f"{name}_pct"))
    cols.append(fmt.percent_text("enrol_sec_mean").alias("enrolment"))
    return profile.select(*cols)


def validate_population_profile(profile: DataFrame, share_tol: float = 1e-12,
                                enrol_tol: float = 1e-9) -> DataFrame:
    """Per scope: do levels add up, do shares match counts, do regions sum to the nation."""
    total = F.col("n_total")
    counts_ok = F.lit(True)
    for dim in PROFILE_DIMENSIONS:
        s = F.col(dim[0])
        for c in dim[1:]:
            s = s + F.col(c)
        counts_ok = counts_ok & (s == total)
    shares_ok = F.lit(True)
    pct_pairs = [("pct_boys", "n_boys"), ("pct_girls", "n_girls")] + [
        (f"{s}_pct", f"{s}_n") for s in PROFILE_STEMS]
    for pct, cnt in pct_pairs:
        ok = F.abs(F.col(pct) - F.try_divide(F.col(cnt).cast("double"), total.cast("double"))) \
            <= F.lit(share_tol)
        shares_ok = shares_ok & F.coalesce(ok, F.lit(False))
    # Regional sums as scalar subqueries: each runs once, no join needed.
    regions = profile.where(F.col("scope_id") != 0)
    rollup_ok = F.lit(True)
    for c in PROFILE_COUNT_COLUMNS:
        regional = regions.select(F.sum(c)).scalar()
        rollup_ok = rollup_ok & F.coalesce(F.col(c) == regional, F.lit(False))
    enrol = regions.select(F.sum(F.col("enrol_sec_mean") * F.col("n_total"))
                           / F.sum("n_total").cast("double")).scalar()
    rollup_ok = rollup_ok & F.coalesce(
        F.abs(F.col("enrol_sec_mean") - enrol) <= F.lit(enrol_tol), F.lit(False))
    return profile.select(
        "scope_id",
        F.coalesce(counts_ok, F.lit(False)).alias("counts_ok"),
        shares_ok.alias("shares_ok"),
        F.when(F.col("scope_id") == 0, rollup_ok).alias("rollup_ok"))
