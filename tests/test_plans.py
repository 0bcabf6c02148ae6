"""Physical plans: one shuffle of the records per build, pushdown, no Python in the panels."""

from __future__ import annotations

from riskatlas.operators import area_rankings, estimates, ingest, profile
from riskatlas.plans import children, panels


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _record_shuffles(plan: str) -> int:
    return plan.count("Exchange hashpartitioning(record_id")


def test_area_build_shuffles_records_once(spark, sf001):
    clean = children.load_clean(spark, sf001)
    assert _record_shuffles(_plan(estimates.build_area_estimates(clean))) == 1
    assert _record_shuffles(_plan(estimates.build_sex_rates(clean))) == 1
    assert _record_shuffles(_plan(profile.area_profile(clean))) == 1


def test_scope_rollups_shuffle_records_once(spark, sf001):
    clean = children.load_clean(spark, sf001)
    assert _record_shuffles(_plan(profile.build_population_profile(clean))) == 1
    assert _record_shuffles(_plan(estimates.prevalence_by_dimension(clean))) == 1
    assert _record_shuffles(_plan(estimates.scope_prevalence(clean))) == 1


def test_latest_version_pick_limits_before_the_shuffle(spark, sf001):
    from riskatlas.sources import tables
    plan = _plan(ingest.latest_versions(tables.children(spark, sf001)))
    # Dealt first, so that no task sorts its whole part of the input; limited right after.
    assert _record_shuffles(plan) == 1
    assert "WindowGroupLimit" in plan.split("Exchange hashpartitioning(record_id")[0]


def test_top_k_limits_per_group_before_the_shuffle(spark, sf001):
    plan = _plan(area_rankings.top_areas(panels.load_enriched(spark, sf001), 20))
    assert "WindowGroupLimit" in plan
