"""Panel queries against their DuckDB statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from riskatlas.plans import panels, profiles
from tests.compare import assert_same_rows, duck

CASES = [
    (panels.enriched_areas, panels.ENRICHED_AREAS_SQL),
    (panels.scope_kpis, panels.SCOPE_KPIS_SQL),
    (panels.scope_kpi_labels, panels.SCOPE_KPI_LABELS_SQL),
    (panels.region_summary, panels.REGION_SUMMARY_SQL),
    (panels.population_by_class, panels.POPULATION_BY_CLASS_SQL),
    (panels.class_distribution, panels.CLASS_DISTRIBUTION_SQL),
    (panels.gap_summary, panels.GAP_SUMMARY_SQL),
    (panels.class_legend, panels.CLASS_LEGEND_SQL),
    (panels.region_options, panels.REGION_OPTIONS_SQL),
    (panels.top_areas, panels.TOP_AREAS_SQL),
    (panels.top_gaps, panels.TOP_GAPS_SQL),
    (panels.rank_all_areas, panels.RANK_ALL_AREAS_SQL),
    (panels.sex_distribution, panels.SEX_DISTRIBUTION_SQL),
    (profiles.profile_card, profiles.PROFILE_CARD_SQL),
    (profiles.validate_population_profile, profiles.VALIDATE_POPULATION_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck(base, sql))


REGIONAL = [panels.scope_kpis, panels.scope_kpi_labels, panels.region_summary, panels.population_by_class,
            panels.class_distribution, panels.gap_summary, panels.top_areas, panels.top_gaps,
            panels.rank_all_areas, panels.sex_distribution]


@pytest.mark.parametrize("job", REGIONAL, ids=[job.__name__ for job in REGIONAL])
def test_one_region_equals_its_rows_of_the_full_run(spark, odd, job):
    full = job(spark, odd).toPandas()
    region = int(full.loc[full.scope_id > 0, "scope_id"].min())
    for scope in (0, region):
        assert_same_rows(job(spark, odd, scope), full[full.scope_id == scope])


def test_region_filter_reaches_the_scan(spark, sf001):
    plan = panels.scope_kpis(spark, sf001, 3)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(region_id,3)" in plan
