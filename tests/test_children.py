"""Child-record jobs and quality checks against their DuckDB statements."""

from __future__ import annotations

from datetime import datetime

import pytest

from riskatlas.operators import ingest
from riskatlas.operators.ingest import latest_versions
from riskatlas.plans import children, quality
from riskatlas.sources.schemas import CHILDREN
from tests.compare import assert_same_rows, duck

CASES = [
    (children.ingest_children, children.INGEST_CHILDREN_SQL),
    (children.children_quarantine, children.CHILDREN_QUARANTINE_SQL),
    (children.build_area_estimates, children.BUILD_AREA_ESTIMATES_SQL),
    (children.build_sex_rates, children.BUILD_SEX_RATES_SQL),
    (children.build_population_profile, children.BUILD_POPULATION_PROFILE_SQL),
    (children.area_profile, children.AREA_PROFILE_SQL),
    (children.prevalence_by_dimension, children.PREVALENCE_BY_DIMENSION_SQL),
    (children.households_per_area, children.HOUSEHOLDS_PER_AREA_SQL),
    (children.direct_survey_estimates, children.DIRECT_SURVEY_ESTIMATES_SQL),
    (children.score_calibration, children.SCORE_CALIBRATION_SQL),
    (children.scope_prevalence_from_children, children.SCOPE_PREVALENCE_FROM_CHILDREN_SQL),
    (children.children_scope_kpis, children.CHILDREN_SCOPE_KPIS_SQL),
    (quality.unmatched_area_keys, quality.UNMATCHED_AREA_KEYS_SQL),
    (quality.duplicate_area_keys, quality.DUPLICATE_AREA_KEYS_SQL),
    (quality.region_mismatches, quality.REGION_MISMATCHES_SQL),
    (quality.validate_area_estimates, quality.VALIDATE_AREA_ESTIMATES_SQL),
    (quality.classify_delivered_estimates, quality.CLASSIFY_DELIVERED_ESTIMATES_SQL),
    (quality.class_transitions, quality.CLASS_TRANSITIONS_SQL),
    (children.benchmark_area_rates, children.BENCHMARK_AREA_RATES_SQL),
    (children.build_households, children.BUILD_HOUSEHOLDS_SQL),
    (quality.estimate_reconciliation, quality.ESTIMATE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck(base, sql))


def test_records_are_sorted_only_after_they_are_dealt(spark):
    row = (7, 1, "1", 1, "census", "M", 9, None, None, None, None, None, None, None, 0.5, None)
    rows = spark.createDataFrame([(*row, datetime(2026, 1, 1), datetime(2026, 1, day)) for day in (3, 5, 4)],
                                 CHILDREN)
    latest = latest_versions(rows)
    assert [r.received_at.day for r in latest.collect()] == [5]
    # Below the exchange a task would sort its whole part of the input in memory.
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan.rsplit("Exchange hashpartitioning(record_id", 1)[1]


def test_large_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    row = (1, "1", 1, "census", "M", 9, None, None, None, None, None, None, None, 0.5, None)
    rows = spark.createDataFrame([(record, *row, datetime(2026, 1, 1), datetime(2026, 1, day))
                                  for record in range(20) for day in (3, 5)], CHILDREN)
    monkeypatch.setattr(ingest, "VERSIONS_PER_TASK", 2)
    latest = latest_versions(rows)
    assert sorted((r.record_id, r.received_at.day) for r in latest.collect()) == [(i, 5) for i in range(20)]
    # The session has 8 shuffle partitions.
    assert latest.rdd.getNumPartitions() == 21
