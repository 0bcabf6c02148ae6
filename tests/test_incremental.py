"""Upserts and incremental estimates equal full rebuilds for any cutoff; re-runs change nothing."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskatlas.plans import children, incremental
from riskatlas.sources import tables
from riskatlas.sources.record_store import RecordStore
from riskatlas.sources.schemas import CHILDREN
from tests.compare import rows_of_spark


def _cutoffs(spark, base):
    raw = tables.children(spark, base)
    q = raw.agg(F.percentile_approx(F.unix_micros("received_at"), [0.0, 0.5, 0.97])).first()[0]
    return [int(x) for x in q]


def _same_estimates(a, b):
    da, db = {r[0]: r for r in a}, {r[0]: r for r in b}
    assert set(da) == set(db)
    for k in da:
        for x, y in zip(da[k], db[k]):
            if isinstance(x, float) and isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-9, abs=1e-12)
            else:
                assert x == y, (k, da[k], db[k])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_upsert_equals_full_ingest(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    full = sorted(rows_of_spark(children.ingest_children(spark, base)))
    for i, cut in enumerate(_cutoffs(spark, base)):
        got = incremental.upsert_children_corrections(
            spark, base, cut, store_dir=str(tmp_path / f"store{i}"))
        assert sorted(rows_of_spark(got)) == full


def test_merging_a_batch_twice_changes_nothing(spark, odd, tmp_path):
    raw = tables.children(spark, odd)
    cut = _cutoffs(spark, odd)[1]
    before, batch = incremental.split_at(raw, cut)
    store = RecordStore(spark, str(tmp_path / "store"))
    store.load(before)
    store.merge(batch)
    once = sorted(rows_of_spark(store.versions()))
    again = store.merge(batch)
    assert again.count() == 0
    assert sorted(rows_of_spark(store.versions())) == once
    quarantined = {r.record_id for r in store.quarantine().collect()}
    clean = {r.record_id for r in store.clean().collect()}
    assert not quarantined & clean
    assert quarantined | clean == {r.record_id for r in raw.select("record_id").distinct()
                                   .collect()}


def test_a_stopped_merge_loses_nothing_and_leaves_stored_files_alone(spark, odd, tmp_path):
    raw = tables.children(spark, odd)
    before, batch = incremental.split_at(raw, _cutoffs(spark, odd)[1])
    store = RecordStore(spark, str(tmp_path / "store"))
    store.load(before)
    files = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    loaded = sorted(rows_of_spark(store.versions()))
    # A merge that stopped before its marker: rows without a name in the log.
    store.changes(batch).select("after.*").write.parquet(f"{tmp_path}/store/rows/stopped")
    assert sorted(rows_of_spark(store.versions())) == loaded
    for marker in tmp_path.rglob("_SUCCESS"):
        marker.unlink()
    changes = store.merge(batch)
    store.apply(changes)
    whole = RecordStore(spark, str(tmp_path / "whole"))
    whole.load(raw)
    merged = sorted(rows_of_spark(store.versions()))
    assert merged == sorted(rows_of_spark(whole.versions()))
    assert all(f.stat().st_mtime_ns == time for f, time in files.items())
    store.compact()
    assert len(store.log.folders()) == 1 and sorted(rows_of_spark(store.versions())) == merged


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_incremental_estimates_equal_full_build(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    full = rows_of_spark(children.build_area_estimates(spark, base))
    for i, cut in enumerate(_cutoffs(spark, base)):
        got = incremental.incremental_area_estimates(spark, base, cut,
                                                     work_dir=str(tmp_path / f"w{i}"))
        _same_estimates(rows_of_spark(got), full)


def test_a_merge_looks_up_few_columns_of_the_store(spark, tmp_path):
    row = (7, 1, "1", 1, "census", "M", 9, None, None, None, None, None, None, None, 0.5, None)
    first, second = (spark.createDataFrame([(*row, datetime(2026, 1, 1), datetime(2026, 1, day))], CHILDREN)
                     for day in (3, 5))
    store = RecordStore(spark, str(tmp_path / "records"))
    store.load(first)
    change = store.changes(second).first()
    assert change.before.asDict() == {
        "area_code": "00000001", "region_id": 1, "score": 0.5, "recorded_at": datetime(2026, 1, 1),
        "received_at": datetime(2026, 1, 3), "reason": None}
    assert change.after.household_id == 1 and change.after.received_at == datetime(2026, 1, 5)


def test_stored_versions_are_sorted_only_after_they_are_dealt(spark, tmp_path):
    row = (7, 1, "1", 1, "census", "M", 9, None, None, None, None, None, None, None, 0.5, None)
    store = RecordStore(spark, str(tmp_path / "records"))
    for day in (3, 5, 4):
        store.append(spark.createDataFrame([(*row, datetime(2026, 1, 1), datetime(2026, 1, day))], CHILDREN))
    versions = store.versions()
    assert [r.received_at.day for r in versions.collect()] == [5]
    # Below the exchange a task would sort its whole part of the store in memory.
    plan = versions._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan.rsplit("Exchange hashpartitioning(record_id", 1)[1]
