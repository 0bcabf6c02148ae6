"""Stream jobs over deliveries that land out of order and more than once."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskatlas.sources import tables
from riskatlas.sources.schemas import CHILDREN
from riskatlas.streaming import children as streams


def test_late_and_repeated_deliveries_are_kept_once(spark, odd, tmp_path):
    rows = tables.children(spark, odd)
    middle = rows.select(F.percentile_approx("received_at", 0.5)).first()[0]
    landing = str(tmp_path / "landing")
    later = F.coalesce(F.col("received_at") > F.lit(middle), F.lit(False))
    for part in (rows.where(later), rows.where(~later), rows.where(later)):
        part.write.mode("append").parquet(landing)
        got = streams.dedup_stream(spark, landing, str(tmp_path / "state"), None)
        late = streams.late_records_stream(spark, landing, str(tmp_path / "late"), None)
    versions = rows.select("record_id", "received_at", "recorded_at").distinct()
    assert got.count() == rows.select("record_id", "received_at").distinct().count()
    assert got.exceptAll(rows.distinct()).isEmpty()
    assert late.count() == versions.where(
        "unix_micros(received_at) - unix_micros(recorded_at) > 48 * 3600000000").count()


@pytest.mark.parametrize("job", [
    streams.scope_kpis_stream,
    streams.ingest_stream,
    streams.daily_intake_stream,
    streams.area_estimates_stream,
    streams.area_counts_stream,
    streams.region_prevalence_stream,
])
def test_a_delivered_row_is_stored_once(spark, tmp_path, job):
    def child(record, area, day):
        return (record, 1, area, 1, "census", "M", 9, None, None, None, None, None, None, None, 0.5, None,
                datetime(2026, 1, 1), datetime(2026, 1, day))

    # The second delivery moves record 1 to another area and repeats record 2.
    slices = [[child(1, "1", 2), child(2, "2", 2)], [child(1, "3", 4), child(2, "2", 2), child(3, "2", 4)]]
    for rows in slices:
        spark.createDataFrame(rows, CHILDREN).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        result = job(spark, f"{tmp_path}/landing", f"{tmp_path}/state", None)
    if "area_code" in result.columns:
        assert {r.area_code for r in result.collect()} == {"00000002", "00000003"}
    files = [pq.ParquetFile(f) for f in (tmp_path / "state").rglob("*.parquet")]
    assert sum(f.metadata.num_rows for f in files if "record_id" in f.schema_arrow.names) == 5
