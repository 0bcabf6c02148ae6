"""Incremental jobs: merge later deliveries into stored tables.

Both jobs split the child rows at a cutoff T on received_at: rows before T
are the stored state, rows from T on arrive as one batch.  The default T
is the 80th percentile of received_at, so the batch holds the newest fifth
of the deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.functions.classes import equal_interval_class
from riskatlas.operators import estimates
from riskatlas.sources import tables
from riskatlas.sources.record_store import RecordStore
from riskatlas.sources.schemas import BUILT_AREA_ESTIMATES
from riskatlas.sources.table_log import TableLog
from riskatlas.sources.workspace import cut_lineage, fresh_dir

BATCH_SHARE = 0.2


def default_cutoff(rows: DataFrame, batch_share: float = BATCH_SHARE) -> int:
    """A received_at cutoff (microseconds since the epoch) leaving ``batch_share`` after it."""
    q = rows.agg(F.percentile_approx(F.unix_micros("received_at"), 1.0 - batch_share)).first()
    return int(q[0])


def split_at(rows: DataFrame, cutoff_micros: int) -> tuple[DataFrame, DataFrame]:
    t = F.unix_micros("received_at")
    return rows.where(t < F.lit(cutoff_micros)), rows.where(t >= F.lit(cutoff_micros))


def upsert_children_corrections(spark: SparkSession, base_dir: str,
                                cutoff_micros: int | None = None,
                                store_dir: str | None = None) -> DataFrame:
    """Load rows before the cutoff into the clean table, then merge the later batch."""
    raw = tables.children(spark, base_dir)
    cutoff = default_cutoff(raw) if cutoff_micros is None else cutoff_micros
    before, batch = split_at(raw, cutoff)
    store = RecordStore(spark, store_dir or fresh_dir(spark, "children_store"))
    store.load(before)
    store.merge(batch)
    return store.clean()


def changed_areas(changes: DataFrame) -> DataFrame:
    """Areas touched by a merge: the old area of a replaced or removed clean record,
    and the area of every new or replacing valid version."""
    old = changes.where(F.col("before").isNotNull() & F.col("before.reason").isNull()).select(
        F.col("before.area_code").alias("area_code"))
    new = changes.where(F.col("after.reason").isNull()).select(
        F.col("after.area_code").alias("area_code"))
    return old.unionByName(new).distinct()


def update_estimates(stored: DataFrame, fresh: DataFrame, touched: DataFrame) -> DataFrame:
    """Replace the estimates of the touched areas and re-class where needed.

    ``fresh`` has the estimates built from the clean records of the ``touched`` areas.
    Untouched areas keep their row; their class changes only when the overall
    minimum or maximum rate moved.
    """
    kept = stored.join(touched, "area_code", "left_anti")
    cols = [c for c in estimates.ESTIMATE_COLUMNS if c != "risk_class"]
    merged = cut_lineage(
        kept.select(*cols, "risk_class", F.lit(False).alias("_fresh"))
        .unionByName(fresh.select(*cols, F.lit(None).cast("string").alias("risk_class"),
                                  F.lit(True).alias("_fresh"))))
    old_lo, old_hi = stored.select(F.min("rate")).scalar(), stored.select(F.max("rate")).scalar()
    lo, hi = merged.select(F.min("rate")).scalar(), merged.select(F.max("rate")).scalar()
    moved = ~F.coalesce((lo == old_lo) & (hi == old_hi), F.lit(False))
    cls = F.when(F.col("_fresh") | moved, equal_interval_class(F.col("rate"), lo, hi)) \
        .otherwise(F.col("risk_class"))
    return merged.withColumn("risk_class", cls).select(*estimates.ESTIMATE_COLUMNS)


def incremental_area_estimates(spark: SparkSession, base_dir: str,
                               cutoff_micros: int | None = None,
                               work_dir: str | None = None) -> DataFrame:
    """Build estimates from rows before the cutoff, then merge the later batch in."""
    raw = tables.children(spark, base_dir)
    cutoff = default_cutoff(raw) if cutoff_micros is None else cutoff_micros
    before, batch = split_at(raw, cutoff)
    root = work_dir or fresh_dir(spark, "incremental_estimates")
    store = RecordStore(spark, f"{root}/records")
    store.load(before)
    table = TableLog(spark, f"{root}/estimates")
    table.add(estimates.finish_estimates(cut_lineage(
        estimates.build_area_estimates(store.clean()))), whole=True)
    changes = store.merge(batch)
    stored = table.read(BUILT_AREA_ESTIMATES)
    touched = cut_lineage(changed_areas(changes))
    fresh = estimates.build_area_estimates(store.clean_in_areas(touched))
    table.add(update_estimates(stored, fresh, touched), whole=True)
    return table.read(BUILT_AREA_ESTIMATES)
