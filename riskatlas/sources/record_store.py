"""The stored table of child-record versions, merged batch by batch.

The store keeps one version per record, valid or not, with the first
failing check in ``reason``.  By default that is the latest version (the
clean table plus its quarantine); ``keep="earliest"`` keeps the first
version instead.  A batch adds its versions in files of its own; reading picks
each record's kept version.  ``compact`` writes the picked versions as one
table, so that reading needs no pick.

``append`` adds a batch as it comes, without a look at what is stored.  A merge
adds only the versions that replace others, in two steps: ``changes`` lists the
records whose kept version the batch replaces, and ``apply`` adds their new
versions.  Adding versions twice changes nothing, so a replayed batch is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskatlas.operators.ingest import CLEAN_COLUMNS, dealt_by_record, with_reason
from riskatlas.sources.schemas import CHILDREN
from riskatlas.sources.table_log import TableLog
from riskatlas.sources.workspace import cut_lineage

STORED = (*CLEAN_COLUMNS, "reason")
#: What a merge needs to know of a replaced version.  Every batch looks the store's
#: records up, so each further column would be moved for the whole store.
REPLACED = ("area_code", "region_id", "score", "recorded_at", "received_at", "reason")
STORE_SCHEMA = T.StructType(CHILDREN.fields + [T.StructField("reason", T.StringType())])


class RecordStore:
    """One version per record, stored below ``path``."""

    def __init__(self, spark: SparkSession, path: str, keep: str = "latest"):
        if keep not in ("latest", "earliest"):
            raise ValueError("keep must be 'latest' or 'earliest'")
        self.log, self.keep = TableLog(spark, path), keep

    def _order(self):
        t = F.col("received_at")
        return t.desc() if self.keep == "latest" else t.asc()

    def _wins(self, new, old):
        return (new > old) if self.keep == "latest" else (new < old)

    def _pick(self, rows: DataFrame) -> DataFrame:
        """The kept version of each record in ``rows``, which are dealt by record."""
        w = Window.partitionBy("record_id").orderBy(self._order())
        return rows.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")

    def _incoming(self, rows: DataFrame) -> DataFrame:
        return with_reason(self._pick(dealt_by_record(rows))).select(*STORED)

    def versions(self) -> DataFrame:
        """Every record's kept version with its ``reason`` (null when valid)."""
        rows = self.log.read(STORE_SCHEMA).select(*STORED)
        return rows if self.log.is_whole() else self._pick(dealt_by_record(rows))

    def clean(self) -> DataFrame:
        return self.versions().where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)

    def clean_in_areas(self, areas: DataFrame) -> DataFrame:
        """Clean records of the given areas (a DataFrame with ``area_code``)."""
        return self.clean().join(areas, "area_code", "left_semi")

    def quarantine(self) -> DataFrame:
        return self.versions().where(F.col("reason").isNotNull()).select(
            "record_id", "received_at", "reason")

    def load(self, rows: DataFrame) -> None:
        """Replace the store with the kept versions of ``rows``."""
        self.log.add(self._incoming(rows), whole=True)

    def compact(self) -> None:
        """Store each record's kept version alone, so that reading is cheap again."""
        self.log.add(self.versions(), whole=True)

    def append(self, rows: DataFrame) -> None:
        """Add all versions in ``rows``; those that don't count are passed over in reading."""
        self.log.add(with_reason(rows).select(*STORED))

    def areas_of(self, rows: DataFrame) -> DataFrame:
        """Areas (``area_code``) of all valid versions, in ``rows`` or stored, of the records in ``rows``.

        Whatever the rows change lies in these areas.
        """
        stored = self.log.read(STORE_SCHEMA).where("reason is null").select("record_id", "area_code").join(
            rows.select("record_id").distinct(), "record_id", "left_semi")
        own = with_reason(rows).where("reason is null")
        return own.select("area_code").unionByName(stored.select("area_code")).distinct()

    def changes(self, rows: DataFrame, replaced: tuple[str, ...] = REPLACED,
                new: tuple[str, ...] = STORED) -> DataFrame:
        """Records whose kept version the batch replaces: record_id, before, after.

        ``before`` has the ``replaced`` columns and is null for a record the store has not seen;
        ``after`` has the ``new`` ones.  Both need ``received_at``.  A batch that brings nothing
        newer (a replay, or copies) gives no rows.
        """
        after = self._incoming(rows).select("record_id", F.struct(*new).alias("after"))
        stored = self.log.read(STORE_SCHEMA).join(after.select("record_id"), "record_id", "left_semi")
        before = self._pick(stored).select("record_id", F.struct(*replaced).alias("before"))
        replaces = F.col("before").isNull() | self._wins(F.col("after.received_at"),
                                                         F.col("before.received_at"))
        return (after.join(before, "record_id", "left").where(replaces)
                .select("record_id", "before", "after"))

    def apply(self, changes: DataFrame) -> None:
        """Add the new versions of ``changes``."""
        self.log.add(changes.select("after.*"))

    def merge(self, rows: DataFrame) -> DataFrame:
        """Merge raw rows in one step; returns the (materialized) changes."""
        changes = cut_lineage(self.changes(rows))
        self.apply(changes)
        return changes
