"""Stored tables that a stopped job can't damage.

Rows are written to a folder of their own, which counts only once a small marker
names it.  A job that stops half-way leaves a folder that nobody reads, and what
was read before stays readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskatlas.sources.workspace import list_names, touch


class TableLog:
    """A table below ``path`` that one job at a time replaces or adds to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def folders(self) -> list[str]:
        """The folders that make up the table, oldest first."""
        markers = list_names(self.spark, f"{self.path}/commits")
        whole = [i for i, name in enumerate(markers) if "-whole-" in name]
        return [f"{self.path}/rows/{name.rsplit('-', 1)[1]}" for name in markers[max(whole, default=0):]]

    def is_whole(self) -> bool:
        """Whether nothing was added since the table was last replaced."""
        return "-whole-" in (list_names(self.spark, f"{self.path}/commits") or [""])[-1]

    def add(self, rows: DataFrame, whole: bool = False) -> None:
        """Add ``rows``, or replace the table by them; they may come from the table itself."""
        name = uuid.uuid4().hex
        rows.write.parquet(f"{self.path}/rows/{name}")
        number = len(list_names(self.spark, f"{self.path}/commits"))
        touch(self.spark, f"{self.path}/commits/{number:09d}-{'whole' if whole else 'more'}-{name}")

    def read(self, schema: T.StructType) -> DataFrame:
        folders = self.folders()
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)
