"""Writing tables below the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from riskatlas.sources.workspace import fresh_dir, list_names, replace_path


def write_table(df: DataFrame, spark: SparkSession, name: str, path: str | None = None,
                partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet and return it read back.

    Each run gets a folder of its own, so earlier results stay readable; only a
    given ``path`` is written over.

    Reading back cuts the lineage: later steps start from the stored files.
    """
    path = path or f"{fresh_dir(spark, name)}/table"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path) if not partition_by \
        else spark.read.parquet(path)


def write_delimited_files(spark: SparkSession,
                          files: dict[str, tuple[DataFrame, list[Column]]]) -> None:
    """Write each table as one UTF-8, comma-separated file with a header line.

    ``files`` has the rows and their order by path.  The one writer of a file
    sorts it.  Earlier files are replaced only when all new ones are complete.
    Nulls are empty fields.
    """
    staged = []
    for path, (rows, order) in files.items():
        folder = f"{path}.staging-{uuid.uuid4().hex[:8]}"
        (rows.coalesce(1).sortWithinPartitions(*order).write.option("header", True)
         .option("encoding", "UTF-8").option("nullValue", "").csv(folder))
        parts = [name for name in list_names(spark, folder) if name.startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
        staged.append((f"{folder}/{parts[0]}", path))
    for part, path in staged:
        replace_path(spark, part, path)
