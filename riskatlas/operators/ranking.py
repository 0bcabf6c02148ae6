"""Rankings within groups, scale-safe for very large groups.

``rank_within_groups`` numbers every row 1..n inside its group without a
per-group window: rows are range-partitioned on (group, order) so that a
huge group (the nation holds every area) spreads over many tasks, each task
numbers its slice, and a small table of per-slice counts turns slice
positions into group ranks.  ``top_k_per_group`` keeps only the first k rows
and lets Spark cut each group to k rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskatlas.sources.workspace import cut_lineage

# monotonically_increasing_id keeps the record number in the low 33 bits.
_ROW_BITS = 33


def rank_within_groups(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                       rank_col: str = "rank", size_col: str | None = None,
                       num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n within each group in ``order`` (and the group size).

    Ties on every order key get consecutive ranks in an arbitrary order.  The
    broadcast table has one row per (range slice, group): at most
    ``num_partitions`` times the number of groups.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # Stored once: the per-slice counts and the numbered rows must come from
    # the same range partitioning (its bounds are sampled at run time).
    rid = cut_lineage(ranged.withColumn("_rid", F.monotonically_increasing_id()).withColumn(
        "_slice", F.shiftright(F.col("_rid"), _ROW_BITS)))
    slices = rid.groupBy("_slice", *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_rid").alias("_first"))
    by_group = Window.partitionBy(*group_cols)
    slices = slices.select(
        F.col("_slice").alias("_s_slice"),
        *[F.col(c).alias(f"_s_{i}") for i, c in enumerate(group_cols)],
        "_first",
        F.coalesce(F.sum("_cnt").over(by_group.orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(by_group).alias("_size"),
    )
    cond = F.col("_slice") == F.col("_s_slice")
    for i, c in enumerate(group_cols):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_s_{i}"))
    out = rid.join(F.broadcast(slices), cond, "inner").withColumn(
        rank_col, F.col("_rid") - F.col("_first") + F.col("_before") + F.lit(1))
    if size_col:
        out = out.withColumn(size_col, F.col("_size"))
    drop = ["_rid", "_slice", "_s_slice", "_first", "_before", "_size",
            *[f"_s_{i}" for i in range(len(group_cols))]]
    return out.drop(*drop)


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k.

    ``row_number() <= k`` is planned as a group limit that runs before the
    exchange, so each task ships at most k rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
