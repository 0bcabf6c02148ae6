"""Distributed ranking against a plain window ranking, with ties and many slices."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from riskatlas.operators.ranking import rank_within_groups, top_k_per_group


def _data(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(3000):
        g = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c", None])
        v = None if rng.random() < 0.05 else float(rng.randint(0, 50))
        rows.append((g, v, f"k{rng.randint(0, 400):04d}", i))
    return spark.createDataFrame(rows, "g string, v double, k string, id int").repartition(7)


def test_ranks_match_window(spark):
    for seed in (1, 2):
        df = _data(spark, seed)
        order = [F.col("v").desc_nulls_last(), F.col("k").asc(), F.col("id").asc()]
        got = rank_within_groups(df, ["g"], order, rank_col="r", size_col="n",
                                 num_partitions=13)
        want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
        got_rows = sorted((r.id, r.r) for r in got.collect())
        want_rows = sorted((r.id, r.r) for r in want.collect())
        assert got_rows == want_rows
        sizes = {(r.g, r.n) for r in got.select("g", "n").distinct().collect()}
        assert sizes == {(r.g, r["count"]) for r in df.groupBy("g").count().collect()}


def test_ties_get_consecutive_ranks(spark):
    df = spark.createDataFrame([("x", 1.0)] * 50 + [("x", 2.0)] * 30, "g string, v double")
    got = rank_within_groups(df, ["g"], [F.col("v").desc()], num_partitions=5)
    ranks = sorted(r["rank"] for r in got.collect())
    assert ranks == list(range(1, 81))
    top = sorted((r.v, r["rank"]) for r in got.collect() if r["rank"] <= 30)
    assert all(v == 2.0 for v, _ in top)


def test_top_k_keeps_k_per_group(spark):
    df = _data(spark, 3)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = top_k_per_group(df, ["g"], order, 5)
    counts = {r.g: r["count"] for r in got.groupBy("g").count().collect()}
    assert all(c == 5 for c in counts.values())
