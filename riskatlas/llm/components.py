"""Connected components of a link table by distributed union-find."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.sources.workspace import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node that its links reach.

    ``links`` has two numeric columns, the ends of each link, in any order;
    repeated links, loops and nulls are harmless.  Returns ``node`` and
    ``component`` for all nodes but the smallest of each component, which
    stand for themselves.

    Union: the larger end of every link hooks to its smallest neighbour.
    Find: hooks are followed to their roots by doubling.  Links are then drawn
    between roots, and the rounds go on until none is left.  Each round is a
    few joins and partially aggregated minima, so a node with very many links
    never gathers them in one task.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = cut_lineage(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                        .where("node > root").distinct())
    rounds = []
    while not edges.isEmpty():
        hooks = _compress(cut_lineage(edges.groupBy("node").agg(F.min("root").alias("root"))))
        rounds.append(hooks)
        ends = edges
        for end in ("node", "root"):
            up = hooks.select(F.col("node").alias(end), F.col("root").alias("up"))
            ends = ends.join(up, end, "left").withColumn(end, F.coalesce("up", end)).drop("up")
        edges = cut_lineage(ends.select(F.greatest("node", "root").alias("node"),
                                        F.least("node", "root").alias("root"))
                            .where("node > root").distinct())
    if not rounds:
        return edges.select("node", F.col("root").alias("component"))
    return reduce(_follow, rounds).select("node", F.col("root").alias("component"))


def with_component(rows: DataFrame, known: DataFrame, node: str = "node") -> DataFrame:
    """Add ``component``, that of the column ``node``; a node without links is its own."""
    named = known.select(F.col("node").alias(node), "component")
    return rows.join(named, node, "left").withColumn("component", F.coalesce("component", node))


def joined_components(known: DataFrame, links: DataFrame) -> DataFrame:
    """Components of a table of components and further ``links``, as ``connected_components`` gives them."""
    a, b = links.columns[:2]
    ends = with_component(links.select(a, b), known, a).withColumnRenamed("component", "low")
    joined = connected_components(with_component(ends, known, b).select("low", "component"))
    return _follow(known.select("node", F.col("component").alias("root")),
                   joined.select("node", F.col("component").alias("root"))).select(
        "node", F.col("root").alias("component"))


def _compress(hooks: DataFrame) -> DataFrame:
    """Point every node at the root of its chain of hooks."""
    while True:
        up = hooks.select(F.col("node").alias("root"), F.col("root").alias("up"))
        jumped = cut_lineage(hooks.join(up, "root", "left").select(
            "node", F.coalesce("up", "root").alias("root"), F.col("up").isNotNull().alias("moved")))
        if jumped.where("moved").isEmpty():
            return hooks
        hooks = jumped.drop("moved")


def _follow(earlier: DataFrame, later: DataFrame) -> DataFrame:
    up = later.select(F.col("node").alias("root"), F.col("root").alias("up"))
    return (earlier.join(up, "root", "left").select("node", F.coalesce("up", "root").alias("root"))
            .unionByName(later))
