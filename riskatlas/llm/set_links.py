"""Find the groups that exact Jaccard links form among sets that share buckets.

A bucket holds sets that may be similar.  In a large group of copies almost all
pairs of a bucket would say the same, so each bucket is answered from its most
central set first, and only what that leaves open is compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.components import connected_components
from riskatlas.sources.workspace import cut_lineage


def shared_buckets(entries: DataFrame) -> DataFrame:
    """Entries (``bucket``, ``node``, ``place``) of buckets with several nodes, each once.

    Adds ``first_place``, the smallest place in the bucket.  The aggregate reads
    all columns, so that it and the join share one shuffle of the entries.
    """
    dealt = entries.repartition("bucket")
    others = [c for c in entries.columns if c not in ("bucket", "place")]
    several = (dealt.groupBy("bucket")
               .agg(F.min("node").alias("low"), F.max("node").alias("high"),
                    F.min(F.struct("place", *others))["place"].alias("first_place"))
               .where("low < high").drop("low", "high"))
    return cut_lineage(dealt.join(several, "bucket").distinct())


def central_nodes(shared: DataFrame) -> DataFrame:
    """Each bucket's central node: one of those that list the bucket's item first."""
    return (shared.where("place = first_place").groupBy("bucket")
            .agg(F.min("node").alias("center")))


def pair_nodes(pairs: DataFrame) -> DataFrame:
    """The distinct nodes of a pair table, stored so that Spark knows how many there are."""
    return cut_lineage(pairs.select(F.explode(F.array(*pairs.columns)).alias("node")).distinct())


def likely_rows(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key``, a 64-bit hash, is in ``wanted``, and few others, without a shuffle.

    A table of bits, one for each part of the hash range, shows where wanted
    keys lie.  It has at most 2**20 rows of 16 bytes, whatever the input, so it
    can be broadcast.
    """
    part, bit = f"shiftrightunsigned({key}, 44)", f"shiftleft(1L, cast({key} & 63 as int))"
    parts = wanted.groupBy(F.expr(part).alias("_part")).agg(F.bit_or(F.expr(bit)).alias("_bits"))
    return (rows.withColumn("_part", F.expr(part)).join(F.broadcast(parts), "_part")
            .where(f"_bits & {bit} != 0").drop("_part", "_bits"))


def wanted_rows(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` with ``wanted`` on ``key``, a 64-bit hash; most other rows are never shuffled."""
    return likely_rows(rows, wanted, key).join(wanted, key)


def alike(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sets, each without repeats, share at least ``percent`` of their union."""
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * shared >= percent * (len(left) + len(right) - shared)


def parity_bits(items: np.ndarray) -> bytes:
    """A short digest of a set of hashes: one bit for each cell, flipped by each item in it.

    There are about as many cells as items.  Two sets differ in at least as many
    items as their digests differ in bits.
    """
    cells = 64
    while cells < len(items):
        cells *= 2
    flips = np.bincount((items % np.uint64(cells)).astype(np.int64), minlength=cells) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").tobytes()


def digest_column(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """``parity_bits`` of many sets at once; ``bounds`` tells where each one's items begin."""
    sizes = np.diff(bounds)
    cells = np.int64(64) << np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(cells)])
    places = (items & np.repeat(cells - 1, sizes).astype(np.uint64)).astype(np.int64)
    flips = np.bincount(places + np.repeat(starts[:-1], sizes), minlength=starts[-1]) & 1
    bits = np.packbits(flips.astype(np.uint8), bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(sizes), [
        None, pa.py_buffer((starts // 8).astype(np.int32)), pa.py_buffer(bits)])


def differing_bits(left: bytes, right: bytes) -> int:
    """Bits in which two digests differ; the longer one is folded to the other's cells."""
    a, b = sorted((np.frombuffer(side, np.uint8) for side in (left, right)), key=len)
    while len(b) > len(a):
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return int(np.unpackbits(a ^ b).sum())


def possible_links(pairs: DataFrame, digests: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose digests don't rule out a link.

    ``digests`` has ``node``, ``n`` (the set's size) and ``bits`` (``parity_bits``).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = np.array([differing_bits(a, b) for a, b in zip(
                batch.column("a_bits").to_pylist(), batch.column("b_bits").to_pylist())], np.int64)
            near = differ * (100 + percent) <= batch.column("n").to_numpy() * (100 - percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    sides = [digests.select(F.col("node").alias(c), F.col("n").alias(f"{c}_n"),
                            F.col("bits").alias(f"{c}_bits")) for c in ("a", "b")]
    return (pairs.join(sides[0], "a").join(sides[1], "b")
            .select("a", "b", "a_bits", "b_bits", (F.col("a_n") + F.col("b_n")).alias("n"))
            .mapInArrow(run, "a long, b long"))


def jaccard_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) whose sets share at least ``percent`` of their union.

    ``sets`` has ``node`` and ``items``, an array of distinct numbers.
    """
    left = sets.select(F.col("node").alias("a"), F.col("items").alias("left_items"))
    right = sets.select(F.col("node").alias("b"), F.col("items").alias("right_items"))
    both = F.size(F.array_intersect("left_items", "right_items"))
    union = F.size("left_items") + F.size("right_items") - both
    return (pairs.join(left, "a").join(right, "b")
            .where(both * 100 >= union * percent).select("a", "b"))


def linked_groups(shared: DataFrame, digests: DataFrame,
                  sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Components (``node``, ``component``) of all links between nodes that share a bucket.

    Nodes link when their sets share at least ``percent`` of their union;
    ``sets_of`` looks up the sets of a table of nodes, and ``digests`` (see
    ``possible_links``) tells which needn't be looked up.  Each entry of a bucket
    has ``place`` and ``size``: ``place`` is the item's position in the set, from
    rare to common.  If it is the first item two sets share, what follows must
    suffice for a link; that skips most of a bucket's pairs.  Sets of the
    centre's component are not compared with one another.
    """
    def may_link(place: str, size: str) -> Column:
        after = F.least(F.col("size") - F.col("place"), F.col(size) - F.col(place))
        return ((F.least("size", size) * 100 >= F.greatest("size", size) * percent)
                & (after * (100 + percent) >= (F.col("size") + F.col(size)) * percent))

    def links_among(frame: DataFrame, other: str) -> DataFrame:
        pairs = frame.select(F.least("node", other).alias("a"),
                             F.greatest("node", other).alias("b")).distinct()
        pairs = cut_lineage(possible_links(pairs, digests, percent))
        return cut_lineage(jaccard_links(pairs, sets_of(pair_nodes(pairs)), percent))

    center = shared.select("bucket", F.col("node").alias("center"), F.col("size").alias("center_size"),
                           F.col("place").alias("center_place"))
    led = shared.join(center.join(central_nodes(shared), ["bucket", "center"]), "bucket")
    near = led.where("node != center").where(may_link("center_place", "center_size"))
    links = links_among(near, "center")
    known = connected_components(links)
    leading = known.select(F.col("node").alias("center"), F.col("component").alias("leading"))
    grouped = cut_lineage(
        led.join(known, "node", "left").join(leading, "center", "left")
        .select("bucket", "node", "place", "size", F.coalesce("component", "node").alias("component"),
                F.coalesce("leading", "center").alias("leading")))
    strays = grouped.where("component != leading").select(
        "bucket", *(F.col(c).alias(f"stray_{c}") for c in ("node", "place", "size", "component")))
    # Two strays meet from both sides; one of the two pairs is enough.
    rest = (grouped.join(strays, "bucket")
            .where("component != stray_component and (component = leading or node < stray_node)")
            .where(may_link("stray_place", "stray_size")))
    more = links_among(rest, "stray_node")
    if more.isEmpty():
        return known
    return connected_components(links.unionByName(more))
