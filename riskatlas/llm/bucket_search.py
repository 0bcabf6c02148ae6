"""Find the links inside buckets whose sets are partly grouped already.

A bucket of candidates can be large and hold many sets that share a passage and
little else.  Their texts travel to the bucket, in blocks of bounded size.  A block
gives only the links that join its groups, never more than it has sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.components import with_component
from riskatlas.llm.set_links import alike, digest_column
from riskatlas.llm.text_arrays import SHINGLED_BYTES, column_bytes, text_groups

#: Text of each side that meets in one block.
BLOCK_BYTES = 1 << 20
#: Up to so many sets are compared exactly at once.
FEW_SETS = 8
#: Digest words of all pairs that are compared at once.
COMPARED_WORDS = 1 << 18

#: Cuts texts (bytes, offsets) into sorted sets of hashes, and tells where each one begins.
SetsOf = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def unsettled_entries(led: DataFrame, known: DataFrame) -> DataFrame:
    """Entries of buckets whose nodes, apart from the ``center``, lie in different components.

    ``led`` has ``bucket``, ``node`` and ``center``, with which each node was compared.
    Adds ``component``, and ``stray``: whether it is another one than the centre's.
    """
    grouped = with_component(led, known)
    leading = known.select(F.col("node").alias("center"), F.col("component").alias("leading"))
    grouped = grouped.join(leading, "center", "left").select(
        "bucket", "node", "component", (F.col("component") != F.coalesce("leading", "center")).alias("stray"))
    several = (grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low < high").select("bucket"))
    return grouped.join(several, "bucket")


def _near_pairs(items: np.ndarray, bounds: np.ndarray, strays: np.ndarray, percent: int) -> Iterator[
        tuple[np.ndarray, np.ndarray]]:
    """Rows of strays and of others whose digests allow a link; in a small block, all pairs."""
    sizes = np.diff(bounds)
    if len(sizes) <= FEW_SETS:
        yield np.repeat(np.flatnonzero(strays), len(sizes)), np.tile(np.arange(len(sizes)), strays.sum())
        return
    digests = [np.frombuffer(bits, np.uint64) for bits in digest_column(
        items[bounds[0]:bounds[-1]], bounds).to_pylist()]
    widths = np.array([len(d) for d in digests])
    tables = {int(w): (np.flatnonzero(widths == w), np.stack([d for d in digests if len(d) == w]))
              for w in np.unique(widths)}
    for width, (own_rows, own) in tables.items():
        own_rows, own = own_rows[strays[own_rows]], own[strays[own_rows]]
        # Sets whose digests are more unequal than this can't be similar.
        for cells in {width // 2, width, width * 2} & tables.keys():
            rows, others = tables[cells]
            probes = own
            if cells > width:
                others = others[:, :width] ^ others[:, width:]
            elif cells < width:
                probes = own[:, :cells] ^ own[:, cells:]
            step = max(1, COMPARED_WORDS // others.size)
            for low in range(0, len(probes), step):
                differ = np.bitwise_count(probes[low:low + step, None] ^ others[None]).sum(axis=2, dtype=np.int64)
                total = sizes[own_rows[low:low + step], None] + sizes[rows]
                left, right = np.nonzero(differ * (100 + percent) <= total * (100 - percent))
                yield own_rows[low + left], rows[right]


def _block_links(nodes: np.ndarray, groups: np.ndarray, strays: np.ndarray, items: np.ndarray,
                 bounds: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links between a block's components: enough to join all that its exact links join."""
    groups = groups.copy()
    for left, right in _near_pairs(items, bounds, strays, percent):
        apart = groups[left] != groups[right]
        for row, other in zip(left[apart].tolist(), right[apart].tolist()):
            if groups[other] != groups[row] and alike(items[bounds[row]:bounds[row + 1]],
                                                      items[bounds[other]:bounds[other + 1]], percent):
                yield int(nodes[row]), int(nodes[other])
                groups[groups == groups[other]] = groups[row]


def links_in_buckets(entries: DataFrame, texts: DataFrame, sets_of: SetsOf, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join all components with similar texts in one bucket.

    ``entries`` are those of ``unsettled_entries``; ``texts`` has ``node``, ``line`` and ``bytes``.
    Texts are similar when their sets share at least ``percent`` of their union.  Of two
    in different components one is a stray, so only strays are compared with all others.
    """
    sized = entries.join(texts.select("node", "bytes"), "node")
    blocks = sized.groupBy("bucket").agg(
        F.ceil(F.sum("bytes") / BLOCK_BYTES).cast("int").alias("blocks"),
        F.ceil(F.sum(F.when(F.col("stray"), F.col("bytes"))) / BLOCK_BYTES).cast("int").alias("stray_blocks"))
    # Each part of the strays meets each part of the bucket.  A single part of strays meets itself anyway.
    as_stray = """transform(sequence(0, blocks - 1), i -> struct(
        cast(pmod(part, stray_blocks) as int) as own, i as block, true as stray))"""
    as_other = """transform(sequence(0, stray_blocks - 1), i -> struct(
        i as own, cast(pmod(part, blocks) as int) as block, false as stray))"""
    dealt = entries.join(blocks, "bucket").withColumn("part", F.xxhash64("node")).select(
        "bucket", "node", "component", F.explode(F.expr(
            f"case when not stray then {as_other} when stray_blocks = 1 then {as_stray} "
            f"else concat({as_stray}, {as_other}) end")).alias("at"))
    met = (dealt.join(texts, "node").groupBy("bucket", "at.own", "at.block")
           .agg(F.collect_list(F.struct("node", "component", "line", "at.stray")).alias("sets")).select("sets"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("sets")
            sets, edges = lists.flatten(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            facts = [sets.field(c).to_numpy(zero_copy_only=False) for c in ("node", "component", "stray")]
            data, offsets = column_bytes(sets.field("line"))
            links = []
            for low, high in text_groups(offsets[edges], SHINGLED_BYTES):
                first, last = edges[low], edges[high]
                items, bounds = sets_of(data[offsets[first]:offsets[last]],
                                        offsets[first:last + 1] - offsets[first])
                for a, b in zip(edges[low:high], edges[low + 1:high + 1]):
                    links += _block_links(*(fact[a:b] for fact in facts), items,
                                          bounds[a - first:b - first + 1], percent)
            yield pa.RecordBatch.from_arrays(
                [pa.array([link[end] for link in links], pa.int64()) for end in (0, 1)], names=["a", "b"])

    return met.mapInArrow(run, "a long, b long")
