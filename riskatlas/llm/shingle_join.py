"""Exact n-gram Jaccard join: documents whose word shingles overlap enough.

Shingles are ordered from rare to common, and each distinct set is listed only
under its first, rarest shingles: two sets that overlap enough must meet there.
Each list is answered from the set in which its shingle comes first: the blocks
of later positions are not compared with one another.  Sets that are nearly the
same take over its answers (see ``set_links``), so a group of thousands of
copies costs about one comparison per copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.set_links import linked_groups, parity_bits, shared_buckets, wanted_rows
from riskatlas.llm.text_arrays import (SPACED_WORDS, column_bytes, mix, shingle_sets, text_groups)
from riskatlas.sources.workspace import cut_lineage

#: Cells in which shingles are counted for their order, and cells per stored row.
COUNT_CELLS = 1 << 20
SEGMENT_CELLS = 1 << 12
_CELL_SHIFT = np.uint64(64 - 20)


def _sets_of(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    data, offsets = column_bytes(batch.column("text"))
    for low, high in text_groups(offsets):
        yield low, shingle_sets(data[offsets[low]:offsets[high]],
                                offsets[low:high + 1] - offsets[low], SPACED_WORDS, size)


def _set_key(items: np.ndarray) -> int:
    """A 64-bit name for a set: equal sets have equal names."""
    total = np.add.reduce(mix(items)) + np.uint64(len(items))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def _summarise(rows: DataFrame, size: int) -> DataFrame:
    """Each text's set name, size and digest, and per task the counts of shingles by cell."""
    names = ["row", "node", "n_shingles", "bits", "segment", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_CELLS, np.int64)
        for batch in batches:
            for low, sets in _sets_of(batch, size):
                counts += np.bincount((np.concatenate(sets) >> _CELL_SHIFT).astype(np.int64),
                                      minlength=COUNT_CELLS)
                n = len(sets)
                yield pa.RecordBatch.from_arrays([
                    batch.column("row").slice(low, n),
                    pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([parity_bits(s) if len(s) else None for s in sets], pa.binary()),
                    pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names=names)
        n = COUNT_CELLS // SEGMENT_CELLS
        yield pa.RecordBatch.from_arrays([
            pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()),
            pa.nulls(n, pa.binary()), pa.array(range(n), pa.int32()),
            pa.array([part.tobytes() for part in np.split(counts, n)], pa.binary())], names=names)

    return rows.mapInArrow(run, "row long, node long, n_shingles long, bits binary, segment int, "
                                "counts binary")


def _cell_counts(summary: DataFrame) -> np.ndarray:
    """Shingles per cell over all documents: a table of fixed size."""

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = np.zeros(SEGMENT_CELLS, np.int64)
        for counts in table.column("counts"):
            total += np.frombuffer(counts.as_buffer(), np.int64)
        return pa.table({"segment": pa.array([key[0].as_py()], pa.int32()),
                         "counts": pa.array([total.tobytes()], pa.binary())})

    parts = summary.where("segment is not null").select(
        "segment", "counts", (F.monotonically_increasing_id() % 64).alias("lane"))
    for keys in (["segment", "lane"], ["segment"]):
        parts = parts.groupBy(*keys).applyInArrow(add, "segment int, counts binary")
    counts = np.zeros((COUNT_CELLS // SEGMENT_CELLS, SEGMENT_CELLS), np.int64)
    for row in parts.collect():
        counts[row.segment] = np.frombuffer(row.counts, np.int64)
    return counts.ravel()


def _listed(rows: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """List each set under its rarest shingles; ``place`` is the position."""
    shared_counts = rows.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared_counts.value
        for batch in batches:
            for _, sets in _sets_of(batch, size):
                sets = [s for s in sets if len(s)]
                firsts, lengths = [], []
                for items in sets:
                    n = len(items)
                    keep = n - (percent * n + 99) // 100 + 1
                    weight = common[(items >> _CELL_SHIFT).astype(np.int64)]
                    if keep < n:
                        border = np.partition(weight, keep - 1)[keep - 1]
                        near = np.flatnonzero(weight <= border)
                    else:
                        near = np.arange(n)
                    order = near[np.argsort(weight[near], kind="stable")][:keep]
                    firsts.append(items[order])
                    lengths.append(keep)
                if not sets:
                    continue
                lengths = np.array(lengths)
                position = np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)
                names = np.repeat(np.array([_set_key(s) for s in sets], np.int64), lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(firsts).view(np.int64)), pa.array(names),
                     pa.array(position),
                     pa.array(np.repeat([len(s) for s in sets], lengths))],
                    names=["bucket", "node", "place", "size"])

    return rows.mapInArrow(run, "bucket long, node long, place long, size long")


def _sets(rows: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, sets in _sets_of(batch, size):
                bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
                items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(low, len(sets)),
                     pa.ListArray.from_arrays(bounds.astype(np.int32), items.view(np.int64))],
                    names=["node", "items"])

    return rows.mapInArrow(run, "node long, items array<long>")


def shingle_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 4,
                   percent: int = 85) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are similar.

    Words are runs without white space, with A-Z lower-cased.  A text of fewer
    words has its whole word sequence as its one shingle; a null or empty text
    has none and links with nothing.  Two documents link when their sets share
    at least ``percent`` of their union.  Returns ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest id that the links reach.  Repeated rows
    stay; a row without an id belongs to its group but never names it.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    summary = cut_lineage(_summarise(rows.select("row", "text"), size))
    counts = _cell_counts(summary)
    shared = shared_buckets(_listed(rows.select("text"), counts, size, percent))
    known = summary.where("segment is null").select("row", "node", "n_shingles")

    def sets_of(nodes: DataFrame) -> DataFrame:
        examples = cut_lineage(known.join(nodes, "node").groupBy("node").agg(F.min("row").alias("row")))
        texts = wanted_rows(rows.select("row", "text"), examples, "row").dropDuplicates(["row"])
        return cut_lineage(_sets(texts.select("node", "text"), size))

    digests = (summary.where("node is not null").groupBy("node")
               .agg(F.first("n_shingles").alias("n"), F.first("bits").alias("bits")))
    groups = linked_groups(shared, digests, sets_of, percent)
    ids = rows.select("row", "doc_id").distinct().join(known.distinct(), "row", "left")
    grouped = cut_lineage(ids.join(groups, "node", "left").select(
        "row", "doc_id", "n_shingles", F.coalesce("component", "node").alias("component")))
    names = (grouped.where("component is not null").groupBy("component")
             .agg(F.min("doc_id").alias("component_id")))
    named = grouped.join(names, "component", "left").select(
        "row", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return (rows.select("row", "doc_id").join(named, "row")
            .select("doc_id", "n_shingles", "component_id"))
