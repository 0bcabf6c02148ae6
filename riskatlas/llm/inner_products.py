"""Exact top-k search by inner product, pruned by vector length and residual bounds.

Each task goes through its vectors from long to short.  Vectors are rotated so
that the first coordinates carry most of their length (the singular vectors of
the whole table).  A partial sum over these and the Cauchy-Schwarz bound of the
rest rule out most candidates; the others get their exact integer product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries that are answered per pass over the vectors; more queries take more passes.
BLOCK_QUERIES = 8_192
HEAD = 16
CHUNK = 512


def _whole_numbers(column: pa.ListArray, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) as a matrix; short vectors are filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width), np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row, place] = np.floor(values * scale)
    return out


def _rotation(vectors: DataFrame, width: int, scale: int) -> np.ndarray:
    """The right singular vectors of the table, strongest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _whole_numbers(batch.column("vector"), width, scale).astype(float)
            total += rows.T @ rows
        row, column = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(row.ravel()), pa.array(column.ravel()),
                                          pa.array(total.ravel())], names=["i", "j", "product"])

    squares = np.zeros((width, width))
    for row in (vectors.select("vector").mapInArrow(run, "i long, j long, product double")
                .groupBy("i", "j").agg(F.sum("product").alias("product")).collect()):
        squares[row.i, row.j] = row["product"]
    return np.linalg.eigh(squares)[1][:, ::-1]


class _Best:
    """The k best candidates so far of each query of a block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        turned = queries @ rotation
        self.head = turned[:, :HEAD]
        self.rest = np.linalg.norm(turned[:, HEAD:], axis=1)
        self.length = np.linalg.norm(turned, axis=1)
        self.limit = np.full(len(ids), -np.inf)
        self.scores: list[np.ndarray] = [np.zeros(0, np.int64)] * len(ids)
        self.found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(ids)

    def offer(self, ids: np.ndarray, rows: np.ndarray, rotation: np.ndarray) -> None:
        """Compare a chunk of vectors, the longest first."""
        turned = rows @ rotation
        longest = np.linalg.norm(turned, axis=1).max(initial=0.0)
        # Rounding stays far below this slack.
        slack = 1e-9 * self.length * longest + 1e-6
        open_ = np.flatnonzero(self.length * longest + slack >= self.limit)
        if not len(open_):
            return
        bound = (self.head[open_] @ turned[:, :HEAD].T
                 + np.outer(self.rest[open_], np.linalg.norm(turned[:, HEAD:], axis=1)))
        query, row = np.nonzero(bound + slack[open_, None] >= self.limit[open_, None])
        query = open_[query]
        other = self.ids[query] != ids[row]
        query, row = query[other], row[other]
        starts = np.searchsorted(query, open_)
        for q, low, high in zip(open_, starts, np.append(starts[1:], len(query))):
            if low == high:
                continue
            near = row[low:high]
            scores = np.concatenate([self.scores[q], rows[near] @ self.queries[q]])
            found = np.concatenate([self.found[q], ids[near]])
            order = np.lexsort((found, -scores))[:self.k]
            self.scores[q], self.found[q] = scores[order], found[order]
            if len(order) == self.k:
                self.limit[q] = self.scores[q][-1]


def _answer_block(vectors: DataFrame, asked: pa.Table, rotation: np.ndarray, k: int,
                  scale: int) -> DataFrame:
    """Each task's best candidates for one block of queries."""
    width = len(rotation)
    ids = asked.column("id").to_numpy()
    queries = _whole_numbers(asked.column("vector").combine_chunks(), width, scale)
    shared = vectors.sparkSession.sparkContext.broadcast((ids, queries, rotation))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, rotation = shared.value
        best = _Best(ids, queries, rotation, k)
        for batch in batches:
            rows = _whole_numbers(batch.column("vector"), width, scale)
            names = batch.column("id").to_numpy()
            for low in range(0, len(rows), CHUNK):
                best.offer(names[low:low + CHUNK], rows[low:low + CHUNK], rotation)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids, [len(f) for f in best.found])),
             pa.array(np.concatenate([*best.found, np.zeros(0, np.int64)])),
             pa.array(np.concatenate([*best.scores, np.zeros(0, np.int64)]))],
            names=["query_id", "vec_id", "score"])

    return vectors.select("id", "vector").mapInArrow(
        run, "query_id long, vec_id long, score long")


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024,
                       vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Find the ``k`` vectors with the largest inner product for each query, exactly.

    Components count as ``floor(scale * x)``; products must fit in 64 bits.
    Both tables have an id and a vector column.  A query is not compared with
    rows of its own id; if fewer than ``k`` others exist, all are returned.
    Rows without an id or vector, or with a null, NaN or infinite component,
    take no part; shorter vectors count as filled up with zeros.  Repeated rows
    are candidates of their own, a repeated query id is answered once.  Returns
    ``query_id``, ``rank`` (from 1, ties to the smaller id), ``vec_id`` and
    ``score``.
    """

    def sound(frame: DataFrame) -> DataFrame:
        rows = frame.select(F.col(vec_id).cast("long").alias("id"),
                            F.col(vector).cast("array<double>").alias("vector"))
        return rows.where("id is not null and vector is not null").where(F.forall(
            "vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))

    rows, asked = sound(vectors), sound(queries).dropDuplicates(["id"])
    size = asked.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("own")).first()
    width = max(size.own or 0, rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    rotation = _rotation(rows, width, scale)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = rows.withColumn("length", length).sortWithinPartitions(F.desc("length"))
    blocks = max(1, -(-size.n // BLOCK_QUERIES))
    best = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        found = _answer_block(rows, part, rotation, k, scale)
        best = found if best is None else best.unionByName(found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
