"""Drop lines that repeat, exactly or nearly, across and within documents.

Lines are compared by their sets of character shingles.  Each line gets a
MinHash signature in one pass over its shingles; lines that agree in a whole
band of it are candidates, exact Jaccard similarity decides, and of each
connected group of lines only the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskatlas.llm.bucket_search import links_in_buckets, unsettled_entries
from riskatlas.llm.components import connected_components, joined_components, with_component
from riskatlas.llm.frames import safe_names
from riskatlas.llm.set_links import alike, digest_column, likely_rows, pair_nodes, possible_links, wanted_rows
from riskatlas.llm.text_arrays import SHINGLED_BYTES, column_bytes, mix, text_groups
from riskatlas.sources.workspace import cut_lineage

SHINGLE_CHARACTERS = 7
#: 8 bands of 3 values find a pair of similarity 0.8 with probability 0.997.
BANDS, BAND_VALUES = 8, 3
_VALUES = BANDS * BAND_VALUES
_FACTORS = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def character_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all character shingles, line by line, and where each line's begin.

    A-Z count as a-z.  A line shorter than a shingle is one shingle; an empty
    one has none.
    """
    if len(data) and data.max() > 127:
        edges = np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), offsets)
        data = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    else:
        edges = offsets
    n = int(edges[-1])
    codes = np.zeros(n + SHINGLE_CHARACTERS, np.uint64)
    codes[:n] = data
    codes[:n] += ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    lengths = np.diff(edges)
    hashes, term = codes[:n] * _FACTORS[0], np.empty(n, np.uint64)
    for place in range(1, SHINGLE_CHARACTERS):
        hashes += np.multiply(codes[place:place + n], _FACTORS[place], out=term)
    for line in np.flatnonzero((lengths > 0) & (lengths < SHINGLE_CHARACTERS)).tolist():
        own = codes[edges[line]:edges[line + 1]]
        hashes[edges[line]] = np.add.reduce(own * _FACTORS[:len(own)])
    # No shingle begins in a line's last characters, unless at its first one.
    begins = np.ones(n, bool)
    for place in range(1, SHINGLE_CHARACTERS):
        begins[edges[1:][lengths > place] - place] = False
    counts = np.where(lengths > 0, np.maximum(lengths - SHINGLE_CHARACTERS + 1, 1), 0)
    return mix(hashes[begins]), np.concatenate([[0], np.cumsum(counts)])


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of ``character_shingles``, sorted within each line, and where each line's begin."""
    hashes, bounds = character_shingles(data, offsets)
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[low:high].sort()
    keep = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=keep[1:])
    keep[bounds[:-1][np.diff(bounds) > 0]] = True
    return hashes[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def band_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Band keys (lines x bands) of lines that have shingles.

    Each shingle falls into one of the signature's places by its hash, and the
    smallest in each place stays.  An empty place takes the value of another
    one, chosen by the place alone, so similar lines choose alike.
    """
    lines = len(bounds) - 1
    place = ((hashes >> np.uint64(32)) * np.uint64(_VALUES)) >> np.uint64(32)
    empty = np.uint64(2**64 - 1)
    smallest = np.full(lines * _VALUES, empty)
    owner = np.repeat(np.arange(lines), np.diff(bounds))
    np.minimum.at(smallest, owner * _VALUES + place.astype(np.int64), hashes)
    rows, places = np.nonzero(smallest.reshape(lines, _VALUES) == empty)
    filled = smallest.copy()
    attempt = 0
    while len(rows):
        attempt += 1
        source = mix((places * 1000003 + attempt).astype(np.uint64)) % np.uint64(_VALUES)
        value = smallest[rows * _VALUES + source.astype(np.int64)]
        got = value != empty
        filled[rows[got] * _VALUES + places[got]] = value[got] + np.uint64(attempt)
        rows, places = rows[~got], places[~got]
    bands = filled.reshape(lines, BANDS, BAND_VALUES)
    return mix((bands * _FACTORS[:BAND_VALUES]).sum(axis=2, dtype=np.uint64)
               + np.arange(BANDS, dtype=np.uint64))


def _candidates(lines: DataFrame) -> DataFrame:
    """A row per line and band: lines of one bucket may be similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column("line"))
            nodes = batch.column("node").to_numpy()
            for low, high in text_groups(offsets, SHINGLED_BYTES):
                keys = band_keys(*character_shingles(data[offsets[low]:offsets[high]],
                                                     offsets[low:high + 1] - offsets[low]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)),
                     pa.array(np.repeat(nodes[low:high], BANDS))], names=["bucket", "node"])

    return lines.select("node", "line").mapInArrow(run, "bucket long, node long")


def _digests(lines: DataFrame) -> DataFrame:
    """The number ``n`` of each line's shingles and their digest ``bits``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column("line"))
            for low, high in text_groups(offsets, SHINGLED_BYTES):
                items, bounds = shingle_sets(data[offsets[low]:offsets[high]],
                                             offsets[low:high + 1] - offsets[low])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(low, high - low), pa.array(np.diff(bounds)),
                     digest_column(items, bounds)],
                    names=["node", "n", "bits"])

    return lines.select("node", "line").mapInArrow(run, "node long, n long, bits binary")


def _texts(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """The text of each of the ``nodes``, once."""
    return wanted_rows(lines.select("node", "line"), nodes, "node").groupBy("node").agg(
        F.first("line").alias("line"))


def _links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose lines share at least ``percent`` of their shingles' union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [column_bytes(batch.column(c)) for c in ("a_line", "b_line")]
            for low, high in text_groups(sides[0][1] + sides[1][1], SHINGLED_BYTES):
                (a, a_bounds), (b, b_bounds) = (
                    shingle_sets(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
                    for data, offsets in sides)
                linked = [alike(a[a_bounds[i]:a_bounds[i + 1]], b[b_bounds[i]:b_bounds[i + 1]], percent)
                          for i in range(high - low)]
                yield (batch.select(["a", "b"]).slice(low, high - low)
                       .filter(pa.array(linked, pa.bool_())))

    sides = [texts.select(F.col("node").alias(c), F.col("line").alias(f"{c}_line")) for c in ("a", "b")]
    return (pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "a_line", "b_line")
            .mapInArrow(run, "a long, b long"))


@contextmanager
def _freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a step's shuffle files once the step's table is stored."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def similar_lines(lines: DataFrame, percent: int = 80) -> DataFrame:
    """Components (``node``, ``component``) of similar lines among ``node``, ``line`` rows.

    Each bucket's lines are first compared with one of them, which groups most
    copies: by digests of their shingles, and exactly where these allow a link.
    Lines of a bucket that are still in different components then meet in blocks.
    """
    with _freed_shuffles(lines.sparkSession):
        return _similar_lines(lines, percent)


def _similar_lines(lines: DataFrame, percent: int) -> DataFrame:
    center = F.min("node").over(Window.partitionBy("bucket"))
    led = cut_lineage(_candidates(lines).withColumn("center", center).where("node != center").distinct())
    pairs = led.select(F.col("center").alias("a"), F.col("node").alias("b")).distinct()
    digests = _digests(likely_rows(lines, pair_nodes(pairs), "node"))
    near = cut_lineage(possible_links(pairs, digests.dropDuplicates(["node"]), percent))
    known = connected_components(_links(near, _texts(lines, pair_nodes(near)), percent))
    open_entries = cut_lineage(unsettled_entries(led, known))
    texts = cut_lineage(_texts(lines, cut_lineage(open_entries.select("node").distinct()))
                        .withColumn("bytes", F.octet_length("line")))
    return joined_components(known, cut_lineage(links_in_buckets(open_entries, texts, shingle_sets, percent)))


def _line_rows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Lines that hold more than white space; ``row`` tells the documents apart."""
    return (docs.select(F.xxhash64(doc_id, text).alias("row"), F.col(doc_id).alias("doc_id"),
                        F.posexplode(F.split(text, "\n", -1)).alias("line_no", "line"))
            .where(r"line rlike '\\S'").withColumn("node", F.xxhash64("line")))


def _marked_lines(docs: DataFrame, doc_id: str, text: str, percent: int) -> DataFrame:
    """Per ``row``, the places of its lines, their components, and the places of repeated lines.

    Firsts are looked up by document, never by component, which may hold a third of all lines.
    """
    lines = _line_rows(docs, doc_id, text)
    grouped = cut_lineage(with_component(lines.select("row", "doc_id", "line_no", "node"),
                                         similar_lines(lines, percent)).drop("node"))
    firsts = (grouped.groupBy("component").agg(F.min(F.struct("doc_id", "row", "line_no")).alias("first"))
              .groupBy("first.row").agg(F.collect_list("first.line_no").alias("firsts")))
    places = grouped.groupBy("row").agg(F.sort_array(F.collect_set(
        F.struct("line_no", "component"))).alias("places"))
    return places.join(firsts, "row", "left").select(
        "row", F.col("places.line_no").alias("lines"), F.col("places.component").alias("components"),
        F.array_except("places.line_no", F.coalesce("firsts", F.array().cast("array<int>"))).alias("repeated"))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   percent: int = 80) -> DataFrame:
    """The lines of each document that repeat an earlier one, and the group of each line.

    Lines whose shingle sets share at least ``percent`` of their union, and
    lines linked through such lines, form a group; all but its first line, by
    ``doc_id`` and place in the text, are repeated.  Returns a row per row of
    ``docs``: ``doc_id``, ``n_lines`` (lines with more than white space),
    ``repeated`` (their places, from 0, in order), and ``lines`` and
    ``components``, the place and the group of each line.  Equal rows count as
    one document.  Null, empty and blank texts have no lines.
    """
    marks = _marked_lines(docs, doc_id, text, percent)
    none = F.array()
    return (docs.select(F.xxhash64(doc_id, text).alias("row"), F.col(doc_id).alias("doc_id"))
            .join(marks, "row", "left").select(
                "doc_id", F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
                F.coalesce("repeated", none.cast("array<int>")).alias("repeated"),
                F.coalesce("lines", none.cast("array<int>")).alias("lines"),
                F.coalesce("components", none.cast("array<long>")).alias("components")))


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Remove repeated lines from ``text``; a document of which nothing is left goes.

    Takes the columns ``doc_id`` and ``text`` and returns all columns of
    ``docs``.  Null, empty and blank texts stay as they are.
    """
    safe = docs.toDF(*safe_names(docs, "doc_id", "text"))
    marks = _marked_lines(safe, "doc_id", "text", percent).where("size(repeated) > 0")
    marked = (safe.withColumn("row", F.xxhash64("doc_id", "text"))
              .join(marks, "row", "left"))
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains(
        F.col("repeated"), i)), "\n")
    return (marked.where("repeated is null or size(repeated) < size(lines)")
            .withColumn("text", F.when(F.col("repeated").isNull(), F.col("text")).otherwise(kept))
            .select(*safe.columns).toDF(*docs.columns))
