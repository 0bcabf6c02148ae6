"""Find benchmark items in documents with a prefix-filtered set join.

Every item is cut into windows of consecutive words, and a window into
shingles.  A document that contains a window contains all its shingles, so one
of them is enough to find it: the one that is rarest in the documents.  What is
found that way is kept only if the window fits into the text at that position
and all its words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from riskatlas.llm.frames import safe_names
from riskatlas.llm.text_arrays import (PLAIN_WORDS, column_bytes, find_words, text_groups,
                                       word_shingles)

#: Windows that are looked up at a time; a larger benchmark takes more blocks.
BLOCK_WINDOWS = 200_000
SHINGLE_WORDS = 5


def item_windows(items: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """Each item's windows as packed word hashes; a short item is one window."""
    rows = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            _, _, hashes, bounds = find_words(data, offsets, PLAIN_WORDS)
            ids, windows = [], []
            for item, low, high in zip(batch.column("item_id").to_pylist(), bounds, bounds[1:]):
                last = max(high - size, low) if high > low else low - 1
                for first in range(low, last + 1):
                    ids.append(item)
                    windows.append(hashes[first:min(first + size, high)].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()),
                                              pa.array(windows, pa.binary())],
                                             names=["item_id", "words"])

    return rows.mapInArrow(run, "item_id long, words binary").distinct()


class WindowIndex:
    """One block of windows, found by one shingle each."""

    def __init__(self, items: list[int | None], windows: list[bytes]):
        self.items = np.array([-1 if i is None else i for i in items], np.int64)
        self.nameless = np.array([i is None for i in items], bool)
        self.lengths = np.array([len(w) // 8 for w in windows], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.words = np.frombuffer(b"".join(windows), np.uint64)
        #: By shingle size: the distinct shingles, and each window's places among them.
        self.shingles: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        sizes = np.minimum(self.lengths, SHINGLE_WORDS)
        for size in np.unique(sizes).tolist():
            members = np.flatnonzero(sizes == size)
            runs = word_shingles(self.words, size)
            window = np.repeat(members, self.lengths[members] - size + 1)
            ends = np.cumsum(self.lengths[members] - size + 1)
            place = np.arange(len(window)) - np.repeat(
                ends - (self.lengths[members] - size + 1), self.lengths[members] - size + 1)
            values, back = np.unique(runs[self.starts[window] + place], return_inverse=True)
            self.shingles[size] = values, np.stack([window, place]), back
        self.keys: dict[int, tuple[np.ndarray, ...]] = {}

    def count(self, hashes: np.ndarray, totals: dict[int, np.ndarray]) -> None:
        for size, (values, _, _) in self.shingles.items():
            at = _positions(values, word_shingles(hashes, size))[1]
            totals[size] += np.bincount(at, minlength=len(values))

    def choose(self, totals: dict[int, np.ndarray]) -> None:
        """Index every window by its rarest shingle."""
        for size, (values, (window, place), back) in self.shingles.items():
            order = np.lexsort((place, totals[size][back], window))
            first = np.ones(len(order), bool)
            first[1:] = window[order][1:] != window[order][:-1]
            chosen = order[first]
            chosen = chosen[np.argsort(values[back[chosen]], kind="stable")]
            keys, starts, counts = np.unique(values[back[chosen]], return_index=True,
                                             return_counts=True)
            self.keys[size] = keys, starts, counts, window[chosen], place[chosen]
        self.shingles = {}

    def find(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and window of every occurrence in the texts."""
        firsts, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size, (keys, starts, counts, window, place) in self.keys.items():
            where, at = _positions(keys, word_shingles(hashes, size))
            many = counts[at]
            spot = np.repeat(starts[at] - (np.cumsum(many) - many), many) + np.arange(many.sum())
            begin = np.repeat(where, many) - place[spot]
            found = window[spot]
            text_end = bounds[np.searchsorted(bounds, np.repeat(where, many), side="right")]
            text_start = bounds[np.searchsorted(bounds, np.repeat(where, many), side="right") - 1]
            fits = (begin >= text_start) & (begin + self.lengths[found] <= text_end)
            begin, found = begin[fits], found[fits]
            for offset in range(int(self.lengths[found].max(initial=0))):
                longer = offset < self.lengths[found]
                same = np.ones(len(found), bool)
                same[longer] = (hashes[begin[longer] + offset]
                                == self.words[self.starts[found[longer]] + offset])
                begin, found = begin[same], found[same]
            firsts.append(begin)
            windows.append(found)
        return np.concatenate(firsts), np.concatenate(windows)


def _positions(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` holds one of the sorted ``values``, and which."""
    bits = np.uint64(64 - 22)
    marks = np.zeros(1 << 22, bool)
    marks[values >> bits] = True
    where = np.flatnonzero(marks[wanted >> bits])
    at = np.searchsorted(values, wanted[where])
    same = values[np.minimum(at, len(values) - 1)] == wanted[where]
    return where[same], at[same]


def _count_shingles(docs: DataFrame, index: WindowIndex) -> dict[int, np.ndarray]:
    """How often the windows' shingles occur in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        totals = {s: np.zeros(len(v[0]), np.int64) for s, v in windows.shingles.items()}
        for batch in batches:
            data, offsets = column_bytes(batch.column(0))
            for low, high in text_groups(offsets):
                part = data[offsets[low]:offsets[high]]
                edges = offsets[low:high + 1] - offsets[low]
                windows.count(find_words(part, edges, PLAIN_WORDS)[2], totals)
        for size, counts in totals.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(some), size)), pa.array(some), pa.array(counts[some])],
                names=["size", "shingle", "n"])

    counted = (docs.mapInArrow(run, "size long, shingle long, n long")
               .groupBy("size", "shingle").agg(F.sum("n").alias("n")))
    totals = {s: np.zeros(len(v[0]), np.int64) for s, v in index.shingles.items()}
    for row in counted.toLocalIterator():
        totals[row["size"]][row.shingle] = row.n
    return totals


def mark_items(docs: DataFrame, items: DataFrame, size: int = 10, text: str = "text",
               item_id: str = "item_id", item_text: str = "text",
               keep: list[str] | None = None) -> DataFrame:
    """Mark the words of documents that lie in a benchmark window.

    Words are runs of digits, letters and non-ASCII characters, with A-Z
    lower-cased.  A window is ``size`` consecutive words of an item; an item of
    fewer words, but not none, is one window.  Adds ``n_words``, ``hit_starts``
    and ``hit_ends`` (the stretches of words inside windows, ends exclusive,
    apart and in order) and ``items`` (sorted ids of the items whose windows
    occur; items without an id mark words only); they replace columns of these
    names.  Null and empty texts have no
    words; without items nothing is marked.  The benchmark is looked up in
    blocks of bounded size, so it may be of any length.
    """
    docs = docs.drop("n_words", "hit_starts", "hit_ends", "items")
    kept = docs.columns if keep is None else keep
    result = (docs.withColumn("n_words", F.lit(None).cast("long"))
              .withColumn("hit_starts", F.array().cast("array<int>"))
              .withColumn("hit_ends", F.array().cast("array<int>"))
              .withColumn("items", F.array().cast("array<long>")))
    windows = item_windows(items, item_id, item_text, size)
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        index = WindowIndex([r.item_id for r in part], [bytes(r.words) for r in part])
        if part:
            index.choose(_count_shingles(docs.select(text), index))
        last = block == blocks - 1
        result = _mark_block(result, text, index, [
            c for c in result.columns[:-4] if not last or c in kept])
    return result


def _mark_block(docs: DataFrame, text: str, index: WindowIndex, kept: list[str]) -> DataFrame:
    """Add one block's occurrences to the marks so far."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    fields = [StructField("n_words", LongType()), StructField("hit_starts", ArrayType(IntegerType())),
              StructField("hit_ends", ArrayType(IntegerType())),
              StructField("items", ArrayType(LongType()))]
    schema = StructType([docs.schema[c] for c in kept] + fields)
    places = [docs.columns.index(c) for c in kept]
    column, marks = docs.columns.index(text), len(docs.columns) - 3

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column(column))
            for low, high in text_groups(offsets):
                n = high - low
                _, _, hashes, bounds = find_words(data[offsets[low]:offsets[high]],
                                                  offsets[low:high + 1] - offsets[low], PLAIN_WORDS)
                begin, window = shared.value.find(hashes, bounds)
                end = begin + shared.value.lengths[window]
                text_of = np.searchsorted(bounds, begin, side="right") - 1
                named = ~shared.value.nameless[window]
                found = np.stack([text_of[named], shared.value.items[window][named]])
                before = [batch.column(marks + i).slice(low, n) for i in range(3)]
                earlier = [_owners(a) for a in before]
                begin = np.concatenate([begin, before[0].flatten() + bounds[earlier[0]]])
                end = np.concatenate([end, before[1].flatten() + bounds[earlier[1]]])
                found = np.unique(np.concatenate(
                    [found, np.stack([earlier[2], before[2].flatten()])], axis=1), axis=1)
                steps = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(steps, begin, 1)
                np.add.at(steps, end, -1)
                inside = np.cumsum(steps)[:-1] > 0
                new_text = np.zeros(len(hashes) + 1, bool)
                new_text[bounds] = True
                opens = inside & (new_text[:-1] | ~np.concatenate([[False], inside[:-1]])[:len(inside)])
                closes = inside & (new_text[1:] | ~np.concatenate([inside[1:], [False]])[:len(inside)])
                opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
                owner = np.searchsorted(bounds, opens, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(low, n) for i in places] + [
                        pa.array(np.diff(bounds)),
                        _lists(owner, (opens - bounds[owner]).astype(np.int32), n),
                        _lists(owner, (closes + 1 - bounds[owner]).astype(np.int32), n),
                        _lists(found[0], found[1], n)], names=schema.fieldNames())

    return docs.mapInArrow(run, schema)


def _owners(lists: pa.ListArray) -> np.ndarray:
    """The row of each element of a list column."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))


def _lists(owner: np.ndarray, values: np.ndarray, rows: int) -> pa.ListArray:
    """A list column from elements and the rows that own them, in order."""
    return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32),
                                    pa.array(values))


def hit_words(marked: DataFrame) -> DataFrame:
    """Add ``n_hit``, the number of words inside windows, to ``mark_items``' result."""
    lengths = F.zip_with("hit_ends", "hit_starts", lambda end, start: end - start)
    return marked.withColumn("n_hit", F.aggregate(lengths, F.lit(0).cast("long"),
                                                  lambda total, n: total + n))


def clean_documents(docs: DataFrame, items: DataFrame, size: int = 10,
                    most_hit: float = 0.0) -> DataFrame:
    """Keep the documents of whose words at most the share ``most_hit`` lies in items.

    Documents without words are clean.  Returns the columns of ``docs``.
    """
    safe = docs.toDF(*safe_names(docs, "text"))
    marked = hit_words(mark_items(safe, items, size))
    return (marked.where(F.col("n_hit") <= F.lit(most_hit) * F.col("n_words"))
            .select(*safe.columns).toDF(*docs.columns))
