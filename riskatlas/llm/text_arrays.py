"""Words, shingles and their hashes for a whole Arrow column at once.

Texts are read as the UTF-8 bytes that Arrow already holds, so a column is cut
into words and hashed with a few array operations instead of one Python call
per word.  Nulls count as empty texts.  Work goes on in byte windows, so memory
follows the window and the number of words, not the longest text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WINDOW_BYTES = 1 << 20
GROUP_BYTES = 4 << 20
#: Text whose character shingles are hashed at once: their arrays then fit a processor's cache.
SHINGLED_BYTES = 1 << 17

_SEED = np.random.default_rng(20260101)
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Byte values for hashing: exact, and with A-Z counted as a-z.
EXACT_BYTES = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_FACTORS = _SEED.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_BYTES = EXACT_BYTES.copy()
FOLDED_BYTES[ord("A"):ord("Z") + 1] = EXACT_BYTES[ord("a"):ord("z") + 1]
_powers: dict[str, np.ndarray] = {}


def byte_class(ranges: list[tuple[int, int]], inside: bool = True) -> np.ndarray:
    """A 256-entry table that is true for bytes inside (or outside) the ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table if inside else ~table


#: Runs of anything but white space.
SPACED_WORDS = byte_class([(0x20, 0x20), (0x09, 0x0D)], inside=False)
#: Runs of digits, letters and bytes of non-ASCII characters.
PLAIN_WORDS = byte_class([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)], inside=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def column_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes in one array, and the offsets of its texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type)
                                  or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    buffers = column.buffers()
    if len(column) == 0 or buffers[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def text_groups(offsets: np.ndarray, size: int = GROUP_BYTES):
    """Consecutive ranges of texts of about ``size`` bytes each (one text at least)."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def _place_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < size:
        size = max(size, WINDOW_BYTES + 4096)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray):
    """Cut texts into words.

    Returns each word's first byte, its end, a 64-bit hash (equal for words
    that differ only in the case of A-Z) and ``bounds``: the words of text i
    are ``bounds[i]:bounds[i + 1]``.
    """
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64)
    inside = word_bytes[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1]
    edges = edges[edges < n]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    before = edges[edges > 0] - 1
    last[before] = inside[before]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                byte_values: np.ndarray = FOLDED_BYTES) -> np.ndarray:
    """64-bit hash of each byte span; spans are ordered and do not overlap."""
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        stop = max(int(np.searchsorted(ends, low + WINDOW_BYTES, side="right")), done + 1)
        high = ends[stop - 1]
        up, down = _place_powers(int(high - low) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(byte_values[data[low:high]] * up[:high - low], out=sums[1:])
        begin = starts[done:stop] - low
        hashes[done:stop] = (sums[ends[done:stop] - low] - sums[begin]) * down[begin]
        done = stop
    return mix(hashes)


def word_shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, at the run's first word.

    Runs may cross from one text into the next; callers keep those that lie
    within a text.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for place in range(size):
        total += hashes[place:place + count] * _PLACE_FACTORS[place % 64]
    return mix(total)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray,
                 size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text of fewer words than ``size``, but not none, has one shingle: all its words.
    """
    _, _, hashes, bounds = find_words(data, offsets, word_bytes)
    runs = word_shingles(hashes, size)
    sets = []
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if high - low >= size:
            values = np.sort(runs[low:high - size + 1])
            keep = np.ones(len(values), bool)
            np.not_equal(values[1:], values[:-1], out=keep[1:])
            sets.append(values[keep])
        elif high > low:
            sets.append(word_shingles(hashes[low:high], high - low) ^ np.uint64(high - low))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
