"""Find stretches of a text that repeat periodically, and collapse each to one period.

Words are appended one by one to a suffix automaton.  Each appended word makes
its whole path of suffix links end there: the path is recoloured with the word's
place, as a link-cut tree's access does, and the segments of equal colour that it
replaces tell where their longest suffix ended last.  If that lies no further
back than the suffix is long, the text repeats there; the longest such suffix
reaches back to the start of the run, and its last appended word ends it.

The automaton is only needed where whole windows of words return, which a few
array operations on window hashes find for a whole batch of texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from riskatlas.llm.frames import add_text_columns
from riskatlas.llm.text_arrays import (EXACT_BYTES, SPACED_WORDS, find_words, mix, span_hashes,
                                       word_shingles)

#: A run has at least so many words, and its period at least so many times.
LEAST_WORDS, LEAST_TIMES = 24, 3
RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def _suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links, longest lengths, and the state of each prefix."""
    after, link, size, prefixes, last = [{}], [-1], [0], [], 0
    for word in words:
        state = len(link)
        after.append({})
        size.append(size[last] + 1)
        link.append(0)
        while last != -1 and word not in after[last]:
            after[last][word] = state
            last = link[last]
        if last != -1:
            old = after[last][word]
            if size[old] != size[last] + 1:
                copy = len(link)
                after.append(dict(after[old]))
                size.append(size[last] + 1)
                link.append(link[old])
                link[old] = copy
                while last != -1 and after[last].get(word) == old:
                    after[last][word] = copy
                    last = link[last]
                old = copy
            link[state] = old
        last = state
        prefixes.append(state)
    return link, size, prefixes


def _path_tops(link: list[int], size: list[int]) -> list[int]:
    """The top of each state's heavy path, so that any way to the root meets few paths."""
    order = np.argsort(size, kind="stable").tolist()
    weight = [1] * len(link)
    heaviest = [0] * len(link)
    for state in reversed(order[1:]):
        up = link[state]
        weight[up] += weight[state]
        if not heaviest[up] or weight[state] > weight[heaviest[up]]:
            heaviest[up] = state
    top = list(range(len(link)))
    for state in order[1:]:
        if heaviest[link[state]] == state:
            top[state] = top[link[state]]
    return top


def periodic_runs(words: list[int], least: int = LEAST_WORDS,
                  times: int = LEAST_TIMES) -> list[tuple[int, int, int]]:
    """All maximal runs (start, length, smallest period) of a sequence, in order.

    A run has at least ``least`` words and holds its period ``times`` times (two
    or more).  Runs that overlap are all returned.
    """
    link, size, prefixes = _suffix_automaton(words)
    top = _path_tops(link, size)
    # Shorter suffixes can't be part of a run that is long enough.
    shortest = least - least // times
    # Per heavy path: the lengths down to which it has been coloured, and the colours.
    colours: dict[int, list[tuple[int, int]]] = {}
    ends: dict[tuple[int, int], int] = {}
    for place, state in enumerate(prefixes):
        below = -1
        while state > 0 and size[state] >= shortest:
            head, length = top[state], size[state]
            segments = colours.setdefault(head, [])
            first = segments[-1][1] if segments else -1
            while segments:
                deepest, before = segments[-1]
                known, period = min(deepest, length), place - before
                # A segment that began on the path below has been seen at its full length.
                if before != below and known >= (times - 1) * period and known + period >= least:
                    ends[place - known - period + 1, period] = place
                if deepest <= length:
                    segments.pop()
                if deepest >= length:
                    break
            segments.append((length, place))
            below, state = first, link[head]
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items())


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    several = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(several):
        return np.zeros(len(keys), bool)
    return several[np.minimum(np.searchsorted(several, keys), len(several) - 1)] == keys


def _sections(marked: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First and behind-last word of the sections that marked windows cover.

    Windows that share a word are in one section.  They don't cross texts, so
    sections don't either.
    """
    change = np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1) + window - 1
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] >= ends[:-1]
    return starts[apart[:-1]], ends[apart[1:]]


def repeating_sections(hashes: np.ndarray, bounds: np.ndarray,
                       window: int) -> tuple[np.ndarray, np.ndarray]:
    """Word ranges that hold all runs: windows that return within a run cover all of it."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = word_shingles(hashes, window)
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    within = owner[window - 1:] == owner[:len(keys)]
    for _ in range(2):
        places = np.flatnonzero(within)
        again = places[_repeats(keys[places] + mix(owner[places].astype(np.uint64)))]
        within = np.zeros(len(keys), bool)
        within[again] = True
        starts, ends = _sections(within, window)
        # Next, windows count only if they return within their section.
        owner = np.searchsorted(starts, np.arange(len(keys)), side="right")
    return starts, ends


def collapse_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                  least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to rows with whole texts.

    Words are separated by white space.  A run is a stretch of at least
    ``least`` words in which those one period apart are equal, that holds its
    smallest period at least ``times`` times and can't be extended; ``runs``
    lists start, length and period in words, by start, then period.
    ``collapsed`` is the text without what follows the first period of a run,
    its words joined by one space.  Null, empty and blank texts have no runs and
    collapse to empty text.  Repeated rows stay; an input column with the name
    of a new one is replaced.
    """
    fields = [StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())]

    def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        starts, ends, _, bounds = find_words(data, offsets, SPACED_WORDS)
        hashes = span_hashes(data, starts, ends, EXACT_BYTES)
        kept = np.ones(len(starts), bool)
        runs: list[list[tuple[int, int, int]]] = [[] for _ in offsets[1:]]
        for low, high in zip(*repeating_sections(hashes, bounds, least - least // times)):
            row = int(np.searchsorted(bounds, low, side="right")) - 1
            codes = np.unique(hashes[low:high], return_inverse=True)[1].tolist()
            for start, length, period in periodic_runs(codes, least, times):
                kept[low + start + period:low + start + length] = False
                runs[row].append((int(low - bounds[row]) + start, length, period))
        found = np.array([run for row in runs for run in row], np.int64).reshape(-1, 3)
        return [pa.ListArray.from_arrays(
                    np.cumsum([0] + [len(row) for row in runs]).astype(np.int32),
                    pa.StructArray.from_arrays([pa.array(c) for c in found.T], RUN.fieldNames())),
                _joined_words(data, offsets, starts[kept], ends[kept],
                              np.searchsorted(np.flatnonzero(kept), bounds))]

    return add_text_columns(docs, text, fields, compute, keep)


def _joined_words(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                  bounds: np.ndarray) -> pa.Array:
    """The words of each text joined by one space."""
    change = np.zeros(len(data) + 1, np.int8)
    change[starts] = 1
    change[ends] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    # The white space behind a word becomes the space before the next one.
    followed = np.ones(len(ends), bool)
    followed[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = False
    spaces = ends[followed]
    out = data.copy()
    out[spaces] = 0x20
    inside[spaces] = True
    sizes = np.concatenate([[0], np.cumsum(inside)])[offsets]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [
        None, pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(out[inside])])
