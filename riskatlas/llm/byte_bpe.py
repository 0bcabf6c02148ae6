"""Byte-level BPE: encode texts to token ids and decode ids to the same bytes.

A rank file (one base64 token and its rank per line) defines the vocabulary.
Texts are cut by the usual byte-level split pattern with array operations,
each distinct piece is encoded once by the ``tokenizers`` library, and the ids
are laid out again for the whole batch.  Every token knows its bytes, so
offsets and decoding follow from sums and lookups; a character whose bytes lie
in several tokens is whole again once the tokens are joined.
"""

from __future__ import annotations

import base64
import sys
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField

from riskatlas.llm.frames import add_text_columns
from riskatlas.llm.text_arrays import EXACT_BYTES, span_hashes

KNOWN_PIECES = 1_000_000
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_encoders: dict[int, "PieceEncoder"] = {}
_kinds: list[np.ndarray] = []


def _character_kinds() -> np.ndarray:
    """White space, letter, number or other, for every code point."""
    if not _kinds:
        of = {"L": _LETTER, "N": _NUMBER}
        kinds = np.fromiter((of.get(unicodedata.category(chr(c))[0], _OTHER)
                             for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
        kinds[_WHITE_SPACE] = _SPACE
        _kinds.append(kinds)
    return _kinds[0]


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def piece_starts(codes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """First characters of the pieces that are encoded on their own.

    A piece is a run of letters, of numbers or of other signs, with one space
    before it; an English contraction ('s, 't, 're, 've, 'm, 'll, 'd); or white
    space that no such run takes.  ``edges`` are the starts of the texts.
    """
    n = len(codes)
    if n == 0:
        return np.zeros(0, np.int64)
    kinds = _character_kinds()[codes]
    text_start = np.zeros(n + 1, bool)
    text_start[edges] = True
    text_start[n] = True
    run_start = text_start[:n].copy()
    run_start[1:] |= kinds[1:] != kinds[:-1]
    space = kinds == _SPACE
    starts = run_start.copy()
    # The last white space before a run stands alone, or joins the run if it is a space.
    joins = np.flatnonzero(run_start[1:] & ~text_start[1:n] & ~space[1:] & space[:-1])
    starts[joins] = True
    starts[joins[codes[joins] == 0x20] + 1] = False
    marks = np.flatnonzero(starts & (codes == 0x27))
    marks = marks[marks + 1 < n]
    marks = marks[(kinds[marks + 1] == _LETTER) & ~text_start[marks + 1]]
    if len(marks):
        one = codes[marks + 1]
        two = np.where(marks + 2 < n, codes[np.minimum(marks + 2, n - 1)], 0)
        two = np.where(text_start[np.minimum(marks + 2, n)], 0, two)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(marks), bool)
        for pair in ("re", "ve", "ll"):
            long |= (one == ord(pair[0])) & (two == ord(pair[1]))
        taken = marks[short | long]
        after = taken + np.where(short, 2, 3)[short | long]
        starts[taken + 1] = False
        inside = after[after < n]
        starts[inside[kinds[inside] == _LETTER]] = True
    return np.flatnonzero(starts)


class PieceEncoder:
    """Encodes and decodes batches of texts with one vocabulary."""

    def __init__(self, rank_lines: bytes):
        from tokenizers import models

        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, rank_lines.splitlines()) if token}
        self._characters = {b: c for b, c in byte_characters().items()}
        shown = {token: self._show(token) for token in ranks}
        merges = [(shown[token[:i]], shown[token[i:]])
                  for token in sorted(ranks, key=ranks.get)
                  for i in range(len(token) - 1, 0, -1)
                  if token[:i] in ranks and token[i:] in ranks]
        self._model = models.BPE(vocab={shown[t]: r for t, r in ranks.items()}, merges=merges,
                                 ignore_merges=True, cache_capacity=0)
        by_id = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            by_id[rank] = token
        self.token_sizes = np.array([len(t) for t in by_id], np.int64)
        self._token_starts = np.concatenate([[0], np.cumsum(self.token_sizes)[:-1]])
        self._token_bytes = np.frombuffer(b"".join(by_id), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._first = np.zeros(0, np.int64)
        self._count = np.zeros(0, np.int64)
        self._pool = np.zeros(0, np.uint32)

    def _show(self, token: bytes) -> str:
        return token.decode("latin-1").translate(self._characters)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts, ends) -> None:
        """Encode pieces that were not met before."""
        ids, counts = [], []
        raw = data.tobytes()
        for start, end in zip(starts.tolist(), ends.tolist()):
            tokens = self._model.tokenize(self._show(raw[start:end]))
            counts.append(len(tokens))
            ids.extend([t.id for t in tokens])
        counts = np.array(counts, np.int64)
        first = len(self._pool) + np.cumsum(counts) - counts
        self._pool = np.concatenate([self._pool, np.array(ids, np.uint32)])
        known = np.concatenate([self._known, hashes])
        order = np.argsort(known, kind="stable")
        self._known = known[order]
        self._first = np.concatenate([self._first, first])[order]
        self._count = np.concatenate([self._count, counts])[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text's ids begin."""
        codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        places = np.flatnonzero((data & 0xC0) != 0x80)
        edges = np.searchsorted(places, offsets[:-1][offsets[:-1] < len(data)])
        starts = places[piece_starts(codes, edges)]
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        hashes = span_hashes(data, starts, ends, EXACT_BYTES)
        distinct, example, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._known) > KNOWN_PIECES:
            self._forget()
        at = np.searchsorted(self._known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self._known)
        new[inside] = self._known[at[inside]] != distinct[inside]
        if new.any():
            self._learn(data, distinct[new], starts[example[new]], ends[example[new]])
            at = np.searchsorted(self._known, distinct)
        first, count = self._first[at][back], self._count[at][back]
        ids = self._pool[_spread(first, count)]
        sums = np.concatenate([[0], np.cumsum(count)])
        return ids, sums[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens' bytes in a row, and the end of each token in them."""
        sizes = self.token_sizes[ids]
        return self._token_bytes[_spread(self._token_starts[ids], sizes)], np.cumsum(sizes)


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (count[0] numbers), then the same for the others."""
    ends = np.cumsum(count)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(first - (ends - count), count) + np.arange(total)


def load_ranks(spark: SparkSession, rank_file: str) -> Broadcast:
    """Read a rank file (a few hundred KB) once and share it with all workers."""
    with open(rank_file, "rb") as lines:
        return spark.sparkContext.broadcast(lines.read())


def encoder_of(ranks: Broadcast) -> PieceEncoder:
    """The worker's encoder for a shared rank file, built once per process."""
    key = hash(ranks.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(ranks.value)
    return _encoders[key]


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary per text from values in a row."""
    width = values.dtype.itemsize
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * width).astype(np.int32)), pa.py_buffer(values)])


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text",
                 keep: list[str] | None = None, decoded: bool = False,
                 offsets: bool = False) -> DataFrame:
    """Encode whole texts; null and empty texts have no tokens.

    Adds ``token_ids`` (binary, little-endian unsigned 32-bit ids, the usual
    layout of training shards) and ``n_tokens``.  With ``decoded``, also
    ``decoded`` (binary), the bytes that the ids stand for.  With ``offsets``,
    also ``token_starts``: the character in which each token begins; tokens
    that share a character share its number.  Rows, repeated ones too, keep
    their other columns (those in ``keep``, if given).
    """
    ranks = load_ranks(docs.sparkSession, rank_file)
    fields = [StructField("token_ids", BinaryType()), StructField("n_tokens", LongType())]
    fields += [StructField("decoded", BinaryType())] if decoded else []
    fields += [StructField("token_starts", ArrayType(IntegerType()))] if offsets else []

    def compute(data: np.ndarray, edges: np.ndarray) -> list[pa.Array]:
        encoder = encoder_of(ranks)
        ids, bounds = encoder.encode(data, edges)
        out = [_packed(ids.astype("<u4"), bounds), pa.array(np.diff(bounds))]
        if decoded or offsets:
            raw, ends = encoder.decode(ids)
            at = np.concatenate([[0], ends])[bounds]
            if decoded:
                out.append(_packed(raw, at))
            if offsets:
                character = np.cumsum((raw & 0xC0) != 0x80) - 1
                firsts = character[ends - encoder.token_sizes[ids]]
                before = np.repeat(np.append(character, 0)[at[:-1]], np.diff(bounds))
                out.append(pa.ListArray.from_arrays(bounds.astype(np.int32),
                                                    (firsts - before).astype(np.int32)))
        return out

    return add_text_columns(docs, text, fields, compute, keep)


def decode_tokens(frame: DataFrame, rank_file: str, token_ids: str = "token_ids",
                  keep: list[str] | None = None) -> DataFrame:
    """Turn packed token ids into ``decoded`` text; null ids give empty text."""
    ranks = load_ranks(frame.sparkSession, rank_file)

    def compute(data: np.ndarray, edges: np.ndarray) -> list[pa.Array]:
        ids = np.frombuffer(data.tobytes(), "<u4")
        raw, ends = encoder_of(ranks).decode(ids)
        return [_packed(raw, np.concatenate([[0], ends])[edges // 4])]

    frame = add_text_columns(frame, token_ids, [StructField("decoded", BinaryType())],
                             compute, keep)
    return frame.withColumn("decoded", F.decode("decoded", "UTF-8"))


def count_tokens(docs: DataFrame, rank_file: str, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of each whole text (null and empty: 0)."""
    ranks = load_ranks(docs.sparkSession, rank_file)

    def compute(data: np.ndarray, edges: np.ndarray) -> list[pa.Array]:
        return [pa.array(np.diff(encoder_of(ranks).encode(data, edges)[1]))]

    return add_text_columns(docs, text, [StructField("n_tokens", LongType())], compute, keep)
