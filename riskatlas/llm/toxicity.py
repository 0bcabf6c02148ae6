"""Score texts for toxicity after undoing disguises such as "1d10t" or "s t u p i d".

Disguised words are read through a noisy channel: each sign of a suspicious
stretch stands for itself or for a letter it resembles, repeated letters and
the gaps of spaced-out words may be dropped, and a Viterbi search picks the
reading that a character language model of the whole corpus likes best.  The
restored text is scored by word beginnings that set labelled toxic texts apart;
beginnings also match inflected forms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from riskatlas.llm.frames import add_text_columns
from riskatlas.llm.text_arrays import (PLAIN_WORDS, SPACED_WORDS, byte_class, column_bytes,
                                       find_words, span_hashes, text_groups)

#: Letters that digits and signs are used for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
GAPS = " .-_*"
SWAP_COST, DROP_COST = 1.0, 0.5
#: Cost of dropping one of just two equal letters, which ordinary words have too.
PAIR_COST = 4.0
BEGINNINGS = (4, 5, 6, 8)
#: Labelled rows that the classifier is fitted on at most.
TRAINING_ROWS = 20_000

_SYMBOLS = 32
_DIGIT, _FOREIGN, _SIGN = 27, 28, 29
_symbol = np.full(256, _SIGN, np.int64)
_symbol[0x80:] = _FOREIGN
_symbol[ord("0"):ord("9") + 1] = _DIGIT
_symbol[[0x20, *range(0x09, 0x0E)]] = 0
for _first in ("a", "A"):
    _symbol[ord(_first):ord(_first) + 26] = np.arange(1, 27)
_letters = byte_class([(0x41, 0x5A), (0x61, 0x7A)])
_stand_ins = byte_class([(ord(c), ord(c)) for c in LOOKALIKES])
_gaps = byte_class([(ord(c), ord(c)) for c in GAPS])


def character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Costs (negative log probabilities) of a character after two others.

    Counts every text of the corpus; the table has a fixed size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SYMBOLS ** 3, np.int64)
        for batch in batches:
            data, offsets = column_bytes(batch.column(0))
            for low, high in text_groups(offsets):
                s = _symbol[data[offsets[low]:offsets[high]]]
                counts += np.bincount((s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:],
                                      minlength=len(counts))
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])],
                                         names=["cell", "n"])

    counts = np.zeros(_SYMBOLS ** 3)
    for row in (docs.select(text).mapInArrow(run, "cell long, n long")
                .groupBy("cell").agg(F.sum("n").alias("n")).collect()):
        counts[row.cell] = row.n
    counts = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    pairs = counts.sum(axis=0) + 0.1
    after_one = pairs / pairs.sum(axis=1, keepdims=True)
    chance = (counts + 5 * after_one) / (counts.sum(axis=2, keepdims=True) + 5)
    return -np.log(chance)


def read_disguised(token: str, costs: np.ndarray) -> str:
    """The likeliest reading of a disguised stretch of text."""
    best = {(0, 0): (0.0, None)}
    last = len(token) - 1
    for i, sign in enumerate(token):
        options = [(sign, 0.0)] + [(c, SWAP_COST) for c in LOOKALIKES.get(sign, "")]
        repeats = i > 0 and sign.isalpha() and sign.lower() == token[i - 1].lower()
        pair = repeats and sign.lower() not in (token[i - 2:i - 1].lower(), token[i + 1:i + 2].lower())
        drop = PAIR_COST if pair else DROP_COST
        lone = (sign in GAPS and 0 < i < last and (i < 2 or token[i - 2] in GAPS)
                and (i + 2 > last or token[i + 2] in GAPS))
        reached = {}
        for (one, two), (cost, path) in best.items():
            if repeats or lone:
                if (one, two) not in reached or reached[one, two][0] > cost + drop:
                    reached[one, two] = cost + drop, path
            for letter, extra in options:
                symbol = int(_symbol[ord(letter)]) if letter < "\x80" else _FOREIGN
                total = cost + extra + costs[one, two, symbol]
                if (two, symbol) not in reached or reached[two, symbol][0] > total:
                    reached[two, symbol] = total, (path, letter)
        best = reached
    path = min(((cost + costs[one, two, 0], i) for i, ((one, two), (cost, _))
                in enumerate(best.items())))[1]
    path, letters = list(best.values())[path][1], []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


def _suspicious(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of words with look-alikes or repeated letters, and of spaced-out words."""
    n = len(data)
    letter = _letters[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:], after[:-1] = _gaps[data[:-1]], _gaps[data[1:]]
    alone = (letter | _stand_ins[data]) & (before | edge[:-1]) & (after | edge[1:])
    two_on = np.zeros(n, bool)
    two_on[:-2] = alone[:-2] & alone[2:] & ~edge[1:n - 1] & ~edge[2:n]
    marks = np.zeros(n + 1, np.int64)
    hops = np.flatnonzero(two_on)
    hops = hops[two_on[np.minimum(hops + 2, n - 1)] | two_on[np.maximum(hops - 2, 0)]]
    np.add.at(marks, hops, 1)
    np.add.at(marks, hops + 3, -1)

    starts, ends, _, _ = find_words(data, offsets, SPACED_WORDS)
    near_letter = np.zeros(n, bool)
    near_letter[:-1] = _stand_ins[data[:-1]] & letter[1:]
    near_letter[1:] |= _stand_ins[data[1:]] & letter[:-1]
    double = np.zeros(n, bool)
    double[1:] = letter[1:] & letter[:-1] & ((data[1:] | 0x20) == (data[:-1] | 0x20))
    flags = np.concatenate([[0], np.cumsum(near_letter | double)])
    odd = flags[ends] > flags[starts]
    np.add.at(marks, starts[odd], 1)
    np.add.at(marks, ends[odd], -1)
    inside = np.concatenate([[False], np.cumsum(marks)[:n] > 0, [False]])
    cuts = inside[1:] != inside[:-1]
    cuts[offsets[(offsets > 0) & (offsets < n)]] |= inside[offsets[(offsets > 0) & (offsets < n)]]
    at = np.flatnonzero(cuts)
    spans = [(a, b) for a, b in zip(at[:-1], at[1:]) if inside[a + 1]]
    return np.array([a for a, _ in spans], np.int64), np.array([b for _, b in spans], np.int64)


def restore(data: np.ndarray, offsets: np.ndarray, costs: np.ndarray,
            known: dict[bytes, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts (bytes and offsets) with disguised words replaced by their likeliest reading."""
    if len(data) < 3:
        return data, offsets
    starts, ends = _suspicious(data, offsets)
    raw, parts, done = data.tobytes(), [], 0
    longer = np.zeros(len(starts) + 1, np.int64)
    for i, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
        token = raw[start:end]
        if token not in known:
            if len(known) > 100_000:
                known.clear()
            known[token] = read_disguised(token.decode(), costs).encode()
        parts += [raw[done:start], known[token]]
        longer[i + 1] = longer[i] + len(known[token]) - len(token)
        done = end
    parts.append(raw[done:])
    return (np.frombuffer(b"".join(parts), np.uint8),
            offsets + longer[np.searchsorted(ends, offsets, side="right")])


def _beginnings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word's first letters (words x lengths), and the texts' word bounds."""
    starts, ends, _, bounds = find_words(data, offsets, PLAIN_WORDS)
    return np.stack([span_hashes(data, starts, np.minimum(ends, starts + size))
                     for size in BEGINNINGS], axis=1), bounds


def _count_beginnings(labelled: DataFrame, costs) -> DataFrame:
    """In how many toxic and other texts each word beginning occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for low, high in text_groups(offsets):
                hashes, bounds = _beginnings(*restore(
                    data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low],
                    costs.value, known))
                sets = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
                mark = np.repeat(toxic[low:high], [len(s) for s in sets])
                values, back = np.unique(np.concatenate(sets), return_inverse=True)
                bad = np.bincount(back, mark, len(values)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.view(np.int64)), pa.array(bad),
                     pa.array(np.bincount(back, minlength=len(values)) - bad)],
                    names=["beginning", "bad", "good"])

    return (labelled.select("text", "toxic")
            .mapInArrow(run, "beginning long, bad long, good long")
            .groupBy("beginning").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))


class ToxicWords:
    """Weights of word beginnings, and the curve from a text's evidence to its score."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, costs: np.ndarray):
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.weights = np.append(weights[order], 0.0)
        self.costs = costs
        self.curve = np.zeros(3)
        self._known: dict[bytes, bytes] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}}

    def restore(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return restore(data, offsets, self.costs, self._known)

    def evidence(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text: the strongest word's weight, and that of all words, damped."""
        hashes, bounds = _beginnings(*self.restore(data, offsets))
        at = np.searchsorted(self.hashes[:-1], hashes)
        word = np.where(self.hashes[at] == hashes, self.weights[at], 0.0).max(axis=1, initial=0.0)
        texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        strongest = np.zeros(len(bounds) - 1)
        np.maximum.at(strongest, texts, word)
        total = np.bincount(texts, word, len(bounds) - 1)
        return np.stack([strongest, np.log1p(total)], axis=1)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.curve[0] + evidence @ self.curve[1:])))

    def fit_curve(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression with a small ridge, by Newton steps.

        Without toxic examples no text counts as toxic.
        """
        if not toxic.any():
            self.curve = np.array([-30.0, 0.0, 0.0])
            return
        x = np.column_stack([np.ones(len(evidence)), evidence])
        ridge = np.diag([1e-3, 0.1, 0.1])
        for _ in range(25):
            p = self.score(evidence)
            slope = x.T @ (toxic - p) - ridge @ self.curve
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
            self.curve = np.clip(self.curve + np.clip(step, -2, 2), -30, 30)


def learn_toxic_words(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicWords:
    """Fit the character model on all of ``docs`` and the classifier on labelled ones.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1).  Of more than ``rows`` labelled rows, those with the
    smallest hashes of their ids are taken.  A beginning's weight is the lower
    end of its log odds ratio's interval, so rare ones prove little.
    """
    costs = character_model(docs)
    shared = docs.sparkSession.sparkContext.broadcast(costs)
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    size = {r.toxic: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    odds = (F.log(bad / (size.get(1.0, 0) + 1)) - F.log(good / (size.get(0.0, 0) + 1))
            - 2 * F.sqrt(1 / bad + 1 / good))
    found = (_count_beginnings(labelled, shared).where("bad > 1").withColumn("weight", odds)
             .where("weight > 0").select("beginning", "weight").toPandas())
    words = ToxicWords(found["beginning"].to_numpy(np.int64).view(np.uint64),
                       found["weight"].to_numpy(float), costs)
    model = docs.sparkSession.sparkContext.broadcast(words)

    def weigh(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        return [pa.array(column) for column in model.value.evidence(data, offsets).T]

    told = add_text_columns(labelled, "text", [StructField("strongest", DoubleType()),
                                               StructField("total", DoubleType())],
                            weigh, keep=["toxic"]).toPandas()
    words.fit_curve(told[["strongest", "total"]].to_numpy(float), told["toxic"].to_numpy(float))
    return words


def score_toxicity(docs: DataFrame, words: ToxicWords, text: str = "text",
                   keep: list[str] | None = None, restored: bool = False) -> DataFrame:
    """Add ``score`` (0 to 1) and, if wanted, the ``restored`` text that was scored.

    Null and empty texts get the score of a text without any toxic word.  Rows
    keep their other columns (those in ``keep``, if given).
    """
    model = docs.sparkSession.sparkContext.broadcast(words)
    fields = [StructField("score", DoubleType())]
    fields += [StructField("restored", StringType())] if restored else []

    def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        words = model.value
        out = [pa.array(words.score(words.evidence(data, offsets)))]
        if restored:
            clear, edges = words.restore(data, offsets)
            out.append(pa.Array.from_buffers(pa.string(), len(edges) - 1, [
                None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(clear)]))
        return out

    return add_text_columns(docs, text, fields, compute, keep)
