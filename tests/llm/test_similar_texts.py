"""Line dedup, the shingle join, components and benchmark marks against brute force."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskatlas.llm import bucket_search
from riskatlas.llm.components import connected_components
from riskatlas.llm.decontaminate import clean_documents, hit_words, mark_items
from riskatlas.llm.lines import drop_repeated_lines, repeated_lines, shingle_sets
from riskatlas.llm.set_links import digest_column, parity_bits
from riskatlas.llm.shingle_join import shingle_groups

DOC = "doc_id long, text string"


def smallest_reachable(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def made_up_texts() -> list[str | None]:
    """Random word salad with copies that differ in more and more words."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=4)) for _ in range(300)]
    texts = [None, "", " \n\t ", "one", "One", "two words", "a b c", "A b c", "x " * 5000]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(20, 120))
        for changes in (0, 0, 1, 2, 3, 5, 9):
            copy = list(base)
            for place in rng.sample(range(len(copy)), changes):
                copy[place] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts


def test_components_match_brute_force(spark):
    rng = random.Random(5)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    sound = [(a, b) for a, b in links if a is not None]
    want = smallest_reachable({n for link in sound for n in link}, sound)
    assert got == {n: c for n, c in want.items() if n != c}


def shingles(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_shingle_groups_match_brute_force(spark, size, percent):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), DOC).withColumn("node", F.lit("clash"))
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in shingle_groups(docs, size=size, percent=percent).collect()}
    sets = [shingles(t, size) for t in texts]
    links = [(i, j) for i, j in itertools.combinations(range(len(sets)), 2) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    want = smallest_reachable(range(len(texts)), links)
    assert len(links) > 20
    assert got == {i: (len(sets[i]), want[i]) for i in range(len(texts))}


def test_shingle_groups_keep_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (2, None)]
    got = sorted(map(tuple, shingle_groups(spark.createDataFrame(rows, DOC)).collect()), key=str)
    assert got == sorted([(1, 2, 1), (1, 2, 1), (None, 2, 1), (2, 0, 2)], key=str)
    assert shingle_groups(spark.createDataFrame([], DOC)).collect() == []


def test_line_groups_match_brute_force(spark):
    rng = random.Random(11)
    lines = []
    for _ in range(40):
        base = "".join(rng.choices("abcde fg", k=rng.randint(60, 160)))
        for changes in (0, 1, 1, 2, 3):
            line = list(base)
            for place in rng.sample(range(len(line)), changes):
                line[place] = rng.choice("xyz")
            lines.append("".join(line) + "!")
    rng.shuffle(lines)
    sets = [{line[i:i + 7] for i in range(len(line) - 6)} for line in lines]
    links = [(i, j) for i, j in itertools.combinations(range(len(lines)), 2)
             if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = smallest_reachable(range(len(lines)), links)
    found = {r.doc_id: r.repeated for r in repeated_lines(
        spark.createDataFrame(list(enumerate(lines)), DOC)).collect()}
    repeated = {i for i in want if want[i] != i}
    caught = {i for i, places in found.items() if places}
    assert len(repeated) > 50 and caught <= repeated
    assert len(caught) >= 0.95 * len(repeated)


def test_bucket_search_finds_all_links_between_components(spark, monkeypatch):
    """Sets of one bucket in several blocks, some of them grouped already."""
    monkeypatch.setattr(bucket_search, "BLOCK_BYTES", 7 * 700 * 8)
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 900, dtype=np.uint64)
    sets = [np.unique(base[rng.random(900) < share]) for share in (0.95, 0.9, 0.8, 0.6) for _ in range(10)]
    group = [i % 3 if i < 10 else i for i in range(len(sets))]
    entries = spark.createDataFrame([(b, i, group[i], group[i] != 0) for b in (1, 2) for i in range(len(sets))],
                                    "bucket long, node long, component long, stray boolean")
    texts = spark.createDataFrame([(i, s.tobytes(), s.nbytes) for i, s in enumerate(sets)],
                                  "node long, line binary, bytes int")
    links = {(i, j) for i, j in itertools.combinations(range(len(sets)), 2) if group[i] != group[j]
             and 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}
    found = {(min(r), max(r)) for r in bucket_search.links_in_buckets(
        entries, texts, lambda data, offsets: (data.view(np.uint64), offsets // 8), 80).collect()}
    known = list(enumerate(group))
    assert len(links) > 50 and found <= links and len(found) < len(links)
    assert smallest_reachable(range(len(sets)), known + list(found)) == smallest_reachable(
        range(len(sets)), known + list(links))


def test_near_copies_of_a_line_are_found(spark):
    rng = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyz "
    lines = ["".join(rng.choices(letters, k=120)) for _ in range(60)]
    near = [line[:60] + "#" + line[61:] for line in lines]
    rows = [(1, "\n".join(lines)), (2, "\n".join(near)), (3, lines[0] + "\n\n" + "new line here"),
            (4, None), (5, ""), (6, " \n ")]
    got = {r.doc_id: (r.n_lines, r.repeated)
           for r in repeated_lines(spark.createDataFrame(rows, DOC)).collect()}
    assert got == {1: (60, []), 2: (60, list(range(60))), 3: (2, [0]), 4: (0, []), 5: (0, []), 6: (0, [])}


def test_dropping_lines_keeps_first_ones_and_other_columns(spark):
    rows = [(1, "same\nown one"), (2, "Same\nother text"), (3, "same\nsame"), (3, None), (4, ""),
            (5, "own one\n\nlast")]
    docs = spark.createDataFrame(rows, DOC).withColumn("repeated", F.lit(9))
    got = sorted(map(tuple, drop_repeated_lines(docs).collect()), key=str)
    assert got == sorted([(1, "same\nown one", 9), (2, "other text", 9), (3, None, 9), (4, "", 9),
                          (5, "\nlast", 9)], key=str)
    assert drop_repeated_lines(docs.limit(0)).collect() == []


def benchmark_words(text: str | None) -> list[str]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def test_benchmark_marks_match_brute_force(spark):
    rng = random.Random(2)
    words = ["w%d" % i for i in range(40)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 10, 11, 25])))) for i in range(12)]
    items += [(20, None), (21, " .. "), (3, items[3][1]), (None, "nameless item"), (22, "É été, x")]
    texts = [None, "", "é ÉTÉ", "É-été X!", "nameless, ITEM"]
    for _ in range(40):
        parts = [" ".join(rng.choices(words, k=5)), rng.choice(items[:12])[1],
                 " ".join(rng.choices(words, k=5))]
        texts.append(rng.choice([" ", ", "]).join(parts))
    marked = hit_words(mark_items(
        spark.createDataFrame(list(enumerate(texts)), DOC).withColumn("items", F.lit(1)),
        spark.createDataFrame(items, "item_id long, text string")))
    for row in marked.collect():
        own, hit, found = benchmark_words(texts[row.doc_id]), set(), set()
        for item, text in items:
            target = benchmark_words(text)
            size = min(len(target), 10)
            for first in range(len(target) - size + 1 if target else 0):
                for at in range(len(own) - size + 1):
                    if own[at:at + size] == target[first:first + size]:
                        hit |= set(range(at, at + size))
                        found |= {item} - {None}
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(found))


def test_clean_documents_pass(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "an exact item"), (3, None)], DOC)
    items = spark.createDataFrame([(1, "Exact item")], "item_id long, text string")
    assert sorted(r.doc_id for r in clean_documents(docs, items).collect()) == [1, 3]
    assert clean_documents(docs, items.limit(0)).count() == 3


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_blocks_of_a_bucket_give_no_more_links_than_lines(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(bucket_search, "BLOCK_BYTES", block_bytes)
    rng = random.Random(11)
    lines = []
    for size in (40, 12, 3):
        base = "".join(rng.choices("abcdefgh ", k=150))
        lines += [base[:i] + "#" + base[i + 1:] for i in range(10, 10 + size)]
    entries = spark.createDataFrame([(1, i, i, True) for i in range(len(lines))],
                                    "bucket long, node long, component long, stray boolean")
    texts = spark.createDataFrame([(i, line, len(line)) for i, line in enumerate(lines)],
                                  "node long, line string, bytes int")
    links = bucket_search.links_in_buckets(entries, texts, shingle_sets, 80).collect()
    want = [0] * 40 + [40] * 12 + [52] * 3
    assert smallest_reachable(range(len(lines)), [tuple(link) for link in links]) == dict(enumerate(want))
    if block_bytes > 700:
        assert len(links) == len(lines) - 3


def test_digests_of_many_sets_equal_single_ones():
    rng = np.random.default_rng(3)
    sets = [rng.integers(0, 2**63, n, dtype=np.uint64) for n in (0, 1, 64, 65, 128, 129, 1000, 0)]
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    assert digest_column(np.concatenate(sets), bounds).to_pylist() == [parity_bits(s) for s in sets]
