"""Token files, periodic runs and conversation prefixes against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from riskatlas.llm import prefix_trie
from riskatlas.llm.prefix_trie import prefix_tree, turn_sequences
from riskatlas.llm.token_files import read_token_files, write_token_files
from riskatlas.llm.word_runs import collapse_runs, periodic_runs

DOC = "doc_id long, text string, ids string, runs int"


@pytest.fixture(scope="module")
def tokenizer() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_token_files_hold_what_the_library_encodes(spark, tokenizer, tmp_path):
    from tokenizers import Tokenizer
    rng = random.Random(4)
    signs = "aZé ß\n\t 's'll0٣½😀中 .,!"
    texts = ["", " ", "!!!", "<|endoftext|> is text", "word " * 40_000] + [
        "".join(rng.choices(signs, k=rng.randint(1, 80))) for _ in range(300)]
    rows = [(i * 7 - 100, text, "x", 1) for i, text in enumerate(texts)] + [
        (None, "no id", None, None), (5, None, "y", 2), (5, "equal ids", "y", 2), (5, "equal ids", "y", 2)]
    rng.shuffle(rows)
    folder = f"file:{tmp_path}/tokens"
    docs = spark.createDataFrame(rows, DOC).repartition(8)
    write_token_files(docs, folder, tokenizer)
    found = read_token_files(spark, folder, tokenizer).collect()

    own = Tokenizer.from_file(tokenizer)
    own.encode_special_tokens = True
    want = sorted((doc_id is not None, doc_id or 0, len(ids), zlib.crc32(np.array(ids, "<u4")))
                  for doc_id, text, _, _ in rows
                  for ids in [own.encode(text or "", add_special_tokens=False).ids + [0]])
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.n_tokens, r.ids_crc32)
                  for r in found) == want
    place = 0
    for row in sorted(found, key=lambda r: r.start):
        assert row.start == place
        place += row.n_tokens
    ids = [r.doc_id for r in sorted(found, key=lambda r: r.start)]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    size = sum(f.stat().st_size for f in (tmp_path / "tokens" / "part=0").glob("part-*"))
    assert size == 2 * place


def test_token_files_of_no_documents(spark, tokenizer, tmp_path):
    folder = f"file:{tmp_path}/none"
    write_token_files(spark.createDataFrame([], DOC), folder, tokenizer)
    assert read_token_files(spark, folder, tokenizer).collect() == []


def plain_runs(words: list, least: int, times: int) -> list[tuple[int, int, int]]:
    """Runs by comparing the words with themselves at every distance."""
    runs = []
    for period in range(1, len(words) // times + 1):
        at = period
        while at < len(words):
            start = at - period
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            length = at - start
            if length >= max(least, times * period) and not any(
                    words[start:start + length - d] == words[start + d:start + length]
                    for d in range(1, period)):
                runs.append((start, length, period))
            at += 1
    return sorted(runs)


def random_words(rng: random.Random) -> list[int]:
    words = rng.choices(range(rng.choice([1, 2, 3, 8])), k=rng.randint(0, 90))
    if words and rng.random() < 0.7:
        period, start = rng.randint(1, 12), rng.randrange(len(words))
        for i in range(start + period, len(words)):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("least,times", [(24, 3), (9, 3), (4, 2), (2, 2), (10, 4)])
def test_runs_equal_those_of_plain_comparison(least, times):
    rng = random.Random(least)
    for _ in range(300):
        words = random_words(rng)
        assert periodic_runs(words, least, times) == plain_runs(words, least, times)


def test_collapsed_texts(spark):
    rng = random.Random(9)
    texts = [None, "", " \n\t", "a " * 24, "A a " * 12, "x" * 50_000, "one two " * 30_000,
             "é\x0b中\r\n" * 20 + "end"]
    texts += [" ".join(f"w{w}" for w in random_words(rng)) for _ in range(200)]
    rows = [(i % 150, text, "x", 1) for i, text in enumerate(texts)]
    found = collapse_runs(spark.createDataFrame(rows, DOC).coalesce(1)).collect()
    assert len(found) == len(rows) and found[0].ids == "x"
    for (doc_id, text, _, _), row in zip(rows, found):
        words = (text or "").split()
        runs = plain_runs(words, 24, 3) if len(words) < 100 else [(0, len(words), 2)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (row.doc_id, [tuple(r) for r in row.runs]) == (doc_id, runs)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert collapse_runs(spark.createDataFrame([], DOC)).collect() == []


def plain_tree(rows: list[tuple]) -> list[tuple]:
    """All prefixes by counting them in a dictionary."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: tuple(t[2:] for t in sorted(v)) for c, v in turns.items()}
    members, children, leaves, saved = (defaultdict(kind) for kind in (list, int, int, int))
    for conv, sequence in turns.items():
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    return sorted(((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n],
                    saved[n], hashlib.sha256(",".join(
                        str(c) for c in sorted(m) if turns[c] == n).encode()).hexdigest())
                   for n, m in list(members.items())))


@pytest.mark.parametrize("tree_turns,listed", [(500_000, 2_000), (5, 2)])
def test_prefixes_equal_a_plain_count(spark, monkeypatch, tree_turns, listed):
    # Made-up chat turns; a third of the conversations are equal.
    monkeypatch.setattr(prefix_trie, "TREE_TURNS", tree_turns)
    monkeypatch.setattr(prefix_trie, "LISTED_IDS", listed)
    rng = random.Random(3)
    rows = [(None, 0, "user", "lost")]
    for conv in range(300):
        if conv % 3 == 0:
            rows += [(conv, 0, "user", "hello"), (conv, 1, "assistant", "yes?")]
            continue
        for turn in range(rng.randint(1, 6)):
            rows.append((conv, rng.choice([turn, turn, turn, None]),
                         rng.choice(["user", None]), rng.choice(["hello", "yes?", "é" * 9, "", None])))
    # Equal turn numbers would leave the order open.
    rows = list({(r[0], r[1]): r for r in rows}.values()) + [(3, 1, "assistant", "yes?")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = prefix_tree(turn_sequences(frame)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == plain_tree(rows)


def test_conversations_without_turns(spark):
    schema = "conv_id long, turns array<struct<turn_id: long, chars: int>>"
    assert prefix_tree(spark.createDataFrame([], schema)).collect() == []
    root, = prefix_tree(spark.createDataFrame([(9, []), (10, [])], schema)).collect()
    assert tuple(root) == (9, 0, None, 2, 0, 1, 0, hashlib.sha256(b"9,10").hexdigest())
