"""The corpus pipeline from end to end, on made-up documents."""

from __future__ import annotations

import os
import random
import re

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices("abdeghilmnorstu", k=rng.randint(3, 9))) for _ in range(count))


@pytest.mark.parametrize("labelled", [True, False])
def test_pipeline_keeps_what_is_clean_and_single(spark, tmp_path, labelled):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(7)
    clean = {i: words(rng, 80) for i in range(40)}
    passage = words(rng, 14)
    texts = list(clean.items())
    # Short lines hide the copies from line dedup.
    texts += [(100 + i, re.sub(r"((?:\S+ ){7}\S+) ", r"\1\n", clean[i])) for i in range(3)]
    texts += [(200, f"{words(rng, 30)} {passage} {words(rng, 30)}"), (None, words(rng, 60)), (300, None)]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], COLUMNS).write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    labels = [(i, 1, 0) for i in range(40)] if labelled else []
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(map(str, [*clean, None, 300]))
    assert {r.doc_id: r.text for r in found if r.doc_id in clean} == clean
    assert all((r.n_tokens > 0) == bool(r.text) for r in found)


def test_similar_documents_are_dropped_by_row(spark):
    rng = random.Random(8)
    one, two = words(rng, 60), words(rng, 60)
    docs = spark.createDataFrame([(1, one), (1, one), (1, two), (None, one), (2, two), (3, None), (3, None)],
                                 "doc_id long, text string")
    kept = corpus_pipeline.drop_similar(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == sorted([(1, one), (1, two), (3, ""), (3, "")])
