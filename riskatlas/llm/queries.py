"""Jobs that apply the operators of this package to whole tables.

Each takes the session and the folder of the Parquet tables.  Rank files are
looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.llm.byte_bpe import encode_texts
from riskatlas.llm.decontaminate import hit_words, mark_items
from riskatlas.llm.inner_products import top_inner_products
from riskatlas.llm.lines import repeated_lines
from riskatlas.llm.personal_data import find_personal_data
from riskatlas.llm.secrets import find_secrets
from riskatlas.llm.shingle_join import shingle_groups
from riskatlas.llm.text_spans import span_text
from riskatlas.llm.token_files import read_token_files, write_token_files
from riskatlas.llm.toxicity import ToxicWords, learn_toxic_words, score_toxicity
from riskatlas.sources.workspace import fresh_dir

RANKS = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
#: A score from which a document counts as toxic.
TOXIC_SCORE = 0.3


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def repeated_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of each document that repeat an earlier line, exactly or nearly, and each line's group."""
    return repeated_lines(_documents(spark, sf_dir))


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items these are from."""
    marked = hit_words(mark_items(_documents(spark, sf_dir),
                                  spark.read.parquet(f"{sf_dir}/benchmark.parquet"),
                                  keep=["doc_id"]))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(names, 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in each document: counts and places."""
    found = find_secrets(_documents(spark, sf_dir).select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *(_count("secrets", kind) for kind in ("assign", "access", "hex")),
                        F.sha2(span_text(known), 256).alias("base_sha256"),
                        span_text(F.col("secrets")).alias("spans"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data and revealing terms in each document: counts and places."""
    found = find_personal_data(_documents(spark, sf_dir).select("doc_id", "text"))
    entities = F.filter("personal", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id", *(_count("personal", kind) for kind in ("email", "ip", "card", "phone")),
        F.sha2(span_text(entities), 256).alias("base_sha256"),
        span_text(F.col("personal")).alias("spans"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to, as digests."""
    encoded = encode_texts(_documents(spark, sf_dir), rank_file(), keep=["doc_id"], decoded=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents as flat binary files and tell where each one lies."""
    folder = fresh_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    write_token_files(_documents(spark, sf_dir), folder, tokenizer)
    return read_token_files(spark, folder, tokenizer)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 percent or more."""
    return shingle_groups(_documents(spark, sf_dir), size=4, percent=85)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth vector."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))


def held_out() -> Column:
    """Whether a document's label is kept for measuring: a quarter, by a hash of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxic_words(spark: SparkSession, docs: DataFrame, sf_dir: str) -> ToxicWords:
    """The toxicity model of a corpus, learnt without the labels that are held out."""
    return learn_toxic_words(
        docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document."""
    docs = _documents(spark, sf_dir)
    scored = score_toxicity(docs, toxic_words(spark, docs, sf_dir), keep=["doc_id"])
    return scored.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
