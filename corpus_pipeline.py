"""Prepare the documents for training: five stages, each over all that the last one kept.

Every stage is written as Parquet and read again, so a stage that fails is run
again from stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.llm.byte_bpe import encode_texts
from riskatlas.llm.decontaminate import clean_documents
from riskatlas.llm.lines import drop_repeated_lines
from riskatlas.llm.queries import TOXIC_SCORE, rank_file, toxic_words
from riskatlas.llm.shingle_join import shingle_groups
from riskatlas.llm.toxicity import score_toxicity
from riskatlas.sources.workspace import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    words = toxic_words(spark, docs, sf_dir)
    return score_toxicity(docs, words).where(F.col("score") < TOXIC_SCORE).select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line once, whether it is repeated exactly or nearly."""
    return drop_repeated_lines(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones: that with the smallest id.

    Rows are told apart by number, so repeated ids and missing ones do no harm.
    """
    rows = cut_lineage(docs.withColumn("row_number", F.monotonically_increasing_id()))
    groups = shingle_groups(rows.select(F.col("row_number").alias("doc_id"), "text"), size=5, percent=80)
    own = groups.select(F.col("doc_id").alias("row_number"), "component_id").join(
        rows.select("row_number", "doc_id"), "row_number")
    kept = own.groupBy("component_id").agg(F.min(F.struct(
        F.col("doc_id").isNull(), "doc_id", "row_number")).alias("first")).select("first.row_number")
    return rows.join(kept, "row_number", "left_semi").select(*docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    return clean_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def add_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text and their number."""
    return encode_texts(docs, rank_file())


STAGES = [("toxicity", drop_toxic), ("line_dedup", drop_lines), ("similar_documents", drop_similar),
          ("decontamination", drop_benchmark), ("tokens", add_tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
