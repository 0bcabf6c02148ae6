"""Keep token totals by source, language and tokenizer version up to date with signed changes.

A batch of changes is one folder of a ledger: an entry per changed document,
and their sums per group.  A revised document takes back its former count and
adds the new one.  A batch is written aside and moved into place in one step, so
a stopped job leaves nothing behind and a repeated one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.llm.byte_bpe import count_tokens
from riskatlas.sources.workspace import fresh_dir, path_exists, replace_path

GROUP = ["source", "lang", "tokenizer"]
_ENTRY = ("doc_id long, source string, lang string, tokenizer string, documents long, tokens long")
_TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


class TokenLedger:
    """Token totals in a folder that all machines can reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder.rstrip("/")

    def _read(self, part: str, schema: str) -> DataFrame:
        if not path_exists(self._spark, self._folder):
            return self._spark.createDataFrame([], schema)
        return (self._spark.read.schema(schema).option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.parquet").parquet(f"{self._folder}/*/{part}"))

    def apply(self, batch: str, changes: DataFrame, rank_file: str, tokenizer: str) -> bool:
        """Add a batch of changed documents; returns whether it was new.

        ``changes`` has ``doc_id``, ``text``, ``source``, ``lang`` and
        ``deleted``; other columns are ignored.  A document that the ledger
        knows under this tokenizer version is replaced, or removed if deleted;
        deleting an unknown one changes nothing.  Null and empty texts count as
        documents without tokens.  Rows without an id are left out; of several
        rows with one id, the one with the most tokens counts, and any row that
        is not deleted before deleted ones.  ``batch`` names a folder.
        """
        target = f"{self._folder}/{batch}"
        if path_exists(self._spark, target):
            return False
        counted = count_tokens(changes.where("doc_id is not null"), rank_file, "text",
                               ["doc_id", "source", "lang", "deleted"])
        new = (counted.groupBy("doc_id").agg(F.max_by(
            F.struct("source", "lang", "n_tokens", "deleted"),
            F.struct(~F.coalesce("deleted", F.lit(False)), "n_tokens", "source", "lang")).alias("new"))
            .select("doc_id", "new.*"))
        known = (self._read("entries", _ENTRY).where(F.col("tokenizer") == tokenizer)
                 .groupBy("doc_id", "source", "lang")
                 .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                 .where("documents != 0"))
        taken = known.join(new.select("doc_id"), "doc_id").select(
            "doc_id", "source", "lang", (-F.col("documents")).alias("documents"),
            (-F.col("tokens")).alias("tokens"))
        added = new.where("not coalesce(deleted, false)").select(
            "doc_id", "source", "lang", F.lit(1).cast("long").alias("documents"),
            F.col("n_tokens").alias("tokens"))
        aside = fresh_dir(self._spark, "token-batches")
        entries = taken.unionByName(added).withColumn("tokenizer", F.lit(tokenizer))
        entries.write.parquet(f"{aside}/entries")
        (self._spark.read.parquet(f"{aside}/entries").groupBy(*GROUP)
         .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
         .write.parquet(f"{aside}/totals"))
        replace_path(self._spark, aside, target)
        return True

    def totals(self) -> DataFrame:
        """``documents`` and ``tokens`` per source, language and tokenizer version."""
        return (self._read("totals", _TOTALS).groupBy(*GROUP)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents != 0"))
