"""Running micro-batch jobs that survive restarts.

Deliveries land as Parquet files in a folder.  A job reads them as a stream
(``maxFilesPerTrigger`` files per micro-batch), processes everything that
has arrived and stops (``availableNow``); its checkpoint folder records
progress, so the next run continues with the files it has not seen.

``foreachBatch`` handlers may be called again for a batch after a failure.
``BatchLog`` makes them safe: results of each step are saved per batch id
and reused on a replay, and a batch marked done is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskatlas.sources.schemas import CHILDREN
from riskatlas.sources.workspace import path_exists, touch


def children_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Child-record deliveries as a stream; without ``files_per_batch``, all that landed at once."""
    reader = spark.readStream.schema(CHILDREN)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def run_available(stream: DataFrame, checkpoint_dir: str,
                  handler: Callable[[DataFrame, int], None]) -> None:
    """Process every delivery that has arrived, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


class BatchLog:
    """Per-batch saved results and done markers below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _done_path(self, batch_id: int) -> str:
        return f"{self.root}/done/{batch_id}"

    def done(self, batch_id: int) -> bool:
        return path_exists(self.spark, self._done_path(batch_id))

    def mark(self, batch_id: int) -> None:
        touch(self.spark, self._done_path(batch_id))

    def saved(self, name: str, batch_id: int, compute: Callable[[], DataFrame]) -> DataFrame:
        """The saved result of step ``name`` for a batch, computing and saving it once."""
        path, marker = f"{self.root}/{name}/batch_id={batch_id}", f"{self.root}/saved/{name}-{batch_id}"
        if not path_exists(self.spark, marker):
            compute().write.mode("overwrite").parquet(path)
            touch(self.spark, marker)
        return self.spark.read.parquet(path)

    def all_saved(self, name: str, schema) -> DataFrame:
        """Every saved batch result of step ``name`` (empty when none)."""
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
