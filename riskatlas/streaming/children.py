"""Streaming jobs over child-record deliveries.

Most jobs keep a ``RecordStore``, which gives one version per record, and rebuild
what a batch changes; two add each new version to a table.  Every job reads
the landing folder given to it, processes all deliveries that have arrived
and returns its current result table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskatlas.operators import estimates, summaries
from riskatlas.plans.incremental import update_estimates
from riskatlas.sources.record_store import RecordStore
from riskatlas.sources.schemas import BUILT_AREA_ESTIMATES, BUILT_SEX_RATES, CHILDREN
from riskatlas.sources.table_log import TableLog
from riskatlas.sources.workspace import cut_lineage
from riskatlas.streaming.runner import BatchLog, children_stream, run_available

LATE_HOURS = 48
PREVALENCE_MAX_DELAY_DAYS = 7
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts) -> "F.Column":
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def _table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return TableLog(spark, path).read(schema)


def _replace(df: DataFrame, path: str) -> None:
    """Replace a small derived table, which ``df`` may read."""
    TableLog(df.sparkSession, path).add(df, whole=True)


def _upsert(spark: SparkSession, path: str, schema: T.StructType, fresh: DataFrame,
            touched: DataFrame, key: str) -> None:
    """Replace the rows of touched keys (dropping keys that have no row any more)."""
    kept = _table(spark, path, schema).join(touched, key, "left_anti")
    _replace(kept.unionByName(fresh.select(*schema.names)), path)


class _StoreJob:
    """A stream whose batches are added to the store of child records."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.state = spark, state_dir
        self.store = RecordStore(spark, f"{state_dir}/records")
        self.log = BatchLog(spark, f"{state_dir}/log")

    def add(self, batch: DataFrame) -> None:
        """Add a batch; done again after a stop, it changes nothing."""
        self.store.append(batch)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.done(batch_id):
            return
        self.add(batch)
        self.log.mark(batch_id)

    def run(self, landing_dir: str, files_per_batch: int | None = 1) -> None:
        run_available(children_stream(self.spark, landing_dir, files_per_batch),
                      f"{self.state}/checkpoint", self.handle)


def ingest_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                  files_per_batch: int | None = 1) -> DataFrame:
    """Keep the clean table (and its quarantine) current from the delivery stream."""
    job = _StoreJob(spark, state_dir)
    job.run(landing_dir, files_per_batch)
    return job.store.clean()


AREA_COUNTS = T.StructType([
    T.StructField("area_code", T.StringType()), T.StructField("n_records", T.LongType()),
    T.StructField("mean_score", T.DoubleType()),
    T.StructField("last_received_at", T.TimestampType())])


class _AreaJob(_StoreJob):
    """Keeps tables by area, and rebuilds the areas of a batch's records."""

    def rebuild(self, clean: DataFrame, touched: DataFrame) -> None:
        """Replace the rows of the ``touched`` areas, of which ``clean`` has all clean records."""
        raise NotImplementedError

    def add(self, batch):
        touched = cut_lineage(self.store.areas_of(batch))
        super().add(batch)
        self.rebuild(self.store.clean_in_areas(touched), touched)


class _AreaCounts(_AreaJob):
    def rebuild(self, clean, touched):
        fresh = clean.groupBy("area_code").agg(F.count(F.lit(1)).alias("n_records"),
                                               F.avg("score").alias("mean_score"),
                                               F.max("received_at").alias("last_received_at"))
        _upsert(self.spark, f"{self.state}/area_counts", AREA_COUNTS, fresh, touched,
                "area_code")


def area_counts_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                       files_per_batch: int | None = 1) -> DataFrame:
    """Per-area clean record count, mean score and latest arrival, kept current."""
    job = _AreaCounts(spark, state_dir)
    job.run(landing_dir, files_per_batch)
    return _table(spark, f"{state_dir}/area_counts", AREA_COUNTS)


class _AreaEstimates(_AreaJob):
    def estimates_path(self):
        return f"{self.state}/area_estimates"

    def rebuild(self, clean, touched):
        self.update(cut_lineage(estimates.area_statistics(clean)), touched)

    def update(self, stats: DataFrame, touched: DataFrame) -> None:
        """Update the stored tables from the statistics of the touched areas."""
        stored = _table(self.spark, self.estimates_path(), BUILT_AREA_ESTIMATES)
        _replace(update_estimates(stored, estimates.estimates_from_statistics(stats), touched),
                 self.estimates_path())


def area_estimates_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                          files_per_batch: int | None = 1) -> DataFrame:
    """Built area estimates kept current from the delivery stream."""
    job = _AreaEstimates(spark, state_dir)
    job.run(landing_dir, files_per_batch)
    return _table(spark, job.estimates_path(), BUILT_AREA_ESTIMATES)


KPI_COLUMNS = ("scope_id", "mean_rate", "mean_male", "mean_female", "n_areas", "n_muy_baja",
               "n_baja", "n_media", "n_alta", "n_muy_alta")


class _ScopeKpis(_AreaEstimates):
    def update(self, stats, touched):
        super().update(stats, touched)
        fresh = estimates.sex_rates_from_statistics(stats)
        sex_path = f"{self.state}/sex_rates"
        _upsert(self.spark, sex_path, BUILT_SEX_RATES, fresh, touched, "area_code")
        est = _table(self.spark, self.estimates_path(), BUILT_AREA_ESTIMATES)
        sex = _table(self.spark, sex_path, BUILT_SEX_RATES).select(
            "area_code", "rate_male", "rate_female")
        kpis = summaries.kpis_by_scope(est.join(sex, "area_code", "left"),
                                       with_unclassified=False)
        _replace(kpis.select(*KPI_COLUMNS), f"{self.state}/scope_kpis")


def scope_kpis_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                      files_per_batch: int | None = 1) -> DataFrame:
    """Headline indicators per scope over built areas, kept current from the stream."""
    job = _ScopeKpis(spark, state_dir)
    job.run(landing_dir, files_per_batch)
    return spark.read.parquet(*TableLog(spark, f"{state_dir}/scope_kpis").folders())


INTAKE = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("region_id", T.IntegerType()),
    T.StructField("n_rows", T.LongType()), T.StructField("n_versions", T.LongType()),
    T.StructField("n_corrections", T.LongType()), T.StructField("n_late", T.LongType())])


def _late(received, recorded, hours: int):
    return (F.unix_micros(received) - F.unix_micros(recorded)) > F.lit(hours * _MICROS_PER_HOUR)


class _DailyIntake(_StoreJob):
    """Counts per delivery day and region; each batch saves its own partial counts.

    A row starts a new version when its received_at is later than the
    record's stored latest version; a new version is a correction when the
    record was seen before (deliveries arrive in received_at order) or an
    earlier version of it is in the same batch.
    """

    def intake_counts(self, batch: DataFrame) -> DataFrame:
        from pyspark.sql import Window
        # Copies of a delivery are identical rows: collapse them first, with
        # partial aggregation, so a large group of copies costs one row per task.
        versions = batch.groupBy("record_id", "received_at", "recorded_at", "region_id").agg(
            F.count(F.lit(1)).alias("_rows"))
        ids = versions.select("record_id").distinct()
        prior = self.store.versions().join(ids, "record_id", "left_semi").select(
            "record_id", F.col("received_at").alias("_prior"))
        rows = versions.join(prior, "record_id", "left")
        new = F.col("_prior").isNull() | (F.col("received_at") > F.col("_prior"))
        earliest_new = F.min(F.when(new, F.col("received_at"))).over(
            Window.partitionBy("record_id"))
        rows = rows.withColumn("_version", new).withColumn(
            "_correction", F.col("_prior").isNotNull()
            | (F.col("received_at") > earliest_new))
        return rows.groupBy(utc_day("received_at").alias("day"),
                            F.col("region_id").cast("int").alias("region_id")).agg(
            F.sum("_rows").alias("n_rows"),
            F.count_if(F.col("_version")).alias("n_versions"),
            F.count_if(F.col("_version") & F.col("_correction")).alias("n_corrections"),
            F.count_if(F.col("_version") & _late(F.col("received_at"), F.col("recorded_at"),
                                                 LATE_HOURS)).alias("n_late"))

    def handle(self, batch, batch_id):
        if self.log.done(batch_id):
            return
        # Counted against the store as it was before this batch.
        self.log.saved("intake", batch_id, lambda: self.intake_counts(batch))
        super().handle(batch, batch_id)

    def result(self) -> DataFrame:
        parts = self.log.all_saved("intake", INTAKE)
        out = parts.groupBy("day", "region_id").agg(
            *[F.sum(c).alias(c) for c in ("n_rows", "n_versions", "n_corrections", "n_late")])
        return out.select("day", "region_id", "n_rows", "n_versions",
                          (F.col("n_rows") - F.col("n_versions")).alias("n_repeats"),
                          "n_corrections", "n_late")


def daily_intake_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                        files_per_batch: int | None = 1) -> DataFrame:
    """Rows, versions, repeats, corrections and late versions per day and region."""
    job = _DailyIntake(spark, state_dir)
    job.run(landing_dir, files_per_batch)
    return job.result()


PREVALENCE_DELTA = T.StructType([
    T.StructField("region_id", T.IntegerType()), T.StructField("day", T.DateType()),
    T.StructField("n_records", T.LongType()), T.StructField("n_scored", T.LongType()),
    T.StructField("sum_score", T.DoubleType())])


#: What decides whether and where a version counts.
COUNTED_BY = ("region_id", "score", "recorded_at", "received_at")


class _RegionPrevalence:
    """Daily mean score per region, each record counted once with its earliest version.

    A store of earliest versions records which version counts; each batch
    saves the additive change of the group totals (+ new earliest version,
    - the one it replaces), so the totals are the sums of the saved changes.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.state = spark, state_dir
        self.store = RecordStore(spark, f"{state_dir}/earliest", keep="earliest")
        self.log = BatchLog(spark, f"{state_dir}/log")

    @staticmethod
    def _contribution(version: str, sign: int) -> Column:
        v = F.col(version)
        counts = (v.isNotNull() & v["region_id"].isNotNull()
                  & ~_late(v["received_at"], v["recorded_at"], PREVALENCE_MAX_DELAY_DAYS * 24))
        return F.when(counts, F.struct(
            v["region_id"].cast("int").alias("region_id"), utc_day(v["recorded_at"]).alias("day"),
            F.lit(sign).cast("long").alias("n_records"),
            F.when(v["score"].isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("long").alias("n_scored"),
            (F.coalesce(v["score"], F.lit(0.0)) * F.lit(float(sign))).alias("sum_score")))

    def deltas(self, changes: DataFrame) -> DataFrame:
        out = changes.select(F.inline(F.array_compact(F.array(
            self._contribution("after", 1), self._contribution("before", -1)))))
        return out.groupBy("region_id", "day").agg(
            F.sum("n_records").alias("n_records"), F.sum("n_scored").alias("n_scored"),
            F.sum("sum_score").alias("sum_score"))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.done(batch_id):
            return
        # Compared with the store as it was before this batch.
        self.log.saved("deltas", batch_id, lambda: self.deltas(
            self.store.changes(batch, COUNTED_BY, COUNTED_BY)))
        self.store.append(batch)
        self.log.mark(batch_id)

    def result(self) -> DataFrame:
        totals = self.log.all_saved("deltas", PREVALENCE_DELTA).groupBy("region_id", "day").agg(
            F.sum("n_records").alias("n_records"), F.sum("n_scored").alias("n_scored"),
            F.sum("sum_score").alias("_sum"))
        return totals.where(F.col("n_records") > 0).select(
            "region_id", "day", "n_records", "n_scored",
            F.try_divide(F.col("_sum"), F.col("n_scored").cast("double")).alias("mean_score"))


def region_prevalence_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                             files_per_batch: int | None = 1) -> DataFrame:
    """Daily mean score per region by interview date, dropping records over a week late."""
    job = _RegionPrevalence(spark, state_dir)
    run_available(children_stream(spark, landing_dir, files_per_batch),
                  f"{state_dir}/checkpoint", job.handle)
    return job.result()


class _NewVersions:
    """A table to which each batch adds the versions that it does not hold yet.

    Deliveries may land in any order and a copy may arrive at any time: a batch is
    compared with the stored versions of the time it spans.  A replayed batch
    finds its versions stored and adds nothing.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.table, self.schema = TableLog(spark, path), schema

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        keys = ("record_id", "received_at")
        low, high = batch.select(F.min(F.unix_micros("received_at")),
                                 F.max(F.unix_micros("received_at"))).first()
        stored = self.table.read(self.schema).select(*(F.col(k).alias(f"_{k}") for k in keys)).where(
            F.col("_received_at").between(F.timestamp_micros(F.lit(low).cast("long")),
                                          F.timestamp_micros(F.lit(high).cast("long")))
            | F.col("_received_at").isNull())
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        self.table.add(batch.dropDuplicates(list(keys)).join(stored, same, "left_anti"))

    def run(self, rows: DataFrame, checkpoint_dir: str) -> DataFrame:
        run_available(rows, checkpoint_dir, self.handle)
        return self.table.read(self.schema)


def dedup_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                 files_per_batch: int | None = 1) -> DataFrame:
    """Every distinct delivery once (exact re-sent copies dropped), appended to a table."""
    return _NewVersions(spark, f"{state_dir}/versions", CHILDREN).run(
        children_stream(spark, landing_dir, files_per_batch), f"{state_dir}/checkpoint")


LATE_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("recorded_at", T.TimestampType()), T.StructField("area_code", T.StringType()),
    T.StructField("lateness_hours", T.DoubleType())])


def late_records_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                        files_per_batch: int | None = 1) -> DataFrame:
    """Versions arriving more than 48 hours after they were recorded."""
    hours = (F.unix_micros("received_at") - F.unix_micros("recorded_at")) / F.lit(
        float(_MICROS_PER_HOUR))
    late = (children_stream(spark, landing_dir, files_per_batch)
            .where(_late(F.col("received_at"), F.col("recorded_at"), LATE_HOURS))
            .select("record_id", "received_at", "recorded_at", "area_code",
                    hours.alias("lateness_hours")))
    return _NewVersions(spark, f"{state_dir}/late", LATE_RECORDS).run(late, f"{state_dir}/checkpoint")
