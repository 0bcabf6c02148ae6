"""Child-record ingest: versions, validation, the clean table and its quarantine.

A *version* is a distinct (record_id, received_at); rows equal in both are
copies of one delivery.  Each record's *latest* version (greatest
received_at) decides: valid latest versions form the clean table, invalid
ones the quarantine.  An older version never stands in for an invalid
latest one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskatlas.functions.codes import is_valid_code, normalize_code
from riskatlas.sources.schemas import CHILDREN

CLEAN_COLUMNS = tuple(f.name for f in CHILDREN.fields)

# Validation checks in the order they are reported.
CHECK_ORDER = ("area_code", "sex", "age", "score")

MIN_AGE, MAX_AGE = 5, 17

#: Versions that one task sorts, in about 200 MB of memory.
VERSIONS_PER_TASK = 500_000


def normalized_sex(col: Column | str = "sex") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def failure_reason(code: Column, sex: Column, age: Column, score: Column) -> Column:
    """The first failing check of a version, or null when it is valid.

    ``code`` and ``sex`` are the normalized values.
    """
    bad_score = (score.isNull() | F.isnan(score) | (score < 0) | (score > 1))
    return (F.when(~is_valid_code(code), F.lit("area_code"))
            .when(~F.coalesce(sex.isin("M", "F"), F.lit(False)), F.lit("sex"))
            .when(age.isNull() | (age < MIN_AGE) | (age > MAX_AGE), F.lit("age"))
            .when(bad_score, F.lit("score")))


def dealt_by_record(rows: DataFrame) -> DataFrame:
    """The rows of a table, dealt by record to tasks that can sort their share in memory.

    Versions are ranked after this.  Otherwise Spark would also sort each part of the
    input before the shuffle, in memory and for the few rows that this drops.  A table
    that is too large for the session's shuffle partitions gets more of them.
    """
    tasks = rows.count() // VERSIONS_PER_TASK + 1
    if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(tasks, "record_id")
    return rows.repartition("record_id")


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per record: its latest version, normalized, with ``reason``."""
    w = Window.partitionBy("record_id").orderBy(F.col("received_at").desc())
    latest = dealt_by_record(rows).withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1)
    return with_reason(latest.drop("_pick"))


def with_reason(rows: DataFrame) -> DataFrame:
    """Normalize code and sex and add the first failing check as ``reason``."""
    code = normalize_code("area_code")
    sex = normalized_sex("sex")
    return rows.withColumns({
        "area_code": code,
        "sex": sex,
    }).withColumn("reason", failure_reason(F.col("area_code"), F.col("sex"), F.col("age"),
                                           F.col("score")))


def clean_records(latest: DataFrame) -> DataFrame:
    """Valid latest versions, with the clean table's columns."""
    return latest.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def quarantined_records(latest: DataFrame) -> DataFrame:
    """Invalid latest versions: record_id, received_at and the first failing check."""
    return latest.where(F.col("reason").isNotNull()).select("record_id", "received_at", "reason")


def ingest(rows: DataFrame) -> DataFrame:
    """The clean table from raw child rows."""
    return clean_records(latest_versions(rows))
