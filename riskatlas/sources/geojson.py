"""GeoJSON features: read feature files, and write map layers as feature collections.

A FeatureCollection is one document, so one task writes it.  Documents whose
features have lines of their own, such as those written here, are read by any
number of tasks, others by one task each.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskatlas.functions.geometry import with_geometry


_OPENING, _CLOSING = '{"type":"FeatureCollection","features":[', "]}"


def feature_schema(properties: T.StructType) -> T.StructType:
    """Schema of one feature; coordinates are kept as JSON text and parsed by type."""
    return T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("properties", properties),
        T.StructField("geometry", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.StringType()),
        ])),
    ])


def read_features(spark: SparkSession, path: str, properties: T.StructType,
                  collection: bool = False,
                  partition_fields: tuple[T.StructField, ...] = ()) -> DataFrame:
    """One row per feature: id, the properties' fields and the parsed multipolygon.

    ``collection=True`` reads FeatureCollection documents (one per file);
    otherwise each line holds one feature.  ``partition_fields`` are folder
    keys (``name=value``) to keep as columns.
    """
    feature = feature_schema(properties)
    keys = [f.name for f in partition_fields]
    if collection:
        raw = _collected_features(spark, path, feature, partition_fields)
    else:
        raw = spark.read.schema(T.StructType(feature.fields + list(partition_fields))).json(path)
    flat = raw.select(*keys, F.col("id").alias("feature_id"), "properties.*",
                      F.col("geometry.type").alias("_type"),
                      F.col("geometry.coordinates").alias("_coords"))
    return with_geometry(flat, "_type", "_coords").drop("_type", "_coords")


def _collected_features(spark: SparkSession, path: str, feature: T.StructType,
                        partition_fields: tuple[T.StructField, ...]) -> DataFrame:
    """The features of FeatureCollection documents, line by line if all documents allow it."""
    keys = [f.name for f in partition_fields]
    lines = spark.read.schema(T.StructType([T.StructField("value", T.StringType()),
                                            *partition_fields])).text(path)
    line = F.col("value")
    whole = ((line.startswith('{"type":"Feature",') | line.startswith(',{"type":"Feature",'))
             & line.endswith("}"))
    if lines.where(~whole & ~line.isin(_OPENING, _CLOSING)).isEmpty():
        listed = F.concat(F.lit("["), F.ltrim(line, F.lit(",")), F.lit("]"))
        return lines.where(whole).select(*keys, F.inline(F.from_json(listed, T.ArrayType(feature))))
    doc = T.StructType([T.StructField("type", T.StringType()),
                        T.StructField("features", T.ArrayType(feature)), *partition_fields])
    return spark.read.schema(doc).option("multiLine", True).json(path).select(*keys, F.inline("features"))


def feature_json(feature_id, properties, geometry):
    """A GeoJSON Feature as JSON text (a shape is written as a MultiPolygon, nulls stay)."""
    shape = F.struct(F.lit("MultiPolygon").alias("type"), geometry.alias("coordinates"))
    return F.to_json(F.struct(
        F.lit("Feature").alias("type"), feature_id.alias("id"), properties.alias("properties"),
        F.when(geometry.isNotNull(), shape).alias("geometry")), {"ignoreNullFields": "false"})


def write_collections(features: DataFrame, path: str, order: str, key: str | None = None) -> None:
    """Write the ``feature`` texts as FeatureCollection documents that any viewer opens.

    Without ``key`` they form one document, otherwise one per value in a folder
    ``key=value``.  Features are sorted by ``order``, one per line.  A document is
    one file, so one task writes it, a few features at a time.
    """
    keys = [key] if key else []
    dealt = features.repartition(key) if key else features.repartition(1)
    rows = dealt.sortWithinPartitions(*keys, order).select(
        F.col(key).cast("string").alias("key") if key else F.lit("").alias("key"), "feature")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, place = None, 0
        for batch in batches:
            lines = []
            for name, feature in zip(*(batch.column(c).to_pylist() for c in ("key", "feature"))):
                if name == current:
                    lines.append((name, "," + feature))
                    continue
                if current is not None:
                    lines.append((current, _CLOSING))
                lines += [(name, _OPENING), (name, feature)]
                current = name
            yield _lines(lines, place)
            place += len(lines)
        if current is not None:
            yield _lines([(current, _CLOSING)], place)

    texts = (rows.mapInArrow(run, "key string, place long, value string")
             .withColumn("key", F.col("key").cast(features.schema[key].dataType if key else "string"))
             .sortWithinPartitions("key", "place"))
    writer = texts.select(*(F.col("key").alias(k) for k in keys), "value").write.mode("overwrite")
    writer = writer.option("compression", "none").option("maxRecordsPerFile", 0)
    (writer.partitionBy(key) if key else writer).text(path)


def _lines(lines: list[tuple[str, str]], place: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([key for key, _ in lines], pa.string()),
         pa.array(range(place, place + len(lines)), pa.int64()),
         pa.array([text for _, text in lines], pa.string())], names=["key", "place", "value"])
