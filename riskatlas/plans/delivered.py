"""Load the report's inputs from the files in which they are delivered.

A delivery is a folder with comma-separated tables (``area_estimates``,
``sex_rates``, ``population_profile``) and GeoJSON FeatureCollections
(``area_features``, ``region_features``), one folder or file each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskatlas.functions.geometry import MULTIPOLYGON
from riskatlas.operators.enrich import ENRICHED_COLUMNS, enrich_areas
from riskatlas.operators.geo import load_boundaries
from riskatlas.operators.summaries import region_names
from riskatlas.sources import schemas
from riskatlas.sources.delimited import read_delimited_table, write_delimited
from riskatlas.sources.geojson import feature_json, read_features, write_collections
from riskatlas.sources.writers import write_table

TABLES = ("area_estimates", "sex_rates", "population_profile")
COLLECTIONS = ("area_features", "region_features")


def _properties(name: str) -> T.StructType:
    return T.StructType([f for f in schemas.BY_NAME[name].fields
                         if f.name not in ("feature_id", "geometry_type", "coordinates")])


def write_delivery(tables: dict[str, DataFrame], folder: str) -> None:
    """Write the five inputs to a new ``folder`` in the form of a delivery."""
    for name in TABLES:
        write_delimited(tables[name], f"{folder}/{name}")
    for name in COLLECTIONS:
        features = tables[name]
        if name == "area_features":
            shapes = load_boundaries(features).select("feature_id", "geometry")
            features = features.join(shapes, "feature_id")
        else:
            features = features.withColumn("geometry", F.lit(None).cast(MULTIPOLYGON))
        properties = F.struct(*_properties(name).names)
        write_collections(features.select("feature_id", feature_json(
            F.col("feature_id"), properties, F.col("geometry")).alias("feature")),
            f"{folder}/{name}", order="feature_id")


def read_delivery(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five inputs by name; features have their shape as ``geometry``."""
    return ({name: read_delimited_table(spark, f"{folder}/{name}", name) for name in TABLES}
            | {name: read_features(spark, f"{folder}/{name}", _properties(name), collection=True)
               for name in COLLECTIONS})


def load_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Build the start-up table of the report from delivered files alone.

    Its rows are those of the enriched areas, with the matched feature's shape
    and the region's name, empty if unknown.  The population profile, which the
    profile cards read, is stored beside it.
    """
    inputs = read_delivery(spark, folder)
    write_table(inputs["population_profile"], spark, "delivered_population_profile")
    areas = enrich_areas(inputs["area_estimates"], inputs["sex_rates"], inputs["area_features"],
                         more=("geometry",))
    named = areas.join(region_names(inputs["region_features"]), "region_id", "left")
    return write_table(named.select(*ENRICHED_COLUMNS, F.coalesce("region_name", F.lit("")).alias(
        "region_name"), "geometry"), spark, "delivered_areas")
