"""Clusters of neighbouring areas with unusually high or low prevalence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskatlas.functions.codes import nan_to_null, normalize_code

#: An area's group: itself and its nearest neighbours.
GROUP_SIZE = 9
#: Grids to choose from; each halves the cells of the one before.
GRID_LEVELS = 16
Z_95 = 1.96


def place_areas(estimates: DataFrame, centroids: DataFrame) -> DataFrame:
    """``area_code``, ``rate``, ``x`` and ``y`` of areas that have both a rate and a place."""
    rates = estimates.groupBy(normalize_code("area_code").alias("area_code")).agg(
        F.avg(nan_to_null("rate")).alias("rate"))
    places = centroids.groupBy("area_code").agg(
        F.avg("centroid_x").alias("x"), F.avg("centroid_y").alias("y"))
    return rates.join(places, "area_code").where("rate is not null and x is not null")


def nearest_areas(areas: DataFrame, size: int = GROUP_SIZE) -> DataFrame:
    """For each distinct place, ``near``: its ``size`` nearest areas by distance, then code.

    Each place uses the finest grid in which its own cell holds enough areas.
    These lie within a cell's diagonal, so no nearer one is more than two cells
    away, and crowded and empty parts of the country cost about the same.  Of
    many areas at one place, only those with the smallest codes can be near.
    """
    low_x, low_y = (areas.select(F.min(c)).scalar() for c in ("x", "y"))
    extent = areas.select(F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))).scalar()
    side = F.when(extent > 0, extent).otherwise(1.0)

    def cell(column: str, low: Column) -> Column:
        return F.floor((F.col(column) - low) / side * F.pow(F.lit(2.0), "level")).alias(f"cell_{column}")

    same_place = Window.partitionBy("x", "y").orderBy("area_code")
    known = (areas.withColumn("turn", F.row_number().over(same_place)).where(F.col("turn") <= size)
             .drop("turn").withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(GRID_LEVELS))))
             .select("*", cell("x", low_x), cell("y", low_y)))
    key = ["level", "cell_x", "cell_y"]
    full = known.groupBy(*key).agg(F.count("*").alias("n")).where(F.col("n") >= size).drop("n")
    places = known.select("x", "y", *key).distinct()
    # With fewer areas than a group has, one cell holds all of them.
    chosen = (places.join(full.withColumn("full", F.lit(True)), key, "left")
              .where("full or level = 0").groupBy("x", "y")
              .agg(F.max(F.struct(*key)).alias("own")).select("x", "y", "own.*"))
    steps = F.sequence(F.lit(-2), F.lit(2))
    asked = (chosen.withColumn("step", F.explode(steps)).withColumn("cell_x", F.expr("cell_x + step"))
             .withColumn("step", F.explode(steps)).withColumn("cell_y", F.expr("cell_y + step"))
             .select(F.col("x").alias("at_x"), F.col("y").alias("at_y"), *key))
    distance = F.expr("(x - at_x) * (x - at_x) + (y - at_y) * (y - at_y)")
    pairs = asked.join(known, key).select("at_x", "at_y", distance.alias("distance"), "area_code", "rate")
    order = Window.partitionBy("at_x", "at_y").orderBy("distance", "area_code")
    return (pairs.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= size)
            .groupBy(F.col("at_x").alias("x"), F.col("at_y").alias("y"))
            .agg(F.array_sort(F.collect_list(F.struct("turn", "area_code", "rate"))).alias("near")))


def risk_hotspots(areas: DataFrame, size: int = GROUP_SIZE) -> DataFrame:
    """How far each area's group lies above or below the mean of all areas.

    ``areas`` comes from ``place_areas``.  ``local_rate`` is the mean rate of an
    area and its ``size - 1`` nearest others.  ``z`` measures its difference from
    the overall mean in standard errors (the Getis-Ord statistic); it is null if
    all areas are in one group or all rates are equal.  ``cluster`` is ``high``
    or ``low`` from 1.96 on.
    """
    grouped = areas.join(nearest_areas(areas, size), ["x", "y"])
    itself = F.exists("near", lambda a: a["area_code"] == F.col("area_code"))
    # An area that is not among those listed for its crowded place takes the last one's turn.
    rates = F.when(itself, F.transform("near", lambda a: a["rate"])).otherwise(
        F.concat(F.transform(F.slice("near", 1, size - 1), lambda a: a["rate"]), F.array("rate")))
    total = F.aggregate("rates", F.lit(0.0), lambda s, r: s + r)
    local = (grouped.withColumn("rates", rates).withColumn("k", F.size("rates").cast("double"))
             .withColumn("local_rate", total / F.col("k")))
    n, mean, spread, range_ = (areas.select(a).scalar() for a in (
        F.count("*").cast("double"), F.avg("rate"), F.stddev_pop("rate"), F.max("rate") - F.min("rate")))
    k = F.col("k")
    error = spread * F.sqrt((n * k - k * k) / (n - 1))
    z = F.when((n > k) & (range_ > 0), k * (F.col("local_rate") - mean) / error)
    return local.withColumn("z", z).select(
        "area_code", "rate", "local_rate", "z",
        F.when(F.col("z") >= Z_95, "high").when(F.col("z") <= -Z_95, "low").alias("cluster"))
