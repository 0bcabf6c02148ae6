"""Delivered files keep every value apart, whatever the text holds."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from riskatlas.plans.delivered import load_delivery, read_delivery, write_delivery
from riskatlas.sources import schemas

# Invented names that try the quoting rules.
NAMES = ['plain', 'comma, "quoted"', "two\nlines", "", " spaces ", "Región \\ ñ", '"', "NaN", "null", "a\r\nb"]


def delivery(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, schemas.BY_NAME[name])

    nan = float("nan")
    estimates = [("0101", 0.1, nan, 5, 1, None, 0.1 + 0.2, name, None) for name in NAMES]
    estimates += [("7", None, 0.0, 5, None, -0.0, 1e-300, None, 2**60)]
    profile = [tuple(0 if f.name == "scope_id" else "Nacional" if f.name == "scope_name" else
                     2 if f.dataType.typeName() == "long" else 0.5
                     for f in schemas.POPULATION_PROFILE.fields)]
    features = [(i, "00000101" if i == 3 else f"x{i}", name, 1, "Polygon", "[[[0,0],[1,0],[1,1],[0,0]]]")
                for i, name in enumerate(NAMES)] + [(90, "7", "no shape", None, "Polygon", "[[[0,")]
    return {"area_estimates": table("area_estimates", estimates),
            "sex_rates": table("sex_rates", [("101", 1, 0.5, nan, None)]),
            "population_profile": table("population_profile", profile),
            "area_features": table("area_features", features),
            "region_features": table("region_features", [(1, "01", "Old"), (2, "1", "New"), (3, "2", "")])}


def test_files_hold_the_same_values(spark, tmp_path):
    inputs = delivery(spark)
    folder = f"file:{tmp_path}/delivery"
    write_delivery(inputs, folder)
    back = read_delivery(spark, folder)
    for name in ("area_estimates", "sex_rates", "population_profile"):
        assert back[name].schema.names == inputs[name].schema.names
        assert sorted(map(str, back[name].collect())) == sorted(map(str, inputs[name].collect()))
    shapes = {r.feature_id: r for r in back["area_features"].collect()}
    assert [shapes[i].area_name for i in range(len(NAMES))] == NAMES
    assert shapes[0].geometry == [[[[0, 0], [1, 0], [1, 1], [0, 0]]]] and shapes[90].geometry is None
    file, = (tmp_path / "delivery" / "area_features").glob("part-*")
    document = json.loads(file.read_text("utf-8"))
    assert document["type"] == "FeatureCollection" and len(document["features"]) == len(NAMES) + 1
    assert document["features"][-1]["geometry"] is None


def test_start_up_table(spark, tmp_path):
    folder = f"file:{tmp_path}/delivery"
    write_delivery(delivery(spark), folder)
    rows = load_delivery(spark, folder).collect()
    assert len(rows) == len(NAMES) + 1
    assert {(r.area_code, r.region_name, r.area_name, r.rate_male) for r in rows} == {
        ("00000101", "New", "", 0.5), ("00000007", "", "no shape", None)}
    assert {r.area_code: r.geometry is None for r in rows} == {"00000101": False, "00000007": True}


def test_delivered_shapes_are_read_in_parts(spark, tmp_path):
    inputs = delivery(spark)
    many = inputs["area_features"].where("feature_id = 0").drop("feature_id").crossJoin(
        spark.range(200).withColumnRenamed("id", "feature_id"))
    write_delivery(inputs | {"area_features": many}, f"file:{tmp_path}/delivery")
    setting, before = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set(setting, "8k")
    try:
        found = read_delivery(spark, f"file:{tmp_path}/delivery")["area_features"].withColumn(
            "task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(r.feature_id for r in found) == list(range(200))
    assert len({r.task for r in found}) > 1
