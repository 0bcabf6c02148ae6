"""Edge cases of the column functions and small operators, on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskatlas.functions import formatting as fmt
from riskatlas.functions.classes import class_colour, equal_interval_class, normalize_class
from riskatlas.functions.codes import normalize_code
from riskatlas.operators import summaries


def _one_col(spark, values, dtype):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def test_codes_are_padded_never_truncated(spark):
    df = _one_col(spark, ["7", " 0101 ", "123456789", None, "01000001"], "string")
    got = [r.c for r in df.orderBy("i").select(normalize_code("v").alias("c")).collect()]
    assert got == ["00000007", "00000101", "123456789", None, "01000001"]


def test_percent_text_rounds_half_even_on_the_binary_value(spark):
    df = _one_col(spark, [0.0015, 0.0025, 0.0625, 0.1234, 12.3456, None], "double")
    got = [r.t for r in df.orderBy("i").select(fmt.percent_text("v").alias("t")).collect()]
    assert got == ["0.1%", "0.2%", "6.2%", "12.3%", "1234.6%", None]


def test_count_texts(spark):
    df = _one_col(spark, [1184465, 1, 0], "bigint")
    rows = df.orderBy("i").select(fmt.count_text("v").alias("a"),
                                  fmt.count_label("v").alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [("1,184,465", "1184465 municipios"),
                                          ("1", "1 municipios"), ("0", "0 municipios")]


def test_equal_interval_edges(spark):
    df = _one_col(spark, [0.0, 1.0, 1.5, 5.0, None], "double")
    lo, hi = df.select(F.min("v")).scalar(), df.select(F.max("v")).scalar()
    got = [r.c for r in df.orderBy("i").select(
        equal_interval_class(F.col("v"), lo, hi).alias("c")).collect()]
    assert got == ["Muy baja", "Muy baja", "Baja", "Muy alta", None]
    same = _one_col(spark, [2.0, 2.0], "double")
    got = [r.c for r in same.select(equal_interval_class(F.col("v"), F.lit(2.0), F.lit(2.0))
                                    .alias("c")).collect()]
    assert got == ["Muy baja", "Muy baja"]


def test_missing_class_markers_and_colours(spark):
    df = _one_col(spark, [None, "nan", "None", "Otra", "Alta"], "string")
    rows = df.orderBy("i").select(normalize_class("v").alias("c")).select(
        "c", class_colour("c").alias("k")).collect()
    assert [(r.c, r.k) for r in rows] == [(None, "#cccccc"), (None, "#cccccc"),
                                          (None, "#cccccc"), ("Otra", None),
                                          ("Alta", "#443983")]


def test_kpis_count_unknown_labels_only_in_the_total(spark):
    # Made-up area rows for the test.
    areas = spark.createDataFrame(
        [(1, None, 0.1, None, None), (1, "nan", 0.3, None, None), (1, "Otra", None, None, None),
         (1, "Baja", float("nan"), None, None)],
        "region_id int, risk_class string, rate double, rate_male double, rate_female double")
    areas = areas.withColumn("risk_class", normalize_class("risk_class")).withColumn(
        "rate", F.when(~F.isnan("rate"), F.col("rate")))
    k = {r.scope_id: r for r in summaries.kpis_by_scope(areas).collect()}
    assert k[0].n_areas == 4 and k[0].n_unclassified == 2 and k[0].n_baja == 1
    assert k[0].mean_rate == pytest.approx(0.2) and k[0].mean_male is None


def test_weighted_and_unweighted_means(spark):
    est = spark.createDataFrame([(0.1, 1, 1, 0), (0.3, 9, 1, 3), (float("nan"), 5, 1, 1)],
                                "rate double, n bigint, region_id int, expected_cases bigint")
    row = [r for r in summaries.region_summary(est).collect() if r.scope_id == 0][0]
    assert row.n_areas == 3 and row.mean_rate == pytest.approx(0.2)
    assert row.weighted_rate == pytest.approx(0.28)


def test_region_code_that_is_not_a_number_is_an_error(spark):
    est = spark.createDataFrame([(1,)], "region_id int")
    regions = spark.createDataFrame([(1, "x", "Norte")],
                                    "feature_id bigint, region_code string, region_name string")
    with pytest.raises(Exception):
        summaries.region_options(est, regions).collect()
    good = spark.createDataFrame([(1, " 01", "Viejo"), (2, "1", "Nuevo")],
                                 "feature_id bigint, region_code string, region_name string")
    labels = {r.region_id: r.label for r in summaries.region_options(est, good).collect()}
    assert labels == {0: "Todas las regiones", 1: "Región 1 — Nuevo"}


def test_a_code_with_a_line_end_is_not_valid(spark):
    from pyspark.sql import functions as F

    from riskatlas.functions.codes import is_valid_code
    rows = spark.createDataFrame([("12345678",), ("12345678\n",), (None,)], "code string")
    assert [r[0] for r in rows.select(is_valid_code(F.col("code"))).collect()] == [True, False, False]


def test_equal_scores_have_no_spread_and_an_area_without_children_is_checked(spark):
    from riskatlas.operators.estimates import area_statistics
    from riskatlas.operators.quality import validate_area_estimates
    rows = spark.createDataFrame([("00000001", i % 3, 0.1, "M") for i in range(7)],
                                 "area_code string, region_id int, score double, sex string")
    assert [r.rate_sd for r in area_statistics(rows).collect()] == [0.0]
    empty = spark.createDataFrame(
        [("00000001", 0.1, 0.1, 0, 1, 0.1, 0.1, "Low", 0)],
        "area_code string, rate double, rate_sd double, n long, region_id int, rate_lower double, "
        "rate_upper double, risk_class string, expected_cases long")
    assert [r.interval_ok for r in validate_area_estimates(empty).collect()] == [False]
