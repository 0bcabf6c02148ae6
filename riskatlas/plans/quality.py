"""Data-quality jobs over the delivered area tables and child records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.operators import quality
from riskatlas.plans.children import _BUILT, _LATEST, built_estimates, load_clean
from riskatlas.sources import tables
from riskatlas.sources.writers import write_table


def unmatched_area_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area codes missing from some of the four sources."""
    return quality.unmatched_area_keys(
        tables.area_estimates(spark, base_dir), tables.sex_rates(spark, base_dir),
        tables.area_features(spark, base_dir), load_clean(spark, base_dir))


def duplicate_area_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area codes delivered more than once per area table."""
    return quality.duplicate_area_keys(
        tables.area_estimates(spark, base_dir), tables.sex_rates(spark, base_dir),
        tables.area_features(spark, base_dir))


def region_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area codes whose region differs between the three area tables."""
    return quality.region_mismatches(
        tables.area_estimates(spark, base_dir), tables.sex_rates(spark, base_dir),
        tables.area_features(spark, base_dir))


def validate_area_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every delivered estimate row; write the valid rows and quarantine the rest."""
    checks = write_table(quality.validate_area_estimates(tables.area_estimates(spark, base_dir)),
                         spark, "area_estimate_checks")
    write_table(checks.where(F.col("valid")), spark, "area_estimates_valid")
    write_table(checks.where(~F.col("valid")), spark, "area_estimates_quarantine")
    return checks


def classify_delivered_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recomputed class of each delivered estimate against its delivered label."""
    return quality.classify_delivered(tables.area_estimates(spark, base_dir))


def class_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How certain each delivered area's risk class is."""
    return quality.class_confidence(tables.area_estimates(spark, base_dir))


def class_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Areas whose risk class changed from one delivery of the estimates to the next."""
    return quality.class_transitions(tables.estimate_deliveries(spark, base_dir))


def estimate_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered against built estimates, area by area."""
    built = built_estimates(load_clean(spark, base_dir))
    return quality.estimate_reconciliation(tables.area_estimates(spark, base_dir), built)


# --------------------------------------------------------------------------
# Expected results in DuckDB SQL over the input tables (used by the tests).

_CODE = "lpad(trim({c}), greatest(8, length(trim({c})))::INTEGER, '0')"
_NONAN = "CASE WHEN lower({c}::VARCHAR) LIKE '%nan' THEN NULL ELSE {c} END"

DUPLICATE_AREA_KEYS_SQL = f"""
SELECT 'area_estimates' AS source_table, {_CODE.format(c='area_code')} AS area_code,
       count(*)::BIGINT AS n_rows, count(DISTINCT area_estimates)::BIGINT AS n_distinct
FROM area_estimates GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'sex_rates', {_CODE.format(c='area_code')}, count(*), count(DISTINCT sex_rates)
FROM sex_rates GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'area_features', {_CODE.format(c='area_code')}, count(*),
       count(DISTINCT (area_code, area_name, region_id, geometry_type, coordinates))
FROM area_features GROUP BY 2 HAVING count(*) > 1
"""

REGION_MISMATCHES_SQL = f"""
WITH t AS (
  SELECT {_CODE.format(c='area_code')} AS code, region_id, 'e' AS src FROM area_estimates
  UNION ALL SELECT {_CODE.format(c='area_code')}, region_id, 's' FROM sex_rates
  UNION ALL SELECT {_CODE.format(c='area_code')}, region_id, 'f' FROM area_features),
g AS (
  SELECT code AS area_code,
         list_sort(list_distinct(list(region_id))) AS regions,
         list_sort(list_distinct(list(region_id) FILTER (WHERE src = 'e'))) AS est_regions,
         list_sort(list_distinct(list(region_id) FILTER (WHERE src = 's'))) AS sex_regions,
         list_sort(list_distinct(list(region_id) FILTER (WHERE src = 'f'))) AS feature_regions
  FROM t WHERE code IS NOT NULL AND region_id IS NOT NULL GROUP BY code)
SELECT area_code, regions, coalesce(est_regions, []) AS est_regions,
       coalesce(sex_regions, []) AS sex_regions,
       coalesce(feature_regions, []) AS feature_regions
FROM g WHERE len(regions) >= 2
"""

VALIDATE_AREA_ESTIMATES_SQL = f"""
WITH e AS (
  SELECT {_CODE.format(c='area_code')} AS area_code, region_id,
         {_NONAN.format(c='rate')} AS rate, rate_sd, n, rate_lower, rate_upper, risk_class,
         expected_cases
  FROM area_estimates),
c AS (
  SELECT area_code, region_id, rate, rate IS NULL AS rate_missing,
         coalesce(rate IS NOT NULL AND rate_sd IS NOT NULL AND rate_lower IS NOT NULL
                  AND rate_upper IS NOT NULL AND n > 0
                  AND abs(rate_lower - (rate - 1.96 * rate_sd / sqrt(n))) <= 1e-9
                  AND abs(rate_upper - (rate + 1.96 * rate_sd / sqrt(n))) <= 1e-9, false)
           AS interval_ok,
         coalesce(expected_cases = round_even(rate * n, 0)::BIGINT
                  OR (abs(rate * n - floor(rate * n) - 0.5) <= 1e-9
                      AND expected_cases IN (floor(rate * n)::BIGINT, ceil(rate * n)::BIGINT)),
                  false) AS cases_ok,
         coalesce(risk_class IN ('Muy baja', 'Baja', 'Media', 'Alta', 'Muy alta'), false)
           AS class_known,
         count(*) OVER (PARTITION BY area_code) AS key_rows
  FROM e)
SELECT area_code, region_id, rate, rate_missing, interval_ok, cases_ok, class_known,
       key_rows::BIGINT AS key_rows,
       NOT rate_missing AND interval_ok AND cases_ok AND class_known AND key_rows = 1 AS valid
FROM c
"""

_CLASSES = ("Muy baja", "Baja", "Media", "Alta", "Muy alta")

CLASSIFY_DELIVERED_ESTIMATES_SQL = f"""
WITH e AS (
  SELECT {_CODE.format(c='area_code')} AS area_code, {_NONAN.format(c='rate')} AS rate,
         CASE WHEN risk_class IN ('nan', 'None') THEN NULL ELSE risk_class END AS delivered_class
  FROM area_estimates),
r AS (SELECT min(rate) AS lo, max(rate) AS hi FROM e),
c AS (
  SELECT area_code, rate, delivered_class,
         CASE WHEN rate IS NULL THEN NULL WHEN hi = lo THEN 'Muy baja'
              {" ".join(f"WHEN rate <= lo + (hi - lo) / 5.0 * {i + 1} THEN '{c}'"
                        for i, c in enumerate(_CLASSES[:4]))}
              ELSE 'Muy alta' END AS computed_class
  FROM e, r)
SELECT *, coalesce(delivered_class = computed_class, false) AS agrees FROM c
"""

CLASS_TRANSITIONS_SQL = f"""
WITH rows AS (
    SELECT {_CODE.format(c='area_code')} AS area_code, delivered_at, estimate_id,
           CASE WHEN risk_class NOT IN ('nan', 'None') THEN risk_class END AS class,
           {_NONAN.format(c='rate')} AS rate
    FROM estimate_deliveries),
counting AS (
    SELECT * FROM rows
    QUALIFY row_number() OVER (PARTITION BY area_code, delivered_at ORDER BY estimate_id DESC) = 1),
pairs AS (
    SELECT *, lag(delivered_at) OVER w AS from_delivery, lag(class) OVER w AS old_class,
           lag(rate) OVER w AS old_rate
    FROM counting WINDOW w AS (PARTITION BY area_code ORDER BY delivered_at))
SELECT area_code, from_delivery, delivered_at AS to_delivery, old_class, class AS new_class,
       old_rate, rate AS new_rate
FROM pairs WHERE from_delivery IS NOT NULL AND old_class IS DISTINCT FROM class"""

UNMATCHED_AREA_KEYS_SQL = f"""
WITH {_LATEST},
t AS (
  SELECT {_CODE.format(c='area_code')} AS code, 1 AS src FROM area_estimates
  UNION ALL SELECT {_CODE.format(c='area_code')}, 2 FROM sex_rates
  UNION ALL SELECT {_CODE.format(c='area_code')}, 3 FROM area_features
  UNION ALL SELECT area_code, 4 FROM clean),
g AS (
  SELECT code AS area_code, bool_or(src = 1) AS in_estimates, bool_or(src = 2) AS in_sex_rates,
         bool_or(src = 3) AS in_features, bool_or(src = 4) AS in_children
  FROM t WHERE code IS NOT NULL GROUP BY code)
SELECT * FROM g WHERE NOT (in_estimates AND in_sex_rates AND in_features AND in_children)
"""

ESTIMATE_RECONCILIATION_SQL = f"""
WITH {_BUILT},
d AS (
  SELECT {_CODE.format(c='area_code')} AS area_code, count(*) AS delivered_rows,
         avg({_NONAN.format(c='rate')}) AS delivered_rate, avg(n::DOUBLE) AS delivered_n
  FROM area_estimates GROUP BY 1)
SELECT coalesce(d.area_code, b.area_code) AS area_code,
       coalesce(d.delivered_rows, 0)::BIGINT AS delivered_rows, d.delivered_rate,
       d.delivered_n, b.rate AS built_rate, b.n AS built_n,
       b.rate - d.delivered_rate AS rate_diff, b.n::DOUBLE - d.delivered_n AS n_diff
FROM d FULL OUTER JOIN built b ON d.area_code = b.area_code
"""
