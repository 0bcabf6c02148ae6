"""The report's panels over delivered tables.

A panel covers all scopes at once, or only the scope that ``region_id`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.operators import area_rankings, distribution, summaries
from riskatlas.operators.enrich import enrich_areas
from riskatlas.operators.scopes import NATION
from riskatlas.sources import tables
from riskatlas.sources.writers import write_table


def load_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched area table (lazy): estimates + rates by sex + area names."""
    return enrich_areas(tables.area_estimates(spark, base_dir),
                        tables.sex_rates(spark, base_dir),
                        tables.area_features(spark, base_dir))


def enriched_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the enriched table, write it, and return the written table."""
    return write_table(load_enriched(spark, base_dir), spark, "enriched_areas")


def _in_region(areas: DataFrame, region_id: int | None) -> DataFrame:
    """The rows that a scope's panel needs; the filter reaches the scan."""
    return areas if region_id in (None, NATION) else areas.where(F.col("region_id") == region_id)


def _scope_rows(panel: DataFrame, region_id: int | None) -> DataFrame:
    return panel if region_id is None else panel.where(F.col("scope_id") == region_id)


def scope_kpis(spark: SparkSession, base_dir: str, region_id: int | None = None) -> DataFrame:
    """Mean prevalence overall and by sex, area count and areas per class, per scope."""
    return _scope_rows(
        summaries.kpis_by_scope(_in_region(load_enriched(spark, base_dir), region_id)), region_id)


def scope_kpi_labels(spark: SparkSession, base_dir: str, region_id: int | None = None) -> DataFrame:
    """The headline indicators as report-card texts."""
    return summaries.kpi_labels(scope_kpis(spark, base_dir, region_id))


def region_summary(spark: SparkSession, base_dir: str, region_id: int | None = None) -> DataFrame:
    """Areas, children, expected cases, unweighted and weighted prevalence per scope."""
    return _scope_rows(
        summaries.region_summary(_in_region(tables.area_estimates(spark, base_dir), region_id)), region_id)


def population_by_class(spark: SparkSession, base_dir: str, region_id: int | None = None) -> DataFrame:
    """Children and expected working children in areas of each class, per scope."""
    return _scope_rows(
        summaries.population_by_class(_in_region(tables.area_estimates(spark, base_dir), region_id)), region_id)


def class_distribution(spark: SparkSession, base_dir: str, region_id: int | None = None) -> DataFrame:
    """Number and share of areas per class, per scope."""
    return _scope_rows(
        summaries.class_distribution(_in_region(load_enriched(spark, base_dir), region_id)), region_id)


def gap_summary(spark: SparkSession, base_dir: str, region_id: int | None = None) -> DataFrame:
    """Boys-minus-girls gap counts and statistics per scope."""
    return _scope_rows(
        summaries.gap_summary(_in_region(load_enriched(spark, base_dir), region_id)), region_id)


def class_legend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-interval class edges over all delivered rates, with legend labels."""
    return summaries.class_legend(tables.area_estimates(spark, base_dir))


def region_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region filter entries: all regions plus each region in the estimates."""
    return summaries.region_options(tables.area_estimates(spark, base_dir),
                                    tables.region_features(spark, base_dir))


def top_areas(spark: SparkSession, base_dir: str, region_id: int | None = None) -> DataFrame:
    """The 20 highest-prevalence areas per scope and measure."""
    return _scope_rows(
        area_rankings.top_areas(_in_region(load_enriched(spark, base_dir), region_id), 20), region_id)


def top_gaps(spark: SparkSession, base_dir: str, region_id: int | None = None) -> DataFrame:
    """The 15 areas per scope with the largest boys-minus-girls gap."""
    return _scope_rows(
        area_rankings.top_gaps(_in_region(load_enriched(spark, base_dir), region_id), 15), region_id)


def rank_all_areas(spark: SparkSession, base_dir: str, region_id: int | None = None) -> DataFrame:
    """Full ranking of every area per scope and measure."""
    return _scope_rows(
        area_rankings.rank_all_areas(_in_region(load_enriched(spark, base_dir), region_id)), region_id)


def sex_distribution(spark: SparkSession, base_dir: str, region_id: int | None = None) -> DataFrame:
    """Box statistics of area prevalence for boys and girls, per scope."""
    return _scope_rows(
        distribution.sex_distribution(_in_region(load_enriched(spark, base_dir), region_id)), region_id)


# --------------------------------------------------------------------------
# Expected results in DuckDB SQL over the input tables (used by the tests).

_CODE = "lpad(trim({c}), greatest(8, length(trim({c})))::INTEGER, '0')"
# Text comparison: DuckDB's isnan() misses some NaN bit patterns in projections.
_NONAN = "CASE WHEN lower({c}::VARCHAR) LIKE '%nan' THEN NULL ELSE {c} END"

ENRICHED_AREAS_SQL = f"""
WITH est AS (
  SELECT {_CODE.format(c='area_code')} AS area_code, {_NONAN.format(c='rate')} AS rate,
         rate_sd, n, region_id, rate_lower, rate_upper,
         CASE WHEN risk_class IN ('nan', 'None') THEN NULL ELSE risk_class END AS risk_class,
         expected_cases
  FROM area_estimates),
sr AS (
  SELECT {_CODE.format(c='area_code')} AS code, region_id,
         {_NONAN.format(c='rate_male')} AS rate_male,
         {_NONAN.format(c='rate_female')} AS rate_female, gap
  FROM sex_rates),
nm AS (SELECT {_CODE.format(c='area_code')} AS code, area_name FROM area_features)
SELECT est.area_code, est.rate, est.rate_sd, est.n, est.region_id, est.rate_lower,
       est.rate_upper, est.risk_class, est.expected_cases, sr.rate_male, sr.rate_female,
       sr.gap, nm.area_name
FROM est
LEFT JOIN sr ON est.area_code = sr.code AND est.region_id = sr.region_id
LEFT JOIN nm ON est.area_code = nm.code
"""

_SCOPED = f"""
enriched AS ({ENRICHED_AREAS_SQL}),
scoped AS (
  SELECT 0 AS scope_id, * FROM enriched
  UNION ALL
  SELECT region_id AS scope_id, * FROM enriched WHERE region_id IS NOT NULL)
"""

_CLASSES = ("Muy baja", "Baja", "Media", "Alta", "Muy alta")
_CLASS_KEYS = ("muy_baja", "baja", "media", "alta", "muy_alta")

SCOPE_KPIS_SQL = f"""
WITH {_SCOPED}
SELECT scope_id, avg(rate) AS mean_rate, avg(rate_male) AS mean_male,
       avg(rate_female) AS mean_female, count(*)::BIGINT AS n_areas,
       {", ".join(f"count(*) FILTER (WHERE risk_class = '{c}')::BIGINT AS n_{k}"
                  for c, k in zip(_CLASSES, _CLASS_KEYS))},
       count(*) FILTER (WHERE risk_class IS NULL)::BIGINT AS n_unclassified
FROM scoped GROUP BY scope_id
"""

_PCT = "CASE WHEN {c} IS NULL THEN NULL ELSE printf('%.1f%%', {c} * 100) END"
_MUN = "{c}::VARCHAR || ' municipios'"

SCOPE_KPI_LABELS_SQL = f"""
WITH k AS ({SCOPE_KPIS_SQL})
SELECT scope_id, {_PCT.format(c='mean_rate')} AS rate_text,
       {_PCT.format(c='mean_male')} AS male_text, {_PCT.format(c='mean_female')} AS female_text,
       {_MUN.format(c='n_areas')} AS total_text,
       {", ".join(f"{_MUN.format(c='n_' + k)} AS {k}_text" for k in _CLASS_KEYS)},
       {_MUN.format(c='n_unclassified')} AS unclassified_text
FROM k
"""

_EST_SCOPED = f"""
est AS (
  SELECT {_NONAN.format(c='rate')} AS rate, n, region_id, expected_cases,
         CASE WHEN risk_class IN ('nan', 'None') THEN NULL ELSE risk_class END AS risk_class
  FROM area_estimates),
scoped AS (
  SELECT 0 AS scope_id, * FROM est
  UNION ALL
  SELECT region_id AS scope_id, * FROM est WHERE region_id IS NOT NULL)
"""

REGION_SUMMARY_SQL = f"""
WITH {_EST_SCOPED}
SELECT scope_id, count(*)::BIGINT AS n_areas, sum(n)::BIGINT AS n_children,
       sum(expected_cases)::BIGINT AS expected_cases, avg(rate) AS mean_rate,
       CASE WHEN sum(n) FILTER (WHERE rate IS NOT NULL) = 0 THEN NULL
            ELSE sum(rate * n) / sum(n) FILTER (WHERE rate IS NOT NULL) END AS weighted_rate,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM scoped GROUP BY scope_id
"""

POPULATION_BY_CLASS_SQL = f"""
WITH {_EST_SCOPED},
classes AS (
  SELECT * FROM (VALUES {", ".join(f"({i + 1}, '{c}')" for i, c in enumerate(_CLASSES))},
                        (6, NULL)) t(class_order, risk_class)),
scopes AS (SELECT DISTINCT scope_id FROM scoped),
tagged AS (
  SELECT scope_id, n, expected_cases,
         CASE risk_class {" ".join(f"WHEN '{c}' THEN {i + 1}" for i, c in enumerate(_CLASSES))}
              ELSE CASE WHEN risk_class IS NULL THEN 6 END END AS class_order
  FROM scoped)
SELECT s.scope_id, c.class_order, c.risk_class,
       count(t.class_order)::BIGINT AS n_areas,
       coalesce(sum(t.n), 0)::BIGINT AS n_children,
       coalesce(sum(t.expected_cases), 0)::BIGINT AS expected_cases
FROM scopes s CROSS JOIN classes c
LEFT JOIN tagged t ON t.scope_id = s.scope_id AND t.class_order = c.class_order
GROUP BY s.scope_id, c.class_order, c.risk_class
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH {_SCOPED},
classes AS (
  SELECT * FROM (VALUES {", ".join(f"({i + 1}, '{c}')" for i, c in enumerate(_CLASSES))})
  t(class_order, risk_class)),
scopes AS (SELECT DISTINCT scope_id FROM scoped),
counts AS (
  SELECT scope_id, risk_class, count(*) AS n FROM scoped
  WHERE risk_class IN ({", ".join(f"'{c}'" for c in _CLASSES)}) GROUP BY ALL),
grid AS (
  SELECT s.scope_id, c.class_order, c.risk_class, k.n::BIGINT AS n_areas
  FROM scopes s CROSS JOIN classes c
  LEFT JOIN counts k ON k.scope_id = s.scope_id AND k.risk_class = c.risk_class)
SELECT scope_id, class_order, risk_class, n_areas,
       n_areas / sum(n_areas) OVER (PARTITION BY scope_id) AS share
FROM grid
"""

GAP_SUMMARY_SQL = f"""
WITH {_SCOPED},
g AS (SELECT scope_id, rate_male - rate_female AS gap FROM scoped)
SELECT scope_id, count(*) FILTER (WHERE gap > 0)::BIGINT AS n_boys_higher,
       count(*) FILTER (WHERE gap < 0)::BIGINT AS n_girls_higher,
       count(*) FILTER (WHERE gap = 0)::BIGINT AS n_equal,
       count(*) FILTER (WHERE gap IS NULL)::BIGINT AS n_missing,
       avg(gap) AS mean_gap, min(gap) AS min_gap, max(gap) AS max_gap
FROM g GROUP BY scope_id
"""

CLASS_LEGEND_SQL = f"""
WITH r AS (
  SELECT min(r) AS lo, max(r) AS hi
  FROM (SELECT {_NONAN.format(c='rate')} AS r FROM area_estimates)),
classes AS (
  SELECT * FROM (VALUES {", ".join(f"({i + 1}, '{c}')" for i, c in enumerate(_CLASSES))})
  t(class_order, risk_class)),
e AS (
  SELECT class_order, risk_class,
         lo + (hi - lo) / 5.0 * (class_order - 1)::DOUBLE AS lower,
         lo + (hi - lo) / 5.0 * class_order::DOUBLE AS upper
  FROM classes, r)
SELECT class_order::INTEGER AS class_order, risk_class, lower, upper,
       risk_class || ' (' || printf('%.1f%%', lower * 100) || ' - '
       || printf('%.1f%%', upper * 100) || ')' AS label
FROM e
"""

REGION_OPTIONS_SQL = """
WITH names AS (
  SELECT trim(region_code)::INTEGER AS region_id, arg_max(region_name, feature_id) AS name
  FROM region_features GROUP BY 1),
regions AS (SELECT DISTINCT region_id FROM area_estimates WHERE region_id IS NOT NULL)
SELECT 0 AS region_id, 'Todas las regiones' AS label
UNION ALL
SELECT r.region_id, 'Región ' || r.region_id::VARCHAR || ' — ' || coalesce(n.name, '')
FROM regions r LEFT JOIN names n USING (region_id)
"""

_MEASURE_ROWS = f"""
WITH {_SCOPED},
m AS (
  SELECT scope_id, 'total' AS measure, rate AS value, area_code, area_name, risk_class, n
  FROM scoped
  UNION ALL SELECT scope_id, 'hombre', rate_male, area_code, area_name, risk_class, n FROM scoped
  UNION ALL SELECT scope_id, 'mujer', rate_female, area_code, area_name, risk_class, n
  FROM scoped),
r AS (
  SELECT *, row_number() OVER (PARTITION BY scope_id, measure
              ORDER BY value DESC NULLS LAST, area_code ASC NULLS LAST,
                       area_name ASC NULLS LAST) AS rank,
         count(*) OVER (PARTITION BY scope_id, measure) AS n_in_scope
  FROM m)
"""

TOP_AREAS_SQL = f"""
{_MEASURE_ROWS}
SELECT scope_id, measure, rank::INTEGER AS rank, area_code, area_name, value, risk_class, n
FROM r WHERE rank <= 20
"""

RANK_ALL_AREAS_SQL = f"""
{_MEASURE_ROWS}
SELECT scope_id, measure, rank::BIGINT AS rank, area_code, area_name, value,
       n_in_scope::BIGINT AS n_in_scope
FROM r
"""

TOP_GAPS_SQL = f"""
WITH {_SCOPED},
r AS (
  SELECT scope_id, area_code, rate_male - rate_female AS gap,
         row_number() OVER (PARTITION BY scope_id
                            ORDER BY rate_male - rate_female DESC NULLS LAST,
                                     area_code ASC NULLS LAST) AS rank
  FROM scoped)
SELECT scope_id, rank::INTEGER AS rank, area_code, gap FROM r WHERE rank <= 15
"""

SEX_DISTRIBUTION_SQL = f"""
WITH {_SCOPED},
rows AS (
  SELECT scope_id, 'Niños' AS sex, rate_male AS value FROM scoped
  UNION ALL SELECT scope_id, 'Niñas', rate_female FROM scoped),
groups AS (SELECT DISTINCT scope_id, sex FROM rows),
vals AS (
  SELECT scope_id, sex, value,
         row_number() OVER (PARTITION BY scope_id, sex ORDER BY value) - 1 AS i,
         count(*) OVER (PARTITION BY scope_id, sex) AS n
  FROM rows WHERE value IS NOT NULL),
pos AS (
  SELECT scope_id, sex, n, p,
         least(greatest(n::DOUBLE * p - 0.5, 0.0), (n - 1)::DOUBLE) AS pos
  FROM (SELECT DISTINCT scope_id, sex, n FROM vals),
       (VALUES (0.25::DOUBLE), (0.5::DOUBLE), (0.75::DOUBLE)) t(p)),
q AS (
  SELECT pos.scope_id, pos.sex, pos.n, pos.p,
         lo.value + (pos.pos - floor(pos.pos)) * (hi.value - lo.value) AS q
  FROM pos
  JOIN vals lo ON lo.scope_id = pos.scope_id AND lo.sex = pos.sex AND lo.i = floor(pos.pos)
  JOIN vals hi ON hi.scope_id = pos.scope_id AND hi.sex = pos.sex AND hi.i = ceil(pos.pos)),
qs AS (
  SELECT scope_id, sex, max(n) AS n,
         max(q) FILTER (WHERE p = 0.25) AS q1, max(q) FILTER (WHERE p = 0.5) AS median,
         max(q) FILTER (WHERE p = 0.75) AS q3
  FROM q GROUP BY scope_id, sex),
w AS (
  SELECT qs.scope_id, qs.sex,
         min(v.value) FILTER (WHERE v.value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
         max(v.value) FILTER (WHERE v.value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
         count(*) FILTER (WHERE v.value < q1 - 1.5 * (q3 - q1)
                             OR v.value > q3 + 1.5 * (q3 - q1)) AS n_outliers
  FROM qs JOIN vals v ON v.scope_id = qs.scope_id AND v.sex = qs.sex
  GROUP BY qs.scope_id, qs.sex)
SELECT g.scope_id, g.sex, coalesce(qs.n, 0)::BIGINT AS n_values, qs.q1, qs.median, qs.q3,
       w.lower_whisker, w.upper_whisker, w.n_outliers::BIGINT AS n_outliers
FROM groups g
LEFT JOIN qs ON qs.scope_id = g.scope_id AND qs.sex = g.sex
LEFT JOIN w ON w.scope_id = g.scope_id AND w.sex = g.sex
"""
