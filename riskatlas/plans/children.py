"""Jobs over child records: ingest, builds from records, and record-level summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskatlas.operators import approx, estimates, households, ingest, profile, summaries
from riskatlas.sources import tables
from riskatlas.sources.workspace import cut_lineage
from riskatlas.sources.writers import write_table


def load_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean child records (lazy): one current valid version per record."""
    return ingest.ingest(tables.children(spark, base_dir))


def ingest_children(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean table and its quarantine; return the clean table."""
    latest = cut_lineage(ingest.latest_versions(tables.children(spark, base_dir)))
    write_table(ingest.quarantined_records(latest), spark, "children_quarantine")
    return write_table(ingest.clean_records(latest), spark, "children_clean")


def children_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose latest version fails validation, with the first failing check."""
    latest = ingest.latest_versions(tables.children(spark, base_dir))
    return write_table(ingest.quarantined_records(latest), spark, "children_quarantine")


def built_estimates(clean: DataFrame) -> DataFrame:
    """Classified area estimates from clean records (area-level lineage is cut once)."""
    return estimates.finish_estimates(cut_lineage(estimates.build_area_estimates(clean)))


def build_area_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and write the area estimates table from child records."""
    return write_table(built_estimates(load_clean(spark, base_dir)), spark,
                       "built_area_estimates")


def build_sex_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and write prevalence by sex per area from child records."""
    return write_table(estimates.build_sex_rates(load_clean(spark, base_dir)), spark,
                       "built_sex_rates")


def build_population_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roll child records up to the population profile per region and nation, and write it."""
    return write_table(profile.build_population_profile(load_clean(spark, base_dir)), spark,
                       "built_population_profile")


def area_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population profile of every area from child records."""
    return profile.area_profile(load_clean(spark, base_dir))


def prevalence_by_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean score by level of each profile dimension, per region and nation."""
    return estimates.prevalence_by_dimension(load_clean(spark, base_dir))


def households_per_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Children, distinct households and children per household, per area."""
    return estimates.households_per_area(load_clean(spark, base_dir))


def direct_survey_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct estimates of child labour per area from surveyed children."""
    return estimates.direct_survey_estimates(load_clean(spark, base_dir))


def benchmark_area_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Built area rates scaled to agree with each region's direct survey rate."""
    clean = cut_lineage(load_clean(spark, base_dir))
    return estimates.benchmark_area_rates(cut_lineage(estimates.build_area_estimates(clean)), clean)


def build_households(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the household table from child records and write it."""
    return write_table(households.build_households(load_clean(spark, base_dir)), spark, "households")


def score_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean score against observed working rate by score band."""
    return estimates.score_bands(load_clean(spark, base_dir))


def scope_prevalence_from_children(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person-weighted prevalence per scope from child records."""
    return estimates.scope_prevalence(load_clean(spark, base_dir))


def children_scope_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline indicators per scope over areas built from child records."""
    stats = cut_lineage(estimates.area_statistics(load_clean(spark, base_dir)))
    est = estimates.finish_estimates(estimates.estimates_from_statistics(stats))
    sex = stats.select("area_code", "rate_male", "rate_female")
    return summaries.kpis_by_scope(est.join(sex, "area_code", "left"), with_unclassified=False)


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate score quantiles per region and nation."""
    return approx.score_quantiles_by_scope(load_clean(spark, base_dir))


def approx_area_score_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate person-level box statistics of scores per area."""
    return approx.area_score_quartiles(load_clean(spark, base_dir))


def approx_households_per_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct households per area."""
    return approx.approx_households(load_clean(spark, base_dir))


# --------------------------------------------------------------------------
# Expected results in DuckDB SQL over the input tables (used by the tests).

_CODE = "lpad(trim({c}), greatest(8, length(trim({c})))::INTEGER, '0')"

CLEAN_COLUMNS_SQL = ("record_id, household_id, area_code, region_id, source, sex, age, zone, "
                     "head_sex, head_education, piped_water, farmland, overcrowded, enrolled, "
                     "score, works, recorded_at, received_at")

_LATEST = f"""
latest AS (
  SELECT * EXCLUDE (area_code, sex, rn), {_CODE.format(c='area_code')} AS area_code,
         upper(trim(sex)) AS sex
  FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) AS rn
        FROM children)
  WHERE rn = 1),
checked AS (
  SELECT *, CASE
      WHEN area_code IS NULL OR NOT regexp_full_match(area_code, '[0-9]{{8}}') THEN 'area_code'
      WHEN sex IS NULL OR sex NOT IN ('M', 'F') THEN 'sex'
      WHEN age IS NULL OR age < 5 OR age > 17 THEN 'age'
      WHEN score IS NULL OR lower(score::VARCHAR) LIKE '%nan' OR score < 0 OR score > 1
        THEN 'score'
    END AS reason
  FROM latest),
clean AS (SELECT {CLEAN_COLUMNS_SQL} FROM checked WHERE reason IS NULL)
"""

INGEST_CHILDREN_SQL = f"WITH {_LATEST} SELECT * FROM clean"

CHILDREN_QUARANTINE_SQL = f"""
WITH {_LATEST} SELECT record_id, received_at, reason FROM checked WHERE reason IS NOT NULL
"""

_REGION = """
reg AS (
  SELECT area_code, region_id FROM (
    SELECT area_code, region_id,
           row_number() OVER (PARTITION BY area_code ORDER BY count(*) DESC, region_id) AS rn
    FROM {src} WHERE region_id IS NOT NULL GROUP BY area_code, region_id)
  WHERE rn = 1)
"""

_CLASSES = ("Muy baja", "Baja", "Media", "Alta", "Muy alta")

_BUILT = f"""
{_LATEST},
{_REGION.format(src='clean')},
stats AS (
  SELECT area_code, avg(score) AS rate, stddev_samp(score) AS rate_sd, count(*) AS n
  FROM clean GROUP BY area_code),
rng AS (SELECT min(rate) AS lo, max(rate) AS hi FROM stats),
built AS (
  SELECT s.area_code, s.rate, s.rate_sd, s.n::BIGINT AS n, reg.region_id,
         s.rate - 1.96 * s.rate_sd / sqrt(s.n) AS rate_lower,
         s.rate + 1.96 * s.rate_sd / sqrt(s.n) AS rate_upper,
         CASE WHEN rng.hi = rng.lo THEN 'Muy baja'
              {" ".join(f"WHEN s.rate <= rng.lo + (rng.hi - rng.lo) / 5.0 * {i + 1} "
                        f"THEN '{c}'" for i, c in enumerate(_CLASSES[:4]))}
              ELSE 'Muy alta' END AS risk_class,
         round_even(s.rate * s.n, 0)::BIGINT AS expected_cases
  FROM stats s LEFT JOIN reg USING (area_code), rng)
"""

BUILD_AREA_ESTIMATES_SQL = f"WITH {_BUILT} SELECT * FROM built"

_SEX = f"""
sexr AS (
  SELECT c.area_code, reg.region_id,
         avg(score) FILTER (WHERE sex = 'M') AS rate_male,
         avg(score) FILTER (WHERE sex = 'F') AS rate_female,
         count(*) FILTER (WHERE sex = 'M') AS n_male,
         count(*) FILTER (WHERE sex = 'F') AS n_female
  FROM clean c LEFT JOIN reg USING (area_code) GROUP BY c.area_code, reg.region_id)
"""

BUILD_SEX_RATES_SQL = f"""
WITH {_LATEST}, {_REGION.format(src='clean')}, {_SEX}
SELECT area_code, region_id, rate_male, rate_female, rate_male - rate_female AS gap,
       n_male::BIGINT AS n_male, n_female::BIGINT AS n_female
FROM sexr
"""

_LEVELS = (("head_female", "head_sex = 'F'"), ("head_male", "head_sex = 'M'"),
           ("edu_primary", "head_education = 'primaria_o_menos'"),
           ("edu_secondary", "head_education = 'secundaria'"),
           ("edu_tertiary", "head_education = 'terciaria'"),
           ("water_none", "piped_water = false"), ("water_piped", "piped_water = true"),
           ("land_none", "farmland = false"), ("land_farm", "farmland = true"),
           ("zone_urban", "zone = 'urbano'"), ("zone_rural", "zone = 'rural'"),
           ("crowd_no", "overcrowded = false"), ("crowd_yes", "overcrowded = true"))

_PROFILE_COLS = ", ".join(
    ["count(*)::BIGINT AS n_total",
     "count(*) FILTER (WHERE sex = 'M')::BIGINT AS n_boys",
     "count(*) FILTER (WHERE sex = 'F')::BIGINT AS n_girls",
     "count(*) FILTER (WHERE sex = 'M') / count(*) AS pct_boys",
     "count(*) FILTER (WHERE sex = 'F') / count(*) AS pct_girls"]
    + [f"count(*) FILTER (WHERE {p})::BIGINT AS {s}_n, "
       f"count(*) FILTER (WHERE {p}) / count(*) AS {s}_pct" for s, p in _LEVELS]
    + ["count(*) FILTER (WHERE enrolled) / nullif(count(enrolled), 0) AS enrol_sec_mean"])

BUILD_POPULATION_PROFILE_SQL = f"""
WITH {_LATEST},
scoped AS (
  SELECT 0 AS scope_id, * FROM clean
  UNION ALL SELECT region_id, * FROM clean WHERE region_id IS NOT NULL)
SELECT scope_id, {_PROFILE_COLS} FROM scoped GROUP BY scope_id
"""

AREA_PROFILE_SQL = f"""
WITH {_LATEST}, {_REGION.format(src='clean')},
p AS (SELECT area_code, {_PROFILE_COLS} FROM clean GROUP BY area_code)
SELECT p.area_code, reg.region_id, p.* EXCLUDE (area_code)
FROM p LEFT JOIN reg USING (area_code)
"""

_DIMS = (("sex", "sex", ("'M'", "'F'")), ("zone", "zone", ("'urbano'", "'rural'")),
         ("head_sex", "head_sex", ("'M'", "'F'")),
         ("head_education", "head_education",
          ("'primaria_o_menos'", "'secundaria'", "'terciaria'")),
         ("piped_water", "piped_water::VARCHAR", ("'true'", "'false'")),
         ("farmland", "farmland::VARCHAR", ("'true'", "'false'")),
         ("overcrowded", "overcrowded::VARCHAR", ("'true'", "'false'")))

PREVALENCE_BY_DIMENSION_SQL = f"""
WITH {_LATEST},
scoped AS (
  SELECT 0 AS scope_id, * FROM clean
  UNION ALL SELECT region_id, * FROM clean WHERE region_id IS NOT NULL),
cells AS (
  {" UNION ALL ".join(
      f"SELECT scope_id, '{d}' AS dimension, {e} AS level, score FROM scoped "
      f"WHERE {e} IN ({', '.join(levels)})" for d, e, levels in _DIMS)})
SELECT scope_id, dimension, level, count(*)::BIGINT AS n_records, avg(score) AS mean_score
FROM cells GROUP BY ALL
"""

HOUSEHOLDS_PER_AREA_SQL = f"""
WITH {_LATEST}, {_REGION.format(src='clean')}
SELECT c.area_code, reg.region_id, count(*)::BIGINT AS n_records,
       count(DISTINCT household_id)::BIGINT AS n_households,
       count(*) / count(DISTINCT household_id) AS children_per_household
FROM clean c LEFT JOIN reg USING (area_code) GROUP BY c.area_code, reg.region_id
"""

DIRECT_SURVEY_ESTIMATES_SQL = f"""
WITH {_LATEST},
obs AS (SELECT * FROM clean WHERE source = 'survey' AND works IS NOT NULL),
{_REGION.format(src='obs')},
d AS (
  SELECT area_code, count(*) AS n_obs, count(*) FILTER (WHERE works = 1) AS n_working,
         avg(score) AS mean_score, count(DISTINCT household_id) AS n_households
  FROM obs GROUP BY area_code)
SELECT d.area_code, reg.region_id, n_obs::BIGINT AS n_obs, n_working::BIGINT AS n_working,
       n_working / n_obs AS direct_rate,
       sqrt((n_working / n_obs) * (1 - n_working / n_obs) / n_obs) AS direct_se,
       mean_score, n_households::BIGINT AS n_households
FROM d LEFT JOIN reg USING (area_code)
"""

SCORE_CALIBRATION_SQL = f"""
WITH {_LATEST},
obs AS (SELECT * FROM clean WHERE source = 'survey' AND works IS NOT NULL)
SELECT least(floor(score * 10), 9)::INTEGER AS band, count(*)::BIGINT AS n_records,
       avg(score) AS mean_score, avg(works::DOUBLE) AS observed_rate,
       avg(works::DOUBLE) - avg(score) AS difference
FROM obs GROUP BY 1
"""

SCOPE_PREVALENCE_FROM_CHILDREN_SQL = f"""
WITH {_LATEST},
scoped AS (
  SELECT 0 AS scope_id, * FROM clean
  UNION ALL SELECT region_id, * FROM clean WHERE region_id IS NOT NULL)
SELECT scope_id, count(*)::BIGINT AS n_records, avg(score) AS mean_score,
       avg(score) FILTER (WHERE sex = 'M') AS mean_boys,
       avg(score) FILTER (WHERE sex = 'F') AS mean_girls, sum(score) AS expected_working
FROM scoped GROUP BY scope_id
"""

CHILDREN_SCOPE_KPIS_SQL = f"""
WITH {_BUILT}, {_SEX},
areas AS (
  SELECT b.*, s.rate_male, s.rate_female FROM built b LEFT JOIN sexr s USING (area_code)),
scoped AS (
  SELECT 0 AS scope_id, * FROM areas
  UNION ALL SELECT region_id, * FROM areas WHERE region_id IS NOT NULL)
SELECT scope_id, avg(rate) AS mean_rate, avg(rate_male) AS mean_male,
       avg(rate_female) AS mean_female, count(*)::BIGINT AS n_areas,
       {", ".join(f"count(*) FILTER (WHERE risk_class = '{c}')::BIGINT AS n_{k}"
                  for c, k in zip(_CLASSES, ("muy_baja", "baja", "media", "alta", "muy_alta")))}
FROM scoped GROUP BY scope_id
"""

BENCHMARK_AREA_RATES_SQL = f"""
WITH {_BUILT},
observed AS (
    SELECT area_code, sum(works) AS working, count(works) AS surveyed
    FROM clean WHERE source = 'survey' AND works IS NOT NULL GROUP BY area_code),
factors AS (
    SELECT region_id, (sum(working) / sum(surveyed)) / nullif(sum(n * rate) / sum(n), 0) AS factor
    FROM built LEFT JOIN observed USING (area_code)
    WHERE region_id IS NOT NULL GROUP BY region_id)
SELECT area_code, region_id, n, rate, factor, rate * coalesce(factor, 1) AS benchmarked_rate
FROM built LEFT JOIN factors USING (region_id)"""

_MOST_FREQUENT = ", ".join(f"""
{c}_values AS (
    SELECT household_id, first({c} ORDER BY k DESC, {c}) AS {c}, count(*) AS {c}_kinds
    FROM (SELECT household_id, {c}, count(*) AS k FROM clean WHERE {c} IS NOT NULL GROUP BY ALL)
    GROUP BY household_id)""" for c in households.SHARED_COLUMNS)

BUILD_HOUSEHOLDS_SQL = f"""
WITH {_LATEST}, {_MOST_FREQUENT},
children_of AS (
    SELECT household_id, count(*) AS n_children, min(recorded_at) AS first_recorded_at
    FROM clean GROUP BY household_id)
SELECT household_id, n_children, first_recorded_at, {", ".join(households.SHARED_COLUMNS)},
       list_filter([{", ".join(f"CASE WHEN {c}_kinds > 1 THEN '{c}' END"
                               for c in households.SHARED_COLUMNS)}], lambda x: x IS NOT NULL) AS conflicts
FROM children_of {" ".join(f"LEFT JOIN {c}_values USING (household_id)"
                           for c in households.SHARED_COLUMNS)}"""
