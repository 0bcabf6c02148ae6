"""Jobs over the delivered population profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskatlas.operators import profile
from riskatlas.sources import tables


def profile_card(spark: SparkSession, base_dir: str) -> DataFrame:
    """Formatted profile card per scope."""
    return profile.profile_card(tables.population_profile(spark, base_dir))


def validate_population_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consistency checks of the delivered profile."""
    return profile.validate_population_profile(tables.population_profile(spark, base_dir))


# --------------------------------------------------------------------------
# Expected results in DuckDB SQL over the input tables (used by the tests).

_STEMS = ("head_female", "head_male", "edu_primary", "edu_secondary", "edu_tertiary",
          "water_none", "water_piped", "land_none", "land_farm", "zone_urban",
          "zone_rural", "crowd_no", "crowd_yes")
_CARD = (("total", "n_total", None), ("boys", "n_boys", "pct_boys"),
         ("girls", "n_girls", "pct_girls"), ("urban", "zone_urban_n", "zone_urban_pct"),
         ("rural", "zone_rural_n", "zone_rural_pct"),
         *[(s, f"{s}_n", f"{s}_pct") for s in (
             "head_female", "head_male", "water_piped", "water_none", "crowd_no",
             "crowd_yes", "edu_primary", "edu_secondary", "edu_tertiary", "land_farm",
             "land_none")])


def _card_sql():
    cols = []
    for name, cnt, pct in _CARD:
        cols.append(f"format('{{:,}}', {cnt}::BIGINT) AS {name}")
        if pct:
            cols.append(f"printf('%.1f%%', {pct} * 100) AS {name}_pct")
    cols.append("printf('%.1f%%', enrol_sec_mean * 100) AS enrolment")
    return ", ".join(cols)


PROFILE_CARD_SQL = f"SELECT scope_id, {_card_sql()} FROM population_profile"

_DIMS = (("n_boys", "n_girls"), ("head_female_n", "head_male_n"),
         ("edu_primary_n", "edu_secondary_n", "edu_tertiary_n"),
         ("water_none_n", "water_piped_n"), ("land_none_n", "land_farm_n"),
         ("zone_urban_n", "zone_rural_n"), ("crowd_no_n", "crowd_yes_n"))
_COUNTS = ("n_total", "n_boys", "n_girls", *[f"{s}_n" for s in _STEMS])
_SHARES = (("pct_boys", "n_boys"), ("pct_girls", "n_girls"),
           *[(f"{s}_pct", f"{s}_n") for s in _STEMS])

VALIDATE_POPULATION_PROFILE_SQL = f"""
WITH r AS (
  SELECT {", ".join(f"sum({c}) AS s_{c}" for c in _COUNTS)},
         sum(enrol_sec_mean * n_total) / sum(n_total) AS s_enrol
  FROM population_profile WHERE scope_id <> 0)
SELECT scope_id,
       coalesce({" AND ".join("(" + " + ".join(d) + ") = n_total" for d in _DIMS)}, false)
         AS counts_ok,
       {" AND ".join(f"coalesce(abs({p} - {c} / n_total) <= 1e-12, false)" for p, c in _SHARES)}
         AS shares_ok,
       CASE WHEN scope_id = 0 THEN
         {" AND ".join(f"coalesce({c} = s_{c}, false)" for c in _COUNTS)}
         AND coalesce(abs(enrol_sec_mean - s_enrol) <= 1e-9, false) END AS rollup_ok
FROM population_profile, r
"""
