"""Declared schemas of every input table.

Types are never inferred: inference would turn zero-padded codes such as
``01000001`` into numbers and drop the leading zero.
"""

from pyspark.sql import types as T

_S, _I, _L, _D, _B, _TS = (
    T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
    T.BooleanType(), T.TimestampType(),
)


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CHILDREN = _struct(
    ("record_id", _L), ("household_id", _L), ("area_code", _S), ("region_id", _I),
    ("source", _S), ("sex", _S), ("age", _I), ("zone", _S), ("head_sex", _S),
    ("head_education", _S), ("piped_water", _B), ("farmland", _B),
    ("overcrowded", _B), ("enrolled", _B), ("score", _D), ("works", _I),
    ("recorded_at", _TS), ("received_at", _TS),
)

AREA_ESTIMATES = _struct(
    ("area_code", _S), ("rate", _D), ("rate_sd", _D), ("n", _L), ("region_id", _I),
    ("rate_lower", _D), ("rate_upper", _D), ("risk_class", _S), ("expected_cases", _L),
)

ESTIMATE_DELIVERIES = _struct(
    ("estimate_id", _L), ("delivered_at", _TS), ("area_code", _S), ("region_id", _I),
    ("rate", _D), ("n", _L), ("risk_class", _S),
)

SEX_RATES = _struct(
    ("area_code", _S), ("region_id", _I), ("rate_male", _D), ("rate_female", _D),
    ("gap", _D),
)

AREA_FEATURES = _struct(
    ("feature_id", _L), ("area_code", _S), ("area_name", _S), ("region_id", _I),
    ("geometry_type", _S), ("coordinates", _S),
)

REGION_FEATURES = _struct(("feature_id", _L), ("region_code", _S), ("region_name", _S))

# Profile dimensions: the stem of each level's count/share columns, in the
# order the profile table stores them.
PROFILE_STEMS = (
    "head_female", "head_male", "edu_primary", "edu_secondary", "edu_tertiary",
    "water_none", "water_piped", "land_none", "land_farm", "zone_urban",
    "zone_rural", "crowd_no", "crowd_yes",
)

POPULATION_PROFILE = _struct(
    ("scope_id", _I), ("scope_name", _S), ("n_total", _L), ("n_boys", _L),
    ("n_girls", _L), ("pct_boys", _D), ("pct_girls", _D),
    *[f for stem in PROFILE_STEMS for f in ((f"{stem}_n", _L), (f"{stem}_pct", _D))],
    ("enrol_sec_mean", _D),
)

# Built tables (outputs that other jobs read back).
BUILT_AREA_ESTIMATES = AREA_ESTIMATES

BUILT_SEX_RATES = _struct(
    ("area_code", _S), ("region_id", _I), ("rate_male", _D), ("rate_female", _D),
    ("gap", _D), ("n_male", _L), ("n_female", _L),
)

BY_NAME = {
    "children": CHILDREN,
    "area_estimates": AREA_ESTIMATES,
    "estimate_deliveries": ESTIMATE_DELIVERIES,
    "sex_rates": SEX_RATES,
    "area_features": AREA_FEATURES,
    "region_features": REGION_FEATURES,
    "population_profile": POPULATION_PROFILE,
}
