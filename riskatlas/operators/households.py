"""The household table: what the records of a household's children agree on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Attributes of the household that each child's record repeats.
SHARED_COLUMNS = ("area_code", "region_id", "source", "zone", "head_sex", "head_education",
                  "piped_water", "farmland", "overcrowded")


def build_households(clean: DataFrame) -> DataFrame:
    """One row per household: its children, and the most frequent value of each attribute.

    Nulls don't count, so what one child's record lacks is filled from the
    others; ties go to the smallest value.  ``conflicts`` names the attributes
    with two or more different values.  Values are counted in each task before
    the shuffle, so a household with very many records costs little more.
    """
    values = clean.groupBy("household_id").agg(
        F.count("*").alias("n_children"), F.min("recorded_at").alias("first_recorded_at"),
        *(F.mode(c, True).alias(c) for c in SHARED_COLUMNS),
        *((F.min(c) != F.max(c)).alias(f"{c}_differs") for c in SHARED_COLUMNS))
    named = F.array(*(F.when(F.col(f"{c}_differs"), F.lit(c)) for c in SHARED_COLUMNS))
    return values.select("household_id", "n_children", "first_recorded_at", *SHARED_COLUMNS,
                         F.array_compact(named).alias("conflicts"))
