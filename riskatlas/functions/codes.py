"""Area codes and small keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AREA_CODE_WIDTH = 8


def normalize_code(col: Column | str, width: int = AREA_CODE_WIDTH) -> Column:
    """Trim a code and left-pad it with ``0`` to ``width`` characters.

    Padding never truncates: a longer code keeps every character.  Null stays
    null.
    """
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.lpad(c, F.greatest(F.lit(width), F.length(c)), "0")


def is_valid_code(code: Column, width: int = AREA_CODE_WIDTH) -> Column:
    """True when a normalized code is exactly ``width`` digits (null is false)."""
    return F.coalesce(code.rlike(f"^[0-9]{{{width}}}\\z"), F.lit(False))


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes SQL null, so averages and extremes skip it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)
