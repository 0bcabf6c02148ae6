"""The normal distribution as column expressions, accurate far into the tails."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Up to here a power series is used, beyond it a continued fraction.
_NEAR = 3.0
_TERMS = 80


def upper_tail(z: Column) -> Column:
    """The probability that a standard normal variable exceeds ``z`` (0 or more)."""
    density = F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    start = F.struct(z.alias("term"), z.alias("sum"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] * z * z / (2 * i + 1)
        return F.struct(term.alias("term"), (acc["sum"] + term).alias("sum"))

    series = F.aggregate(F.sequence(F.lit(1), F.lit(_TERMS)), start, add, lambda acc: acc["sum"])
    fraction = F.aggregate(F.sequence(F.lit(_TERMS), F.lit(1), F.lit(-1)), z, lambda acc, i: z + i / acc)
    return F.when(z < _NEAR, 0.5 - density * series).otherwise(density / fraction)


def between(low: Column, high: Column) -> Column:
    """The probability of a value between ``low`` standard deviations below the mean and
    ``high`` above it; a null side has no limit."""
    return 1 - F.coalesce(upper_tail(low), F.lit(0.0)) - F.coalesce(upper_tail(high), F.lit(0.0))
