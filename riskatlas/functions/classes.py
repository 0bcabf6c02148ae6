"""Risk classes: labels, order, colours and equal-interval classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five risk classes, lowest to highest, as labelled in the report.
CLASS_LABELS = ("Muy baja", "Baja", "Media", "Alta", "Muy alta")

# Output column suffix of each class, in the same order.
CLASS_KEYS = ("muy_baja", "baja", "media", "alta", "muy_alta")

# Map colour of each class (viridis, five steps), and of a missing class.
CLASS_COLOURS = {
    "Muy baja": "#fde725",
    "Baja": "#35b779",
    "Media": "#31688e",
    "Alta": "#443983",
    "Muy alta": "#440154",
}
MISSING_CLASS_COLOUR = "#cccccc"

# Text markers that mean "no class" in delivered files.
MISSING_CLASS_MARKERS = ("nan", "None")


def normalize_class(col: Column | str) -> Column:
    """Delivered class label with the missing-value markers turned into null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*MISSING_CLASS_MARKERS), c)


def class_order(col: Column | str) -> Column:
    """1..5 for the five labels (exact text), null for anything else."""
    c = F.col(col) if isinstance(col, str) else col
    pos = F.array_position(F.array(*[F.lit(x) for x in CLASS_LABELS]), c)
    return F.when(pos > 0, pos.cast("int"))


def class_colour(col: Column | str) -> Column:
    """Colour of a class; grey for a null class, null for an unknown label."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.when(c.isNull(), F.lit(MISSING_CLASS_COLOUR))
    for label, colour in CLASS_COLOURS.items():
        expr = expr.when(c == label, F.lit(colour))
    return expr


def equal_interval_class(value: Column, lo: Column, hi: Column, k: int = 5) -> Column:
    """Equal-interval class of ``value`` between ``lo`` and ``hi``.

    The width is ``w = (hi - lo) / k``; the first class holds values up to
    ``lo + w`` (the minimum included), class i values up to ``lo + i*w``, and
    the last class everything above.  When ``hi == lo`` every value is in the
    first class.  A null value has no class.
    """
    w = (hi - lo) / F.lit(float(k))
    expr = F.when(value.isNull(), F.lit(None).cast("string")).when(
        hi == lo, F.lit(CLASS_LABELS[0]))
    for i in range(1, k):
        expr = expr.when(value <= lo + w * F.lit(float(i)), F.lit(CLASS_LABELS[i - 1]))
    return expr.otherwise(F.lit(CLASS_LABELS[k - 1]))
