"""Display texts of the report: percents, counts and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit word used after area counts on the report cards.
AREA_UNIT = "municipios"

# Label of the "all regions" filter entry.
ALL_REGIONS_LABEL = "Todas las regiones"


def percent_text(col: Column | str) -> Column:
    """``x * 100`` rounded to one decimal (half-even on the binary value), then ``%``.

    ``0.0625`` gives ``6.2%`` and ``0.0015`` gives ``0.1%``; null stays null.
    ``format_number`` rounds the exact double, like Python's ``.1%``; its
    thousands separator is removed.
    """
    c = F.col(col) if isinstance(col, str) else col
    txt = F.regexp_replace(F.format_number(c * F.lit(100.0), 1), ",", "")
    return F.when(c.isNotNull(), F.concat(txt, F.lit("%")))


def count_text(col: Column | str) -> Column:
    """A count truncated to an integer, with a comma every three digits."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_number(c.cast("long"), 0)


def count_label(col: Column | str, unit: str = AREA_UNIT) -> Column:
    """``'<n> <unit>'`` with no separator and no singular form."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat_ws(" ", c.cast("long").cast("string"), F.lit(unit))


def region_label(region_id: Column, name: Column) -> Column:
    """``'Región <id> — <name>'`` (an em dash between single spaces)."""
    return F.concat(F.lit("Región "), region_id.cast("string"), F.lit(" — "),
                    F.coalesce(name, F.lit("")))


def class_label(label: Column, lower: Column, upper: Column) -> Column:
    """Legend text ``'<class> (<lower%> - <upper%>)'``."""
    return F.concat(label, F.lit(" ("), percent_text(lower), F.lit(" - "),
                    percent_text(upper), F.lit(")"))
