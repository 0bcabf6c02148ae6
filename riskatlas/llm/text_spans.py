"""Find and list pattern matches with their positions, in DataFrame functions only.

A span is a struct of ``kind``, ``start``, ``end`` (code points, end exclusive),
``value`` and the text just before and after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,value:string,left:string,right:string>"


def find_spans(text: Column, kind: str, pattern: str, around: int = 0,
               wanted: Callable[[Column], Column] | None = None) -> Column:
    """All matches of a pattern, leftmost first, as an array of spans.

    The pattern must not match empty text.  Positions follow from the lengths
    of the matches and of what lies between them.  ``wanted`` tells by its value
    whether a match is listed (default: all).
    """
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(between.alias("gap"), found.alias("value"),
                          F.slice(between, 2, F.size(between)).alias("next"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["value"])
        left = F.right(piece["gap"], F.lit(around)) if around else F.lit("")
        right = F.left(piece["next"], F.lit(around)) if around else F.lit("")
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        piece["value"].alias("value"), left.alias("left"), right.alias("right"))
        spans = F.concat(done["spans"], F.array(span.cast(SPAN)))
        if wanted is not None:
            spans = F.when(wanted(piece["value"]), spans).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    # The last piece has text but no match.
    matched = F.filter(pieces, lambda piece: piece["value"].isNotNull())
    return F.when(F.size(found) > 0, F.aggregate(matched, nothing, add)["spans"]).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def sorted_spans(spans: Column, kinds: list[str], start_first: bool) -> Column:
    """Spans in order of start and kind (as listed), or of kind and start."""
    order = F.array(*(F.lit(kind) for kind in kinds))

    def key(span: Column) -> Column:
        keys = [span["start"], F.array_position(order, span["kind"]).cast("int")]
        first, second = keys if start_first else keys[::-1]
        return F.struct(first.alias("first"), second.alias("second"), span.alias("span"))

    return F.transform(F.array_sort(F.transform(spans, key)), lambda s: s["span"])
