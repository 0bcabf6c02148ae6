"""Add columns computed from whole Arrow batches to a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from riskatlas.llm.text_arrays import column_bytes, text_groups


def add_text_columns(frame: DataFrame, text: str, fields: list[StructField],
                     compute: Callable[[np.ndarray, np.ndarray], list[pa.Array]],
                     keep: list[str] | None = None) -> DataFrame:
    """Append columns that ``compute`` derives from a text column.

    ``compute`` gets the UTF-8 bytes and the offsets of a few texts at a time
    and returns one Arrow array per field.  ``keep`` lists the input columns to
    return (default: all).  An input column with the name of a new one is
    replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (frame.columns if keep is None else keep) if c.lower() not in new]
    schema = StructType([frame.schema[c] for c in kept] + fields)
    places = [frame.columns.index(c) for c in kept]
    column = frame.columns.index(text)
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column(column))
            for low, high in text_groups(offsets):
                added = compute(data[offsets[low]:offsets[high]],
                                offsets[low:high + 1] - offsets[low])
                rest = [batch.column(i).slice(low, high - low) for i in places]
                yield pa.RecordBatch.from_arrays(rest + added, names=names)

    return frame.mapInArrow(run, schema)


def safe_names(frame: DataFrame, *needed: str) -> list[str]:
    """Column names that clash with none an operator adds; ``needed`` ones stay."""
    return [c if c in needed else f"given_{i}" for i, c in enumerate(frame.columns)]
