"""Delimited (CSV) tables: write them, and read delivered files with a declared schema.

Codes are read as text, so a zero-padded ``0101`` keeps its leading zero;
the header names the columns (in any order).  An empty field is null, a quoted
empty one is empty text, and quotes in a text are doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskatlas.sources import schemas


_FORMAT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"',
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Stands for an empty field while a file is read, so that empty text differs from it.
_NO_VALUE = "\0"


def write_delimited(df: DataFrame, path: str) -> None:
    """Write a table as comma-separated files with a header, so that every value survives."""
    df.write.options(**_FORMAT, nullValue="", emptyValue='""').csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   sep: str = ",") -> DataFrame:
    """Read UTF-8 delimited files with a header line, typed by ``schema``.

    Columns are matched by header name, not position.  Every field is read
    as text and cast to its declared type; a missing column or a value that
    does not fit its type is an error, not a silent null.
    """
    raw = (spark.read.options(**_FORMAT, sep=sep, nullValue=_NO_VALUE, emptyValue="")
           .option("multiLine", True).option("mode", "FAILFAST").csv(path))
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: header lacks columns {missing}")
    cols = []
    for f in schema.fields:
        text = F.col(f"`{f.name}`")
        typed = text if isinstance(f.dataType, T.StringType) else _strict_cast(text, f.dataType)
        cols.append(typed.alias(f.name))
    return raw.select(*cols)


def _strict_cast(text, dtype):
    """Cast text to ``dtype``; a non-empty value that does not parse raises an error."""
    value = F.trim(text).try_cast(dtype)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(
        F.concat(F.lit(f"cannot read as {dtype.simpleString()}: "), text))).otherwise(value)


def read_delimited_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a delivered input table (by table name) from delimited files."""
    return read_delimited(spark, path, schemas.BY_NAME[name])
