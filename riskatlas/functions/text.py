"""Text keys that need Unicode rules Spark has no built-in for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def name_key_value(name: str | None) -> str | None:
    """NFC form, trimmed, inner white space collapsed to one space, case-folded."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).casefold()


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Comparison key of a place name (Arrow-batched; Spark has no NFC or casefold)."""
    return names.map(name_key_value, na_action="ignore")
