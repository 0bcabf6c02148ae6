"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("children", "area_estimates", "estimate_deliveries", "sex_rates", "area_features", "region_features",
          "population_profile")


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x) if isinstance(x, float) else str(x))
                 for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(None if (not isinstance(v, (list, tuple)) and not hasattr(v, "tolist")
                                  and pd.isna(v)) else _norm(v) for v in rec))
    return out


def _close(a, b, rel=1e-9, abs_=1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a).tz_localize(None) == pd.Timestamp(b).tz_localize(None) \
            if pd.Timestamp(a).tzinfo is None else pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _round_key(row, digits=9):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append((1, f"{x:.{digits}g}"))
        elif x is None:
            out.append((0, ""))
        else:
            out.append((1, str(x)))
    return tuple(out)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns and the same multiset of rows (floats within ``rel``)."""
    assert list(spark_df.columns) == list(expected.columns), (
        f"columns differ: {spark_df.columns} vs {list(expected.columns)}")
    got = sorted(rows_of_spark(spark_df), key=_round_key)
    want = sorted(rows_of_pandas(expected), key=_round_key)
    assert len(got) == len(want), f"row count {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w, rel), f"row differs:\n spark {g}\n duckdb {w}"
