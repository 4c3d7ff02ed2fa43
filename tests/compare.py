"""Helpers that compare a Spark result with a DuckDB result of reference SQL."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pandas as pd

TABLES = [
    "obs_raw",
    "site_lines",
    "station_list_lines",
    "name_aliases",
    "station_registry",
    "daily_loaded",
    "model_forecasts",
    "city_map",
    "weather_alerts",
]


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


def duck(sf_dir: str | Path, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(sf_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if not hasattr(v, "__len__") or isinstance(v, str):
        try:
            if pd.isna(v):
                return None
        except (TypeError, ValueError):
            pass
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "is_finite"):  # Decimal
        return float(v)
    return v


def _close(a, b, tol: float) -> bool:
    """Equal; only fractions may differ, by ``tol`` relative to their size."""
    if isinstance(a, float) and isinstance(b, float) and not (a.is_integer() and b.is_integer()):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _tie(a, b, tol: float) -> bool:
    """Close, or a fraction rounded to two decimals the other way."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_tie(x, y, tol) for x, y in zip(a, b))
    fractions = isinstance(a, float) and isinstance(b, float) and not (a.is_integer() and b.is_integer())
    return _close(a, b, tol) or (fractions and abs(abs(a - b) - 0.01) < 1e-7)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, tol: float = 1e-6, max_ties: float = 0.005):
    """Return a list of problems (empty when the results agree as multisets of rows).

    Whole numbers, dates and text must be equal.  Up to ``max_ties`` of the rows may
    hold a fraction that was rounded to its second decimal the other way.
    """
    cols = list(spark_pdf.columns)
    problems = []
    if sorted(cols) != sorted(duck_pdf.columns):
        return [f"columns differ: {cols} vs {list(duck_pdf.columns)}"]
    a = rows_of(spark_pdf, cols)
    b = rows_of(duck_pdf, cols)
    if len(a) != len(b):
        return [f"row counts differ: {len(a)} vs {len(b)}"]

    def key(r):
        return tuple(
            (x is None, round(x, 1) if isinstance(x, (int, float)) and not isinstance(x, bool) else 0.0,
             str(pd.Timestamp(x)) if hasattr(x, "isoformat") else ("" if isinstance(x, (int, float)) else str(x)))
            for x in r
        )

    a.sort(key=key)
    b.sort(key=key)
    mism = [(x, y) for x, y in zip(a, b) if not _close(x, y, tol)]
    if any(not _tie(x, y, tol) for x, y in mism) or len(mism) > max(1, max_ties * len(a)):
        problems.append(f"{len(mism)} of {len(a)} rows differ; first: {mism[:3]}")
    return problems
