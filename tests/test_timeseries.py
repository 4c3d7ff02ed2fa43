"""Hand-made series for densify, interpolation, smoothing and lags, checked against brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from wxframe.operators.timeseries import add_lags, add_rolling, centered_mean, densify_daily, fill_daily_gaps, interpolate_limited

D0 = dt.date(2024, 1, 1)


def day(i: int) -> dt.date:
    return D0 + dt.timedelta(days=i)


def brute_interpolate(known: dict[int, float], first: int, last: int, limit: int = 3) -> dict[int, float | None]:
    """Reference rule written out day by day."""
    out = {}
    days = sorted(known)
    for d in range(first, last + 1):
        if d in known:
            out[d] = known[d]
            continue
        prev = [k for k in days if k < d]
        nxt = [k for k in days if k > d]
        p = prev[-1] if prev else None
        n = nxt[0] if nxt else None
        if p is not None and n is not None and (d - p <= limit or n - d <= limit):
            out[d] = known[p] + (known[n] - known[p]) * (d - p) / (n - p)
        elif p is not None and n is None and d - p <= limit:
            out[d] = known[p]
        elif p is None and n is not None and n - d <= limit:
            out[d] = known[n]
        else:
            out[d] = None
    return out


# Present days of one key: gaps of exactly 3, 6 and 7 days between known values,
# a key with one row and a key whose measure is never known.
SERIES = {
    "A": {0: 1.0, 4: 5.0, 11: 12.0, 19: 4.0},
    "B": {0: 2.5},
}


def test_densify_gives_one_row_per_day(spark):
    rows = [(k, day(d), v) for k, s in SERIES.items() for d, v in s.items()]
    df = spark.createDataFrame(rows, "k string, d date, x double")
    dense = densify_daily(df, "k", "d", ["x"]).toPandas()
    assert len(dense[dense.k == "A"]) == 20
    assert len(dense[dense.k == "B"]) == 1
    assert dense.groupby("k").d.nunique().to_dict() == {"A": 20, "B": 1}


def test_interpolation_matches_rule(spark):
    # measure y is known only on some present days, to create leading and trailing gaps
    rows = [("A", day(d), v, v if 4 <= d <= 11 else None) for d, v in SERIES["A"].items()]
    rows += [("B", day(0), 2.5, None)]
    df = spark.createDataFrame(rows, "k string, d date, x double, y double")
    dense = densify_daily(df, "k", "d", ["x", "y"])
    got = interpolate_limited(dense, "k", "d", ["x", "y"]).toPandas()
    a = got[got.k == "A"].set_index("d")
    want_x = brute_interpolate(SERIES["A"], 0, 19)
    want_y = brute_interpolate({4: 5.0, 11: 12.0}, 0, 19)
    for i in range(20):
        for col, want in (("x", want_x[i]), ("y", want_y[i])):
            value = a.loc[day(i), col]
            if want is None:
                assert value != value or value is None, (col, i)
            else:
                assert value == pytest.approx(want), (col, i)
    # gap of 7 (days 12..18 between 11 and 19) leaves exactly one null in the middle
    assert a.loc[day(15), "x"] != a.loc[day(15), "x"]
    # known values never change
    for d, v in SERIES["A"].items():
        assert a.loc[day(d), "x"] == v
    b = got[got.k == "B"]
    assert len(b) == 1 and b.y.isna().all()


def test_centered_mean_and_lags(spark):
    rows = [("A", day(i), float(i) if i != 2 else None) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, d date, x double")
    smooth = centered_mean(df, "k", "d", ["x"]).toPandas().set_index("d")
    assert smooth.loc[day(0), "x"] == pytest.approx(0.5)
    assert smooth.loc[day(2), "x"] == pytest.approx(2.0)  # mean of 1 and 3, own null skipped
    assert smooth.loc[day(4), "x"] == pytest.approx(3.5)
    lagged = add_lags(df, "k", "d", ["x"], [1, 3]).toPandas().set_index("d")
    assert lagged.loc[day(4), "x_lag3"] == 1.0
    assert lagged.loc[day(1), "x_lag1"] == 0.0
    assert lagged.loc[day(0), "x_lag1"] != lagged.loc[day(0), "x_lag1"]


def test_two_pass_gap_filling_equals_densify_then_interpolate(spark):
    rng = __import__("numpy").random.default_rng(5)
    rows = []
    for k in ("A", "B", "C"):
        present = sorted(set(int(v) for v in rng.integers(0, 60, 25)))
        for p in present:
            x = float(rng.normal()) if rng.random() > 0.3 else None
            y = float(rng.normal()) if rng.random() > 0.6 else None
            rows.append((k, day(p), x, y))
    df = spark.createDataFrame(rows, "k string, d date, x double, y double")
    two_pass = fill_daily_gaps(df, "k", "d", ["x", "y"]).toPandas().sort_values(["k", "d"]).reset_index(drop=True)
    staged = interpolate_limited(densify_daily(df, "k", "d", ["x", "y"]), "k", "d", ["x", "y"])
    staged = staged.toPandas().sort_values(["k", "d"]).reset_index(drop=True)
    assert len(two_pass) == len(staged)
    for col in ("x", "y"):
        a, b = two_pass[col], staged[col]
        assert ((a.isna() & b.isna()) | ((a - b).abs() < 1e-12)).all()


def test_rolling_statistics_match_pandas(spark):
    rng = np.random.default_rng(4)
    values = np.round(rng.normal(20, 10, 400), 2)
    values[100:150] = 7.77  # no spread at all
    values[200:203] = 99_999.99
    values[rng.random(400) < 0.1] = np.nan
    frame = pd.DataFrame({"k": "a", "day": pd.date_range("2024-01-01", periods=400).date, "v": values})
    df = spark.createDataFrame([(k, d, None if np.isnan(v) else float(v)) for k, d, v in frame.itertuples(index=False)], "k string, day date, v double")
    got = add_rolling(df, "k", "day", ["v"], [7, 30]).orderBy("day").toPandas()
    for w in (7, 30):
        before = frame["v"].shift(1).rolling(w, min_periods=1)
        assert np.allclose(got[f"v_rmean{w}"], before.mean(), atol=1e-6, equal_nan=True)
        want = [np.nanstd(frame["v"][max(0, i - w) : i], ddof=1) if frame["v"][max(0, i - w) : i].count() > 1 else np.nan for i in range(400)]
        assert np.allclose(got[f"v_rstd{w}"], want, atol=1e-6, equal_nan=True)
