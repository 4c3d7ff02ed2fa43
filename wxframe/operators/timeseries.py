"""Operators on keyed daily series: one row per (key, date).

All of them are window functions over ``Window.partitionBy(key).orderBy(date)``.
A key's rows are at most one per calendar day, so a window partition is
bounded by the length of the key's history however many raw readings the key
delivered; skewed keys are collapsed by the daily aggregation before any of
these operators runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxframe.config import GAP_LIMIT
from wxframe.functions.scalars import clip_lower, round_half_even


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def daily_mean(df: DataFrame, key: str | Sequence[str], date: str, measures: Sequence[str]) -> DataFrame:
    """Collapse several rows per (key, date) to the mean of each measure's non-null values."""
    return df.groupBy(*_keys(key), date).agg(*[F.avg(m).alias(m) for m in measures])


def densify_daily(df: DataFrame, key: str | Sequence[str], date: str, measures: Sequence[str]) -> DataFrame:
    """One row per calendar day from each key's first to last date.

    Each present row is followed by the missing days up to the next present
    row (found with ``lead``); the added days carry null measures.  This needs
    one window pass and no join against a calendar.  Rows must be unique per
    (key, date).
    """
    keys = _keys(key)
    w = Window.partitionBy(*keys).orderBy(date)
    with_next = df.select(*keys, date, *measures, F.lead(F.col(date)).over(w).alias("_next"))
    last_day = F.coalesce(F.date_sub(F.col("_next"), 1), F.col(date))
    stepped = with_next.select(
        *keys,
        F.col(date).alias("_present"),
        F.explode(F.sequence(F.col(date), last_day)).alias(date),
        *measures,
    )
    is_present = F.col(date) == F.col("_present")
    return stepped.select(*keys, date, *[F.when(is_present, F.col(m)).alias(m) for m in measures])


def interpolate_limited(
    df: DataFrame,
    key: str | Sequence[str],
    date: str,
    measures: Sequence[str],
    limit: int = GAP_LIMIT,
) -> DataFrame:
    """Fill missing values linearly in time, at most ``limit`` days from a known value.

    For a missing day d with previous known day p and next known day n, the
    value is ``vp + (vn - vp) * (d - p) / (n - p)`` when d - p <= limit or
    n - d <= limit.  Before the first or after the last known day, days within
    ``limit`` of it take its value.  Known values are kept.  Expects one row
    per calendar day (see :func:`densify_daily`).

    The next known value is found with a growing frame over the reversed
    order, so both directions are single linear passes.
    """
    keys = _keys(key)
    fwd = Window.partitionBy(*keys).orderBy(F.col(date).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bwd = Window.partitionBy(*keys).orderBy(F.col(date).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = F.col(date)
    cols: list[Column] = []
    for m in measures:
        x = F.col(m)
        known_day = F.when(x.isNotNull(), d)
        p_day = F.last(known_day, ignorenulls=True).over(fwd)
        p_val = F.last(x, ignorenulls=True).over(fwd)
        n_day = F.last(known_day, ignorenulls=True).over(bwd)
        n_val = F.last(x, ignorenulls=True).over(bwd)
        dp = F.datediff(d, p_day)
        dn = F.datediff(n_day, d)
        lim = F.lit(limit)
        filled = (
            F.when(x.isNotNull(), x)
            .when(
                p_day.isNotNull() & n_day.isNotNull() & ((dp <= lim) | (dn <= lim)),
                p_val + (n_val - p_val) * dp / (dp + dn),
            )
            .when(p_day.isNotNull() & n_day.isNull() & (dp <= lim), p_val)
            .when(p_day.isNull() & n_day.isNotNull() & (dn <= lim), n_val)
        )
        cols.append(filled.alias(m))
    return df.select(*keys, date, *cols)


def round_and_clip(df: DataFrame, measures: Sequence[str], clip: Sequence[str] = ("rain_mm",), digits: int = 2) -> DataFrame:
    """Round measures half to even, then raise the ``clip`` measures below 0 to 0."""
    out = df
    for m in measures:
        out = out.withColumn(m, round_half_even(F.col(m), digits))
    for m in clip:
        if m in measures:
            out = out.withColumn(m, clip_lower(F.col(m), 0.0))
    return out


def centered_mean(df: DataFrame, key: str | Sequence[str], date: str, measures: Sequence[str]) -> DataFrame:
    """Mean of the non-null values among the previous, current and next row of a key."""
    keys = _keys(key)
    w = Window.partitionBy(*keys).orderBy(date).rowsBetween(-1, 1)
    return df.select(*[c for c in df.columns if c not in measures], *[F.avg(m).over(w).alias(m) for m in measures])


def add_lags(
    df: DataFrame,
    key: str | Sequence[str],
    date: str,
    measures: Sequence[str],
    lags: Sequence[int],
) -> DataFrame:
    """Add ``<m>_lag<k>``: the value ``k`` rows earlier within the key, in date order."""
    w = Window.partitionBy(*_keys(key)).orderBy(date)
    return df.select("*", *[F.lag(m, k).over(w).alias(f"{m}_lag{k}") for m in measures for k in lags])


def add_rolling(
    df: DataFrame,
    key: str | Sequence[str],
    date: str,
    measures: Sequence[str],
    windows: Sequence[int],
) -> DataFrame:
    """Add trailing ``<m>_rmean<w>`` and ``<m>_rstd<w>`` over the previous ``w`` rows.

    The current row is excluded; nulls are skipped; the standard deviation is
    the sample one (null with fewer than two values).

    Each row gets the sums of all rows up to it, and a window's sums are the
    difference of two of these, so a long window costs no more than a short one.
    Values count with two decimals and as at most 100,000 in size, which keeps the
    sums exact whole numbers.
    """
    rows = Window.partitionBy(*_keys(key)).orderBy(date)
    so_far = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    largest = F.lit(1e5)
    cents = {m: F.round(F.when(F.abs(m) > largest, F.signum(m) * largest).otherwise(F.col(m)) * 100).cast("long") for m in measures}
    sums = [
        column
        for m, x in cents.items()
        for column in (
            F.count(x).over(so_far).alias(f"{m}_n"),
            F.sum(F.coalesce(x, F.lit(0))).over(so_far).alias(f"{m}_s"),
            F.sum(F.coalesce(x * x, F.lit(0))).over(so_far).alias(f"{m}_q"),
        )
    ]
    summed = df.select("*", F.struct(*sums).alias("_upto"))
    ends = summed.select("*", *[F.lag("_upto", k).over(rows).alias(f"_upto{k}") for k in (1, *[w + 1 for w in windows])])
    out = []
    for m in measures:
        for w in windows:
            n, s, q = (F.col(f"_upto1.{m}_{part}") - F.coalesce(F.col(f"_upto{w + 1}.{m}_{part}"), F.lit(0)) for part in "nsq")
            out.append(F.when(n > 0, s / n / 100).alias(f"{m}_rmean{w}"))
            out.append(F.when(n > 1, F.sqrt((n * q - s * s) / (n * (n - 1))) / 100).alias(f"{m}_rstd{w}"))
    return ends.select(*df.columns, *out)


def fill_daily_gaps(
    df: DataFrame,
    key: str | Sequence[str],
    date: str,
    measures: Sequence[str],
    limit: int = GAP_LIMIT,
) -> DataFrame:
    """:func:`densify_daily` followed by :func:`interpolate_limited`, in two sorted passes.

    The neighbours are found on the present rows only: the last known value
    at or before each row (ascending pass, which also finds the next present
    day) and the first known value strictly after it (descending pass).  The
    missing days after a present row lie before the next present row, so they
    share that row's neighbours; they are generated afterwards with
    ``explode`` and filled by the same rule.  One sort fewer than densifying
    first, and the windows run over present rows instead of calendar days.
    """
    keys = _keys(key)
    asc = Window.partitionBy(*keys).orderBy(F.col(date).asc())
    desc = Window.partitionBy(*keys).orderBy(F.col(date).desc())
    fwd = asc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = desc.rowsBetween(Window.unboundedPreceding, -1)
    d = F.col(date)
    neighbours = []
    for m in measures:
        x = F.col(m)
        known_day = F.when(x.isNotNull(), d)
        neighbours += [
            F.last(known_day, ignorenulls=True).over(fwd).alias(f"_{m}_pd"),
            F.last(x, ignorenulls=True).over(fwd).alias(f"_{m}_pv"),
            F.last(known_day, ignorenulls=True).over(after).alias(f"_{m}_nd"),
            F.last(x, ignorenulls=True).over(after).alias(f"_{m}_nv"),
        ]
    rows = df.select(*keys, d.alias("_present"), *measures, F.lead(d).over(asc).alias("_next"), *neighbours)
    last_day = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("_present"))
    days = rows.select("*", F.explode(F.sequence(F.col("_present"), last_day)).alias(date))
    lim = F.lit(limit)
    cols = []
    for m in measures:
        own = F.when(F.col(date) == F.col("_present"), F.col(m))
        p_day, p_val, n_day, n_val = (F.col(f"_{m}_{s}") for s in ("pd", "pv", "nd", "nv"))
        dp = F.datediff(F.col(date), p_day)
        dn = F.datediff(n_day, F.col(date))
        filled = (
            F.when(own.isNotNull(), own)
            .when(
                p_day.isNotNull() & n_day.isNotNull() & ((dp <= lim) | (dn <= lim)),
                p_val + (n_val - p_val) * dp / (dp + dn),
            )
            .when(p_day.isNotNull() & n_day.isNull() & (dp <= lim), p_val)
            .when(p_day.isNull() & n_day.isNotNull() & (dn <= lim), n_val)
        )
        cols.append(filled.alias(m))
    return days.select(*keys, date, *cols)
