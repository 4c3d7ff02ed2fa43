"""Scoring delivered forecasts against the clean observations.

A *pair* is one distinct delivered forecast row and one of the six measures
with prediction ``p``, the observed value ``a`` on the forecast date and the
persistence baseline ``b`` (the observed value on the last known date).
Forecast rows are joined to the observations by (station, date) equi-joins
before the six measures are unpivoted, so each join runs once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.config import FORECAST_MEASURES, HORIZON, SEQ_LEN, STD_EPS, TEST_START
from wxframe.operators.scalar import one_row

# Loss weight of forecast day 1..7 before normalising by their mean.
HORIZON_WEIGHTS = [2.0, 1.5, 1.2, 1.0, 1.0, 1.0, 1.0]


def forecast_pairs(
    forecasts: DataFrame, clean: DataFrame, measures: Sequence[str] = FORECAST_MEASURES, require_baseline: bool = True
) -> DataFrame:
    """Long table (station_name, forecast_day, measure, p, a, b) of complete pairs."""
    # a run delivered twice repeats its rows exactly: one row per (station, run, day) is kept
    fc = forecasts.dropDuplicates(["station_id", "generated_at", "forecast_day"]).select(
        "station_name", "last_known_date", "forecast_date", "forecast_day", *measures
    )
    obs = clean.select("station_name", "obs_date", *measures)
    actual = obs.select(
        "station_name", F.col("obs_date").alias("forecast_date"), *[F.col(m).alias(f"{m}__a") for m in measures]
    )
    base = obs.select(
        "station_name", F.col("obs_date").alias("last_known_date"), *[F.col(m).alias(f"{m}__b") for m in measures]
    )
    joined = fc.join(actual, ["station_name", "forecast_date"]).join(base, ["station_name", "last_known_date"], "left")
    stacked = ", ".join(f"'{m}', `{m}`, `{m}__a`, `{m}__b`" for m in measures)
    long = joined.selectExpr("station_name", "forecast_day", f"stack({len(measures)}, {stacked}) AS (measure, p, a, b)")
    complete = F.col("p").isNotNull() & F.col("a").isNotNull()
    if require_baseline:
        complete = complete & F.col("b").isNotNull()
    return long.where(complete)


def _errors():
    return [
        F.count(F.lit(1)).cast("bigint").alias("n_pairs"),
        F.avg(F.abs(F.col("p") - F.col("a"))).alias("mae"),
        F.avg(F.abs(F.col("b") - F.col("a"))).alias("baseline_mae"),
    ]


def forecast_evaluation(pairs: DataFrame) -> DataFrame:
    """Overall MAE, RMSE, persistence MAE and improvement in percent (one row)."""
    agg = pairs.agg(*_errors(), F.sqrt(F.avg(F.pow(F.col("p") - F.col("a"), 2))).alias("rmse"))
    return agg.select(
        "n_pairs",
        "mae",
        "rmse",
        "baseline_mae",
        F.when(F.col("baseline_mae") != 0, (F.col("baseline_mae") - F.col("mae")) / F.col("baseline_mae") * 100).alias(
            "improvement_pct"
        ),
    )


def eval_by_horizon(pairs: DataFrame) -> DataFrame:
    """MAE and persistence MAE per forecast day."""
    return pairs.groupBy(F.col("forecast_day").cast("int").alias("forecast_day")).agg(*_errors())


def eval_by_feature(pairs: DataFrame) -> DataFrame:
    """MAE and persistence MAE per measure."""
    return pairs.groupBy("measure").agg(*_errors())


def weighted_huber(pairs: DataFrame, stats: DataFrame, measures: Sequence[str] = FORECAST_MEASURES) -> DataFrame:
    """Mean Huber loss (delta 1) of scaled errors, weighted by measure and horizon.

    The error is scaled by the training std of its measure; measures weigh
    1/std normalised to mean 1 over the six, forecast days weigh
    ``HORIZON_WEIGHTS`` normalised to mean 1.
    """
    spark = pairs.sparkSession
    # the statistics hold one row per measure, so the weight table broadcast below is a handful of rows
    s = stats.where(F.col("measure").isin(list(measures))).select("measure", "std")
    inv_mean = one_row(s.agg(F.avg(1.0 / F.col("std")).alias("inv_mean")))["inv_mean"]
    weights = s.select("measure", "std", ((1.0 / F.col("std")) / inv_mean).alias("_mw"))
    hmean = sum(HORIZON_WEIGHTS) / len(HORIZON_WEIGHTS)
    hw = spark.createDataFrame(
        [(d + 1, w / hmean) for d, w in enumerate(HORIZON_WEIGHTS)], "forecast_day int, _hw double"
    )
    e = (F.col("p") - F.col("a")) / (F.col("std") + F.lit(STD_EPS))
    huber = F.when(F.abs(e) <= 1, 0.5 * e * e).otherwise(F.abs(e) - 0.5)
    scored = pairs.join(F.broadcast(weights), "measure").join(F.broadcast(hw), "forecast_day")
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_pairs"),
        F.avg(huber * F.col("_mw") * F.col("_hw")).alias("loss"),
    )


def forecast_persistence_eval(clean: DataFrame, seq_len: int = SEQ_LEN, horizon: int = HORIZON) -> DataFrame:
    """Error of repeating a day's values, per measure and days ahead, from every full test window.

    Forecasts start from each test row of a station that ends ``seq_len`` rows and
    has ``horizon`` rows after it.
    """
    station = Window.partitionBy("station_name").orderBy("obs_date")
    ahead = F.collect_list(F.struct(*FORECAST_MEASURES)).over(station.rowsBetween(1, horizon))
    starts = (
        clean.where(F.col("obs_date") >= F.lit(TEST_START))
        .select(*FORECAST_MEASURES, F.row_number().over(station).alias("row"), ahead.alias("ahead"))
        .where((F.col("row") >= seq_len) & (F.size("ahead") == horizon))
    )
    stacked = ", ".join(f"'{m}', {m}, later.{m}" for m in FORECAST_MEASURES)
    pairs = starts.select(*FORECAST_MEASURES, F.posexplode("ahead").alias("day", "later")).selectExpr(
        "day + 1 AS forecast_day", f"stack({len(FORECAST_MEASURES)}, {stacked}) AS (measure, forecast, actual)"
    )
    error = F.col("forecast") - F.col("actual")
    return pairs.where("forecast is not null and actual is not null").groupBy("measure", "forecast_day").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over model_forecasts and the clean series of obs_raw.


def _pairs_sql(require_baseline: bool = True) -> str:
    from wxframe.plans.cleaning import _CLEAN_CTES

    ms = FORECAST_MEASURES
    rows = " UNION ALL ".join(
        f"SELECT f.station_name, f.forecast_day, '{m}' AS measure, f.{m} AS p, a.{m} AS a, b.{m} AS b "
        f"FROM fc f JOIN clean a ON a.station_name = f.station_name AND a.obs_date = f.forecast_date "
        f"LEFT JOIN clean b ON b.station_name = f.station_name AND b.obs_date = f.last_known_date"
        for m in ms
    )
    cond = "p IS NOT NULL AND a IS NOT NULL" + (" AND b IS NOT NULL" if require_baseline else "")
    return f"""WITH {_CLEAN_CTES},
fc AS (SELECT DISTINCT station_name, last_known_date, forecast_date, forecast_day, {", ".join(ms)} FROM model_forecasts),
pairs AS (SELECT * FROM ({rows}) WHERE {cond})"""


FORECAST_EVALUATION_SQL = (
    _pairs_sql()
    + """,
e AS (SELECT CAST(count(*) AS BIGINT) AS n_pairs, avg(abs(p - a)) AS mae, sqrt(avg((p - a) * (p - a))) AS rmse,
             avg(abs(b - a)) AS baseline_mae FROM pairs)
SELECT n_pairs, mae, rmse, baseline_mae,
       CASE WHEN baseline_mae <> 0 THEN (baseline_mae - mae) / baseline_mae * 100 END AS improvement_pct FROM e"""
)

EVAL_BY_HORIZON_SQL = (
    _pairs_sql()
    + """
SELECT CAST(forecast_day AS INTEGER) AS forecast_day, CAST(count(*) AS BIGINT) AS n_pairs, avg(abs(p - a)) AS mae,
       avg(abs(b - a)) AS baseline_mae FROM pairs GROUP BY forecast_day"""
)

EVAL_BY_FEATURE_SQL = (
    _pairs_sql()
    + """
SELECT measure, CAST(count(*) AS BIGINT) AS n_pairs, avg(abs(p - a)) AS mae, avg(abs(b - a)) AS baseline_mae
FROM pairs GROUP BY measure"""
)


def _weighted_huber_sql() -> str:
    from wxframe.config import VAL_START

    stds = " UNION ALL ".join(
        f"SELECT '{m}' AS measure, stddev_samp({m}) FILTER (WHERE obs_date < DATE '{VAL_START}') AS std FROM clean"
        for m in FORECAST_MEASURES
    )
    hmean = sum(HORIZON_WEIGHTS) / len(HORIZON_WEIGHTS)
    hw = ", ".join(f"({d + 1}, {w / hmean!r})" for d, w in enumerate(HORIZON_WEIGHTS))
    return (
        _pairs_sql(require_baseline=False)
        + f""",
s AS ({stds}),
mw AS (SELECT measure, std, (1.0 / std) / (SELECT avg(1.0 / std) FROM s) AS mw FROM s),
hw(forecast_day, hw) AS (VALUES {hw}),
e AS (SELECT (p - a) / (mw.std + {STD_EPS}) AS e, mw.mw, hw.hw
      FROM pairs JOIN mw ON pairs.measure = mw.measure JOIN hw ON pairs.forecast_day = hw.forecast_day)
SELECT CAST(count(*) AS BIGINT) AS n_pairs,
       avg(CASE WHEN abs(e) <= 1 THEN 0.5 * e * e ELSE abs(e) - 0.5 END * mw * hw) AS loss FROM e"""
    )


WEIGHTED_HUBER_SQL = _weighted_huber_sql()


def _persistence_sql() -> str:
    from wxframe.plans.cleaning import _CLEAN_CTES

    pairs = " UNION ALL ".join(
        f"SELECT '{m}' AS measure, CAST(b.r - a.r AS INTEGER) AS forecast_day, a.{m} - b.{m} AS error "
        f"FROM test a JOIN test b ON b.station_name = a.station_name AND b.r BETWEEN a.r + 1 AND a.r + {HORIZON} "
        f"WHERE a.r BETWEEN {SEQ_LEN} AND a.n - {HORIZON}"
        for m in FORECAST_MEASURES
    )
    return f"""WITH {_CLEAN_CTES},
test AS (
    SELECT *, row_number() OVER (PARTITION BY station_name ORDER BY obs_date) AS r, count(*) OVER (PARTITION BY station_name) AS n
    FROM clean WHERE obs_date >= DATE '{TEST_START}'
)
SELECT measure, forecast_day, count(*) AS n_pairs, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM ({pairs}) WHERE error IS NOT NULL GROUP BY measure, forecast_day"""


FORECAST_PERSISTENCE_EVAL_SQL = _persistence_sql()
