"""The daily forecast run: forecasts and heat alerts into their stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.plans.alerts import HEAT_THRESHOLD_C, heat_alerts, load_forecasts
from wxframe.plans.forecasting import eligible_forecasts, short_history_stations
from wxframe.plans.stored import create_table, read_stored, upsert
from wxframe.session import materialize

FORECAST_KEY = ["station_id", "forecast_date", "horizon_days"]
ALERT_KEY = ["station_id", "alert_type", "start_time"]
SKIPPED_KEY = ["station_name", "generated_at"]


def create_forecast_tables(forecasts: DataFrame, target: str) -> None:
    """Start empty tables of forecasts, alerts and skipped stations under ``target``.

    ``forecasts`` gives the columns of delivered forecasts; none of its rows is stored.
    """
    loaded = load_forecasts(forecasts.limit(0))
    create_table(loaded, f"{target}/forecasts", FORECAST_KEY)
    create_table(heat_alerts(loaded, dt.date(2000, 1, 1), dt.datetime(2000, 1, 1)), f"{target}/alerts", ALERT_KEY)
    create_table(forecasts.limit(0).select("station_name", "generated_at", F.lit("").alias("reason")), f"{target}/skipped", SKIPPED_KEY)


def forecast_for_storage(clean: DataFrame, registry: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Each eligible station's forecasts as delivered rows, under the smallest id registered for its name (else null)."""
    ids = registry.groupBy("station_name").agg(F.min("station_id").alias("station_id"))
    return eligible_forecasts(clean).join(ids, "station_name", "left").withColumn("generated_at", F.lit(run_time).cast("timestamp_ntz"))


def daily_forecast_run(clean: DataFrame, registry: DataFrame, as_of: dt.date, run_time: dt.datetime, target: str) -> DataFrame:
    """Forecast from the days up to ``as_of``, store forecasts and tomorrow's heat alerts under ``target``.

    Returns the stored forecasts of this run with ``heat_alert``.  Stations left
    out, for a short history or for lack of an id, are stored in ``skipped`` with
    the reason.  Repeating a run changes no table.
    """
    spark = clean.sparkSession
    known = clean.where(F.col("obs_date") <= F.lit(as_of))
    rows = materialize(forecast_for_storage(known, registry, run_time), spark, "forecasts")
    forecasts, alerts = f"{target}/forecasts", f"{target}/alerts"

    short = short_history_stations(known).select("station_name", F.lit("short history").alias("reason"))
    unregistered = rows.where("station_id is null").select("station_name", F.lit("no station id").alias("reason")).distinct()
    skipped = short.union(unregistered).withColumn("generated_at", F.lit(run_time).cast("timestamp_ntz"))
    upsert(skipped, f"{target}/skipped", SKIPPED_KEY)

    delivered = rows.where("station_id is not null")
    upsert(load_forecasts(delivered, read_stored(spark, forecasts, FORECAST_KEY)), forecasts, FORECAST_KEY)
    stored = read_stored(spark, forecasts, FORECAST_KEY).where(F.col("generated_at") == F.lit(run_time).cast("timestamp_ntz"))
    upsert(heat_alerts(stored, as_of, run_time, read_stored(spark, alerts, ALERT_KEY)), alerts, ALERT_KEY, replace=False)
    hot = (F.col("forecast_date") == F.lit(as_of + dt.timedelta(days=1))) & (F.col("pred_max_temp_c") > HEAT_THRESHOLD_C)
    return stored.withColumn("heat_alert", F.coalesce(hot, F.lit(False)))
