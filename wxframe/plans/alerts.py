"""Alerts: counts, banners, filters and expiry text; forecast loading and heat alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.scalars import round_half_away
from wxframe.operators.ranking import global_row_number

SEVERITIES = ["low", "moderate", "high", "extreme"]
ALERT_COLUMNS = ["alert_id", "city_id", "alert_type", "severity", "title", "description", "issued", "expires", "affected_areas"]

HEAT_THRESHOLD_C = 40.0
HEAT_MESSAGE = "Maximum temperature predicted to exceed 40°C"


def distinct_alerts(alerts: DataFrame) -> DataFrame:
    """One row per alert id (repeated deliveries of an alert are identical copies)."""
    return alerts.dropDuplicates(["alert_id"])


def severity_counts(alerts: DataFrame) -> DataFrame:
    """Distinct alerts per severity, zero rows included, plus a 'total' row."""
    spark = alerts.sparkSession
    uniq = alerts.select("alert_id", "severity").dropDuplicates(["alert_id"])
    per = uniq.groupBy("severity").agg(F.count(F.lit(1)).alias("n"))
    levels = spark.createDataFrame([(s,) for s in SEVERITIES], "severity string")
    rows = levels.join(per, "severity", "left").select("severity", F.coalesce("n", F.lit(0)).cast("bigint").alias("alerts"))
    total = uniq.agg(F.count(F.lit(1)).cast("bigint").alias("alerts")).select(F.lit("total").alias("severity"), "alerts")
    return rows.unionByName(total)


def top_alerts(alerts: DataFrame, limit: int = 3) -> DataFrame:
    """The most recent extreme or high alerts, newest first (ties by id), with a position.

    ``orderBy().limit()`` keeps the top rows of each partition before merging,
    so only ``limit`` rows per partition reach the final step; the positions
    are then numbered over those ``limit`` rows.
    """
    top = (
        distinct_alerts(alerts.where(F.col("severity").isin("extreme", "high")))
        .orderBy(F.col("issued").desc(), F.col("alert_id").asc())
        .limit(limit)
    )
    w = Window.orderBy(F.col("issued").desc(), F.col("alert_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), *ALERT_COLUMNS)


def filter_alerts(alerts: DataFrame, severity: str = "all", city: str | int = "all") -> DataFrame:
    """Alerts of one severity and/or city; 'all' applies no filter."""
    out = alerts
    if severity != "all":
        out = out.where(F.col("severity") == F.lit(severity))
    if city != "all":
        out = out.where(F.col("city_id") == F.lit(int(city)))
    return distinct_alerts(out).select(*ALERT_COLUMNS)


def alert_expiry(alerts: DataFrame, now: dt.datetime) -> DataFrame:
    """Hours left until each alert expires at ``now`` and the card text."""
    # compared as they are: the difference below counts whole seconds only
    expired = F.col("expires").cast("timestamp_ntz") < F.lit(now).cast("timestamp_ntz")
    secs = F.timestamp_diff("SECOND", F.lit(now).cast("timestamp_ntz"), F.col("expires").cast("timestamp_ntz"))
    hours = F.floor(secs / F.lit(3600)).cast("bigint")
    text = (
        F.when(F.col("expires").isNull(), F.lit(None).cast("string"))
        .when(expired, F.lit("Expired"))
        .when(hours < 24, F.format_string("Expires in %dh", hours))
        .otherwise(F.format_string("Expires in %dd %dh", F.floor(hours / 24).cast("bigint"), hours % 24))
    )
    return distinct_alerts(alerts).select(
        "alert_id",
        "expires",
        F.when(~expired, hours).alias("hours_left"),
        text.alias("text"),
    )


def load_forecasts(model_forecasts: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The forecasts table after loading delivered runs: latest run wins per station, date and horizon.

    Runs delivered twice are identical, so the latest-generated row per key
    is well defined.  ``max_by`` is combined map-side, so a key's many
    deliveries shrink before the shuffle.  Humidity is the mean of the two
    humidity predictions when both are present.
    """
    hum = F.when(
        F.col("max_humidity_pct").isNotNull() & F.col("min_humidity_pct").isNotNull(),
        (F.col("max_humidity_pct") + F.col("min_humidity_pct")) / 2,
    )
    incoming = model_forecasts.select(
        "station_id",
        "forecast_date",
        F.col("generated_at").cast("timestamp_ntz").alias("generated_at"),
        F.col("forecast_day").cast("smallint").alias("horizon_days"),
        round_half_away(F.col("max_temp_c")).try_cast("decimal(5,2)").alias("pred_max_temp_c"),
        round_half_away(F.col("min_temp_c")).try_cast("decimal(5,2)").alias("pred_min_temp_c"),
        round_half_away(F.col("rain_mm")).try_cast("decimal(7,2)").alias("pred_rain_mm"),
        round_half_away(hum).try_cast("decimal(5,2)").alias("pred_humidity_pct"),
        round_half_away(F.col("wind_speed_ms")).try_cast("decimal(5,2)").alias("pred_wind_speed_ms"),
    )
    if existing is not None:
        incoming = existing.select(*incoming.columns).unionByName(incoming)
    value_cols = [c for c in incoming.columns if c not in ("station_id", "forecast_date", "horizon_days")]
    latest = incoming.groupBy("station_id", "forecast_date", "horizon_days").agg(
        F.max_by(F.struct(*value_cols), F.col("generated_at")).alias("v")
    )
    return latest.select("station_id", "forecast_date", F.col("v.generated_at").alias("generated_at"), "horizon_days", *[
        F.col(f"v.{c}").alias(c) for c in value_cols if c != "generated_at"
    ])


def heat_alerts(forecasts: DataFrame, as_of: dt.date, run_time: dt.datetime, stored: DataFrame | None = None) -> DataFrame:
    """A severe heatwave alert per forecast row for ``as_of`` + 1 day above 40 degrees.

    Ids continue after the largest ``alert_id`` of the ``stored`` alerts, in the
    order of station, date and horizon.
    """
    tomorrow = as_of + dt.timedelta(days=1)
    hot = forecasts.where(
        (F.col("forecast_date") == F.lit(tomorrow)) & (F.col("pred_max_temp_c") > F.lit(HEAT_THRESHOLD_C))
    )
    run = F.lit(run_time).cast("timestamp_ntz")
    last = 0 if stored is None else stored.agg(F.max("alert_id")).first()[0] or 0
    numbered = global_row_number(hot, ["station_id", "forecast_date", "horizon_days"], "alert_no")
    return numbered.select(
        (F.col("alert_no") + last).alias("alert_id"),
        "station_id",
        F.lit("heatwave").alias("alert_type"),
        F.lit("severe").alias("severity"),
        F.lit(HEAT_MESSAGE).alias("message"),
        run.alias("start_time"),
        F.lit(None).cast("timestamp_ntz").alias("end_time"),
        F.lit(True).alias("is_active"),
    )
