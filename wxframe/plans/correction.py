"""Delivered forecasts corrected by what earlier ones got wrong.

A model that is always two degrees too warm at one station can be put right
without training it again: its average error so far is taken off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.config import FORECAST_MEASURES
from wxframe.functions.scalars import clip_lower
from wxframe.plans.cleaning import _CLEAN_CTES


def corrected_forecasts(forecasts: DataFrame, clean: DataFrame) -> DataFrame:
    """``forecasts`` without the average error of the same station and forecast day.

    Only errors known when a forecast was made count: those of forecasts for dates
    up to its ``last_known_date`` that the clean series has a value for.  Without
    any, and where a prediction is null, the value stays as it is; rain is at least
    0.  Repeated rows count once, and later runs never change earlier results.

    Every forecast enters one sorted pass per station and forecast day twice: on the
    date it is checked, with its errors, and on the date it was made, to read the
    sums so far.
    """
    actual = clean.select("station_name", F.col("obs_date").alias("forecast_date"), F.struct(*FORECAST_MEASURES).alias("actual"))
    checked = forecasts.distinct().select("station_name", "forecast_date", F.struct(*forecasts.columns).alias("forecast"))
    checked = checked.join(actual, ["station_name", "forecast_date"], "left")
    errors = F.struct(*[(F.col(f"forecast.{m}") - F.col(f"actual.{m}")).alias(m) for m in FORECAST_MEASURES])
    moments = F.array(
        F.struct(F.col("forecast_date").alias("date"), errors.alias("error"), F.lit(False).alias("made")),
        F.struct(F.col("forecast.last_known_date").alias("date"), F.lit(None).alias("error"), F.lit(True).alias("made")),
    )
    # rows of the same date count together, so an error known on the day itself is included
    so_far = Window.partitionBy("forecast.station_id", "forecast.forecast_day").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = checked.select("forecast", F.inline(moments)).select(
        "forecast", "made", F.struct(*[F.avg(f"error.{m}").over(so_far).alias(m) for m in FORECAST_MEASURES]).alias("bias")
    )

    def corrected(measure: str):
        value = F.col(f"forecast.{measure}") - F.coalesce(f"bias.{measure}", F.lit(0.0))
        return (clip_lower(value) if measure == "rain_mm" else value).alias(measure)

    return known.where("made").select(*[corrected(c) if c in FORECAST_MEASURES else F.col(f"forecast.{c}") for c in forecasts.columns])


def _corrected(measure: str) -> str:
    value = f"f.{measure} - coalesce(avg(e.{measure} - a.{measure}), 0)"
    return f"greatest({value}, CASE WHEN f.{measure} IS NOT NULL THEN 0 END) AS {measure}" if measure == "rain_mm" else f"{value} AS {measure}"


CORRECTED_FORECASTS_SQL = f"""WITH {_CLEAN_CTES},
fc AS (SELECT DISTINCT * FROM model_forecasts)
SELECT f.station_id, f.station_name, f.last_known_date, f.forecast_date, f.forecast_day, f.generated_at,
       {", ".join(_corrected(m) for m in FORECAST_MEASURES)}
FROM fc f
LEFT JOIN fc e ON e.station_id = f.station_id AND e.forecast_day = f.forecast_day AND e.forecast_date <= f.last_known_date
LEFT JOIN clean a ON a.station_name = e.station_name AND a.obs_date = e.forecast_date
GROUP BY f.station_id, f.station_name, f.last_known_date, f.forecast_date, f.forecast_day, f.generated_at,
         {", ".join(f"f.{m}" for m in FORECAST_MEASURES)}"""
