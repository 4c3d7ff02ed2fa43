"""Hot days: spells in the observations, and how well forecasts announce them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.plans.alerts import HEAT_THRESHOLD_C
from wxframe.plans.cleaning import _CLEAN_CTES


def heatwave_episodes(clean: DataFrame, threshold: float = HEAT_THRESHOLD_C) -> DataFrame:
    """Each longest run of consecutive days above ``threshold`` per station.

    A run that lasts until the station's latest day may still go on, so its
    ``end_date`` is null.  Days of one run have the same difference between their
    date and their number among the station's hot days.
    """
    station = Window.partitionBy("station_name")
    days = clean.select("station_name", "obs_date", "max_temp_c", F.max("obs_date").over(station).alias("latest"))
    hot = days.where(F.col("max_temp_c") > threshold)
    run = F.date_sub("obs_date", F.row_number().over(station.orderBy("obs_date")))
    spells = hot.withColumn("run", run).groupBy("station_name", "run").agg(
        F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("last_date"),
        F.max("latest").alias("latest"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("max_temp_c").alias("peak_temp_c"),
    )
    end = F.when(F.col("last_date") < F.col("latest"), F.col("last_date"))
    return spells.select("station_name", "start_date", end.alias("end_date"), "days", "peak_temp_c")


def heat_alert_skill(forecasts: DataFrame, clean: DataFrame, threshold: float = HEAT_THRESHOLD_C) -> DataFrame:
    """Hits, misses and false alarms of forecasts above ``threshold`` per forecast day; repeated deliveries count once."""
    predicted = forecasts.distinct().select("station_name", "forecast_date", "forecast_day", F.col("max_temp_c").alias("predicted"))
    observed = clean.select("station_name", F.col("obs_date").alias("forecast_date"), F.col("max_temp_c").alias("actual"))
    pairs = predicted.join(observed, ["station_name", "forecast_date"]).where("predicted is not null and actual is not null")
    said, was = F.col("predicted") > threshold, F.col("actual") > threshold
    counts = pairs.groupBy(F.col("forecast_day").cast("int").alias("forecast_day")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(said & was).alias("hits"),
        F.count_if(~said & was).alias("misses"),
        F.count_if(said & ~was).alias("false_alarms"),
    )
    return counts.select(
        "*",
        F.try_divide("hits", F.col("hits") + F.col("misses")).alias("hit_rate"),
        F.try_divide("false_alarms", F.col("hits") + F.col("false_alarms")).alias("false_alarm_ratio"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

HEATWAVE_EPISODES_SQL = f"""WITH {_CLEAN_CTES},
marked AS (
    SELECT *, coalesce(max_temp_c > 40, false) AS hot,
           coalesce(lag(max_temp_c > 40) OVER (PARTITION BY station_name ORDER BY obs_date), false) AS hot_before,
           max(obs_date) OVER (PARTITION BY station_name) AS latest
    FROM clean
),
numbered AS (
    SELECT *, sum(CAST(hot AND NOT hot_before AS INTEGER)) OVER (PARTITION BY station_name ORDER BY obs_date) AS episode FROM marked
)
SELECT station_name, min(obs_date) AS start_date, CASE WHEN max(obs_date) < any_value(latest) THEN max(obs_date) END AS end_date,
       CAST(count(*) AS INTEGER) AS days, max(max_temp_c) AS peak_temp_c
FROM numbered WHERE hot GROUP BY station_name, episode"""

HEAT_ALERT_SKILL_SQL = f"""WITH {_CLEAN_CTES},
pairs AS (
    SELECT f.forecast_day, f.max_temp_c > 40 AS said, k.max_temp_c > 40 AS was
    FROM (SELECT DISTINCT * FROM model_forecasts) f JOIN clean k ON k.station_name = f.station_name AND k.obs_date = f.forecast_date
    WHERE f.max_temp_c IS NOT NULL AND k.max_temp_c IS NOT NULL
)
SELECT forecast_day, count(*) AS n_pairs, count(*) FILTER (said AND was) AS hits, count(*) FILTER (was AND NOT said) AS misses,
       count(*) FILTER (said AND NOT was) AS false_alarms,
       count(*) FILTER (said AND was) / nullif(count(*) FILTER (was), 0) AS hit_rate,
       count(*) FILTER (said AND NOT was) / nullif(count(*) FILTER (said), 0) AS false_alarm_ratio
FROM pairs GROUP BY forecast_day"""
