"""City comparison views: supported cities, common years, side-by-side reports.

A city is supported when the city table maps it to a station.  The city
table is a small fixed dimension; the daily data is reduced to per-station
years or monthly rows before it meets it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.functions.scalars import exact_mean
from wxframe.operators.ranking import global_row_number
from wxframe.plans.serving import annual_summary, annual_summary_int, month_measures, served_monthly, station_years

DISPLAY_COLUMNS = ["month_name", "month_index", "temp_min", "temp_max", "temp_avg", "rainfall", "humidity", "wind_speed"]
SUMMARY_COLUMNS = ["avg_temp", "max_temp", "min_temp", "total_rain", "avg_humidity", "avg_wind"]

# Annual metrics compared between two cities: (metric, label, word for the winner).
WINNER_METRICS = [
    ("avg_temp", "Avg Temperature", "warmer"),
    ("max_temp", "Record High", "hotter"),
    ("min_temp", "Record Low", "warmer"),
    ("total_rain", "Annual Rainfall", "wetter"),
    ("avg_humidity", "Avg Humidity", "more humid"),
    ("avg_wind", "Avg Wind Speed", "windier"),
]

# Map layers: (layer, display column, low and high end of the colour scale).
MAP_LAYERS = [
    ("temperature", "temp_avg", 8.0, 24.0),
    ("rainfall", "rainfall", 3.0, 380.0),
    ("humidity", "humidity", 40.0, 80.0),
    ("wind", "wind_speed", 11.0, 24.0),
]


def supported_cities(city_map: DataFrame) -> DataFrame:
    return city_map.where(F.col("station_id").isNotNull())


def city_list(city_map: DataFrame) -> DataFrame:
    """Supported cities by key with a 1-based position."""
    return global_row_number(supported_cities(city_map), ["city_key"], "position").select(
        F.col("position").cast("int").alias("position"), "city_key", "name", "station_id"
    )


def _registered_cities(city_map: DataFrame, registry: DataFrame) -> DataFrame:
    return supported_cities(city_map).join(registry.select("station_id"), "station_id", "left_semi")


def common_years(city_map: DataFrame, daily: DataFrame, registry: DataFrame) -> DataFrame:
    """Per pair of registered cities (city1_key < city2_key), the years both have data.

    The pairs come from the fixed city table; the daily data only contributes
    its distinct (station, year) rows.
    """
    cities = _registered_cities(city_map, registry).select("city_key", "station_id")
    # years only of the cities' stations: the daily table is filtered before the distinct
    own = daily.join(cities.select("station_id"), "station_id", "left_semi")
    cy = cities.join(station_years(own), "station_id")
    a = cy.select(F.col("city_key").alias("city1_key"), "year")
    b = cy.select(F.col("city_key").alias("city2_key"), "year")
    pairs = a.join(b, "year").where(F.col("city1_key") < F.col("city2_key"))
    latest = pairs.groupBy("city1_key", "city2_key").agg(F.max("year").alias("_latest"))
    return pairs.join(latest, ["city1_key", "city2_key"]).select(
        "city1_key", "city2_key", F.col("year").cast("int").alias("year"), (F.col("year") == F.col("_latest")).alias("is_default")
    )


def normalise_city_key(key: str) -> str:
    return key.strip().lower()


def _checked_side(city_map: DataFrame, registry: DataFrame, key: str, side: int) -> DataFrame:
    """One row (side, city_key, station_id); computing it fails if the city is not usable."""
    found = (
        city_map.where(F.col("city_key") == F.lit(key))
        .join(registry.select("station_id", F.lit(1).alias("_registered")), "station_id", "left")
        .agg(
            F.max(F.when(F.col("_registered") == 1, F.col("station_id"))).alias("station_id"),
        )
    )
    return found.select(
        F.lit(side).alias("side"),
        F.lit(key).alias("city_key"),
        F.when(F.col("station_id").isNotNull(), F.col("station_id"))
        .otherwise(F.raise_error(F.lit(f"city '{key}' is not supported")).cast("bigint"))
        .alias("station_id"),
    )


def compare_report(
    city_map: DataFrame,
    registry: DataFrame,
    daily: DataFrame,
    city1: str,
    city2: str,
    year: int | None = None,
) -> DataFrame:
    """Both cities' monthly display rows and annual summaries for one common year.

    Keys are trimmed and lower-cased.  Equal keys fail at once; an unknown or
    station-less city, or a given year that is not common to both, fails
    when the result is computed.  Without a year the latest common year is
    used; no common year gives no rows.
    """
    k1, k2 = normalise_city_key(city1), normalise_city_key(city2)
    if k1 == k2:
        raise ValueError("choose two different cities")
    sides = _checked_side(city_map, registry, k1, 1).unionByName(_checked_side(city_map, registry, k2, 2))
    years = station_years(daily.join(sides.select("station_id"), "station_id", "left_semi"))
    sy = sides.join(years, "station_id")
    both = sy.groupBy("year").agg(F.countDistinct("side").alias("_sides")).where(F.col("_sides") == 2)
    if year is None:
        chosen = both.agg(F.max("year").alias("selected_year")).where(F.col("selected_year").isNotNull())
    else:
        chosen = both.agg(F.max((F.col("year") == F.lit(year)).cast("int")).alias("_ok")).select(
            F.when(F.col("_ok") == 1, F.lit(year))
            .otherwise(F.raise_error(F.lit(f"year {year} is not a common year")).cast("int"))
            .alias("selected_year")
        )
    # ``chosen`` is a global aggregate of at most one row: its year is a scalar subquery.
    year_value = chosen.select(F.col("selected_year").cast("int")).scalar()
    picked = sides.withColumn("selected_year", year_value).where(F.col("selected_year").isNotNull())
    # only the two stations' days of that year are aggregated
    own = daily.where(F.year("obs_date") == year_value).join(sides.select("station_id"), "station_id", "left_semi")
    rows = month_measures(served_monthly(own)).join(picked, "station_id")
    display = rows.select("side", "city_key", "station_id", "selected_year", "year", *DISPLAY_COLUMNS)
    summary = annual_summary(display, keys=("side",))
    return display.join(summary, "side").select("side", "city_key", "station_id", "selected_year", *DISPLAY_COLUMNS, *SUMMARY_COLUMNS)


def compare_side_by_side(report: DataFrame) -> DataFrame:
    """Side-1 months with both cities' values of the same month index."""
    cols = ["temp_avg", "rainfall", "humidity", "wind_speed"]
    one = report.where(F.col("side") == 1).select("month_name", "month_index", *[F.col(c).alias(f"city1_{c}") for c in cols])
    two = report.where(F.col("side") == 2).select("month_index", *[F.col(c).alias(f"city2_{c}") for c in cols])
    out = one.join(two, "month_index", "left")
    return out.select("month_name", "month_index", *[x for c in cols for x in (f"city1_{c}", f"city2_{c}")])


def compare_winner(report: DataFrame) -> DataFrame:
    """Per annual metric: both whole-number values, their difference, the winner and its word."""
    display = report.select("side", "city_key", "temp_avg", "temp_max", "temp_min", "rainfall", "humidity", "wind_speed")
    ints = annual_summary_int(display, keys=("side", "city_key"))
    one = ints.where(F.col("side") == 1)
    two = ints.where(F.col("side") == 2)
    metrics = report.sparkSession.createDataFrame(
        [(i, m, label, word) for i, (m, label, word) in enumerate(WINNER_METRICS)],
        "ord int, metric string, label string, word string",
    )

    def pick(df: DataFrame, prefix: str) -> DataFrame:
        stacked = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m, _, _ in WINNER_METRICS)
        return df.selectExpr(f"city_key AS {prefix}_key", f"stack({len(WINNER_METRICS)}, {stacked}) AS (metric, {prefix})")

    v = metrics.join(pick(one, "value1"), "metric").join(pick(two, "value2"), "metric")
    diff = F.col("value1") - F.col("value2")
    winner = (
        F.when(diff.isNull(), F.lit(None).cast("string"))
        .when(diff > 0, F.col("value1_key"))
        .when(diff < 0, F.col("value2_key"))
        .otherwise(F.lit("Tied"))
    )
    return v.select(
        "metric",
        "label",
        "value1",
        "value2",
        diff.alias("difference"),
        winner.alias("winner"),
        F.when(diff.isNotNull() & (diff != 0), F.col("word")).alias("word"),
    )


def map_layer_scores(city_map: DataFrame, daily: DataFrame, year: int) -> DataFrame:
    """Per city and map layer: the yearly mean (whole number) and its colour-scale position."""
    cities = supported_cities(city_map).select("city_key", "station_id")
    # only the cities' stations and the one year are aggregated
    own = daily.where(F.col("obs_date").between(dt.date(year, 1, 1), dt.date(year, 12, 31))).join(cities.select("station_id"), "station_id", "left_semi")
    monthly = served_monthly(own)
    display = month_measures(monthly)
    means = display.groupBy("station_id").agg(*[exact_mean(F.col(col)).alias(layer) for layer, col, _, _ in MAP_LAYERS])
    per_city = cities.join(means, "station_id", "left")
    stacked = ", ".join(f"'{layer}', `{layer}`, {lo}D, {hi}D" for layer, _, lo, hi in MAP_LAYERS)
    long = per_city.selectExpr("city_key", f"stack({len(MAP_LAYERS)}, {stacked}) AS (layer, mean, lo, hi)")
    value = F.coalesce(F.floor(F.col("mean") + F.lit(0.5)), F.lit(0)).cast("bigint")
    score = F.least(F.greatest((value - F.col("lo")) / (F.col("hi") - F.col("lo")), F.lit(0.0)), F.lit(1.0))
    scored = long.select("city_key", "layer", value.alias("value"), score.alias("score"))
    return scored.select(
        "city_key",
        "layer",
        "value",
        "score",
        F.when(F.col("score") < 0.5, F.lit("low-mid")).otherwise(F.lit("mid-high")).alias("band"),
        F.when(F.col("score") < 0.5, F.col("score") * 2).otherwise((F.col("score") - 0.5) * 2).alias("band_position"),
    )
