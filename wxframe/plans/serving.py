"""Served views over the daily table: series, monthly rows, years and summaries.

The daily table (``daily_loaded`` layout) has one row per (station_id,
obs_date) with decimal measures.  Monthly rows are computed once per request
set and every view derives from them, so a dashboard needs one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.scalars import exact_mean, exact_sum, month_name, round_half_even, round_half_up_int
from wxframe.operators.ranking import global_row_number

DAILY_MEASURES = ["rain_mm", "max_temp_c", "min_temp_c", "max_humidity_pct", "min_humidity_pct", "avg_wind_speed_mps"]

MONTHLY_COLUMNS = [
    "station_id",
    "year",
    "month",
    "avg_max_temp_c",
    "avg_min_temp_c",
    "total_rain_mm",
    "avg_min_humidity_pct",
    "avg_max_humidity_pct",
    "avg_wind_speed_ms",
    "days_recorded",
]

SUMMARY_COLUMNS = ["avg_temp", "max_temp", "min_temp", "total_rain", "avg_humidity", "avg_wind"]


def served_monthly(daily: DataFrame) -> DataFrame:
    """Monthly rows per station, year and month present in the daily table.

    Means of non-null values (null if none), rain total (0 if none) and the
    number of daily rows, rounded to two decimals half to even.
    """
    return daily.groupBy(
        "station_id",
        F.year("obs_date").alias("year"),
        F.month("obs_date").alias("month"),
    ).agg(
        round_half_even(exact_mean(F.col("max_temp_c"))).alias("avg_max_temp_c"),
        round_half_even(exact_mean(F.col("min_temp_c"))).alias("avg_min_temp_c"),
        round_half_even(F.coalesce(exact_sum(F.col("rain_mm")), F.lit(0.0))).alias("total_rain_mm"),
        round_half_even(exact_mean(F.col("min_humidity_pct"))).alias("avg_min_humidity_pct"),
        round_half_even(exact_mean(F.col("max_humidity_pct"))).alias("avg_max_humidity_pct"),
        round_half_even(exact_mean(F.col("avg_wind_speed_mps"))).alias("avg_wind_speed_ms"),
        F.count(F.lit(1)).cast("bigint").alias("days_recorded"),
    )


def _both(a: Column, b: Column) -> Column:
    return F.when(a.isNotNull() & b.isNotNull(), (a + b) / F.lit(2.0))


def monthly_series(monthly: DataFrame, station_id: int, year: int | None = None) -> DataFrame:
    """One station's monthly rows (optionally one year) with the average temperature."""
    rows = monthly.where(F.col("station_id") == F.lit(station_id))
    if year is not None:
        rows = rows.where(F.col("year") == F.lit(year))
    return rows.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "avg_max_temp_c",
        "avg_min_temp_c",
        _both(F.col("avg_max_temp_c"), F.col("avg_min_temp_c")).alias("avg_temp_c"),
        "total_rain_mm",
        "avg_min_humidity_pct",
        "avg_max_humidity_pct",
        "avg_wind_speed_ms",
        "days_recorded",
    )


def month_measures(monthly: DataFrame) -> DataFrame:
    """Monthly rows in chart display form: names, averages and wind in km/h."""
    return monthly.select(
        "station_id",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        month_name(F.col("month")).alias("month_name"),
        (F.col("month") - 1).cast("int").alias("month_index"),
        F.col("avg_min_temp_c").alias("temp_min"),
        F.col("avg_max_temp_c").alias("temp_max"),
        _both(F.col("avg_max_temp_c"), F.col("avg_min_temp_c")).alias("temp_avg"),
        F.col("total_rain_mm").alias("rainfall"),
        round_half_even(_both(F.col("avg_min_humidity_pct"), F.col("avg_max_humidity_pct"))).alias("humidity"),
        round_half_even(F.col("avg_wind_speed_ms") * F.lit(3.6)).alias("wind_speed"),
    )


def annual_summary(display: DataFrame, keys: tuple[str, ...] = ("station_id", "year")) -> DataFrame:
    """Per station and year, from display rows: means, extremes and rain total (2 decimals)."""
    return display.groupBy(*keys).agg(
        round_half_even(exact_mean(F.col("temp_avg"))).alias("avg_temp"),
        F.max("temp_max").alias("max_temp"),
        F.min("temp_min").alias("min_temp"),
        round_half_even(exact_sum(F.col("rainfall"))).alias("total_rain"),
        round_half_even(exact_mean(F.col("humidity"))).alias("avg_humidity"),
        round_half_even(exact_mean(F.col("wind_speed"))).alias("avg_wind"),
    )


def annual_summary_int(display: DataFrame, keys: tuple[str, ...] = ("station_id", "year")) -> DataFrame:
    """Whole-number annual summary as shown on cards: x.5 rounds up.

    Display values have at most three decimals and are summed exactly, so a mean of
    exactly x.5 is one whatever the order of the rows.
    """
    return display.groupBy(*keys).agg(
        round_half_up_int(exact_mean(F.col("temp_avg"))).alias("avg_temp"),
        F.max("temp_max").alias("max_temp"),
        F.min("temp_min").alias("min_temp"),
        round_half_up_int(exact_sum(F.col("rainfall"))).alias("total_rain"),
        round_half_up_int(exact_mean(F.col("humidity"))).alias("avg_humidity"),
        round_half_up_int(exact_mean(F.col("wind_speed"))).alias("avg_wind"),
    )


def daily_series(daily: DataFrame, station_id: int) -> DataFrame:
    """One station's days with measures as doubles; the file layout keeps it ordered by date."""
    return (
        daily.where(F.col("station_id") == F.lit(station_id))
        .select("obs_date", *[F.col(m).cast("double").alias(m) for m in DAILY_MEASURES])
        .orderBy("obs_date")
    )


def station_years(daily: DataFrame) -> DataFrame:
    """Distinct (station_id, year) with daily data."""
    return daily.select("station_id", F.year("obs_date").cast("int").alias("year")).distinct()


def available_years(daily: DataFrame) -> DataFrame:
    """Every station's years with data; rank 1 is the latest."""
    w = Window.partitionBy("station_id").orderBy(F.col("year").desc())
    return station_years(daily).select("station_id", "year", F.row_number().over(w).cast("int").alias("rank"))


def stations_sorted(registry: DataFrame) -> DataFrame:
    """All stations by name with a 1-based position (names are unique)."""
    return global_row_number(registry, ["station_name"], "position").select(
        F.col("position").cast("int").alias("position"),
        "station_id",
        "station_name",
        "display_name",
        "state",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("elevation_m").cast("double").alias("elevation_m"),
        "start_date",
        "end_date",
        F.col("coverage_pct").cast("double").alias("coverage_pct"),
    )


def default_station(registry: DataFrame) -> DataFrame:
    """The dashboard's opening station: id 1 if present, else the smallest id."""
    agg = registry.agg(
        F.min("station_id").alias("first_station_id"),
        F.max((F.col("station_id") == 1).cast("int")).alias("has_one"),
    )
    return agg.where(F.col("first_station_id").isNotNull()).select(
        F.when(F.col("has_one") == 1, F.lit(1).cast("bigint")).otherwise(F.col("first_station_id")).alias("station_id"),
        F.col("first_station_id").cast("bigint").alias("first_station_id"),
    )


def station_exists(registry: DataFrame, ids: list[int]) -> DataFrame:
    """For each requested id (repeats collapse), whether the station exists."""
    spark = registry.sparkSession
    wanted = spark.createDataFrame([(int(i),) for i in dict.fromkeys(ids)], "station_id bigint")
    known = registry.select("station_id", F.lit(True).alias("_known"))
    return wanted.join(known, "station_id", "left").select(
        "station_id", F.coalesce("_known", F.lit(False)).alias("exists")
    )


def _checked_station(registry: DataFrame, station_id: int | None) -> DataFrame:
    """One row holding the chosen station id; evaluating it fails for an unknown id."""
    if station_id is None:
        return default_station(registry).select(F.col("station_id").alias("selected_station_id"))
    found = registry.where(F.col("station_id") == F.lit(station_id)).agg(F.count(F.lit(1)).alias("n"))
    return found.select(
        F.when(F.col("n") > 0, F.lit(station_id).cast("bigint"))
        .otherwise(F.raise_error(F.lit(f"station {station_id} not found")).cast("bigint"))
        .alias("selected_station_id")
    )


def dashboard_report(registry: DataFrame, daily: DataFrame, station_id: int | None = None, year: int | None = None) -> DataFrame:
    """Dashboard rows: the chosen (or default) station's monthly rows of the chosen (or latest) year.

    Every row also carries the station-year's annual summary.  An unknown
    station raises an error when the result is computed; a year without data
    gives no rows.  The chosen station and year are scalar subqueries, so
    the daily table is filtered to one station-year before anything is
    aggregated.
    """
    sid = _checked_station(registry, station_id).scalar()
    own = daily.where(F.col("station_id") == sid)
    if year is None:
        chosen_year = own.agg(F.max(F.year("obs_date")).cast("int").alias("y")).scalar()
    else:
        chosen_year = F.lit(year).cast("int")
    monthly = served_monthly(own.where(F.year("obs_date") == chosen_year))
    summary = annual_summary(month_measures(monthly))
    series = monthly.select(
        F.col("station_id").alias("selected_station_id"),
        F.col("year").cast("int").alias("selected_year"),
        "station_id",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "avg_max_temp_c",
        "avg_min_temp_c",
        _both(F.col("avg_max_temp_c"), F.col("avg_min_temp_c")).alias("avg_temp_c"),
        "total_rain_mm",
        "avg_min_humidity_pct",
        "avg_max_humidity_pct",
        "avg_wind_speed_ms",
        "days_recorded",
    )
    return series.join(summary, ["station_id", "year"], "left").select(
        "selected_station_id",
        "selected_year",
        "year",
        "month",
        "avg_max_temp_c",
        "avg_min_temp_c",
        "avg_temp_c",
        "total_rain_mm",
        "avg_min_humidity_pct",
        "avg_max_humidity_pct",
        "avg_wind_speed_ms",
        "days_recorded",
        *SUMMARY_COLUMNS,
    )


def dashboard_payload(report: DataFrame) -> DataFrame:
    """Nested form of :func:`dashboard_report`: one row with a list of months and a summary struct."""
    month_cols = [c for c in report.columns if c not in ("selected_station_id", "selected_year", *SUMMARY_COLUMNS)]
    return report.groupBy("selected_station_id", "selected_year").agg(
        F.sort_array(F.collect_list(F.struct(*month_cols))).alias("monthly"),
        F.first(F.struct(*SUMMARY_COLUMNS)).alias("summary"),
    )


def monthly_climatology(monthly: DataFrame) -> DataFrame:
    """Long-term normals per station and calendar month from the served monthly rows.

    Means over the years of each month's mean maximum and minimum temperature,
    rain total, humidity and wind (nulls skipped), rounded to two decimals,
    with the number of years that month was served.  A dashboard compares a
    selected year against these normals.
    """
    return monthly.groupBy("station_id", F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("years"),
        round_half_even(exact_mean(F.col("avg_max_temp_c"))).alias("normal_max_temp_c"),
        round_half_even(exact_mean(F.col("avg_min_temp_c"))).alias("normal_min_temp_c"),
        round_half_even(exact_mean(F.col("total_rain_mm"))).alias("normal_rain_mm"),
        round_half_even(exact_mean(F.col("avg_min_humidity_pct"))).alias("normal_min_humidity_pct"),
        round_half_even(exact_mean(F.col("avg_max_humidity_pct"))).alias("normal_max_humidity_pct"),
        round_half_even(exact_mean(F.col("avg_wind_speed_ms"))).alias("normal_wind_speed_ms"),
    )
