"""Bring the stored daily and monthly series up to date after new and late station files.

The daily table is loaded from the clean series and only the station-months with
added or replaced days are aggregated again, so a refresh costs what has changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.config import MEASURES
from wxframe.plans.stations import month_rows
from wxframe.plans.stored import create_table, load_rows, months_of, read_stored
from wxframe.session import materialize

DAILY_KEY = ["station_name", "obs_date"]
MONTH_KEY = ["station_name", "year", "month"]
# smaller differences come from rounding and don't replace a stored day
TOLERANCE = 0.015


def _months(days: DataFrame) -> DataFrame:
    return month_rows(days, *MONTH_KEY)


def create_series_tables(clean: DataFrame, target: str) -> None:
    """Start the tables ``daily`` and ``monthly`` under ``target`` from a clean series."""
    create_table(clean, f"{target}/daily", DAILY_KEY)
    create_table(_months(clean), f"{target}/monthly", MONTH_KEY)


def _close(new: Column, held: Column) -> Column:
    """Whether all measures agree: both null, or no further apart than the tolerance."""
    agree = [F.coalesce(F.abs(new[m] - held[m]) <= TOLERANCE, new[m].isNull() & held[m].isNull()) for m in MEASURES]
    return reduce(Column.__and__, agree)


def refresh_series(clean: DataFrame, target: str) -> DataFrame:
    """Load ``clean`` into the tables under ``target``; returns the months that changed.

    Rows: station_name, year, month, added_days, replaced_days and the month's new
    aggregates.  Days that are no longer in the series stay stored.  Loading the
    same series again changes nothing and returns no rows.
    """
    spark = clean.sparkSession
    changes = load_rows(clean, f"{target}/daily", DAILY_KEY, same=_close).where("is_changed")
    touched = changes.groupBy("station_name", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")).agg(
        F.count_if("is_new").alias("added_days"), F.count_if(~F.col("is_new")).alias("replaced_days")
    )
    touched = materialize(touched, spark, "touched-months")
    days = read_stored(spark, f"{target}/daily", DAILY_KEY, months_of(touched, MONTH_KEY))
    days = days.withColumns({"year": F.year("obs_date"), "month": F.month("obs_date")}).join(touched, MONTH_KEY, "left_semi").drop("year", "month")
    months = materialize(_months(days), spark, "changed-months")
    load_rows(months, f"{target}/monthly", MONTH_KEY)
    values = [F.col(c).cast("double").alias(c) for c in months.columns if c.startswith(("avg", "total"))]
    return touched.join(months, MONTH_KEY).select(*touched.columns, *values, F.col("days_recorded").cast("long"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).


def _late_file_refresh_sql() -> str:
    from wxframe.plans.cleaning import _CLEAN_CTES

    before = _CLEAN_CTES.replace("obs_raw", "arrived").replace("month(last_m) = 10", "month(last_m) = 7")
    differs = " OR ".join(f"coalesce(abs(n.{m} - o.{m}) > {TOLERANCE}, (n.{m} IS NULL) <> (o.{m} IS NULL))" for m in MEASURES)
    means = {"max_temp_c": "avg_max_temp_c", "min_temp_c": "avg_min_temp_c", "min_humidity_pct": "avg_min_humidity_pct"}
    means |= {"max_humidity_pct": "avg_max_humidity_pct", "wind_speed_ms": "avg_wind_speed_ms"}
    columns = [f"round_even(CAST(sum(CAST({m} AS DECIMAL(18,3))) AS DOUBLE) / count({m}) * 100, 0) / 100 AS {name}" for m, name in means.items()]
    columns.insert(2, "coalesce(CAST(sum(CAST(rain_mm AS DECIMAL(18,3))) AS DOUBLE), 0.0) AS total_rain_mm")
    return f"""WITH arrived AS (SELECT * FROM obs_raw WHERE ingested_at <= TIMESTAMP '2026-08-07 00:00:00'),
old AS (WITH {before} SELECT * FROM clean),
new AS (WITH {_CLEAN_CTES} SELECT * FROM clean),
changed AS (
    SELECT n.station_name, n.obs_date, o.obs_date IS NULL AS added FROM new n
    LEFT JOIN old o ON o.station_name = n.station_name AND o.obs_date = n.obs_date
    WHERE o.obs_date IS NULL OR {differs}
),
updated AS (
    SELECT n.* FROM new n JOIN changed c USING (station_name, obs_date)
    UNION ALL SELECT o.* FROM old o ANTI JOIN changed c USING (station_name, obs_date)
),
months AS (
    SELECT station_name, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
           count(*) FILTER (WHERE added) AS added_days, count(*) FILTER (WHERE NOT added) AS replaced_days
    FROM changed GROUP BY ALL
),
aggregates AS (
    SELECT station_name, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
           {", ".join(columns)}, count(*) AS days_recorded
    FROM updated GROUP BY 1, 2, 3
)
SELECT * FROM months JOIN aggregates USING (station_name, year, month)"""


LATE_FILE_REFRESH_SQL = _late_file_refresh_sql()
