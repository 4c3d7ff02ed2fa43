"""Keyed tables in storage, and the loads that change them.

A table is a folder with a folder of Parquet files for each load, divided by month
where the key has a date.  A load reads only the months that it brings rows for.
It adds the rows that are new or differ from what the table holds; of rows with
one key that of the latest load counts.  Nothing stored
is rewritten or deleted, and a load that is repeated, or run again after a
failure, adds only what is still missing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.config import MEASURES
from wxframe.plans.stations import incoming_daily, load_station_registry, monthly_aggregates, name_to_id
from wxframe.session import materialize

LOAD = "load_id"
FIRST_LOAD = f"{0:09d}-"
MONTH = "month_no"
STATION_KEY = ["station_name"]
DAILY_KEY = ["station_id", "obs_date"]
MONTHLY_KEY = ["station_id", "station_year", "station_month"]


def month_number(key: list[str]) -> Column:
    """A row's month as yyyymm, from the date or the year and month in its key; 0 where the key has neither."""
    named = {kind: F.col(c) for c in key for kind in ("date", "year", "month") if c.endswith(kind)}
    if "date" in named:
        return F.year(named["date"]) * 100 + F.month(named["date"])
    return named["year"] * 100 + named["month"] if len(named) == 2 else F.lit(0)


def _write_load(rows: DataFrame, path: str, key: list[str], load: str) -> None:
    """Write the rows of a load into its own folder, so that loads don't get into each other's way."""
    folder = f"{path}/{LOAD}={load}"
    if rows.isEmpty():  # a table without rows keeps its columns
        rows.write.parquet(f"{folder}/{MONTH}=0")
    else:
        # small months are written by one task, large ones by several
        rows.withColumn(MONTH, month_number(key)).hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(folder)


def create_table(rows: DataFrame, path: str, key: list[str]) -> None:
    """Start a table with ``rows``, one for each ``key``; fails if it already exists."""
    _write_load(rows, path, key, FIRST_LOAD)


def read_stored(spark: SparkSession, path: str, key: list[str], months: Iterable[int] | None = None) -> DataFrame:
    """The current rows of a table, the latest of each key; with ``months``, only those folders are read."""
    rows = spark.read.parquet(path)
    if months is not None:
        rows = rows.where(F.col(MONTH).isin(list(months)))
    columns = [c for c in rows.columns if c not in (LOAD, MONTH)]
    values = [c for c in columns if c not in key]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), LOAD).alias("row"))
    return latest.select(*[F.col("row")[c].alias(c) if c in values else c for c in columns])


def months_of(rows: DataFrame, key: list[str]) -> list[int]:
    """The months that occur in ``rows``: a short list, however many rows there are."""
    return [r[0] for r in rows.select(month_number(key)).distinct().collect()]


def _next_load(stored: DataFrame) -> str:
    """The name of a new load: a number above those in ``stored``, and an id that no other load has.

    Loads that run at the same time may get one number; their ids then decide for all
    keys alike which of them counts as the later one.
    """
    last = stored.agg(F.max(LOAD)).first()[0] or "0-"
    return f"{int(last.split('-')[0]) + 1:09d}-{uuid.uuid4().hex}"


def load_rows(
    incoming: DataFrame, path: str, key: list[str], replace: bool = True, same: Callable[[Column, Column], Column] = Column.eqNullSafe
) -> DataFrame:
    """Load ``incoming`` (one row per key) into a table; returns its rows with ``is_new`` and ``is_changed``.

    Rows of keys that the table holds replace the stored ones unless ``same`` holds
    for the two structs of values, or are ignored if ``replace`` is false.
    """
    spark = incoming.sparkSession
    stored = spark.read.parquet(path)
    schema = stored.schema
    columns = [c for c in schema.names if c not in (LOAD, MONTH)]
    typed = materialize(incoming.select(*[F.col(c).cast(schema[c].dataType) for c in columns]), spark, "incoming")
    values = F.struct(*[c for c in columns if c not in key])
    held = read_stored(spark, path, key, months_of(typed, key)).select(*key, values.alias("held"))
    new = F.col("held").isNull()
    changed = new | ~same(values, F.col("held")) if replace else new
    compared = materialize(typed.join(held, key, "left").select(*columns, new.alias("is_new"), changed.alias("is_changed")), spark, "load")
    rows = compared.where("is_changed").select(*columns)
    if not rows.isEmpty():
        _write_load(rows, path, key, _next_load(stored))
    return compared


def upsert(incoming: DataFrame, path: str, key: list[str], replace: bool = True) -> tuple[int, int]:
    """:func:`load_rows`; returns how many keys were new and how many the table already held."""
    counts = load_rows(incoming, path, key, replace).agg(F.count_if("is_new").alias("new"), F.count_if(~F.col("is_new")).alias("held")).first()
    return counts["new"], counts["held"]


def create_serving_tables(stations: DataFrame, daily: DataFrame, target: str) -> None:
    """Start the three serving tables under ``target``; the monthly one is empty."""
    create_table(stations, f"{target}/stations", STATION_KEY)
    create_table(daily, f"{target}/daily_weather", DAILY_KEY)
    no_days = daily.select(F.lit("").alias("station_name"), "obs_date", *[F.lit(0.0).alias(m) for m in MEASURES]).limit(0)
    create_table(monthly_aggregates(no_days, stations.select("station_name", "station_id")), f"{target}/monthly_aggregates", MONTHLY_KEY)


def load_serving_tables(metadata: DataFrame, clean: DataFrame, target: str, load_time: dt.datetime) -> DataFrame:
    """Load stations, daily weather and monthly aggregates into the tables under ``target``; returns what changed.

    ``metadata`` and ``clean`` are read several times and should be stored tables.
    Known stations stay as they are.  Days of stations without an id are skipped and counted.
    """
    spark = clean.sparkSession

    def table(name: str, key: list[str]) -> DataFrame:
        return read_stored(spark, f"{target}/{name}", key)

    names = metadata.select("station_name").distinct().count()
    added, _ = upsert(load_station_registry(table("stations", STATION_KEY), metadata), f"{target}/stations", STATION_KEY, replace=False)
    ids = materialize(name_to_id(table("stations", STATION_KEY)), spark, "station-ids")
    days = clean.count()
    new_days, known_days = upsert(incoming_daily(clean, ids, load_time), f"{target}/daily_weather", DAILY_KEY)
    new_months, known_months = upsert(monthly_aggregates(clean, ids), f"{target}/monthly_aggregates", MONTHLY_KEY)
    report = [
        ("stations", names, added, names - added, 0, table("stations", STATION_KEY).count()),
        ("daily_weather", days, new_days, known_days, days - new_days - known_days, table("daily_weather", DAILY_KEY).count()),
        ("monthly_aggregates", new_months + known_months, new_months, known_months, 0, table("monthly_aggregates", MONTHLY_KEY).count()),
    ]
    return spark.createDataFrame(report, "table_name string, incoming long, inserted long, matched long, skipped long, total long")
