"""Station dataset and loading into the serving tables.

* :func:`station_metadata` locates every wanted station in the site list
  (with an alias fallback) and attaches its coverage dates;
* :func:`load_station_registry` inserts new stations, keeping existing rows;
* :func:`upsert_daily_weather` and :func:`monthly_aggregates` load the clean
  series by station id, incoming rows replacing stored ones.

Upserts are anti-joins plus unions on the table's unique key, so each is
one shuffle of each side on that key and running a load twice changes
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.scalars import exact_mean, exact_sum, normalize_key, round_half_away, round_half_even
from wxframe.operators.scalar import one_row

SITE_COLUMNS = ["latitude", "longitude", "state", "elevation_m", "start_year", "end"]
REGISTRY_COLUMNS = [
    "station_id",
    "station_name",
    "display_name",
    "state",
    "latitude",
    "longitude",
    "elevation_m",
    "start_date",
    "end_date",
    "coverage_pct",
]
DAILY_COLUMNS = [
    "station_id",
    "obs_date",
    "rain_mm",
    "max_temp_c",
    "min_temp_c",
    "max_humidity_pct",
    "min_humidity_pct",
    "avg_wind_speed_mps",
    "loaded_at",
]


def _best_site(sites: DataFrame, highest: bool) -> DataFrame:
    """One site per name: highest (or lowest) elevation, nulls last, then smaller site number."""
    elev = F.col("elevation_m").desc_nulls_last() if highest else F.col("elevation_m").asc_nulls_last()
    w = Window.partitionBy("station_name").orderBy(elev, F.col("site_no").asc_nulls_last(), F.col("file_path"))
    return sites.select("*", F.row_number().over(w).alias("_r")).where(F.col("_r") == 1).drop("_r")


def station_metadata(sites: DataFrame, wanted: DataFrame, aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Wanted stations with location, state, elevation and coverage dates.

    Each wanted name takes the open site of that name with the highest
    elevation.  Where that leaves the latitude empty, the name is mapped
    through ``aliases`` (else kept) to the lowest-elevation site of that name
    among all sites, whose fields then replace the first match's.  Coverage
    dates come from usable catalogue rows matched on the lower-cased,
    underscore-joined name.  Every join is an equi-join on a name.
    """
    open_best = _best_site(sites.where(F.col("is_open")), highest=True).select(
        "station_name", *[F.col(c).alias(f"o_{c}") for c in SITE_COLUMNS]
    )
    any_best = _best_site(sites, highest=False).select(
        F.col("station_name").alias("_target"), F.lit(True).alias("_hit"), *[F.col(c).alias(f"a_{c}") for c in SITE_COLUMNS]
    )
    alias = aliases.select(F.col("wanted_name").alias("station_name"), F.col("site_name").alias("_alias"))
    first = (
        wanted.select("id", "station_name")
        .join(open_best, "station_name", "left")
        .join(alias, "station_name", "left")
        .withColumn("_target", F.coalesce("_alias", "station_name"))
    )
    both = first.join(any_best, "_target", "left")
    fallback = F.col("o_latitude").isNull() & F.coalesce(F.col("_hit"), F.lit(False))
    located = both.select(
        "id", "station_name", *[F.when(fallback, F.col(f"a_{c}")).otherwise(F.col(f"o_{c}")).alias(c) for c in SITE_COLUMNS]
    )
    usable = catalog.where(F.col("issue") == "No").select(
        normalize_key(F.col("station")).alias("_key"),
        F.to_date(F.col("start_month"), "yyyy-MM").alias("start_date"),
        F.to_date(F.col("end_month"), "yyyy-MM").alias("end_date"),
        F.col("coverage").alias("coverage_pct"),
    )
    out = located.withColumn("_key", normalize_key(F.col("station_name"))).join(usable, "_key", "left")
    return out.select(
        F.col("id").cast("bigint").alias("id"),
        "station_name",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        "state",
        F.col("elevation_m").cast("double").alias("elevation_m"),
        "start_date",
        "end_date",
        F.col("coverage_pct").cast("double").alias("coverage_pct"),
    )


def unmatched_sites(metadata: DataFrame) -> DataFrame:
    """Stations still lacking latitude, longitude or elevation, naming the missing fields."""
    fields = ["latitude", "longitude", "elevation_m"]
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in fields])
    return metadata.where(" OR ".join(f"{c} IS NULL" for c in fields)).select("id", "station_name", missing.alias("missing"))


def _new_stations(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming rows of new names, one for each, with a ``station_id`` above the existing ones.

    Among rows that share a name the smallest id wins; ids follow the order of
    (incoming id, name).  One task numbers the new stations, which are few.
    """
    first = Window.partitionBy("station_name").orderBy(F.col("id").asc_nulls_last())
    new = incoming.join(existing.select("station_name"), "station_name", "left_anti").withColumn("_r", F.row_number().over(first)).where("_r = 1").drop("_r")
    top = one_row(existing.agg(F.coalesce(F.max("station_id"), F.lit(0)).alias("max_id")))["max_id"]
    return new.withColumn("station_id", (top + F.row_number().over(Window.orderBy("id", "station_name"))).cast("bigint"))


def station_ids(existing: DataFrame, wanted: DataFrame) -> DataFrame:
    """(station_name, station_id) as after :func:`load_station_registry`, without locating the new stations."""
    return name_to_id(existing).union(name_to_id(_new_stations(existing, wanted.select("id", "station_name"))))


def load_station_registry(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """The station table after inserting new names; existing rows are kept as they are."""
    added = _new_stations(existing, incoming).select(
        "station_id",
        "station_name",
        F.lit(None).cast("string").alias("display_name"),
        "state",
        round_half_away(F.col("latitude"), 6).try_cast("decimal(9,6)").alias("latitude"),
        round_half_away(F.col("longitude"), 6).try_cast("decimal(9,6)").alias("longitude"),
        round_half_away(F.col("elevation_m"), 1).try_cast("decimal(6,1)").alias("elevation_m"),
        "start_date",
        "end_date",
        round_half_away(F.col("coverage_pct"), 2).try_cast("decimal(5,2)").alias("coverage_pct"),
    )
    return existing.select(*REGISTRY_COLUMNS).unionByName(added)


def name_to_id(registry: DataFrame) -> DataFrame:
    """(station_name, station_id) of every station in the table."""
    return registry.select("station_name", "station_id")


def map_station_ids(clean: DataFrame, ids: DataFrame) -> DataFrame:
    """Clean rows with their station id; names without an id are dropped."""
    return clean.join(ids, "station_name")


def unmapped_rows(clean: DataFrame, ids: DataFrame) -> DataFrame:
    """Count of clean rows per station name that has no id (they are not loaded)."""
    return (
        clean.join(ids, "station_name", "left_anti")
        .groupBy("station_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def incoming_daily(clean: DataFrame, ids: DataFrame, load_time: dt.datetime) -> DataFrame:
    """The clean series as rows of the daily table; names without an id are dropped.

    A value too large for its column, such as a reading of 9999 degrees, becomes null.
    """
    return map_station_ids(clean, ids).select(
        F.col("station_id").cast("bigint").alias("station_id"),
        "obs_date",
        round_half_away(F.col("rain_mm")).try_cast("decimal(7,2)").alias("rain_mm"),
        round_half_away(F.col("max_temp_c")).try_cast("decimal(5,2)").alias("max_temp_c"),
        round_half_away(F.col("min_temp_c")).try_cast("decimal(5,2)").alias("min_temp_c"),
        round_half_away(F.col("max_humidity_pct")).try_cast("decimal(5,2)").alias("max_humidity_pct"),
        round_half_away(F.col("min_humidity_pct")).try_cast("decimal(5,2)").alias("min_humidity_pct"),
        round_half_away(F.col("wind_speed_ms")).try_cast("decimal(5,2)").alias("avg_wind_speed_mps"),
        F.lit(load_time).cast("timestamp_ntz").alias("loaded_at"),
    )


def upsert_daily_weather(existing: DataFrame, clean: DataFrame, ids: DataFrame, load_time: dt.datetime) -> DataFrame:
    """The daily table after loading the clean series: incoming (station, day) rows replace stored ones."""
    incoming = incoming_daily(clean, ids, load_time)
    kept = existing.select(*DAILY_COLUMNS).join(incoming.select("station_id", "obs_date"), ["station_id", "obs_date"], "left_anti")
    return kept.select(*[F.col(c).cast(incoming.schema[c].dataType) for c in DAILY_COLUMNS]).unionByName(incoming)


def month_rows(days: DataFrame, station: str, year: str, month: str) -> DataFrame:
    """Monthly rows of a daily series: means, rain total (0 without values) and number of days.

    Values have two decimals, ties go to even, and those too large for their column are null.
    """
    return days.groupBy(station, F.year("obs_date").cast("int").alias(year), F.month("obs_date").cast("int").alias(month)).agg(
        round_half_even(exact_mean(F.col("max_temp_c"))).try_cast("decimal(5,2)").alias("avg_max_temp_c"),
        round_half_even(exact_mean(F.col("min_temp_c"))).try_cast("decimal(5,2)").alias("avg_min_temp_c"),
        round_half_even(F.coalesce(exact_sum(F.col("rain_mm")), F.lit(0.0))).try_cast("decimal(9,2)").alias("total_rain_mm"),
        round_half_even(exact_mean(F.col("min_humidity_pct"))).try_cast("decimal(5,2)").alias("avg_min_humidity_pct"),
        round_half_even(exact_mean(F.col("max_humidity_pct"))).try_cast("decimal(5,2)").alias("avg_max_humidity_pct"),
        round_half_even(exact_mean(F.col("wind_speed_ms"))).try_cast("decimal(6,2)").alias("avg_wind_speed_ms"),
        F.count(F.lit(1)).cast("int").alias("days_recorded"),
    )


def monthly_aggregates(clean: DataFrame, ids: DataFrame) -> DataFrame:
    """:func:`month_rows` of the clean series per station id; names without an id are dropped."""
    rows = map_station_ids(clean, ids).withColumn("station_id", F.col("station_id").cast("bigint"))
    return month_rows(rows, "station_id", "station_year", "station_month")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).


def _metadata_ctes() -> str:
    from wxframe.plans import sql_text
    from wxframe.sources.site_list import SITE_LIST_SQL, STATION_LIST_SQL

    pick = ", ".join(f"CASE WHEN f.o_latitude IS NULL AND b.station_name IS NOT NULL THEN b.{c} ELSE f.o_{c} END AS {c}" for c in SITE_COLUMNS)
    opens = ", ".join(f"o.{c} AS o_{c}" for c in SITE_COLUMNS)
    return f"""sites AS ({SITE_LIST_SQL}),
wanted AS ({STATION_LIST_SQL}),
open_best AS (
    SELECT * FROM sites WHERE is_open
    QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY elevation_m DESC NULLS LAST, site_no, file_path) = 1
),
any_best AS (
    SELECT * FROM sites
    QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY elevation_m ASC NULLS LAST, site_no, file_path) = 1
),
first_match AS (
    SELECT w.id, w.station_name, {opens}, coalesce(a.site_name, w.station_name) AS target
    FROM wanted w LEFT JOIN open_best o ON o.station_name = w.station_name
    LEFT JOIN name_aliases a ON a.wanted_name = w.station_name
),
located AS (SELECT f.id, f.station_name, {pick} FROM first_match f LEFT JOIN any_best b ON b.station_name = f.target),
cat AS ({sql_text("station_catalog")}),
usable AS (
    SELECT regexp_replace(lower(station), '\\s+', '_', 'g') AS k, CAST(strptime(start_month, '%Y-%m') AS DATE) AS start_date,
           CAST(strptime(end_month, '%Y-%m') AS DATE) AS end_date, coverage AS coverage_pct
    FROM cat WHERE issue = 'No'
),
meta AS (
    SELECT CAST(l.id AS BIGINT) AS id, l.station_name, CAST(l.latitude AS DOUBLE) AS latitude, CAST(l.longitude AS DOUBLE) AS longitude,
           l.state, CAST(l.elevation_m AS DOUBLE) AS elevation_m, u.start_date, u.end_date, CAST(u.coverage_pct AS DOUBLE) AS coverage_pct
    FROM located l LEFT JOIN usable u ON regexp_replace(lower(l.station_name), '\\s+', '_', 'g') = u.k
)"""


def _registry_ctes() -> str:
    return (
        _metadata_ctes()
        + """,
new_rows AS (
    SELECT * FROM meta WHERE station_name NOT IN (SELECT station_name FROM station_registry)
    QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY id) = 1
),
numbered AS (SELECT *, row_number() OVER (ORDER BY id, station_name COLLATE "C") AS pos FROM new_rows),
registry AS (
    SELECT station_id, station_name, display_name, state, latitude, longitude, elevation_m, start_date, end_date, coverage_pct
    FROM station_registry
    UNION ALL
    SELECT CAST((SELECT coalesce(max(station_id), 0) FROM station_registry) + pos AS BIGINT), station_name, CAST(NULL AS VARCHAR),
           state, CAST(round(latitude, 6) AS DECIMAL(9,6)), CAST(round(longitude, 6) AS DECIMAL(9,6)),
           CAST(round(elevation_m, 1) AS DECIMAL(6,1)), start_date, end_date, CAST(round(coverage_pct, 2) AS DECIMAL(5,2))
    FROM numbered
)"""
    )


def _sql(ctes: str, select: str) -> str:
    return f"WITH {ctes}\n{select}"


STATION_METADATA_SQL = _sql(_metadata_ctes(), "SELECT * FROM meta")

UNMATCHED_SITES_SQL = _sql(
    _metadata_ctes(),
    """SELECT id, station_name,
       concat_ws(',', CASE WHEN latitude IS NULL THEN 'latitude' END, CASE WHEN longitude IS NULL THEN 'longitude' END,
                 CASE WHEN elevation_m IS NULL THEN 'elevation_m' END) AS missing
FROM meta WHERE latitude IS NULL OR longitude IS NULL OR elevation_m IS NULL""",
)

LOAD_STATION_REGISTRY_SQL = _sql(_registry_ctes(), "SELECT * FROM registry")


def _loaded_ctes() -> str:
    from wxframe.plans.cleaning import _CLEAN_CTES

    return _CLEAN_CTES + ",\n" + _registry_ctes() + """,
mapped AS (SELECT r.station_id, k.* FROM clean k JOIN registry r ON r.station_name = k.station_name)"""


UNMAPPED_DAILY_ROWS_SQL = _sql(
    _loaded_ctes(),
    """SELECT station_name, CAST(count(*) AS BIGINT) AS rows FROM clean
WHERE station_name NOT IN (SELECT station_name FROM registry) GROUP BY station_name""",
)

UPSERT_DAILY_WEATHER_SQL = _sql(
    _loaded_ctes()
    + """,
incoming AS (
    SELECT station_id, obs_date, CAST(round(rain_mm, 2) AS DECIMAL(7,2)) AS rain_mm,
           CAST(round(max_temp_c, 2) AS DECIMAL(5,2)) AS max_temp_c, CAST(round(min_temp_c, 2) AS DECIMAL(5,2)) AS min_temp_c,
           CAST(round(max_humidity_pct, 2) AS DECIMAL(5,2)) AS max_humidity_pct,
           CAST(round(min_humidity_pct, 2) AS DECIMAL(5,2)) AS min_humidity_pct,
           CAST(round(wind_speed_ms, 2) AS DECIMAL(5,2)) AS avg_wind_speed_mps, TIMESTAMP '2026-11-01 00:00:00' AS loaded_at
    FROM mapped
)""",
    """SELECT d.* FROM daily_loaded d WHERE NOT EXISTS (
    SELECT 1 FROM incoming i WHERE i.station_id = d.station_id AND i.obs_date = d.obs_date)
UNION ALL SELECT * FROM incoming""",
)


def _m2(m: str) -> str:
    return f"round_even(CAST(sum(CAST({m} AS DECIMAL(18,2))) AS DOUBLE) / count({m}) * 100, 0) / 100"


MONTHLY_AGGREGATES_SQL = _sql(
    _loaded_ctes(),
    f"""SELECT CAST(station_id AS BIGINT) AS station_id, CAST(year(obs_date) AS INTEGER) AS station_year,
       CAST(month(obs_date) AS INTEGER) AS station_month,
       CAST({_m2("max_temp_c")} AS DECIMAL(5,2)) AS avg_max_temp_c,
       CAST({_m2("min_temp_c")} AS DECIMAL(5,2)) AS avg_min_temp_c,
       CAST(round_even(coalesce(CAST(sum(CAST(rain_mm AS DECIMAL(18,2))) AS DOUBLE), 0.0) * 100, 0) / 100 AS DECIMAL(9,2)) AS total_rain_mm,
       CAST({_m2("min_humidity_pct")} AS DECIMAL(5,2)) AS avg_min_humidity_pct,
       CAST({_m2("max_humidity_pct")} AS DECIMAL(5,2)) AS avg_max_humidity_pct,
       CAST({_m2("wind_speed_ms")} AS DECIMAL(6,2)) AS avg_wind_speed_ms,
       CAST(count(*) AS INTEGER) AS days_recorded
FROM mapped GROUP BY station_id, year(obs_date), month(obs_date)""",
)
