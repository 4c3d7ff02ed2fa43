"""From station lines to one clean row per station and day.

Chain: usable stations (catalogue) -> valid files -> numbers -> daily means
-> one row per day -> gap-limited interpolation -> rounding -> clipped rain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.config import MEASURES
from wxframe.functions.scalars import strict_dmy_date, to_number
from wxframe.operators.timeseries import centered_mean, fill_daily_gaps, round_and_clip
from wxframe.plans.catalog import station_catalog, usable_stations
from wxframe.sources.station_files import data_lines, file_status, station_dir

KEY, DATE = "station_name", "obs_date"
# The interpolation sorts rows that take much more memory than they do when shuffled.
LINES_PER_TASK = 200_000
# Spark writes the rows for up to so many tasks straight to disk (`spark.shuffle.sort.bypassMergeThreshold`);
# for more tasks it first holds what it read in memory.
STREAMED_TASKS = 200
# So tasks first grow up to this many times their size before there are more than that.
MOST_GROWTH = 8


def combine_station_files(lines: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Data lines of valid files of usable stations, measures still as text.

    Footers are dropped and an invalid file contributes no line; repeated
    lines are kept.  Pan evaporation and solar radiation are not carried.
    Lines are filtered against the small sides only: the usable stations
    (one row per station) and the files with a bad line (few), never against
    the list of all files, so the lines themselves are not shuffled when
    those sides fit a broadcast.
    """
    cat = catalog if catalog is not None else station_catalog(lines)
    bad = file_status(lines).where(F.col("bad_lines") > 0).select("file_path")
    kept = (
        data_lines(lines)
        .withColumn("station", station_dir(F.col("file_path")))
        .join(usable_stations(cat), "station", "left_semi")
        .join(bad, "file_path", "left_anti")
    )
    return kept.select(
        "station_name",
        strict_dmy_date(F.col("obs_date")).alias("obs_date"),
        *MEASURES,
    )


def numeric_measures(combined: DataFrame) -> DataFrame:
    """Combined rows with every measure converted by :func:`to_number`."""
    return combined.select(KEY, DATE, *[to_number(F.col(m)).alias(m) for m in MEASURES])


def station_tasks(lines: DataFrame, per_task: int | None = None) -> int:
    """Over how many tasks to deal the stations, so that neither these tasks nor those that read the lines hold too much."""
    count, size = lines.count(), per_task or LINES_PER_TASK
    return max(min(count // size + 1, STREAMED_TASKS), count // (size * MOST_GROWTH) + 1)


def daily_means_from_lines(lines: DataFrame, usable: DataFrame) -> DataFrame:
    """Per station and day, the mean of each measure over valid files of ``usable`` stations.

    One scan of the lines does everything.  The usable stations, one short row
    each, are sent to every task.  Lines of usable stations are dealt
    out by file, as numbers, over so many tasks that none gets much to hold:
    nearly every line is a file-day of its own, so summing them while scanning
    would keep the whole scan in memory.  Within the same tasks they
    are summed per (file, station, day), so a station with many readings a day
    shrinks to one row per file-day, and files are judged.  A file is valid when
    none of its rows has an unreadable date.  The final means are taken per
    (station, day) after a shuffle on the station alone, which is also the
    partitioning the interpolation windows need.
    """
    tasks = station_tasks(lines)
    numbers = (
        data_lines(lines)
        .withColumn("station", station_dir(F.col("file_path")))
        .join(F.broadcast(usable), "station", "left_semi")
        .select("file_path", KEY, strict_dmy_date(F.col(DATE)).alias(DATE), *[to_number(F.col(m)).alias(m) for m in MEASURES])
    )
    per_file_day = (
        numbers.repartition(tasks, "file_path")
        .groupBy("file_path", KEY, DATE)
        .agg(*[F.sum(m).alias(f"{m}__s") for m in MEASURES], *[F.count(m).alias(f"{m}__n") for m in MEASURES])
    )
    file_has_bad = F.max(F.col(DATE).isNull().cast("int")).over(Window.partitionBy("file_path"))
    kept = per_file_day.withColumn("_bad", file_has_bad).where(F.col("_bad") == 0).drop("file_path", "_bad")
    return (
        kept.repartition(tasks, KEY)
        .groupBy(KEY, DATE)
        .agg(*[(F.sum(f"{m}__s") / F.sum(f"{m}__n")).alias(m) for m in MEASURES])
    )


def clean_daily_series(lines: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """One gap-limited, interpolated, rounded row per station and day.

    Every station gets a row for each day from its first to its last date;
    gaps are filled linearly at most three days from a known value, values
    are rounded to two decimals (ties to even) and negative rain becomes 0.
    """
    cat = catalog if catalog is not None else station_catalog(lines)
    daily = daily_means_from_lines(lines, usable_stations(cat))
    filled = fill_daily_gaps(daily, KEY, DATE, MEASURES)
    return round_and_clip(filled, MEASURES).select(KEY, DATE, *MEASURES)


def clean_from_combined(combined: DataFrame) -> DataFrame:
    """The clean series computed from combined rows (measures as text).

    Same result as :func:`clean_daily_series`; used when the combined table
    has already been written by an earlier stage.
    """
    nums = {m: to_number(F.col(m)) for m in MEASURES}
    daily = (
        combined.groupBy(KEY, DATE)
        .agg(*[F.avg(nums[m]).alias(m) for m in MEASURES])
        .repartition(station_tasks(combined), KEY)
    )
    filled = fill_daily_gaps(daily, KEY, DATE, MEASURES)
    return round_and_clip(filled, MEASURES).select(KEY, DATE, *MEASURES)


def missing_profile(before: DataFrame, after: DataFrame) -> DataFrame:
    """Null count per measure before and after cleaning, one pass over each input.

    ``before`` holds numeric combined rows (see :func:`numeric_measures`),
    ``after`` the clean series.
    """

    def profile(df: DataFrame, stage: str) -> DataFrame:
        counts = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.sum(F.col(m).isNull().cast("long")).alias(m) for m in MEASURES],
        )
        pairs = ", ".join(f"'{m}', `{m}`" for m in MEASURES)
        return counts.selectExpr(
            f"stack({len(MEASURES)}, {pairs}) as (measure, null_count)", "row_count"
        ).select(
            "measure",
            F.lit(stage).alias("stage"),
            F.coalesce(F.col("null_count"), F.lit(0)).cast("bigint").alias("null_count"),
            F.col("row_count").cast("bigint").alias("row_count"),
        )

    return profile(before, "before").unionByName(profile(after, "after"))


def impute_skip_report(clean: DataFrame) -> DataFrame:
    """(station, measure) pairs never observed at all, so no model can fill them."""
    counts = clean.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(m).alias(m) for m in MEASURES],
    )
    pairs = ", ".join(f"'{m}', `{m}`" for m in MEASURES)
    return (
        counts.selectExpr(KEY, "rows", f"stack({len(MEASURES)}, {pairs}) as (measure, known)")
        .where(F.col("known") == 0)
        .select(
            KEY,
            "measure",
            F.lit(0).cast("bigint").alias("train_rows"),
            F.col("rows").cast("bigint").alias("missing_rows"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL for the combined and clean tables (DuckDB dialect).

_NUMBER_RE = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"

_COMBINED_CTES = """
raw_files AS (SELECT DISTINCT file_path FROM obs_raw),
raw_months AS (
    SELECT DISTINCT regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS station,
           CAST(try_strptime(regexp_extract(file_path, '-([0-9]{6})\\.csv$', 1), '%Y%m') AS DATE) AS month
    FROM raw_files WHERE regexp_matches(file_path, '-[0-9]{6}\\.csv$')
),
mi AS (
    SELECT station, month, year(month) * 12 + month(month) - 1 AS m FROM raw_months WHERE month IS NOT NULL
),
assessed AS (
    SELECT station, max(month) AS last_m, count(*) AS avail, max(m) - min(m) + 1 AS total
    FROM mi GROUP BY station
),
usable_dirs AS (
    SELECT station FROM assessed
    WHERE month(last_m) = 10 AND avail >= 60 AND 100.0 * avail / total >= 80
),
data_lines AS (
    SELECT * FROM obs_raw WHERE trim(station_name) <> 'Totals:'
),
bad_files AS (
    SELECT DISTINCT file_path FROM data_lines
    WHERE obs_date IS NULL
       OR NOT regexp_matches(obs_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
       OR try_strptime(obs_date, '%d/%m/%Y') IS NULL
),
combined AS (
    SELECT station_name, CAST(strptime(obs_date, '%d/%m/%Y') AS DATE) AS obs_date,
           evapotranspiration_mm, rain_mm, max_temp_c, min_temp_c,
           max_humidity_pct, min_humidity_pct, wind_speed_ms
    FROM data_lines
    WHERE regexp_extract(file_path, '([^/]*)/[^/]*$', 1) IN (SELECT station FROM usable_dirs)
      AND file_path NOT IN (SELECT file_path FROM bad_files)
)"""

COMBINE_STATION_FILES_SQL = "WITH " + _COMBINED_CTES + "\nSELECT * FROM combined"


def _num(m: str) -> str:
    return f"CASE WHEN regexp_matches(trim({m}), {_NUMBER_RE}) THEN CAST(trim({m}) AS DOUBLE) END AS {m}"


def _fill(m: str) -> str:
    dp = f"(obs_date - {m}_pd)"
    dn = f"({m}_nd - obs_date)"
    return f"""CASE WHEN {m} IS NOT NULL THEN {m}
        WHEN {m}_pd IS NOT NULL AND {m}_nd IS NOT NULL AND ({dp} <= 3 OR {dn} <= 3)
            THEN {m}_pv + ({m}_nv - {m}_pv) * {dp} / ({dp} + {dn})
        WHEN {m}_pd IS NOT NULL AND {m}_nd IS NULL AND {dp} <= 3 THEN {m}_pv
        WHEN {m}_pd IS NULL AND {m}_nd IS NOT NULL AND {dn} <= 3 THEN {m}_nv
        END AS {m}"""


def _neighbours(m: str) -> str:
    fwd = "OVER (PARTITION BY station_name ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    bwd = "OVER (PARTITION BY station_name ORDER BY obs_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    known = f"CASE WHEN {m} IS NOT NULL THEN obs_date END"
    return (
        f"last_value({known} IGNORE NULLS) {fwd} AS {m}_pd, last_value({m} IGNORE NULLS) {fwd} AS {m}_pv, "
        f"first_value({known} IGNORE NULLS) {bwd} AS {m}_nd, first_value({m} IGNORE NULLS) {bwd} AS {m}_nv"
    )


def _round(m: str) -> str:
    r = f"round_even({m} * 100, 0) / 100"
    if m == "rain_mm":
        return f"CASE WHEN {r} < 0 THEN 0.0 ELSE {r} END AS {m}"
    return f"{r} AS {m}"


_CLEAN_CTES = (
    _COMBINED_CTES
    + """,
num AS (SELECT station_name, obs_date, """
    + ", ".join(_num(m) for m in MEASURES)
    + """ FROM combined),
daily AS (SELECT station_name, obs_date, """
    + ", ".join(f"avg({m}) AS {m}" for m in MEASURES)
    + """ FROM num GROUP BY station_name, obs_date),
bounds AS (SELECT station_name, min(obs_date) AS lo, max(obs_date) AS hi FROM daily GROUP BY station_name),
grid AS (
    SELECT station_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS obs_date FROM bounds
),
dense AS (
    SELECT g.station_name, g.obs_date, """
    + ", ".join(f"d.{m}" for m in MEASURES)
    + """
    FROM grid g LEFT JOIN daily d ON g.station_name = d.station_name AND g.obs_date = d.obs_date
),
nb AS (SELECT station_name, obs_date, """
    + ", ".join(MEASURES)
    + ", "
    + ", ".join(_neighbours(m) for m in MEASURES)
    + """ FROM dense),
filled AS (SELECT station_name, obs_date, """
    + ", ".join(_fill(m) for m in MEASURES)
    + """ FROM nb),
clean AS (SELECT station_name, obs_date, """
    + ", ".join(_round(m) for m in MEASURES)
    + """ FROM filled)"""
)

CLEAN_DAILY_SERIES_SQL = "WITH " + _CLEAN_CTES + "\nSELECT * FROM clean"

MISSING_PROFILE_SQL = (
    "WITH "
    + _CLEAN_CTES
    + ",\nprof AS ("
    + " UNION ALL ".join(
        f"SELECT '{m}' AS measure, 'before' AS stage, CAST(count(*) FILTER (WHERE {m} IS NULL) AS BIGINT) AS null_count, "
        f"CAST(count(*) AS BIGINT) AS row_count FROM num "
        f"UNION ALL SELECT '{m}', 'after', CAST(count(*) FILTER (WHERE {m} IS NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM clean"
        for m in MEASURES
    )
    + ")\nSELECT * FROM prof"
)

IMPUTE_SKIP_REPORT_SQL = (
    "WITH "
    + _CLEAN_CTES
    + ",\nskip AS ("
    + " UNION ALL ".join(
        f"SELECT station_name, '{m}' AS measure, CAST(0 AS BIGINT) AS train_rows, CAST(count(*) AS BIGINT) AS missing_rows "
        f"FROM clean GROUP BY station_name HAVING count({m}) = 0"
        for m in MEASURES
    )
    + ")\nSELECT * FROM skip"
)


def centered_smooth(clean: DataFrame) -> DataFrame:
    """Centred three-day mean of each measure per station, rounded, rain clipped at 0.

    The rows are also counted, so ``clean`` should be a stored table.
    """
    smoothed = centered_mean(clean.repartition(station_tasks(clean), KEY), KEY, DATE, MEASURES)
    return round_and_clip(smoothed, MEASURES).select(KEY, DATE, *MEASURES)


def _smooth(m: str) -> str:
    w = "OVER (PARTITION BY station_name ORDER BY obs_date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)"
    r = f"round_even(avg({m}) {w} * 100, 0) / 100"
    if m == "rain_mm":
        return f"CASE WHEN {r} < 0 THEN 0.0 ELSE {r} END AS {m}"
    return f"{r} AS {m}"


CENTERED_SMOOTH_SQL = (
    "WITH " + _CLEAN_CTES + "\nSELECT station_name, obs_date, " + ", ".join(_smooth(m) for m in MEASURES) + " FROM clean"
)


def gap_report(clean: DataFrame) -> DataFrame:
    """Runs of consecutive days on which a measure is still missing after cleaning.

    One row per station, measure and run: first and last day and its length
    in days.  These are the gaps longer than interpolation reaches (or a
    measure the station never reports), i.e. what model imputation or the
    feature masks must deal with.  Runs are found with the classic
    date-minus-row-number grouping inside each (station, measure), so no
    station is ever collected in one place.
    """
    pairs = ", ".join(f"'{m}', `{m}` IS NULL" for m in MEASURES)
    long = clean.selectExpr(KEY, DATE, f"stack({len(MEASURES)}, {pairs}) AS (measure, missing)").where("missing")
    w = Window.partitionBy(KEY, "measure").orderBy(DATE)
    grouped = long.withColumn("_run", F.date_sub(F.col(DATE), F.row_number().over(w).cast("int")))
    return grouped.groupBy(KEY, "measure", "_run").agg(
        F.min(DATE).alias("first_day"), F.max(DATE).alias("last_day"), F.count(F.lit(1)).cast("bigint").alias("days")
    ).drop("_run")


GAP_REPORT_SQL = (
    "WITH "
    + _CLEAN_CTES
    + ",\nlong AS ("
    + " UNION ALL ".join(f"SELECT station_name, obs_date, '{m}' AS measure FROM clean WHERE {m} IS NULL" for m in MEASURES)
    + """),
runs AS (
    SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station_name, measure ORDER BY obs_date) AS INTEGER) AS run
    FROM long
)
SELECT station_name, measure, min(obs_date) AS first_day, max(obs_date) AS last_day, CAST(count(*) AS BIGINT) AS days
FROM runs GROUP BY station_name, measure, run"""
)
