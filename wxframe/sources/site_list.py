"""Fixed-width site lists and 'id: name' station lists.

Both arrive as numbered text lines (``file_path``, ``line_no``, ``line``),
which is what ``spark.read.text`` gives with the file path and a line number
attached; :func:`read_text_lines` produces that shape from files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.functions.scalars import clean_site_name

RULE_PREFIX = "-------"

# Site line fields: (name, first character, end character exclusive), 0-based.
SITE_FIELDS = [
    ("site_no", 0, 6),
    ("raw_name", 14, 56),
    ("start_year", 56, 63),
    ("end", 63, 71),
    ("latitude", 71, 81),
    ("longitude", 81, 90),
    ("state", 105, 110),
    ("elevation_m", 110, 120),
]


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Numbered lines of small text files: (file_path, line_no, line)."""
    files = spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_path").alias("file_path"), "value")
    return files.select(
        "file_path", F.posexplode(F.split(F.regexp_replace("value", "\r\n?", "\n"), "\n")).alias("pos", "line")
    ).select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def _field(line: Column, start: int, end: int) -> Column:
    return F.trim(F.substring(line, start + 1, end - start))


def site_data_lines(lines: DataFrame) -> DataFrame:
    """Lines after each file's first rule line and before its first non-site line; blanks skipped.

    The bounds are per-file aggregates (one row per file), joined back to
    the lines; no file is ever gathered into a single task.
    """
    nonblank = F.trim("line") != ""
    rules = lines.groupBy("file_path").agg(F.min(F.when(F.col("line").startswith(RULE_PREFIX), F.col("line_no"))).alias("_rule"))
    after = lines.join(rules, "file_path").where(F.col("line_no") > F.col("_rule"))
    stops = (
        after.where(nonblank & ~F.trim("line").rlike("^[0-9]{6}"))
        .groupBy("file_path")
        .agg(F.min("line_no").alias("_stop"))
    )
    kept = after.join(stops, "file_path", "left").where(
        nonblank & (F.col("_stop").isNull() | (F.col("line_no") < F.col("_stop")))
    )
    return kept.select("file_path", "line_no", "line")


def site_list(lines: DataFrame) -> DataFrame:
    """Typed site rows with cleaned names, one per data line of the site-list files."""
    f = {name: _field(F.col("line"), a, b) for name, a, b in SITE_FIELDS}
    return site_data_lines(lines).select(
        "file_path",
        f["site_no"].try_cast("int").alias("site_no"),
        f["raw_name"].alias("raw_name"),
        clean_site_name(f["raw_name"]).alias("station_name"),
        f["start_year"].try_cast("int").alias("start_year"),
        f["end"].alias("end"),
        (f["end"] == "..").alias("is_open"),
        f["latitude"].try_cast("double").alias("latitude"),
        f["longitude"].try_cast("double").alias("longitude"),
        f["state"].alias("state"),
        f["elevation_m"].try_cast("double").alias("elevation_m"),
    )


def station_list(lines: DataFrame) -> DataFrame:
    """Wanted stations from '<id>: <name>' lines; other lines are dropped."""
    pattern = r"^([0-9]+):\s*(.*\S)\s*$"
    t = F.trim("line")
    return lines.where(t.rlike(pattern)).select(
        "file_path",
        "line_no",
        F.regexp_extract(t, pattern, 1).try_cast("bigint").alias("id"),
        F.trim(F.regexp_extract(t, pattern, 2)).alias("station_name"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect; its regular expressions have no look-ahead,
# so the 'AWS' suffix rule keeps the closing bracket through a group).


def _sql_field(start: int, end: int) -> str:
    return f"trim(substring(line, {start + 1}, {end - start}))"


_F = {name: _sql_field(a, b) for name, a, b in SITE_FIELDS}

SITE_LIST_SQL = f"""WITH rules AS (
    SELECT file_path, min(line_no) FILTER (WHERE starts_with(line, '{RULE_PREFIX}')) AS rule FROM site_lines GROUP BY file_path
),
after AS (SELECT l.* FROM site_lines l JOIN rules r ON l.file_path = r.file_path WHERE l.line_no > r.rule),
stops AS (
    SELECT file_path, min(line_no) AS stop FROM after
    WHERE trim(line) <> '' AND NOT regexp_matches(trim(line), '^[0-9]{{6}}') GROUP BY file_path
),
data AS (
    SELECT a.* FROM after a LEFT JOIN stops s ON a.file_path = s.file_path
    WHERE trim(a.line) <> '' AND (s.stop IS NULL OR a.line_no < s.stop)
),
fields AS (
    SELECT file_path, {_F["site_no"]} AS site_no, {_F["raw_name"]} AS raw_name, {_F["start_year"]} AS start_year,
           {_F["end"]} AS "end", {_F["latitude"]} AS latitude, {_F["longitude"]} AS longitude,
           {_F["state"]} AS state, {_F["elevation_m"]} AS elevation_m
    FROM data
)
SELECT file_path, TRY_CAST(site_no AS INTEGER) AS site_no, raw_name,
       regexp_replace(replace(regexp_replace(regexp_replace(raw_name, '\\s+AWS(\\)|$)', '\\1', 'g'), '\\bAWS\\b', '', 'g'), '/', '_'),
                      '\\s+', ' ', 'g') AS station_name,
       TRY_CAST(start_year AS INTEGER) AS start_year, "end", "end" = '..' AS is_open,
       TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude, state,
       TRY_CAST(elevation_m AS DOUBLE) AS elevation_m
FROM fields"""

STATION_LIST_SQL = """SELECT file_path, line_no,
       CAST(regexp_extract(trim(line), '^([0-9]+):\\s*(.*\\S)\\s*$', 1) AS BIGINT) AS id,
       trim(regexp_extract(trim(line), '^([0-9]+):\\s*(.*\\S)\\s*$', 2)) AS station_name
FROM station_list_lines WHERE regexp_matches(trim(line), '^([0-9]+):\\s*(.*\\S)\\s*$')"""
