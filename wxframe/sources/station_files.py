"""Raw monthly station files.

A station delivers one CSV file per month, ``<root>/<dir>/<dir>-YYYYMM.csv``
(``dir`` is the lower-cased station name).  Each file has a 13-line preamble,
one data line per day and a ``Totals:`` footer line.  In this package a
*station line* is one data or footer line of such a file, with the columns

    file_path, line_no, station_name, obs_date, evapotranspiration_mm, rain_mm,
    pan_evaporation_mm, max_temp_c, min_temp_c, max_humidity_pct,
    min_humidity_pct, wind_speed_ms, solar_radiation_mj, ingested_at

with every measure still as delivered text.  The stored table ``obs_raw`` has
exactly this shape; :func:`read_station_files` produces it from the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.config import FOOTER_NAME
from wxframe.functions.scalars import strict_dmy_date, valid_date

# Column names of a raw station file, in file order (all text).
RAW_COLUMNS = [
    "station_name",
    "obs_date",
    "evapotranspiration_mm",
    "rain_mm",
    "pan_evaporation_mm",
    "max_temp_c",
    "min_temp_c",
    "max_humidity_pct",
    "min_humidity_pct",
    "wind_speed_ms",
    "solar_radiation_mj",
]

PREAMBLE_LINES = 13


def station_dir(path: Column) -> Column:
    """Directory name of a station file: the text between the last two '/'.

    Plain string functions, not a regular expression: they run in linear
    time on every line of the table.
    """
    return F.when(F.instr(path, "/") > 0, F.substring_index(F.substring_index(path, "/", -2), "/", 1)).otherwise(F.lit(""))


def parent_path(path: Column) -> Column:
    """The path up to, and excluding, its last '/'."""
    name_len = F.length(F.substring_index(path, "/", -1))
    return F.when(F.instr(path, "/") > 0, F.substring(path, F.lit(1), F.length(path) - name_len - 1)).otherwise(F.lit(""))


def file_month(path: Column) -> Column:
    """First day of the month named by a ``-YYYYMM.csv`` suffix, else null."""
    tail = F.substring(path, -11, 11)
    year = F.substring(tail, 2, 4).try_cast("int")
    month = F.substring(tail, 6, 2).try_cast("int")
    return valid_date(year, month, F.lit(1), tail.rlike(r"^-[0-9]{6}\.csv$"))


def is_footer(station_name: Column) -> Column:
    return F.trim(station_name) == F.lit(FOOTER_NAME)


def is_bad_line(obs_date: Column) -> Column:
    """A data line is bad when its date is missing or not a real dd/mm/yyyy date."""
    return strict_dmy_date(obs_date).isNull()


def data_lines(lines: DataFrame) -> DataFrame:
    """Station lines without footers."""
    return lines.where(~is_footer(F.col("station_name")))


def file_status(lines: DataFrame) -> DataFrame:
    """One row per file with its bad-line statistics.

    Columns: file_path, station, bad_lines, first_bad_line, total_lines.
    Only non-footer lines are counted; repeated lines count each time.  The
    aggregate is combined map-side, so even a very large file adds one row
    per task to the shuffle.
    """
    bad = is_bad_line(F.col("obs_date"))
    return (
        data_lines(lines)
        .groupBy("file_path")
        .agg(
            F.sum(bad.cast("long")).alias("bad_lines"),
            F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
            F.count(F.lit(1)).alias("total_lines"),
        )
        .withColumn("station", station_dir(F.col("file_path")))
    )


def bad_file_report(lines: DataFrame) -> DataFrame:
    """Files that cannot be read because a data line has an unreadable date."""
    return file_status(lines).where(F.col("bad_lines") > 0).select(
        "file_path",
        "station",
        F.col("bad_lines").cast("bigint").alias("bad_lines"),
        F.col("first_bad_line").cast("int").alias("first_bad_line"),
        F.col("total_lines").cast("bigint").alias("total_lines"),
    )


def read_station_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read raw monthly station CSV files into station lines.

    Each file is small (one station-month), so it is read whole, split into
    numbered lines and the preamble dropped; fields are parsed with Spark's
    CSV parser.  ``ingested_at`` is the file's modification time.  Files are
    decoded as latin-1, the encoding the station archive uses.  A file that can't
    be read contributes no lines.
    """
    schema = ", ".join(f"`{c}` STRING" for c in RAW_COLUMNS)
    raw = (
        spark.read.format("binaryFile")
        .option("ignoreCorruptFiles", "true")
        .load(paths)
        .select(
            F.col("path").alias("file_path"),
            F.col("modificationTime").alias("ingested_at"),
            F.decode(F.col("content"), "ISO-8859-1").alias("text"),
        )
    )
    numbered = raw.select(
        "file_path",
        "ingested_at",
        F.posexplode(F.split(F.regexp_replace("text", "\r\n?", "\n"), "\n")).alias("pos", "line"),
    ).where((F.col("pos") >= PREAMBLE_LINES) & (F.trim("line") != ""))
    parsed = numbered.select(
        "file_path",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.from_csv("line", schema, {"escape": '"'}).alias("f"),
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
    )
    return parsed.select(
        "file_path",
        "line_no",
        *[F.col(f"f.{c}").alias(c) for c in RAW_COLUMNS],
        "ingested_at",
    )
