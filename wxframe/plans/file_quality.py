"""Checks of delivered station files before they are loaded.

A file's footer holds the station's own monthly totals, so lines that were lost
or damaged on the way show as a gap between the totals and the sum of the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.config import MEASURES
from wxframe.functions.scalars import clip_lower, strict_dmy_date, to_number
from wxframe.sources.station_files import file_month, is_footer


def _unreadable(measure: str) -> Column:
    return F.coalesce(((F.trim(measure) != "") & to_number(F.col(measure)).isNull()).cast("int"), F.lit(0))


def file_quality_report(lines: DataFrame) -> DataFrame:
    """One row per station file, also for files that cleaning leaves out.

    ``missing_days`` are days of the file's month without a data line, and
    ``unreadable_values`` are measures that are neither blank nor a number.  For
    rain and evapotranspiration: the largest total of the footers, the sum of the
    data lines (negative rain counts as 0) and their difference.  Repeated lines
    count once.  A file without a month in its name has no ``month`` and no
    ``missing_days``; totals and sums without any number are null.

    The days seen are bits of one number per file, so all figures are combined
    before the shuffle by file, however many lines a file has.
    """
    footer = is_footer(F.col("station_name"))
    checked = lines.distinct().select(
        "file_path",
        file_month(F.col("file_path")).alias("first_day"),
        footer.alias("footer"),
        strict_dmy_date(F.col("obs_date")).alias("date"),
        F.when(footer, 0).otherwise(sum((_unreadable(m) for m in MEASURES), F.lit(0))).alias("unreadable"),
        F.when(footer, to_number(F.col("rain_mm"))).otherwise(clip_lower(to_number(F.col("rain_mm")))).alias("rain"),
        to_number(F.col("evapotranspiration_mm")).alias("evapotranspiration"),
    )
    in_month = ~F.col("footer") & (F.trunc("date", "month") == F.col("first_day"))
    totalled = ["rain", "evapotranspiration"]
    files = checked.groupBy("file_path", "first_day").agg(
        F.bit_or(F.when(in_month, F.expr("shiftleft(1L, dayofmonth(date))"))).alias("days"),
        F.sum("unreadable").alias("unreadable_values"),
        *[F.max(F.when(F.col("footer"), F.col(m))).alias(f"{m}_total") for m in totalled],
        *[F.sum(F.when(~F.col("footer"), F.col(m))).alias(f"{m}_sum") for m in totalled],
    )
    return files.select(
        "file_path",
        F.date_format("first_day", "yyyy-MM").alias("month"),
        (F.dayofmonth(F.last_day("first_day")) - F.bit_count(F.coalesce("days", F.lit(0)))).cast("int").alias("missing_days"),
        "unreadable_values",
        *[c for m in totalled for c in (F.col(f"{m}_total"), F.col(f"{m}_sum"), (F.col(f"{m}_total") - F.col(f"{m}_sum")).alias(f"{m}_gap"))],
    )
