"""Station catalogue: which months each station delivered and whether it is usable.

A station is assessed from the file names alone: the directory names the
station and the ``-YYYYMM.csv`` suffix names the month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxframe.config import AS_OF_MONTH, MIN_COVERAGE, MIN_MONTHS
from wxframe.functions.scalars import month_index
from wxframe.operators.ranking import global_row_number
from wxframe.operators.scalar import one_row
from wxframe.sources.station_files import file_month, parent_path, station_dir

ISSUE_CLASSES = ["No", "Station Stopped", "Not enough data", "Coverage"]

CATALOG_COLUMNS = [
    "station",
    "full_path",
    "start_month",
    "end_month",
    "total_months",
    "months_available",
    "coverage",
    "missing_months",
    "largest_gap",
    "issue",
]


def station_months(lines: DataFrame) -> DataFrame:
    """Distinct (station, full_path, month) of the delivered files.

    Lines are reduced to their file path first; the distinct is combined
    map-side, so the shuffle carries one row per file and task at most.
    """
    # Spark would parse the month of every line, not of every file, if the month didn't need the count
    files = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))
    return (
        files.select(
            station_dir(F.col("file_path")).alias("station"),
            parent_path(F.col("file_path")).alias("full_path"),
            F.when(F.col("lines") > 0, file_month(F.col("file_path"))).alias("month"),
        )
        .where(F.col("month").isNotNull())
        .distinct()
    )


def listed_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The ``file_path`` of every file in ``paths`` and the folders below.

    The ``binaryFile`` source opens no file when its content is not selected, so
    this costs a listing, not a scan.
    """
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths).select(F.col("path").alias("file_path"))


def station_months_from_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Distinct (station, full_path, month) from a listing of station files."""
    return station_months(listed_files(spark, paths))


def catalog_from_months(
    months: DataFrame,
    as_of_month: int = AS_OF_MONTH,
    min_months: int = MIN_MONTHS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Assess each station from its distinct months (station, full_path, month).

    The gap window runs over one station's months, a table of at most a few
    hundred rows per station, never over its data lines.
    """
    per_month = months.groupBy("station", "month").agg(F.min("full_path").alias("full_path"))
    w = Window.partitionBy("station").orderBy("m")
    gaps = per_month.withColumn("m", month_index(F.col("month"))).withColumn(
        "gap", F.col("m") - F.lag("m").over(w) - 1
    )
    agg = gaps.groupBy("station").agg(
        F.min("full_path").alias("full_path"),
        F.min("month").alias("first"),
        F.max("month").alias("last"),
        F.count(F.lit(1)).cast("int").alias("months_available"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("largest_gap"),
    )
    total = (month_index(F.col("last")) - month_index(F.col("first")) + 1).cast("int")
    out = (
        agg.withColumn("total_months", total)
        .withColumn("coverage", F.lit(100.0) * F.col("months_available") / F.col("total_months"))
        .withColumn("missing_months", (F.col("total_months") - F.col("months_available")).cast("int"))
        .withColumn(
            "issue",
            F.when(F.month("last") != F.lit(as_of_month), F.lit("Station Stopped"))
            .when(F.col("months_available") < F.lit(min_months), F.lit("Not enough data"))
            .when(F.col("coverage") < F.lit(float(min_coverage)), F.lit("Coverage"))
            .otherwise(F.lit("No")),
        )
        .withColumn("start_month", F.date_format("first", "yyyy-MM"))
        .withColumn("end_month", F.date_format("last", "yyyy-MM"))
    )
    return out.select(*CATALOG_COLUMNS)


def station_catalog(
    lines: DataFrame,
    as_of_month: int = AS_OF_MONTH,
    min_months: int = MIN_MONTHS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """One row per station directory with coverage, largest gap and issue class.

    ``issue`` is the first that holds: the end month's month-of-year differs
    from ``as_of_month`` ('Station Stopped'); fewer than ``min_months`` months
    ('Not enough data'); coverage below ``min_coverage`` percent ('Coverage');
    otherwise 'No' (usable).
    """
    return catalog_from_months(station_months(lines), as_of_month, min_months, min_coverage)


def rank_coverage(catalog: DataFrame) -> DataFrame:
    """The catalogue ordered by months available (most first), then station; with the rank.

    The rank is a distributed global numbering over the catalogue rows.
    """
    ranked = global_row_number(catalog, [F.col("months_available").desc(), F.col("station").asc()], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), *CATALOG_COLUMNS).orderBy("rank")


def usable_stations(catalog: DataFrame) -> DataFrame:
    """Station directories assessed usable (issue 'No')."""
    return catalog.where(F.col("issue") == "No").select("station")


def issue_shares(catalog: DataFrame) -> DataFrame:
    """Stations per issue class and their share of all stations, all four classes.

    The catalogue is reduced to at most four counts; the total is a scalar
    subquery over the catalogue.
    """
    classes = catalog.sparkSession.createDataFrame([(c,) for c in ISSUE_CLASSES], "issue string")
    counts = catalog.groupBy("issue").agg(F.count(F.lit(1)).alias("n"))
    total = one_row(catalog.agg(F.count(F.lit(1)).alias("total")))["total"]
    per_class = classes.join(counts, "issue", "left").select(
        "issue", F.coalesce("n", F.lit(0)).cast("bigint").alias("stations"), total.cast("bigint").alias("total")
    )
    return per_class.select(
        "issue",
        "stations",
        "total",
        F.when(F.col("total") > 0, F.lit(100.0) * F.col("stations") / F.col("total")).alias("pct"),
    )
