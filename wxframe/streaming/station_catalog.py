"""Continuous station catalogue.

The stream of station lines is reduced to distinct (station, folder, month)
rows with streaming de-duplication; its state holds one entry per station
month, a few hundred per station, never the lines.  Lines of one file mostly follow
each other, so repeated paths are dropped before the shuffle.  The rows go to a Parquet
file sink, whose commit log makes the output exactly-once across restarts.
The catalogue is assessed from those rows whenever it is read, so late or
out-of-order months are taken into account as soon as they arrive.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxframe.config import AS_OF_MONTH, MIN_COVERAGE, MIN_MONTHS
from wxframe.plans.catalog import catalog_from_months
from wxframe.sources.station_files import file_month, parent_path, station_dir


def _distinct_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0).unique()], ["file_path"])


def start_station_catalog(lines: DataFrame, sink_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start collecting the distinct station months of a stream of station lines."""
    months = (
        lines.select("file_path")
        .mapInArrow(_distinct_paths, "file_path string")
        .select(
            station_dir(F.col("file_path")).alias("station"),
            parent_path(F.col("file_path")).alias("full_path"),
            file_month(F.col("file_path")).alias("month"),
        )
        .where(F.col("month").isNotNull())
        .dropDuplicates(["station", "full_path", "month"])
    )
    writer = months.writeStream.format("parquet").option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
    return writer.outputMode("append").trigger(**(trigger or {"availableNow": True})).start()


def read_station_catalog(
    spark: SparkSession,
    sink_dir: str,
    as_of_month: int = AS_OF_MONTH,
    min_months: int = MIN_MONTHS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """The current catalogue assessed from the collected station months."""
    return catalog_from_months(spark.read.parquet(sink_dir), as_of_month, min_months, min_coverage)
