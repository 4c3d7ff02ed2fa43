"""Streaming jobs stopped half-way and restarted give the uninterrupted result."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from wxframe.config import MEASURES
from wxframe.streaming import station_catalog
from wxframe.streaming.daily_ingest import compact_daily_partials, read_daily_means, start_daily_ingest
from wxframe.streaming.heat_alerts import read_heat_alerts, start_heat_alerts
from wxframe.streaming.station_catalog import read_station_catalog, start_station_catalog

LINE_SCHEMA = (
    "file_path string, line_no int, station_name string, obs_date string, evapotranspiration_mm string, rain_mm string, "
    "pan_evaporation_mm string, max_temp_c string, min_temp_c string, max_humidity_pct string, min_humidity_pct string, "
    "wind_speed_ms string, solar_radiation_mj string, ingested_at timestamp_ntz"
)


def _line(path, no, name, date, rain, tmax, at):
    return (path, no, name, date, None, rain, None, tmax, None, None, None, None, None, at)


def _arrivals():
    # made-up station file lines for the test, in three deliveries
    t = dt.datetime(2024, 3, 1)
    a1 = "tables/st_a/st_a-202401.csv"
    a2 = "tables/st_a/st_a-202402.csv"
    bad = "tables/st_a/st_a-202403.csv"
    late = "tables/st_a/st_a-202312.csv"
    return [
        [_line(a1, 14, "ST A", "01/01/2024", "1.0", "30", t), _line(a1, 15, "ST A", "01/01/2024", "3.0", "NA", t),
         _line(a1, 16, "Totals:", None, "4.0", None, t)],
        [_line(bad, 14, "ST A", "2024-03-01", "9.0", "9", t + dt.timedelta(1)),
         _line(a2, 14, "ST A", "01/02/2024", "2.0", "31", t + dt.timedelta(1))],
        # a month delivered late, and a file delivered twice
        [_line(late, 14, "ST A", "31/12/2023", "5.0", "29", t + dt.timedelta(2)),
         _line(a2, 14, "ST A", "01/02/2024", "2.0", "31", t + dt.timedelta(2))],
    ]


def _run_twice(spark, folder, batches, start):
    """Feed the first batch, stop, feed the rest, restart from the same checkpoint."""
    schema = spark.createDataFrame(batches[0], LINE_SCHEMA).schema
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).repartition(1).write.parquet(f"{folder}/in/arrival-{k:04d}")
        if k in (0, len(batches) - 1):
            stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in/arrival-*")
            start(stream, f"{folder}/sink", f"{folder}/checkpoint").awaitTermination()


def test_daily_ingest_restart(spark, scratch):
    _run_twice(spark, scratch, _arrivals(), start_daily_ingest)
    got = {(r.obs_date.isoformat(), r.readings, r.rain_mm, r.max_temp_c) for r in read_daily_means(spark, f"{scratch}/sink").collect()}
    # the invalid March file adds nothing; the repeated February file counts twice, as delivered
    assert got == {("2024-01-01", 2, 2.0, 30.0), ("2024-02-01", 2, 2.0, 31.0), ("2023-12-31", 1, 5.0, 29.0)}
    compact_daily_partials(spark, f"{scratch}/sink")
    again = {(r.obs_date.isoformat(), r.readings, r.rain_mm, r.max_temp_c) for r in read_daily_means(spark, f"{scratch}/sink").collect()}
    assert again == got
    assert set(read_daily_means(spark, f"{scratch}/sink").columns) == {"station_name", "obs_date", "readings", *MEASURES}


def test_station_catalog_restart(spark, scratch):
    _run_twice(spark, scratch, _arrivals(), start_station_catalog)
    row = read_station_catalog(spark, f"{scratch}/sink", as_of_month=3, min_months=1, min_coverage=0).collect()[0]
    assert (row.station, row.start_month, row.end_month, row.months_available, row.total_months) == ("st_a", "2023-12", "2024-03", 4, 4)
    assert row.issue == "No"


def test_heat_alerts_restart(spark, scratch):
    schema = "station_id long, forecast_date date, forecast_day int, generated_at timestamp_ntz, max_temp_c double"
    d = dt.date(2026, 1, 15)
    g1, g2 = dt.datetime(2026, 1, 14, 5), dt.datetime(2026, 1, 15, 5)
    batches = [
        [(1, d, 1, g1, 41.0), (2, d, 1, g1, 39.0), (1, d, 2, g1, 45.0)],
        [(1, d, 1, g1, 41.0)],  # the same run delivered again
        [(1, d, 1, g2, 42.5), (3, d, 1, g2, None)],
    ]
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).repartition(1).write.parquet(f"{scratch}/in/arrival-{k:04d}")
        if k in (0, 2):
            stream = spark.readStream.schema(spark.createDataFrame(rows, schema).schema).option("maxFilesPerTrigger", 1).parquet(
                f"{scratch}/in/arrival-*"
            )
            start_heat_alerts(stream, f"{scratch}/sink", f"{scratch}/checkpoint").awaitTermination()
    got = [tuple(r) for r in read_heat_alerts(spark, f"{scratch}/sink").collect()]
    assert got == [(1, d, g1, 42.5)]


def test_repeated_paths_are_dropped_before_the_shuffle():
    batches = [pa.RecordBatch.from_pydict({"file_path": paths}) for paths in (["a", "a", "b"], ["b", "b"], [])]
    assert [b["file_path"].to_pylist() for b in station_catalog._distinct_paths(iter(batches))] == [["a", "b"], ["b"], []]
