"""Stored tables, the daily forecast run and the trained forecasts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from wxframe import jobs
from wxframe.config import MEASURES
from wxframe.plans import daily_run, refresh, stored
from wxframe.plans.heat import heatwave_episodes
from wxframe.plans.stations import incoming_daily, month_rows, monthly_aggregates

CLEAN = "station_name string, obs_date date, " + ", ".join(f"{m} double" for m in MEASURES)


def _files(path: str) -> set[tuple[str, int]]:
    found = [os.path.join(folder, f) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")]
    return {(f, os.stat(f).st_mtime_ns) for f in found}


def test_upsert_appends_only_what_changed(spark, scratch):
    path = f"{scratch}/table"
    stored.create_table(spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k long, v string"), path, ["k"])
    before = _files(path)
    load = spark.createDataFrame([(2, "B"), (3, None), (4, "d")], "k long, v string")
    assert stored.upsert(load, path, ["k"]) == (1, 2)
    assert before < _files(path)
    assert sorted(map(tuple, stored.read_stored(spark, path, ["k"]).collect())) == [(1, "a"), (2, "B"), (3, None), (4, "d")]
    assert spark.read.parquet(path).where(F.col(stored.LOAD) > "000000001").count() == 2
    assert stored.upsert(load, path, ["k"]) == (0, 3)
    assert spark.read.parquet(path).count() == 5
    assert stored.upsert(spark.createDataFrame([(1, "x"), (9, "y")], "k long, v string"), path, ["k"], replace=False) == (1, 1)
    assert {r.k: r.v for r in stored.read_stored(spark, path, ["k"]).collect()} == {1: "a", 2: "B", 3: None, 4: "d", 9: "y"}


def test_a_load_reads_only_its_months(spark, scratch):
    path, key = f"{scratch}/table", ["station", "obs_date"]

    def rows(*days: str):
        return spark.createDataFrame([("A", dt.date.fromisoformat(day), float(i)) for i, day in enumerate(days)], "station string, obs_date date, v double")

    stored.create_table(rows("2024-01-05", "2024-02-05", "2024-03-05"), path, key)
    for name in glob.glob(f"{path}/*/{stored.MONTH}=202401/*.parquet"):
        os.remove(os.path.join(os.path.dirname(name), f".{os.path.basename(name)}.crc"))
        with open(name, "r+b") as damaged:  # its values are lost, its schema is not
            damaged.seek(4)
            damaged.write(bytes(60))
    assert stored.upsert(rows("2024-03-01", "2024-02-05", "2024-02-06"), path, key) == (2, 1)
    kept = stored.read_stored(spark, path, key, [202402, 202403])
    assert {(r.obs_date.month, r.obs_date.day, r.v) for r in kept.collect()} == {(2, 5, 1.0), (2, 6, 2.0), (3, 1, 0.0), (3, 5, 2.0)}
    assert re.search(r"PartitionFilters: \[[^\]]*month_no", kept._jdf.queryExecution().toString())


def test_loads_at_the_same_time_do_not_mix(spark, scratch):
    path = f"{scratch}/table"
    stored.create_table(spark.createDataFrame([(0, "start")], "k long, v string"), path, ["k"])

    def load(name: str) -> None:
        stored.upsert(spark.createDataFrame([(k, name) for k in range(20)], "k long, v string"), path, ["k"])

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(load, "abcd"))
    assert len({r.v for r in stored.read_stored(spark, path, ["k"]).collect()}) == 1


def test_a_reading_out_of_range_does_not_stop_a_load(spark, scratch):
    stations = spark.createDataFrame([(1, "A")], "station_id long, station_name string")
    days = spark.createDataFrame([("A", dt.date(2024, 5, 1), *[9999.0] * 7), ("A", dt.date(2024, 5, 2), *[10.0] * 7)], CLEAN)
    loaded = incoming_daily(days, stations, dt.datetime(2024, 6, 1)).orderBy("obs_date").collect()
    assert [r.max_temp_c for r in loaded] == [None, 10] and [r.rain_mm for r in loaded] == [9999, 10]
    assert monthly_aggregates(days, stations).first().avg_max_temp_c is None


def test_a_late_file_changes_only_its_month(spark, scratch):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(90)]
    before = [(name, day, *[float(i)] * 7) for name in "AB" for i, day in enumerate(days) if (name, day.month) != ("B", 2)]
    after = [(name, day, *[i + 0.01 * (day.day == 3) + 5.0 * (name == "A" and i == 0)] * 7) for name in "AB" for i, day in enumerate(days)]
    refresh.create_series_tables(spark.createDataFrame(before, CLEAN), scratch + "/series")
    got = refresh.refresh_series(spark.createDataFrame(after, CLEAN), scratch + "/series").collect()
    assert {(r.station_name, r.year, r.month, r.added_days, r.replaced_days, r.days_recorded) for r in got} == {("A", 2024, 1, 0, 1, 31), ("B", 2024, 2, 29, 0, 29)}
    # equal to aggregating the whole daily table again, and only these two months were written
    daily = stored.read_stored(spark, scratch + "/series/daily", refresh.DAILY_KEY)
    monthly = stored.read_stored(spark, scratch + "/series/monthly", refresh.MONTH_KEY)
    assert monthly.exceptAll(month_rows(daily, *refresh.MONTH_KEY)).isEmpty() and monthly.count() == 6
    assert spark.read.parquet(scratch + "/series/monthly").where(F.col(stored.LOAD) > "000000001").count() == 2
    assert refresh.refresh_series(spark.createDataFrame(after, CLEAN), scratch + "/series").isEmpty()


def test_serving_tables_equal_the_single_loads_and_stay_after_a_second_load(spark, small, scratch):
    target = f"{scratch}/serving"
    stored.create_serving_tables(jobs._t(spark, small, "station_registry"), jobs._t(spark, small, "daily_loaded"), target)
    first = {r.table_name: r for r in jobs.database_load(spark, small, target=target).collect()}
    tables = {"stations": stored.STATION_KEY, "daily_weather": stored.DAILY_KEY, "monthly_aggregates": stored.MONTHLY_KEY}
    singles = {"stations": jobs.load_station_registry, "daily_weather": jobs.upsert_daily_weather, "monthly_aggregates": jobs.monthly_aggregates}
    for name, key in tables.items():
        assert first[name].incoming == first[name].inserted + first[name].matched + first[name].skipped
        now, want = stored.read_stored(spark, f"{target}/{name}", key), singles[name](spark, small)
        assert now.count() == want.count() == first[name].total
        assert now.select(want.columns).exceptAll(want).isEmpty()
    again = {r.table_name: r for r in jobs.database_load(spark, small, target=target).collect()}
    assert all(again[name].inserted == 0 and again[name].total == first[name].total for name in tables)


def test_daily_run_stores_forecasts_and_one_alert_for_each_hot_tomorrow(spark, scratch):
    # made-up stations: HOT rises by a tenth a day, so its rule continues the line; NEW has few days; LOST has no id
    as_of, run_time = dt.date(2025, 4, 10), dt.datetime(2025, 4, 10, 6)
    days = [as_of - dt.timedelta(days=i) for i in range(100)][::-1]
    rows = [(name, day, *[31.0 + i / 10] * len(MEASURES)) for name in ("HOT", "LOST") for i, day in enumerate(days)]
    rows += [("NEW", day, *[20.0] * len(MEASURES)) for day in days[-5:]]
    rows += [("HOT", as_of + dt.timedelta(days=1), *[0.0] * len(MEASURES))]  # not known yet on the day of the run
    clean = spark.createDataFrame(rows, CLEAN)
    registry = spark.createDataFrame([(7, "HOT"), (8, "NEW")], "station_id long, station_name string")
    target = f"{scratch}/run"
    daily_run.create_forecast_tables(daily_run.forecast_for_storage(clean, registry, run_time), target)
    for _ in range(2):
        got = daily_run.daily_forecast_run(clean, registry, as_of, run_time, target).orderBy("horizon_days").collect()
        assert [(r.station_id, r.forecast_date, float(r.pred_max_temp_c), r.heat_alert) for r in got] == [
            (7, as_of + dt.timedelta(days=d), round(40.9 + d / 10, 2), d == 1) for d in range(1, 8)
        ]
        alerts = spark.read.parquet(f"{target}/alerts").collect()
        assert [(a.station_id, a.start_time) for a in alerts] == [(7, run_time)]
        skipped = stored.read_stored(spark, f"{target}/skipped", daily_run.SKIPPED_KEY).collect()
        assert {(s.station_name, s.reason) for s in skipped} == {("NEW", "short history"), ("LOST", "no station id")}


def test_trained_forecasts_beat_persistence(spark, small, scratch):
    out = f"{scratch}/forecast"
    forecasts = jobs.train_and_forecast(spark, small, out)
    assert forecasts.count() == forecasts.select("station_id", "last_known_date", "forecast_day").distinct().count() > 0
    errors = spark.read.parquet(f"{out}/test_error").agg(
        F.sum(F.col("mae") * F.col("n_pairs")).alias("model"), F.sum(F.col("persistence_mae") * F.col("n_pairs")).alias("baseline")
    ).first()
    assert errors.model <= 0.95 * errors.baseline


def test_heatwaves_end_at_cooler_missing_and_unknown_days(spark):
    temps = [41.0, 42.5, 40.0, 41.0, None, 41.0]
    rows = [("A", dt.date(2024, 12, 30) + dt.timedelta(days=i), t) for i, t in enumerate(temps)]
    got = heatwave_episodes(spark.createDataFrame(rows, "station_name string, obs_date date, max_temp_c double")).orderBy("start_date").collect()
    assert [(r.start_date.day, r.end_date and r.end_date.day, r.days, r.peak_temp_c) for r in got] == [(30, 31, 2, 42.5), (2, 2, 1, 41.0), (4, None, 1, 41.0)]
