"""Global numbering, training windows, loads and alert text on hand-made tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from wxframe.config import MEASURES
from wxframe.functions.scalars import to_number
from wxframe.operators.ranking import dense_codes, global_row_number
from wxframe.plans.alerts import alert_expiry
from wxframe.plans.stations import load_station_registry, upsert_daily_weather


def test_global_row_number_matches_sorted_order(spark):
    rng = np.random.default_rng(7)
    values = [(int(v), f"k{int(v) % 13}") for v in rng.integers(0, 10_000, 3_000)]
    df = spark.createDataFrame(values, "v long, k string").repartition(11)
    got = global_row_number(df, ["v", "k"]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(values) + 1))
    assert [(r.v, r.k) for r in got] == sorted(values)
    codes = dense_codes(df, "k", "code").orderBy("code").collect()
    assert [r.k for r in codes] == sorted({k for _, k in values})
    assert [r.code for r in codes] == list(range(len(codes)))


def _feature_rows(n_a: int, n_b: int):
    rows = []
    for key, n in ((0, n_a), (1, n_b)):
        for i in range(n):
            vals = [float(key * 1000 + i * 10 + j) for j in range(len(MEASURES))]
            rows.append((key, dt.date(2020, 1, 1) + dt.timedelta(days=i), "train", *vals))
    schema = "station_id int, date date, split string, " + ", ".join(f"{m} double" for m in MEASURES)
    return rows, schema


REGISTRY_SCHEMA = (
    "station_id bigint, station_name string, display_name string, state string, latitude decimal(9,6), "
    "longitude decimal(9,6), elevation_m decimal(6,1), start_date date, end_date date, coverage_pct decimal(5,2)"
)
META_SCHEMA = (
    "id bigint, station_name string, latitude double, longitude double, state string, elevation_m double, "
    "start_date date, end_date date, coverage_pct double"
)


def test_registry_load_keeps_existing_and_is_idempotent(spark):
    d = dt.date(2020, 1, 1)
    existing = spark.createDataFrame([(5, "OLD", "Old", "NSW", None, None, None, d, None, None)], REGISTRY_SCHEMA)
    incoming = spark.createDataFrame(
        [
            (3, "NEW", -33.1234565, 151.0, "VIC", 12.25, d, d, 81.125),
            (1, "NEW", -1.0, 1.0, "QLD", 1.0, d, d, 1.0),  # same new name, smaller id wins
            (2, "OLD", 0.0, 0.0, "WA", 0.0, d, d, 0.0),  # existing name: ignored
        ],
        META_SCHEMA,
    )
    once = load_station_registry(existing, incoming)
    rows = {r.station_name: r for r in once.collect()}
    assert rows["OLD"].state == "NSW" and rows["OLD"].station_id == 5
    assert rows["NEW"].station_id == 6 and rows["NEW"].state == "QLD" and rows["NEW"].display_name is None
    twice = load_station_registry(once, incoming)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_daily_upsert_replaces_and_is_idempotent(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    t0 = dt.datetime(2024, 6, 1)
    daily_schema = (
        "station_id bigint, obs_date date, rain_mm decimal(7,2), max_temp_c decimal(5,2), min_temp_c decimal(5,2), "
        "max_humidity_pct decimal(5,2), min_humidity_pct decimal(5,2), avg_wind_speed_mps decimal(5,2), loaded_at timestamp_ntz"
    )
    existing = spark.createDataFrame([(1, d1, None, None, None, None, None, None, t0), (1, d2, None, None, None, None, None, None, t0)], daily_schema)
    clean_schema = "station_name string, obs_date date, " + ", ".join(f"{m} double" for m in MEASURES)
    clean = spark.createDataFrame(
        [("A", d2, 1.0, 2.345, 30.0, 20.0, 80.0, 40.0, 3.0), ("Z", d2, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)], clean_schema
    )
    ids = spark.createDataFrame([("A", 1)], "station_name string, station_id bigint")
    load = dt.datetime(2026, 11, 1)
    once = upsert_daily_weather(existing, clean, ids, load)
    rows = {r.obs_date: r for r in once.collect()}
    assert len(rows) == 2 and rows[d1].loaded_at == t0
    assert float(rows[d2].rain_mm) == 2.35 and rows[d2].loaded_at == load  # half away from zero
    twice = upsert_daily_weather(once, clean, ids, load)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_alert_expiry_text(spark):
    # made-up alerts for the test
    now = dt.datetime(2026, 6, 1)
    rows = [
        (1, now - dt.timedelta(minutes=1)),
        (2, now),
        (3, now + dt.timedelta(hours=23, minutes=59)),
        (4, now + dt.timedelta(days=2, hours=5, minutes=30)),
        (5, None),
        (5, None),  # a repeated delivery of the same alert
    ]
    df = spark.createDataFrame(rows, "alert_id long, expires timestamp_ntz")
    got = {r.alert_id: (r.hours_left, r.text) for r in alert_expiry(df, now).collect()}
    assert got == {
        1: (None, "Expired"),
        2: (0, "Expires in 0h"),
        3: (23, "Expires in 23h"),
        4: (53, "Expires in 2d 5h"),
        5: (None, None),
    }


def test_global_row_number_keeps_every_wide_row(spark):
    rows = spark.range(60_000).select((F.col("id") * 7919 % 60_000).alias("k"), F.repeat(F.lit("wide"), 60).alias("text"))
    got = global_row_number(rows, ["k"])
    assert got.where("position <> k + 1").isEmpty() and got.select("position").distinct().count() == 60_000


def test_numbers_keep_their_size_and_decimals(spark):
    lines = spark.createDataFrame([("A", "d", "12345678901234"), ("A", "d", "0.0000004")], "s string, d string, v string")
    assert [r.v for r in lines.select(to_number(F.col("v")).alias("v")).collect()] == [12345678901234.0, 4e-07]
