"""Column helpers on hand-made values, including awkward ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wxframe.functions.scalars import (
    clean_site_name,
    normalize_key,
    round_half_even,
    round_half_up_int,
    strict_dmy_date,
    to_number,
)
from wxframe.plans.serving import annual_summary_int


def test_to_number(spark):
    texts = ["1.5", " -2 ", "+3.25", "4,5", "NA", "--", " ", "", None, "1e3", "7.", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(to_number(F.col("t")).alias("n")).collect()]
    assert got == [1.5, -2.0, 3.25, None, None, None, None, None, None, None, None, None]


def test_strict_dates(spark):
    texts = ["01/02/2020", "31/02/2020", "1/02/2020", "2020-01-02", "29/02/2020", "29/02/2021", None, "01/13/2020", "00/01/2020"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(strict_dmy_date(F.col("t")).alias("d")).collect()]
    assert [str(d) if d else None for d in got] == ["2020-02-01", None, None, None, "2020-02-29", None, None, None, None]


def test_site_names(spark):
    names = ["CAPE X AWS", "FOO (AWS)", "BAR AWS (NORTH)", "MOUNT/HILL  AWS", "AWSOME PEAK", "A  B   C"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.c for r in df.select(clean_site_name(F.col("n")).alias("c")).collect()]
    assert got == ["CAPE X", "FOO ()", "BAR (NORTH)", "MOUNT_HILL", "AWSOME PEAK", "A B C"]
    keys = [r.k for r in df.select(normalize_key(F.col("n")).alias("k")).collect()]
    assert keys[-1] == "a_b_c"


def test_rounding(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (-2.5,), (2.5,), (1.005,)], "x double")
    got = df.select(round_half_even(F.col("x")).alias("e"), round_half_up_int(F.col("x")).alias("u")).collect()
    assert [r.e for r in got][:2] == [0.12, 0.14]
    assert [r.u for r in got][2:4] == [-2, 3]


@pytest.mark.parametrize("partitions", [1, 16, 200])
def test_annual_means_do_not_depend_on_the_order_of_rows(spark, partitions):
    # means of exactly 26.5 and -0.5 and a total of exactly 470.5
    temps = [26.105, 26.895, 26.333, 26.667, 25.001, 27.999, 26.49, 26.51, 26.2, 26.8, 26.007, 26.993]
    rain = [0.1, 0.2, 0.3, 39.9, 0.7, 58.8, 70.01, 80.49, 90.1, 99.9, 29.95, 0.05]
    rows = [(1, 2024, t, t, t, r, t - 27, 0.07) for t, r in zip(temps, rain)]
    display = spark.createDataFrame(rows, "station_id long, year int, temp_avg double, temp_max double, temp_min double, rainfall double, humidity double, wind_speed double")
    row = annual_summary_int(display.repartition(partitions)).first()
    assert (row.avg_temp, row.total_rain, row.avg_humidity, row.avg_wind) == (27, 471, 0, 0)
