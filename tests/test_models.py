"""Heat alerts, model scoring hooks and model-based imputation on hand-made tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
from wxframe.plans import cleaning
from wxframe.plans.alerts import heat_alerts
from wxframe.sources.tables import read_table


def test_heat_alerts_pick_tomorrow_above_forty(spark):
    schema = "station_id long, forecast_date date, horizon_days smallint, pred_max_temp_c decimal(5,2)"
    as_of = dt.date(2026, 1, 14)
    tomorrow = as_of + dt.timedelta(days=1)
    temps = [Decimal("40.01"), Decimal("45.00"), Decimal("40.00"), None, Decimal("50.00")]
    keys = [(1, tomorrow, 1), (1, tomorrow, 3), (2, tomorrow, 1), (3, tomorrow, 1), (4, as_of, 1)]
    rows = [(*k, t) for k, t in zip(keys, temps)]
    run = dt.datetime(2026, 1, 14, 6)
    got = heat_alerts(spark.createDataFrame(rows, schema), as_of, run).collect()
    assert sorted(r.station_id for r in got) == [1, 1]
    assert len({r.alert_id for r in got}) == 2 and all(r.alert_id >= 0 for r in got)
    assert {(r.alert_type, r.severity, r.start_time, r.end_time, r.is_active) for r in got} == {("heatwave", "severe", run, None, True)}
    again = heat_alerts(spark.createDataFrame(rows, schema), as_of, run).collect()
    assert sorted(r.alert_id for r in again) == sorted(r.alert_id for r in got)


def test_heat_alerts_job_matches_sql_apart_from_ids(spark, data_dir):
    from tests.compare import compare, duck
    from wxframe import jobs
    from wxframe.plans import sql_text

    folder = str(data_dir / "sf0.01")
    got = jobs.heat_alerts(spark, folder).drop("alert_id").toPandas()
    assert len(got) > 0
    want = duck(
        folder,
        f"""SELECT station_id, 'heatwave' AS alert_type, 'severe' AS severity,
                   'Maximum temperature predicted to exceed 40°C' AS message,
                   TIMESTAMP '2026-01-14 06:00:00' AS start_time, CAST(NULL AS TIMESTAMP) AS end_time, TRUE AS is_active
            FROM ({sql_text("load_forecasts")}) f
            WHERE forecast_date = DATE '2026-01-15' AND pred_max_temp_c > 40""",
    )
    assert compare(got, want) == []


def test_lines_are_dealt_out_before_they_are_summed(spark, small):
    lines = read_table(spark, small, "obs_raw")
    means = cleaning.daily_means_from_lines(lines, lines.selectExpr("'x' AS station").distinct())
    plan = means._jdf.queryExecution().executedPlan().toString()
    # the plan lists later steps first: nothing between the scan and the first shuffle of numbers holds lines
    scan = plan[plan.rindex("REPARTITION_BY_NUM") :].split("BroadcastExchange")[0]
    assert "Aggregate" not in scan and "Sort" not in scan


def test_more_lines_are_cleaned_by_more_tasks(spark, small, monkeypatch):
    lines = read_table(spark, small, "obs_raw")
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", lines.count() // 10)
    assert cleaning.clean_daily_series(lines).rdd.getNumPartitions() >= 10


def test_tasks_grow_before_rows_are_held_in_memory_to_be_dealt_out(spark):
    assert [cleaning.station_tasks(spark.range(n), 10) for n in (5, 1_000, 10_000, 15_000, 40_000)] == [1, 101, 200, 200, 501]
