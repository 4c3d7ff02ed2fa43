"""Error handling of the dashboard and comparison reports."""

from __future__ import annotations

import pytest

from wxframe import jobs


def test_dashboard_unknown_station_fails(spark, small):
    with pytest.raises(Exception, match="not found"):
        jobs.dashboard_report(spark, small, station_id=987654321).collect()


def test_dashboard_year_without_data_is_empty(spark, small):
    assert jobs.dashboard_report(spark, small, station_id=1, year=1900).count() == 0


def test_compare_rejects_equal_cities(spark, small):
    with pytest.raises(ValueError):
        jobs.compare_report(spark, small, city1="Elmsbury ", city2=" elmsbury")


def test_compare_rejects_unknown_city(spark, small):
    with pytest.raises(Exception, match="not supported"):
        jobs.compare_report(spark, small, city1="atlantis", city2="elmsbury").collect()


def test_compare_rejects_year_that_is_not_common(spark, small):
    with pytest.raises(Exception, match="not a common year"):
        jobs.compare_report(spark, small, year=1900).collect()
