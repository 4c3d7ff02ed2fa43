"""Ready-to-run jobs over a folder of stored tables.

Each function takes a session and the folder holding the tables (one
``<table>.parquet`` per table) and returns the job's result as a lazy
DataFrame.  Parameters default to the values a daily production run uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.functions.scalars import clip_lower
from wxframe.plans import alerts as _alerts
from wxframe.plans import catalog as _catalog
from wxframe.plans import cleaning as _cleaning
from wxframe.plans import compare as _compare
from wxframe.plans import correction as _correction
from wxframe.plans import daily_run as _daily_run
from wxframe.plans import etl as _etl
from wxframe.plans import evaluation as _evaluation
from wxframe.plans import features as _features
from wxframe.plans import file_quality as _file_quality
from wxframe.plans import forecasting as _forecasting
from wxframe.plans import heat as _heat
from wxframe.plans import imputation as _imputation
from wxframe.plans import nearest as _nearest
from wxframe.plans import refresh as _refresh
from wxframe.plans import serving as _serving
from wxframe.plans import stations as _stations
from wxframe.plans import stored as _stored
from wxframe.plans import trained_forecast as _trained
from wxframe.plans import window_model as _window_model
from wxframe.session import materialize, scratch_path
from wxframe.sources import site_list as _sites
from wxframe.sources import station_files as _files
from wxframe.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --- catalogue and cleaning -------------------------------------------------


def station_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _catalog.station_catalog(_t(spark, tables_dir, "obs_raw"))


def rank_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _catalog.rank_coverage(station_catalog(spark, tables_dir))


def issue_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _catalog.issue_shares(station_catalog(spark, tables_dir))


def bad_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _files.bad_file_report(_t(spark, tables_dir, "obs_raw"))


def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _file_quality.file_quality_report(_t(spark, tables_dir, "obs_raw"))


def combine_station_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaning.combine_station_files(_t(spark, tables_dir, "obs_raw"))


def clean_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaning.clean_daily_series(_t(spark, tables_dir, "obs_raw"))


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    combined = materialize(combine_station_files(spark, tables_dir), spark, "combined")
    return _cleaning.missing_profile(_cleaning.numeric_measures(combined), _cleaning.clean_from_combined(combined))


def gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaning.gap_report(clean_daily_series(spark, tables_dir))


def impute_skip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaning.impute_skip_report(clean_daily_series(spark, tables_dir))


def heatwave_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _heat.heatwave_episodes(clean_daily_series(spark, tables_dir))


def neighbour_fill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The fills of the clean series' gaps; the filled series is written to ``out_dir`` (default: under the checkpoint root)."""
    clean = _clean(spark, tables_dir)
    fills = materialize(_nearest.neighbour_fill(clean, _t(spark, tables_dir, "station_registry")), spark, "fills")
    _nearest.with_fills(clean, fills).write.parquet(out_dir or scratch_path(spark, "filled-series"))
    return fills


# --- served views -------------------------------------------------------------


def _monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _serving.served_monthly(_t(spark, tables_dir, "daily_loaded"))


def month_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _serving.month_measures(_monthly(spark, tables_dir))


def monthly_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _serving.monthly_climatology(_monthly(spark, tables_dir))


def monthly_series(spark: SparkSession, tables_dir: str, station_id: int = 1, year: int | None = 2024) -> DataFrame:
    return _serving.monthly_series(_monthly(spark, tables_dir), station_id, year)


def annual_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _serving.annual_summary(month_measures(spark, tables_dir))


def annual_summary_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _serving.annual_summary_int(month_measures(spark, tables_dir))


def daily_series(spark: SparkSession, tables_dir: str, station_id: int = 1) -> DataFrame:
    return _serving.daily_series(_t(spark, tables_dir, "daily_loaded"), station_id)


def available_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _serving.available_years(_t(spark, tables_dir, "daily_loaded"))


def stations_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _serving.stations_sorted(_t(spark, tables_dir, "station_registry"))


def default_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _serving.default_station(_t(spark, tables_dir, "station_registry"))


def station_exists(spark: SparkSession, tables_dir: str, ids: tuple[int, ...] = (1, 2, 0, 999999999999)) -> DataFrame:
    return _serving.station_exists(_t(spark, tables_dir, "station_registry"), list(ids))


def dashboard_report(spark: SparkSession, tables_dir: str, station_id: int | None = None, year: int | None = None) -> DataFrame:
    return _serving.dashboard_report(
        _t(spark, tables_dir, "station_registry"), _t(spark, tables_dir, "daily_loaded"), station_id, year
    )


# --- city comparison ----------------------------------------------------------


def city_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _compare.city_list(_t(spark, tables_dir, "city_map"))


def common_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _compare.common_years(
        _t(spark, tables_dir, "city_map"), _t(spark, tables_dir, "daily_loaded"), _t(spark, tables_dir, "station_registry")
    )


def compare_report(
    spark: SparkSession, tables_dir: str, city1: str = " Port-Calloway", city2: str = "elmsbury", year: int | None = None
) -> DataFrame:
    return _compare.compare_report(
        _t(spark, tables_dir, "city_map"),
        _t(spark, tables_dir, "station_registry"),
        _t(spark, tables_dir, "daily_loaded"),
        city1,
        city2,
        year,
    )


def compare_side_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _compare.compare_side_by_side(compare_report(spark, tables_dir))


def compare_winner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _compare.compare_winner(compare_report(spark, tables_dir))


def map_layer_scores(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    return _compare.map_layer_scores(_t(spark, tables_dir, "city_map"), _t(spark, tables_dir, "daily_loaded"), year)


def city_station_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _nearest.city_station_match(
        _t(spark, tables_dir, "city_map"), _t(spark, tables_dir, "station_registry"), _t(spark, tables_dir, "daily_loaded")
    )


# --- alerts -------------------------------------------------------------------


def severity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _alerts.severity_counts(_t(spark, tables_dir, "weather_alerts"))


def top_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _alerts.top_alerts(_t(spark, tables_dir, "weather_alerts"))


def filter_alerts(spark: SparkSession, tables_dir: str, severity: str = "high", city: str = "all") -> DataFrame:
    return _alerts.filter_alerts(_t(spark, tables_dir, "weather_alerts"), severity, city)


def alert_expiry(spark: SparkSession, tables_dir: str, now: dt.datetime = dt.datetime(2026, 6, 1)) -> DataFrame:
    return _alerts.alert_expiry(_t(spark, tables_dir, "weather_alerts"), now)


def load_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _alerts.load_forecasts(_t(spark, tables_dir, "model_forecasts"))


def corrected_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _correction.corrected_forecasts(_t(spark, tables_dir, "model_forecasts"), clean_daily_series(spark, tables_dir))


def heat_alerts(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = dt.date(2026, 1, 14),
    run_time: dt.datetime = dt.datetime(2026, 1, 14, 6, 0, 0),
) -> DataFrame:
    return _alerts.heat_alerts(load_forecasts(spark, tables_dir), as_of, run_time, _t(spark, tables_dir, "weather_alerts"))


def heat_alert_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _heat.heat_alert_skill(_t(spark, tables_dir, "model_forecasts"), clean_daily_series(spark, tables_dir))


# --- features -------------------------------------------------------------------


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean series written once to shared storage and read back.

    Later jobs use it several times (codes, statistics, the rows themselves);
    reading it back cuts the lineage and avoids recomputing the chain from
    the raw lines for each use.
    """
    return materialize(clean_daily_series(spark, tables_dir), spark, "clean")


def station_id_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features.station_codes(_clean(spark, tables_dir))


def normalisation_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features.normalisation_stats(_clean(spark, tables_dir))


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features.feature_table(_clean(spark, tables_dir))


def feature_table_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features.feature_table_basic(_clean(spark, tables_dir))


def training_windows(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    return _features.training_windows(feature_table(spark, tables_dir), split)


def latest_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's latest model input; ``short_history_report`` lists the stations without one."""
    return _features.latest_windows(feature_table(spark, tables_dir))


def short_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    codes = _features.station_codes(clean)
    return _features.short_history_report(_features.feature_table(clean, codes=codes), codes)


def centered_smooth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaning.centered_smooth(_clean(spark, tables_dir))


# --- forecasts and their evaluation -------------------------------------------------


def persistence_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2026, 10, 31)) -> DataFrame:
    return _forecasting.persistence_forecast(_clean(spark, tables_dir), as_of)


def linear_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _forecasting.linear_forecast(_clean(spark, tables_dir))


def one_step_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _forecasting.one_step_forecast(_clean(spark, tables_dir))


def forecast_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    return _forecasting.forecast_rows(clean, _features.station_codes(clean))


def batch_score(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Forecasts of every station from its latest test window, in original units, by the model saved in ``model_dir``.

    Without a folder, a model is trained on the training split and saved first.
    """
    clean = _clean(spark, tables_dir)
    codes, stats = materialize(_features.station_codes(clean), spark, "codes"), materialize(_features.normalisation_stats(clean), spark, "stats")
    features = materialize(_features.feature_table(clean, codes=codes, stats=stats), spark, "features")
    if model_dir is None:
        model_dir = scratch_path(spark, "window-model")
        _window_model.save(_window_model.train(_window_model.window_rows(features, "train")), spark, model_dir)
    columns = [c for c in features.columns if c not in ("date", "split")]
    model = _window_model.window_predictor(_window_model.load(spark, model_dir), spark, columns)
    scored = _forecasting.denormalise(_forecasting.batch_score(_features.latest_windows(features), model), stats)
    scored = scored.withColumn("rain_mm", clip_lower(F.col("rain_mm")))
    dated = scored.withColumn("forecast_date", F.date_add("last_date", F.col("forecast_day"))).withColumnRenamed("last_date", "last_known_date")
    return dated.join(codes, "station_id").select("station_id", *_forecasting.FORECAST_COLUMNS)


def retrain_forecast_model(spark: SparkSession, tables_dir: str, known_until: dt.date = dt.date(2022, 1, 1), out_dir: str | None = None) -> DataFrame:
    """Errors of a saved forecasting model and of the same trained further; the better one is kept under ``out_dir``."""
    clean = _clean(spark, tables_dir)
    stats = materialize(_features.normalisation_stats(clean), spark, "stats")
    return _window_model.retrain(_features.feature_table(clean, stats=stats), stats, out_dir or scratch_path(spark, "window-models"), known_until)


def train_and_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the forecasting model, save it, and forecast every test window with the saved model.

    ``out_dir`` (default: under the checkpoint root) gets ``model``, ``forecasts``,
    ``test_error`` and ``short_history``.
    """
    out = out_dir or scratch_path(spark, "trained-forecast")
    clean = _clean(spark, tables_dir)
    codes = materialize(_features.station_codes(clean), spark, "codes")
    stats = materialize(_features.normalisation_stats(clean), spark, "stats")
    days = materialize(_trained.model_days(_features.feature_table(clean, codes=codes, stats=stats)), spark, "model-days")
    _trained.train_forecaster(days).save(f"{out}/model")
    _trained.forecast_windows(PipelineModel.load(f"{out}/model"), days, stats, codes).write.parquet(f"{out}/forecasts")
    forecasts = spark.read.parquet(f"{out}/forecasts")
    _trained.forecast_errors(forecasts, clean).write.parquet(f"{out}/test_error")
    _features.short_history_report(days, codes).write.parquet(f"{out}/short_history")
    return forecasts


def daily_forecast_run(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = dt.date(2026, 1, 14),
    run_time: dt.datetime = dt.datetime(2026, 1, 14, 6, 0, 0),
    target: str | None = None,
) -> DataFrame:
    """Forecast every station and store forecasts and heat alerts under ``target`` (default: new tables under the checkpoint root)."""
    clean, registry = _clean(spark, tables_dir), _t(spark, tables_dir, "station_registry")
    if target is None:
        target = scratch_path(spark, "forecast-tables")
        _daily_run.create_forecast_tables(_daily_run.forecast_for_storage(clean, registry, run_time), target)
    return _daily_run.daily_forecast_run(clean, registry, as_of, run_time, target)


def forecast_persistence_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _evaluation.forecast_persistence_eval(clean_daily_series(spark, tables_dir))


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _evaluation.forecast_pairs(_t(spark, tables_dir, "model_forecasts"), _clean(spark, tables_dir))


def forecast_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _evaluation.forecast_evaluation(_pairs(spark, tables_dir))


def eval_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _evaluation.eval_by_horizon(_pairs(spark, tables_dir))


def eval_by_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _evaluation.eval_by_feature(_pairs(spark, tables_dir))


def weighted_huber(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    pairs = _evaluation.forecast_pairs(_t(spark, tables_dir, "model_forecasts"), clean, require_baseline=False)
    return _evaluation.weighted_huber(pairs, _features.normalisation_stats(clean))


# --- station dataset and loads ------------------------------------------------------


def site_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sites.site_list(_t(spark, tables_dir, "site_lines"))


def station_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sites.station_list(_t(spark, tables_dir, "station_list_lines"))


def station_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stations.station_metadata(
        site_list(spark, tables_dir),
        station_list(spark, tables_dir),
        _t(spark, tables_dir, "name_aliases"),
        station_catalog(spark, tables_dir),
    )


def unmatched_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stations.unmatched_sites(station_metadata(spark, tables_dir))


def load_station_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stations.load_station_registry(_t(spark, tables_dir, "station_registry"), station_metadata(spark, tables_dir))


LOAD_TIME = dt.datetime(2026, 11, 1)


def _station_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The id of every station name after the station load."""
    return _stations.station_ids(_t(spark, tables_dir, "station_registry"), station_list(spark, tables_dir))


def upsert_daily_weather(spark: SparkSession, tables_dir: str, load_time: dt.datetime = LOAD_TIME) -> DataFrame:
    ids = _station_ids(spark, tables_dir)
    return _stations.upsert_daily_weather(_t(spark, tables_dir, "daily_loaded"), _clean(spark, tables_dir), ids, load_time)


def unmapped_daily_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows per station name left out of the daily load because the name has no station id."""
    ids = _station_ids(spark, tables_dir)
    return _stations.unmapped_rows(_clean(spark, tables_dir), ids)


def monthly_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = _station_ids(spark, tables_dir)
    return _stations.monthly_aggregates(_clean(spark, tables_dir), ids)


def database_load(spark: SparkSession, tables_dir: str, load_time: dt.datetime = LOAD_TIME, target: str | None = None) -> DataFrame:
    """Load all serving tables under ``target`` (default: new ones that start from the tables already served)."""
    if target is None:
        target = scratch_path(spark, "serving-tables")
        _stored.create_serving_tables(_t(spark, tables_dir, "station_registry"), _t(spark, tables_dir, "daily_loaded"), target)
    metadata = materialize(station_metadata(spark, tables_dir), spark, "station-metadata")
    return _stored.load_serving_tables(metadata, _clean(spark, tables_dir), target, load_time)


def late_file_refresh(
    spark: SparkSession, tables_dir: str, last_load: dt.datetime = dt.datetime(2026, 8, 7), last_month: int = 7, target: str | None = None
) -> DataFrame:
    """The station-months that changed since ``last_load``, after bringing the series tables under ``target`` up to date.

    By default these are new tables that hold what had arrived by then, when stations had to reach ``last_month``.
    """
    lines = _t(spark, tables_dir, "obs_raw")
    if target is None:
        target = scratch_path(spark, "series-tables")
        arrived = lines.where(F.col("ingested_at") <= F.lit(last_load))
        before = _cleaning.clean_daily_series(arrived, _catalog.station_catalog(arrived, last_month))
        _refresh.create_series_tables(materialize(before, spark, "clean-before"), target)
    return _refresh.refresh_series(_clean(spark, tables_dir), target)


# --- whole chains and models ------------------------------------------------------


def model_impute_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _imputation.model_impute_series(_clean(spark, tables_dir))


def imputation_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the imputation on hidden days, next to that of straight lines."""
    return _imputation.imputation_error(materialize(combine_station_files(spark, tables_dir), spark, "combined"))


def etl_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None, imputation: bool = False) -> DataFrame:
    """The whole batch chain; outputs go to ``out_dir`` (default: a fresh folder under the checkpoint root)."""
    target = out_dir or scratch_path(spark, "etl-run")
    return _etl.etl_run(spark, _t(spark, tables_dir, "obs_raw"), target, imputation)
