"""The batch chain from raw station lines to model-ready feature splits.

Each stage writes its output under ``out_dir`` and the next stage reads it
back, so every stage starts from stored data: a lost executor or a failed
stage repeats only that stage, and the written tables are the run's
deliverables.

Layout of ``out_dir``::

    station_summary/      catalogue (one row per station)
    issue_shares/         catalogue issue classes
    bad_files/            files skipped for unreadable dates
    combined/             combined daily rows (measures as text)
    clean/                clean daily series
    missing_profile/      null counts before and after cleaning
    station_ids/          '<id>: <name>' text lines
    stats/                normalisation statistics (JSON lines)
    features/split=...    feature table, one folder per split
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxframe.plans import catalog as _catalog
from wxframe.plans import cleaning as _cleaning
from wxframe.plans import features as _features
from wxframe.plans.imputation import model_impute_series
from wxframe.sources.station_files import bad_file_report


def _stage(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def etl_run(spark: SparkSession, lines: DataFrame, out_dir: str, imputation: bool = False) -> DataFrame:
    """Run catalogue, combine, clean and features; return (station_id, date, split) of the features."""
    out = out_dir.rstrip("/")
    catalog = _stage(_catalog.station_catalog(lines), f"{out}/station_summary")
    _catalog.issue_shares(catalog).write.mode("overwrite").parquet(f"{out}/issue_shares")
    bad_file_report(lines).write.mode("overwrite").parquet(f"{out}/bad_files")
    combined = _stage(_cleaning.combine_station_files(lines, catalog), f"{out}/combined")
    clean = _cleaning.clean_from_combined(combined)
    if imputation:
        clean = model_impute_series(clean)
    clean = _stage(clean, f"{out}/clean")
    _cleaning.missing_profile(_cleaning.numeric_measures(combined), clean).write.mode("overwrite").parquet(
        f"{out}/missing_profile"
    )
    codes = _stage(_features.station_codes(clean), f"{out}/station_codes")
    _features.write_station_list(codes, f"{out}/station_ids")
    _features.write_stats(_features.normalisation_stats(clean), f"{out}/stats")
    stats = _features.read_stats(spark, f"{out}/stats")
    build = _features.feature_table_basic if imputation else _features.feature_table
    _features.write_splits(build(clean, codes=codes, stats=stats), f"{out}/features")
    return spark.read.parquet(f"{out}/features").select("station_id", "date", "split")
