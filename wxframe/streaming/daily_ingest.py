"""Continuous ingest of station lines into per-station daily means.

Lines arrive file by file in arrival order; a station file always arrives
whole, so it is never split across micro-batches and each micro-batch can
assess its own files.  A micro-batch drops footers and every line of a file
with an unreadable date, converts the measures to numbers and reduces its
lines to per-(station, day) sums and counts.  Those partial sums are written
under the micro-batch id, replacing any earlier attempt of the same batch,
so a batch replayed after a failure is counted once.  The daily table is the
sum of all partials: late files simply add to the days they belong to.
:func:`compact_daily_partials` folds the batches written so far into a base
table, so reading never has to go through an ever-growing list of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxframe.config import MEASURES
from wxframe.functions.scalars import strict_dmy_date, to_number
from wxframe.sources.station_files import data_lines, file_status

PARTIALS = "partials"
BASE = "base"


def batch_partials(lines: DataFrame) -> DataFrame:
    """Per (station_name, obs_date): line count and per-measure sums and counts of valid files."""
    good = file_status(lines).where(F.col("bad_lines") == 0).select("file_path")
    kept = data_lines(lines).join(good, "file_path", "left_semi")
    nums = {m: to_number(F.col(m)) for m in MEASURES}
    return kept.groupBy("station_name", strict_dmy_date(F.col("obs_date")).alias("obs_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.sum(nums[m]).alias(f"{m}__s") for m in MEASURES],
        *[F.count(nums[m]).alias(f"{m}__n") for m in MEASURES],
    )


def start_daily_ingest(lines: DataFrame, sink_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the ingest of a stream of station lines.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process
    what is available, then stop).
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # the batch is read twice (file validity, then sums): keep it for the second pass
        batch.persist()
        try:
            batch_partials(batch).write.mode("overwrite").parquet(f"{sink_dir}/{PARTIALS}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _sum_partials(parts: DataFrame) -> DataFrame:
    return parts.groupBy("station_name", "obs_date").agg(
        F.sum("readings").alias("readings"),
        *[F.sum(f"{m}__s").alias(f"{m}__s") for m in MEASURES],
        *[F.sum(f"{m}__n").alias(f"{m}__n") for m in MEASURES],
    )


def _latest_base(spark: SparkSession, sink_dir: str) -> tuple[DataFrame | None, int]:
    """The newest compacted base and the last batch id it includes (-1 when there is none)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{sink_dir}/{BASE}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None, -1
    done = [
        int(st.getPath().getName().split("=", 1)[1])
        for st in fs.listStatus(path)
        if st.getPath().getName().startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    ]
    if not done:
        return None, -1
    upto = max(done)
    return spark.read.parquet(f"{sink_dir}/{BASE}/upto={upto}"), upto


def _current_sums(spark: SparkSession, sink_dir: str) -> DataFrame:
    base, upto = _latest_base(spark, sink_dir)
    parts = spark.read.parquet(f"{sink_dir}/{PARTIALS}").where(F.col("batch_id") > upto).drop("batch_id")
    if base is not None:
        parts = base.unionByName(parts)
    return _sum_partials(parts)


def _last_complete_batch(spark: SparkSession, sink_dir: str) -> int | None:
    """The last batch before any that is still being written."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{sink_dir}/{PARTIALS}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [st.getPath() for st in fs.listStatus(path) if st.getPath().getName().startswith("batch_id=")]
    last = None
    for folder in sorted(folders, key=lambda f: int(f.getName().split("=", 1)[1])):
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
            break
        last = int(folder.getName().split("=", 1)[1])
    return last


def compact_daily_partials(spark: SparkSession, sink_dir: str) -> None:
    """Fold every written batch into a new base so that reads stay bounded.

    The base is written as ``base/upto=<last batch id>``; readers use the
    newest complete base plus the batches after it.  Older folders are left
    in place (they are inputs of earlier bases, removable by retention).
    """
    last = _last_complete_batch(spark, sink_dir)
    if last is None:
        return
    base, upto = _latest_base(spark, sink_dir)
    if upto >= last:
        return
    parts = spark.read.parquet(f"{sink_dir}/{PARTIALS}").where((F.col("batch_id") > upto) & (F.col("batch_id") <= last))
    merged = parts.drop("batch_id") if base is None else base.unionByName(parts.drop("batch_id"))
    _sum_partials(merged).write.mode("overwrite").parquet(f"{sink_dir}/{BASE}/upto={last}")


def read_daily_means(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current daily table: readings and unrounded mean of each measure per station and day."""
    agg = _current_sums(spark, sink_dir)
    return agg.select(
        "station_name",
        "obs_date",
        F.col("readings").cast("bigint").alias("readings"),
        *[(F.col(f"{m}__s") / F.when(F.col(f"{m}__n") > 0, F.col(f"{m}__n"))).alias(m) for m in MEASURES],
    )
