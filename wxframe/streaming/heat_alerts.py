"""Next-day heat alerts raised as forecast runs arrive.

Rows for forecast day 1 above the threshold are aggregated per (station,
forecast date) in Spark's state store: earliest generation time and largest
predicted maximum.  Runs delivered twice therefore change nothing.  Each
micro-batch writes the keys it updated under its batch id (replacing an
earlier attempt of the same batch); reading takes each key's latest update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxframe.plans.alerts import HEAT_THRESHOLD_C

UPDATES = "updates"


def start_heat_alerts(
    forecasts: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    threshold: float = HEAT_THRESHOLD_C,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start raising alerts from a stream of delivered forecast rows."""
    hot = forecasts.where((F.col("forecast_day") == 1) & (F.col("max_temp_c") > F.lit(threshold)))
    alerts = hot.groupBy("station_id", "forecast_date").agg(
        F.min("generated_at").alias("generated_at"), F.max("max_temp_c").alias("max_temp_c")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/{UPDATES}/batch_id={batch_id}")

    writer = alerts.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_heat_alerts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """One alert per station and forecast date: its latest state."""
    updates = spark.read.parquet(f"{sink_dir}/{UPDATES}")
    latest = updates.groupBy("station_id", "forecast_date").agg(
        F.max_by(F.struct("generated_at", "max_temp_c"), F.col("batch_id")).alias("s")
    )
    return latest.select("station_id", "forecast_date", "s.generated_at", "s.max_temp_c")
