"""Session settings and durable scratch space.

Jobs that cut lineage or keep streaming state need a folder every executor
can reach.  That folder is the session's ``spark.checkpoint.dir``; the
library never invents one, so a cluster's shared storage is always used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans
# joins from runtime sizes, splits skewed shuffle partitions and coalesces
# small ones.  The JVM never compiles methods of more than 8,000 bytes of code, so
# operators on wide tables run faster when Spark splits theirs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "wxframe", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a folder on shared storage "
            "(or call SparkContext.setCheckpointDir) before running this job"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, cutting its lineage.

    Used between the stages of long chains so that a lost executor only
    recomputes work since the last written stage.
    """
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
