"""Spark performance settings for the jobs. None of them affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

TUNING = {
    # Let AQE handle skewed keys and choose join strategies from runtime statistics.
    # Size estimates from compressed files are far too low, so keep the static threshold small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.autoBroadcastJoinThreshold": "4m",
    # Most aggregations have long, high-cardinality keys that overflow the first-level hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Let successive loads and batches reuse the same generated code from the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
}

# These can be set only before a session starts.
_STARTUP_CONFIG = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Data is small in local mode, so the fixed overhead per task, listing and file dominates.
_LOCAL_MODE_CONFIG = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply `TUNING` to a running session without overriding its startup configuration."""
    startup_conf = spark.sparkContext.getConf()
    for key, value in TUNING.items():
        if not startup_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a tuned session. Master, memory and partitions are left to spark-submit."""
    config = {**_STARTUP_CONFIG, **(settings or {})}
    return tune_session(
        SparkSession.builder.appName("meterbook").config(map=config).getOrCreate()
    )


def build_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    resource_config = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**resource_config, **_LOCAL_MODE_CONFIG, **(settings or {})})
