"""Spark session settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings required for correct results in any session.
REQUIRED_SETTINGS = {
    # JSON allows duplicate object keys; without this, such payloads are treated as invalid.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Tuning for sessions created by ``build_session``. Never applied to a caller-provided session.
STARTUP_SETTINGS = {
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when one side's partitions are within this size.
    # Hash tables do not spill, so set it to 0 on executors with under 1 GB per core.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The feeds compress well and are slow to parse, so even small inputs benefit from parallelism.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # The JVM does not JIT-compile methods larger than this, so splitting the plan is faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams and loops reuse plans whose generated classes exceed the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, every stream gets its own class loader and recompiles those classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("hashmark")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings without overriding values the caller has set."""
    for key, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
