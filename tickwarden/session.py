"""SparkSession setup and the SQL settings that the jobs depend on."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Use UTC for day and month boundaries and for timestamps without a time zone.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate key in a JSON object or attribute list instead of rejecting the whole input.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # The default timestamp encoding has no statistics, which prevents file skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Without this, a cached micro-batch runs one task per shuffle partition regardless of its size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording a Python call site costs several JVM round trips per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A stream reruns the same few dozen stages every batch; the default codegen cache of 100 classes is too small.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

# In local mode, directory listing and task launch overhead are negligible.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 8),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.driver.extraJavaOptions": "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply `REQUIRED_SETTINGS` to a session. Every reader in this package calls this function."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` under `spark-submit`, which supplies it."""
    builder = SparkSession.builder.appName("tickwarden").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return configure(builder.config(map=dict(settings or {})).getOrCreate())
