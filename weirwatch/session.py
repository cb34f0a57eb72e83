"""SparkSession creation and default configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The default INT96 timestamps have no Parquet statistics, so time filters could not skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of each expression slows the planning of every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch can exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Use RocksDB on clusters, where streaming state can outgrow the JVM heap.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The settings affect only performance, not results."""
    builder = SparkSession.builder.appName("weirwatch").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if not is_local_mode(spark):
        for key, value in CLUSTER_DEFAULTS.items():
            spark.conf.set(key, spark.conf.get(key, value))
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM and therefore share its disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
