"""Spark session configuration for this library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Joins rely on adaptive query execution to broadcast small tables and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows with the same key compress well, so partition size in bytes understates the skew in row count.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The feature plan alone exceeds Spark's default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state never expires, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    Omit ``master`` when using ``spark-submit`` so that it can set the master URL.
    """
    builder = SparkSession.builder.appName("doorstep").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
