"""Spark session setup and the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

FORCE_SKEW_SPLIT = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Streaming queries retain state for every key indefinitely, so the state store must spill to disk.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting partitions skewed by high-degree nodes is worth an extra downstream shuffle.
    FORCE_SKEW_SPLIT: "true",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs reuse a few hundred generated classes; the default cache size of 100 forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows the building of large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Metrics observed during writes arrive as listener events, which are dropped if the queue is full.
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
    "spark.ui.enabled": "false",
    **STREAM_SETTINGS,
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `SETTINGS`. Omit `master` under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("theragraph").config(
        map={**SETTINGS, **(overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def stream_session(spark: SparkSession) -> SparkSession:
    """Create a separate streaming session with `STREAM_SETTINGS`, regardless of how `spark` is configured."""
    session = spark.newSession()
    for key, value in {
        **STREAM_SETTINGS,
        _SHUFFLE_PARTITIONS: str(task_count(spark)),
    }.items():
        session.conf.set(key, value)
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE will not coalesce, capped at the core count in local mode."""
    num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else num_partitions
    )
