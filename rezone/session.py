"""Spark session setup and tuning. None of these settings affect job results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Per-zone list aggregations produce many small groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "100000",
    # The report stream keeps state for every report it has seen, which may exceed available memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Many jobs start with the same stages, so cache the generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode the tables are small, but a compact tally still explodes into many rows.
LOCAL_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
    "spark.buffer.pageSize": "2m",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m",
}

# Shuffle data is several times larger than Parquet, so this yields partitions of 100 to 200 MB.
INPUT_BYTES_PER_PARTITION = 32 * 2**20
MAX_SHUFFLE_PARTITIONS = 200_000
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def get_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    conf = dict(SPARK_CONF)
    if master:
        conf["spark.master"] = master
        if master.partition("[")[0] == "local":
            conf |= LOCAL_SPARK_CONF
    return (
        SparkSession.builder.appName("rezone")
        .config(map={**conf, **(extra_conf or {})})
        .getOrCreate()
    )


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale up the initial shuffle partition count for the input size, unless it is already configured.

    Adaptive query execution coalesces small partitions but never raises the initial count.
    """
    num_partitions = min(
        input_bytes // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    if not spark.conf.get(INITIAL_PARTITIONS_KEY, None) and num_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(INITIAL_PARTITIONS_KEY, num_partitions)
