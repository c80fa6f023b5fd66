"""Runtime utilities shared by all jobs: working folders, checkpointing and bounded collects."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, broadcast, explode_outer

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Years have four digits, which bounds every list of periods or vintages.
MAX_YEARS = 10_000

# Broadcast threshold for the keys of rows that need special handling. Broadcasting avoids shuffling the full table.
MAX_KEY_LIST_BYTES = 32 * 2**20


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder on shared storage, initializing it if needed.

    The folder is under ``spark.checkpoint.dir``, which is required unless running in local mode.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="rezone-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, requested: str | None) -> str:
    """Return the requested output folder, defaulting to a unique path on shared storage."""
    if requested:
        return requested.rstrip("/")
    return f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def fits_in_bytes(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the total size of the rows, serialized as JSON, is at most ``max_bytes``."""
    return (
        df.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[0]
        <= max_bytes
    )


def broadcast_if_small(df: DataFrame, max_bytes: int) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it fits within ``max_bytes``."""
    materialized = materialize(df)
    return (
        broadcast(materialized)
        if fits_in_bytes(materialized, max_bytes)
        else materialized
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but found more.")
    return rows


def collect_distinct_years(df: DataFrame, column: str) -> list[int]:
    """Collect the distinct periods or vintages in a column, in ascending order."""
    return sorted(
        year
        for (year,) in collect_bounded(df.select(column).distinct(), MAX_YEARS, "years")
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Spark inlines a regular column expression into every downstream filter; a generator prevents this.
    """
    return df.withColumn(name, explode_outer(array(value)))


def get_parallelism(df: DataFrame) -> int:
    """Return the session's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def parts_of(df: DataFrame) -> int:
    """Return the number of partitions in a scan, which depends on the size of its input files."""
    return df.rdd.getNumPartitions()


def estimate_num_tasks(df: DataFrame) -> int:
    """Return a task count that uses every core and scales with the scan, even if few executors have started."""
    return max(parts_of(df), get_parallelism(df))


def is_small_scan(df: DataFrame) -> bool:
    """Return whether a scan has fewer partitions than the default parallelism."""
    return parts_of(df) < get_parallelism(df)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan so that expensive per-row work uses every core. Large scans are unchanged."""
    return df.repartition(get_parallelism(df)) if is_small_scan(df) else df
