"""Read input tables as streams and process all available micro-batches."""

from __future__ import annotations

import json
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rezone.runtime import get_parallelism, parts_of
from rezone.sources.folders import Folder
from rezone.sources.tables import (
    READ_OPTIONS,
    SCHEMAS,
    read_table,
    read_table_at,
    table_path,
)
from rezone.sources.versioned import VersionedTable

DEFAULT_BATCHES = 3

_REPLAY_RECORD = "replayed.json"


def _read_parquet_stream(
    spark: SparkSession, path: str, name: str, batches: int
) -> DataFrame:
    """Stream a Parquet folder, spreading the existing files over at least ``batches`` micro-batches if possible."""
    files = read_table_at(spark, path, name).inputFiles()
    reader = spark.readStream.schema(SCHEMAS[name]).options(**READ_OPTIONS)
    return reader.option("maxFilesPerTrigger", max(len(files) // batches, 1)).parquet(
        path
    )


def _split_files_on_first_run(
    df: DataFrame, source: Folder, folder: str, order_by: list[str], batches: int
) -> list[str]:
    """On the first run, write a repartitioned copy of a table with too few files. Return the replaced file names."""
    job_folder = Folder(df.sparkSession, folder)
    fingerprint = source.stamp() if source.is_file() else None
    if _REPLAY_RECORD not in job_folder.names():
        files = df.inputFiles()
        replayed_files = files if source.is_file() or len(files) < batches else []
        if replayed_files:
            num_partitions = batches * max(parts_of(df) // batches, get_parallelism(df))
            df.repartitionByRange(num_partitions, *order_by).write.parquet(
                f"{folder}/replay", mode="overwrite"
            )
        file_names = [unquote(uri.rpartition("/")[2]) for uri in replayed_files]
        job_folder.create(
            _REPLAY_RECORD,
            json.dumps({"files": file_names, "stamp": fingerprint}).encode(),
        )

    record = json.loads(job_folder.read(_REPLAY_RECORD))
    if record["stamp"] != fingerprint:
        raise ValueError(
            f"The table behind {folder} was rewritten. A stream can only follow files added to a folder."
        )
    return record["files"]


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    folder: str,
    order_by: list[str],
    batches: int,
) -> DataFrame:
    """Read a table as a file stream, splitting its existing data into at least ``batches`` micro-batches.

    The table's folder is monitored for new files. If the table is a single file or starts with too few
    files, its rows are replayed from a copy in ``folder``, range-partitioned by ``order_by`` (arrival order).
    """
    path = table_path(data_dir, name)
    source = Folder(spark, path)
    replayed_files = _split_files_on_first_run(
        read_table(spark, data_dir, name), source, folder, order_by, batches
    )
    if not replayed_files:
        return _read_parquet_stream(spark, path, name, batches)
    replay_stream = _read_parquet_stream(spark, f"{folder}/replay", name, batches)
    if source.is_file():
        return replay_stream
    return replay_stream.union(
        _read_parquet_stream(spark, path, name, batches).where(
            ~col("_metadata.file_name").isin(replayed_files)
        )
    )


def process_available_batches(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` with each new micro-batch and its ID. The last batch may be replayed after a restart."""
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/progress"
    )
    writer.outputMode("update").trigger(availableNow=True).start().awaitTermination()


def append_batches(
    stream: DataFrame,
    folder: str,
    transform_batch: Callable[[DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    """Write the output of ``transform_batch`` for each micro-batch exactly once, and return the full table.

    Writes are idempotent: each batch has its own partition, which is overwritten if the batch is replayed.
    """
    table = VersionedTable(
        stream.sparkSession, f"{folder}/table", f"{schema}, batch_no bigint", "batch_no"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.commit(
            transform_batch(batch).withColumn("batch_no", lit(batch_id).cast("bigint"))
        )

    process_available_batches(stream, folder, write_batch)
    return table.read().drop("batch_no")
