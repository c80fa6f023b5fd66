"""Intermediate tables on shared storage that survive executor loss and are deleted when their operator finishes."""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from rezone.runtime import get_shared_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


class ScratchDir:
    """A new folder below ``spark.checkpoint.dir``, removed at the end of the ``with`` block.

    Results that are needed after the block must be materialized inside it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, path = hadoop_path(self._spark, self._folder)
        fs.delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back. Its upstream shuffle files are cleaned up immediately."""
        path = f"{self._folder}/table-{next(self._numbers)}"
        conf = self._spark.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            df.write.option("parquet.enable.dictionary", "false").parquet(path)
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)
        return self._spark.read.schema(df.schema).parquet(path)

    def store_numbered(self, df: DataFrame, id_col: str) -> DataFrame:
        """Store ``df`` with a unique, stable, non-negative row ID added as ``id_col``."""
        return self.store(df.withColumn(id_col, monotonically_increasing_id()))
