"""A partitioned Parquet table with atomic commits.

An update writes its rows to a new folder and then appends a commit record listing the folders of each
partition. Until then readers see the previous version, and an interrupted update leaves only orphan
files that no commit references.

Instead of rewriting a partition, an update can add a delta *layer* with only the changed rows, which is merged
with earlier layers on read. Once a partition has too many layers, they are compacted into one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rezone.operators.groups import latest_per_key, aggregate_for_join
from rezone.runtime import collect_bounded
from rezone.sources.folders import Folder, Journal

MAX_PARTITIONS = 1_000_000
MAX_LAYERS = 16


class VersionedTable:
    """A table with a fixed ``schema``, partitioned by the integer column or SQL expression ``partition_by``.

    Delta layers require a ``key`` that determines the partition. With ``order``, reads return the latest row per
    key by those columns, across all layers. Without it, they return each key's rows from the latest layer that
    contains the key. An existing table keeps its original partitioning, key and order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str,
        key: Sequence[str] = (),
        order: Sequence[str] = (),
    ):
        self._spark, self._path = spark, path
        self._schema = StructType.fromDDL(schema)
        self._journal = Journal(spark, f"{path}/_versions")
        metadata = {
            "partition_by": partition_by,
            "key": list(key),
            "order": list(order),
        } | self._journal.latest
        self._partition_by = metadata["partition_by"]
        self._key = metadata["key"]
        self._order = metadata["order"]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> VersionedTable:
        """Open an existing table at its latest committed version."""
        record = Journal(spark, f"{path}/_versions").latest
        if not record:
            raise FileNotFoundError(f"No table has been committed at {path}.")
        return cls(spark, path, record["schema"], record["partition_by"])

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return bool(self._journal.latest)

    @property
    def progress(self) -> dict:
        """Metadata from the latest commit describing which input has been processed."""
        return self._journal.latest.get("progress", {})

    def _layers(self) -> dict[int, list[str]]:
        """Return the layer folders of each partition, oldest first."""
        layers = {}
        for partition, folder in self._journal.latest.get("partitions", []):
            layers.setdefault(partition, []).append(folder)
        return layers

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of ``df``, which only needs the partitioning columns."""
        partition_values = df.selectExpr(self._partition_by).distinct()
        return [
            value
            for (value,) in collect_bounded(
                partition_values, MAX_PARTITIONS, "partitions"
            )
        ]

    def read(
        self, partitions: Iterable[int] | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current version, optionally filtered to the given ``partitions`` and distinct ``keys``.

        The result is a snapshot and is not affected by later commits.
        """
        layers = self._layers()
        selected_partitions = sorted(
            layers if partitions is None else set(partitions) & set(layers)
        )
        if not selected_partitions:
            return self._spark.createDataFrame([], self._schema).limit(0)
        folders = [
            f"{self._path}/{folder}"
            for partition in selected_partitions
            for folder in layers[partition]
        ]
        reader = self._spark.read.schema(
            f"{self._schema.toDDL()}, _layer bigint, _is_mark boolean"
        )
        df = reader.option("recursiveFileLookup", True).parquet(*folders)
        if keys is not None:
            df = df.join(keys, self._key, "left_semi")
        snapshot = (
            self._topmost(df)
            if len(folders) > len(selected_partitions)
            else df.where("_is_mark IS NULL")
        )
        return snapshot.select(self._schema.names)

    def _topmost(self, df: DataFrame) -> DataFrame:
        if self._order:
            return latest_per_key(df.select(self._schema.names), self._key, self._order)
        latest_markers = aggregate_for_join(
            df.where("_is_mark"), self._key, F.max("_layer").alias("_top")
        )
        return (
            df.where("_is_mark IS NULL")
            .join(latest_markers, self._key, "left")
            .where("_layer <=> _top")
        )

    def commit(self, df: DataFrame, replaces: Iterable[int] = (), **progress) -> None:
        """Atomically overwrite the partitions present in ``df`` and drop any others listed in ``replaces``."""
        replaced = set(replaces)
        retained = {
            partition: folders
            for partition, folders in self._layers().items()
            if partition not in replaced
        }
        new_folders = self._write(df.select(self._schema.names))
        self._record(
            retained
            | {partition: [folder] for partition, folder in new_folders.items()},
            progress,
        )

    def add_layer(
        self, df: DataFrame, keys: DataFrame | None = None, **progress
    ) -> None:
        """Upsert ``df`` as a delta layer. Existing data is only read and rewritten when compaction is due.

        A table without ``order`` requires the distinct ``keys`` to replace. Keys with no rows in ``df`` are deleted.
        """
        layer = df.select(self._schema.names)
        if not self._order:
            layer = layer.unionByName(
                keys.withColumn("_is_mark", lit(True)), allowMissingColumns=True
            )
            layer = layer.withColumn(
                "_layer", lit(self._journal.number + 1).cast("bigint")
            )
        layers = self._layers()
        for partition, folder in self._write(layer).items():
            layers.setdefault(partition, []).append(folder)
        self._record(layers, progress)
        if partitions_to_compact := [
            partition
            for partition, folders in layers.items()
            if len(folders) > MAX_LAYERS
        ]:
            self.commit(
                self.read(partitions_to_compact),
                replaces=partitions_to_compact,
                **progress,
            )

    def superseded_folders(self) -> list[str]:
        """Return the folders referenced only by earlier versions. They can be deleted once no reader uses them."""
        referenced = {
            folder
            for record in self._journal.history()
            for _, folder in record["partitions"]
        }
        current = {folder for folders in self._layers().values() for folder in folders}
        return [f"{self._path}/{folder}" for folder in sorted(referenced - current)]

    def _write(self, df: DataFrame) -> dict[int, str]:
        """Write ``df`` as uncommitted data files and return the folder of each partition written."""
        folder = f"data-{uuid.uuid4().hex}"
        with_partition = df.selectExpr("*", f"{self._partition_by} AS part")
        with_partition.hint("rebalance", "part").write.parquet(
            f"{self._path}/{folder}", partitionBy="part"
        )
        names = [
            name
            for name in Folder(self._spark, f"{self._path}/{folder}").names()
            if name.startswith("part=")
        ]
        return {int(name.removeprefix("part=")): f"{folder}/{name}" for name in names}

    def _record(self, layers: dict[int, list[str]], progress: dict) -> None:
        metadata = {"schema": self._schema.toDDL(), "partition_by": self._partition_by}
        metadata |= {"key": self._key, "order": self._order}
        partitions = [
            (partition, folder)
            for partition in sorted(layers)
            for folder in layers[partition]
        ]
        self._journal.append(
            {**metadata, "partitions": partitions, "progress": progress}
        )
