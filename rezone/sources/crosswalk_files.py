"""Read and write crosswalks as TSV files partitioned by vintage."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rezone.sources.folders import Folder, Journal
from rezone.sources.sinks import DELIMITED_OPTIONS, sink_tsv

CROSSWALK_COLUMNS = ("vintage", "source_id", "target_id", "population", "fraction")
_FILE_SCHEMA = "source_id bigint, target_id bigint, population bigint, fraction double"


class CrosswalkFiles:
    """Crosswalk files in an output folder, with a journal that tracks completed vintages.

    ``inputs`` identifies the source data. A vintage is treated as incomplete if it was built from
    different inputs or its file list no longer matches the journal. Jobs that write to the same
    folder from different inputs must each use their own ``journal``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        inputs: list,
        journal: str = "_progress",
    ):
        self._spark = spark
        self._path = f"{output_dir}/crosswalks"
        self._inputs = inputs
        self._journal = Journal(spark, f"{self._path}/{journal}")
        latest_entry = self._journal.latest
        recorded_files = (
            latest_entry["finished"] if latest_entry.get("inputs") == inputs else []
        )
        self._finished = {
            vintage: files
            for vintage, files in recorded_files
            if files == self._files_of(vintage)
        }

    def _files_of(self, vintage: int) -> list[str]:
        return Folder(self._spark, f"{self._path}/vintage={vintage}").names()

    def _record(self, finished: Iterable[tuple[int, list[str]]]) -> None:
        self._finished = dict(finished)
        self._journal.append(
            {"inputs": self._inputs, "finished": sorted(self._finished.items())}
        )

    def unfinished(self, vintages: Sequence[int]) -> list[int]:
        """Return the ``vintages`` that still need to be built."""
        return [vintage for vintage in vintages if vintage not in self._finished]

    def sink_crosswalk(self, crosswalks: DataFrame, vintages: Sequence[int]) -> None:
        """Overwrite the partitions for ``vintages``, marking them complete only after all are written.

        Each vintage gets a single file unless it is too large for one task. Empty vintages get a header-only file.
        """
        self._record(
            entry for entry in self._finished.items() if entry[0] not in vintages
        )
        previous_files = {vintage: self._files_of(vintage) for vintage in vintages}
        (
            crosswalks.selectExpr(*CROSSWALK_COLUMNS)
            .hint("rebalance", "vintage")
            .sortWithinPartitions("vintage", "source_id", "target_id")
            .write.partitionBy("vintage")
            .options(
                **DELIMITED_OPTIONS, partitionOverwriteMode="dynamic", extension="tsv"
            )
            .csv(self._path, mode="overwrite", sep="\t")
        )
        current_files = {vintage: self._files_of(vintage) for vintage in vintages}
        for vintage in vintages:
            if current_files[vintage] == previous_files[vintage]:
                sink_tsv(
                    self._spark.createDataFrame([], _FILE_SCHEMA).coalesce(1),
                    self._path,
                    f"vintage={vintage}",
                )
                current_files[vintage] = self._files_of(vintage)
        self._record((self._finished | current_files).items())

    def scan_crosswalk(self, vintages: Sequence[int] | None = None) -> DataFrame:
        """Read the completed vintages, optionally filtered to ``vintages``."""
        schema = f"{_FILE_SCHEMA}, vintage int"
        selected_vintages = [
            vintage
            for vintage in self._finished
            if vintages is None or vintage in vintages
        ]
        if not selected_vintages:
            return self._spark.createDataFrame([], schema).selectExpr(
                *CROSSWALK_COLUMNS
            )
        df = self._spark.read.csv(
            self._path, schema, sep="\t", header=True, mode="FAILFAST"
        )
        return df.where(col("vintage").isin(selected_vintages)).selectExpr(
            *CROSSWALK_COLUMNS
        )
