"""Read and write small metadata files on any file system in the session's Hadoop configuration."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for a directory, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter
        self._root = self._path_of(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called ``name``."""
        return self._files.exists(self._path_of(self._root, name))

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a directory."""
        return (
            self._files.exists(self._root)
            and self._files.getFileStatus(self._root).isFile()
        )

    def has_foreign_files(self) -> bool:
        """Return whether the directory contains anything besides Spark part files, partitions and markers."""
        if not self._files.exists(self._root):
            return False
        spark_output_filter = self._glob_filter(
            "{part-*,*=*,_SUCCESS,_temporary,.*.crc,.spark-staging-*}"
        )
        return len(self._files.listStatus(self._root)) > len(
            self._files.listStatus(self._root, spark_output_filter)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._files.getContentSummary(self._root).getLength()

    def stamp(self) -> list[int]:
        """Return a fingerprint (modification time, file count, size) used to detect rewrites."""
        summary = self._files.getContentSummary(self._root)
        modified_at = self._files.getFileStatus(self._root).getModificationTime()
        return [modified_at, summary.getFileCount(), summary.getLength()]

    def read(self, name: str) -> bytes:
        """Return the contents of the file called ``name``."""
        stream = self._files.open(self._path_of(self._root, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path_of(self._root, f"draft-{uuid.uuid4().hex}")
        final_path = self._path_of(self._root, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(
                f"{final_path.toString()} exists already; is another run writing here?"
            )


class Journal:
    """Append-only log of numbered JSON records that track a job's progress. The latest is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        file_names = self._names()
        self.number = int(file_names[-1].removesuffix(".json")) if file_names else 0
        self.latest: dict = (
            json.loads(self._folder.read(file_names[-1])) if file_names else {}
        )

    def _names(self) -> list[str]:
        return [name for name in self._folder.names() if name.endswith(".json")]

    def history(self) -> Iterator[dict]:
        """Iterate over all records up to the latest one known to this instance."""
        return (
            json.loads(self._folder.read(name))
            for name in self._names()
            if name <= f"{self.number:010d}.json"
        )

    def append(self, record: dict) -> None:
        """Append ``record`` to the log. Fails if another run has appended since this journal was opened."""
        self._folder.create(
            f"{self.number + 1:010d}.json", json.dumps(record, sort_keys=True).encode()
        )
        self.number += 1
        self.latest = record
