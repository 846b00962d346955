"""Path operations on any Hadoop-compatible file system, without triggering a Spark job."""

from __future__ import annotations

from pyspark.sql import SparkSession

from panelwright.session import is_allocated_path


class StorePath:
    """A path resolved through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._given = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._given)
        self._store = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def in_full(self) -> str:
        """Return the fully qualified URI, which resolves identically on every node."""
        return self._store.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        return self._store.isFile(self._path)

    def is_complete(self) -> bool:
        """Return whether the directory contains the ``_SUCCESS`` marker of a completed Spark write."""
        return self._store.exists(self._path.suffix("/_SUCCESS"))

    def size(self) -> int:
        """Return the size in bytes of the file, or the total size of the directory's contents."""
        return self._store.getContentSummary(self._path).getLength()

    def numbered(self, partition_col: str) -> list[int]:
        """Return the sorted integer values of the ``<partition_col>=<n>`` partitions, without listing their files."""
        children = (
            [child.getPath().getName() for child in self._store.listStatus(self._path)]
            if self.exists()
            else []
        )
        return sorted(
            int(child.partition("=")[2])
            for child in children
            if child.startswith(f"{partition_col}=")
        )

    def remove_scratch(self) -> None:
        """Recursively delete a scratch directory allocated by ``allocate_unique_path`` in the current process.

        Raises ``ValueError`` for any other path.
        """
        if not is_allocated_path(self._given):
            raise ValueError(f"{self._given} is not a scratch folder of this run.")
        self._store.delete(self._path, True)

    def touch(self) -> None:
        """Create an empty file if it does not already exist."""
        self._store.createNewFile(self._path)
