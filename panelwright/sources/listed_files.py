"""List and read files on the executors, with file paths held in a DataFrame.

Spark's built-in readers treat paths as globs, collect them all on the driver, skip empty files and fail on missing
ones. Here each path is a column value and is treated literally. It may refer to any filesystem that PyArrow supports:
a mounted directory, ``s3://``, ``gs://``, ``abfs://`` or ``hdfs://``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, when

from panelwright.operators.partitioning import partition_for_compute
from panelwright.session import register_module_by_value, create_small_dataframe
from panelwright.sources.files import StorePath

register_module_by_value(__name__)

# A URI scheme with an optional authority, such as "file:" or "s3://bucket".
_FILESYSTEM_PREFIX_PATTERN = r"^[a-z][a-z0-9]+:(?://[^/]*)?(?=/|$)"

_FILE_CONTENT_SCHEMA = pa.schema(
    {"path": pa.string(), "is_found": pa.bool_(), "file_bytes": pa.binary()}
)
_BATCH_BYTES = 8 << 20


def resolve_path(path: Column, base_dir: str) -> Column:
    """Resolve ``path`` against ``base_dir``, which must be fully qualified. Absolute paths inherit its filesystem."""
    prefix = when(
        path.startswith("/"), re.match(_FILESYSTEM_PREFIX_PATTERN, base_dir)[0]
    ).otherwise(f"{base_dir.rstrip('/')}/")
    return when(path.rlike(_FILESYSTEM_PREFIX_PATTERN), path).otherwise(
        concat(prefix, path)
    )


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return ``path``, ``file_name`` and ``modified_at`` (UTC) for each non-hidden file directly in a directory."""
    if not StorePath(spark, directory).exists():
        raise FileNotFoundError(f"There is no folder {directory}.")

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for root in (root for batch in batches for root in batch["folder"].to_pylist()):
            fs, fs_path = _FileSystemCache().locate(root)
            entries = fs.get_file_info(FileSelector(fs_path))
            files = [
                entry
                for entry in entries
                if entry.is_file and not entry.base_name.startswith(("_", "."))
            ]
            columns = {
                "path": pa.array(
                    [f"{root}/{file.base_name}" for file in files], pa.string()
                ),
                "file_name": pa.array([file.base_name for file in files], pa.string()),
                "modified_at": pa.array(
                    [file.mtime for file in files], pa.timestamp("us")
                ),
            }
            yield pa.record_batch(columns)

    directories = create_small_dataframe(
        spark, [[StorePath(spark, directory).in_full()]], "folder string"
    )
    return directories.mapInArrow(
        list_directories, "path string, file_name string, modified_at timestamp_ntz"
    )


def open_files(paths: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Return ``path``, ``is_found`` and ``file_bytes`` for each distinct ``path``. No other path is opened or listed.

    Directories and null paths are reported as not found. ``file_bytes`` is null unless the file exists, is readable,
    and satisfies ``wanted``, a predicate on its path. Any other filesystem error fails the task so that Spark retries it.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = _FileSystemCache()
        buffer = []
        buffered_bytes = 0
        for request in (request for batch in batches for request in batch.to_pylist()):
            is_found, content = fs_cache.read(request["path"], request["is_wanted"])
            buffer.append(
                {"path": request["path"], "is_found": is_found, "file_bytes": content}
            )
            buffered_bytes += len(request["path"] or "") + len(content or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _FILE_CONTENT_SCHEMA)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _FILE_CONTENT_SCHEMA)

    requests = partition_for_compute(paths.select("path").distinct(), "path")
    requests = requests.withColumn("is_wanted", lit(True) if wanted is None else wanted)
    return requests.mapInArrow(
        read_files, "path string, is_found boolean, file_bytes binary"
    )


class _FileSystemCache:
    """A per-task cache of filesystem connections."""

    def __init__(self) -> None:
        self._connected: dict[str, tuple[FileSystem, str]] = {}

    def locate(self, path: str) -> tuple[FileSystem, str]:
        """Return the filesystem and the path within it. Only the prefix is parsed as a URI, to avoid percent-decoding."""
        prefix = (
            match[0] if (match := re.match(_FILESYSTEM_PREFIX_PATTERN, path)) else ""
        )
        if prefix not in self._connected:
            is_local = not prefix or prefix.startswith("file:")
            uri = re.sub(r"^s3[an]:", "s3:", prefix)
            self._connected[prefix] = (
                (LocalFileSystem(), "") if is_local else FileSystem.from_uri(f"{uri}/")
            )
        fs, root = self._connected[prefix]
        return fs, root.rstrip("/") + path.removeprefix(prefix)

    def read(self, path: str | None, read_content: bool) -> tuple[bool, bytes | None]:
        """Return whether the path is an existing file, and its bytes if they are requested and readable."""
        try:
            fs, fs_path = self.locate(path or "")
            if not fs.get_file_info(fs_path).is_file:
                return False, None
            if not read_content:
                return True, None
            with fs.open_input_stream(fs_path, compression=None) as stream:
                return True, stream.read()
        except (FileNotFoundError, pa.ArrowInvalid):
            return False, None
        except PermissionError:
            return True, None
