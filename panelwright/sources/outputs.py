"""Write a job's output files, reports and warnings."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from panelwright.session import run_concurrently, allocate_unique_path
from panelwright.sources.csv_files import read_csv, write_csv, write_wide_csv

logger = logging.getLogger("panelwright")

_LOGGED_ROWS = 3


class JobOutput:
    """Writes each output of a job to ``<out_dir>/<job>/<name>``, overwriting it on a rerun.

    If ``out_dir`` is omitted, the job gets a new directory under the cluster's shared directory. Use as a context
    manager: writes are queued and run concurrently when the block exits without an error.
    """

    def __init__(
        self, spark: SparkSession, job: str, out_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.job = job
        self.folder = (
            f"{str(out_dir).rstrip('/')}/{job}"
            if out_dir
            else allocate_unique_path(spark, job)
        )
        self._queued: list[Callable[[], None]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        pending_writes, self._queued = self._queued, []
        if exc_type is None:
            run_concurrently(self.spark, lambda write: write(), pending_writes)

    def path(self, name: str) -> str:
        """Return the directory of the named output."""
        return f"{self.folder}/{name}"

    def csv(self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Queue a write of ``rows`` as UTF-8 CSV with a header."""
        self._queued.append(lambda: write_csv(rows, self.path(name), partition_by))

    def wide_csv(
        self, name: str, cells: DataFrame, keys: Sequence[str], headers: Sequence[str]
    ) -> None:
        """Queue a write of ``(*keys, column_no, value)`` rows as UTF-8 CSV, pivoted to one column per header."""
        self._queued.append(
            lambda: write_wide_csv(cells, keys, headers, self.path(name))
        )

    def report(self, name: str, rows: DataFrame, level: int = logging.INFO) -> None:
        """Queue a CSV report. If it is not empty, log its path and first few rows."""

        def write_and_log() -> None:
            saved_df = self.snapshot(name, rows)
            if logger.isEnabledFor(level) and (
                preview_rows := saved_df.coalesce(1).head(_LOGGED_ROWS)
            ):
                preview = json.dumps(
                    [row.asDict() for row in preview_rows],
                    default=str,
                    ensure_ascii=False,
                )
                logger.log(
                    level,
                    "%s: %s in %s, starting with %s",
                    self.job,
                    name,
                    self.path(name),
                    preview,
                )

        self._queued.append(write_and_log)

    def warn(self, name: str, rows: DataFrame) -> None:
        """Queue a report that is logged at WARNING level and does not fail the job."""
        self.report(name, rows, logging.WARNING)

    def snapshot(
        self, name: str, rows: DataFrame, file_format: str = "csv"
    ) -> DataFrame:
        """Write an intermediate result immediately, as ``csv`` or ``parquet``, and read it back."""
        if file_format == "csv":
            write_csv(rows, self.path(name))
            return read_csv(self.spark, self.path(name), rows.schema)
        if file_format == "parquet":
            rows.write.mode("overwrite").parquet(self.path(name))
            return self.spark.read.schema(rows.schema).parquet(self.path(name))
        raise ValueError(
            f"Unknown file format {file_format!r}; use 'csv' or 'parquet'."
        )
