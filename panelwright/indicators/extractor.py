"""Base class and shared parsing logic for indicator extractors."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, exists, lit, replace, when

from panelwright.operators.partitioning import spread
from panelwright.session import allocate_unique_path, materialize
from panelwright.sources.exports import data_rows, read_sheets
from panelwright.sources.layouts import Layout

# Identify the source file and area of every extracted row.
LINEAGE_COLUMNS = ("file_id", "area_id")


class Extractor(ABC):
    """Extracts one indicator from a downloads table with ``file_id``, ``area_id``, ``dataset`` and ``file_bytes``.

    Files are parsed independently. An unusable file produces no rows and never fails the job; :meth:`rejected`
    reports the reason. Subclasses are dataclasses whose fields are the labels to match.
    """

    layout: ClassVar[Layout]

    def wanted(self) -> Column:
        """Return a predicate on the layout's label columns that selects the indicator's data rows."""
        return lit(True)

    def row_labels(self) -> Sequence[str] | None:
        """Return substrings for prefiltering, or None to skip it. Every matching row must contain at least one."""
        return None

    @abstractmethod
    def series(self, sheets: DataFrame) -> DataFrame:
        """Return the indicator's rows with their lineage columns."""

    def extract(self, files: DataFrame) -> DataFrame:
        """Extract the indicator from all files in its dataset."""
        return self.series(self.sheets(files))

    def sheets(self, files: DataFrame) -> DataFrame:
        """Parse the files that belong to this extractor's dataset."""
        return _read_dataset_sheets(files, [self.layout])

    def wanted_rows(self, sheets: DataFrame) -> DataFrame:
        """Return the data rows that match :meth:`wanted`."""
        return data_rows(sheets, self.layout.labels).where(self.wanted())

    def rejected(self, sheets: DataFrame, extracted: DataFrame) -> DataFrame:
        """Return the files that have no rows in ``extracted``, with a ``reason`` column.

        The reason is the sheet's status if it is not ``ok``, otherwise ``no_matching_row`` or ``no_usable_value``.
        """
        reason = (
            when(col("status") != "ok", col("status"))
            .when(bool_or(self.wanted()), "no_usable_value")
            .otherwise("no_matching_row")
        )
        return (
            data_rows(sheets, self.layout.labels, statuses=None)
            .groupBy(*LINEAGE_COLUMNS, "dataset", "status")
            .agg(reason.alias("reason"))
            .drop("status")
            .join(extracted.select("file_id").distinct(), "file_id", "left_anti")
        )


def _read_dataset_sheets(files: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    dataset_files = files.where(
        col("dataset").isin([layout.dataset for layout in layouts])
    )
    return read_sheets(spread(dataset_files, "file_id"), layouts)


def _filter_candidate_lines(extractor: Extractor) -> Column:
    """Filter a sheet's ``body`` to the lines that contain one of the extractor's labels, ignoring CSV quoting."""
    if extractor.row_labels() is None:
        return col("body")
    labels = lit([label.replace('"', "") for label in extractor.row_labels()]).cast(
        "array<string>"
    )
    return F.filter(
        "body",
        lambda line: exists(
            labels, lambda label: replace(line, lit('"')).contains(label)
        ),
    )


def parse_shared_sheets(
    files: DataFrame, extractors: Sequence[Extractor]
) -> list[DataFrame]:
    """Parse each extractor's sheets in a single scan of the downloads and materialize them for reuse.

    The table is not partitioned by dataset, so filtering on one still scans every file. Multiple datasets are
    therefore parsed together and written partitioned by dataset. Lines that cannot match are dropped before they are
    split or stored, so ``row_no`` counts only the remaining lines.
    """
    layouts = [extractor.layout for extractor in extractors]
    if len({layout.dataset for layout in layouts}) < len(layouts):
        raise ValueError(
            "Extractors that are parsed together must read different datasets."
        )
    bodies = [
        when(col("dataset") == ext.layout.dataset, _filter_candidate_lines(ext))
        for ext in extractors
    ]
    sheets = _read_dataset_sheets(files, layouts).withColumn("body", coalesce(*bodies))
    if len(layouts) == 1:
        return [materialize(sheets)]
    path = allocate_unique_path(files.sparkSession, "sheets")
    sheets.write.partitionBy("dataset").parquet(path)
    stored_sheets = files.sparkSession.read.schema(sheets.schema).parquet(path)
    return [stored_sheets.where(col("dataset") == layout.dataset) for layout in layouts]


def extract_all(files: DataFrame, extractors: Sequence[Extractor]) -> list[DataFrame]:
    """Return each extractor's series, scanning the downloads only once."""
    return [
        extractor.series(sheets)
        for extractor, sheets in zip(extractors, parse_shared_sheets(files, extractors))
    ]
