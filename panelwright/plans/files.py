"""Jobs that read raw files instead of tables. In this module, ``data_dir`` is the path to the input files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    posexplode_outer,
    regexp_extract,
    substring_index,
    when,
    zeroifnull,
)

from panelwright.functions.numbers import to_number
from panelwright.functions.periods import without_provisional_mark
from panelwright.functions.text import first_non_empty_label, trim_whitespace
from panelwright.session import materialize
from panelwright.sources.csv_files import read_csv
from panelwright.sources.downloads import has_valid_file_name, with_file_name_parts
from panelwright.sources.exports import (
    melt_sheets,
    unpivot_value_cells,
    with_column_fields,
)
from panelwright.sources.files import StorePath
from panelwright.sources.large_files import LineSplitExports, scan_lines
from panelwright.sources.layouts import ANNUAL_SHEET, Layout
from panelwright.sources.listed_files import resolve_path
from panelwright.sources.manifest import load_paths
from panelwright.sources.outputs import JobOutput


def _warn_of_rejected_files(output: JobOutput, sheets: DataFrame) -> None:
    with output:
        output.warn(
            "rejected_files",
            sheets.where(col("status") != "ok").select("file", "charset", "status"),
        )


def melt_large_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout: Layout = ANNUAL_SHEET,
) -> DataFrame:
    """Unpivot a yearly export of any size, or a directory of them, into one row per data row and year column.

    Each output row has the source ``charset``, ``row_no`` and labels, plus the year and measure parsed from that
    file's headers. Labels are cleaned, with empty ones set to null; those named ``..._id`` are cast to integers.
    """

    def parse_year(header: Column) -> Column:
        return regexp_extract(
            without_provisional_mark(header), r"\A\d{4}\z", 0
        ).try_cast("int")

    def parse_label(name: str) -> Column:
        return (
            trim_whitespace(name).try_cast("long")
            if name.endswith("_id")
            else first_non_empty_label(name)
        ).alias(name)

    exports = LineSplitExports(
        scan_lines(spark, data_dir).withColumn("dataset", lit(layout.dataset)), [layout]
    )
    _warn_of_rejected_files(
        JobOutput(spark, "melt_large_export", out_dir), exports.sheets
    )
    rows = exports.data_rows(
        with_column_fields(exports.sheets, stat_year=parse_year), list(layout.labels)
    )
    cells = unpivot_value_cells(
        rows.select(
            "charset", "row_no", *map(parse_label, layout.labels), "columns", "cells"
        )
    )
    measure = col("measure").alias("measure_name")
    value = to_number("cell").alias("cell_value")
    return cells.dropna(subset="stat_year").select(
        "charset", "row_no", *layout.labels, "stat_year", measure, value
    )


def melt_export_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the same table as ``melt_exports`` directly from a directory of downloads of any size.

    Files must be named ``<area_id>.<file_id>.<dataset>.csv``. Misnamed and invalid files are reported.
    """
    lines = scan_lines(spark, data_dir).withColumn(
        "file_name", substring_index("file", "/", -1)
    )
    exports = LineSplitExports(with_file_name_parts(lines))
    sheets = exports.sheets.withColumn(
        "status", when(has_valid_file_name(), col("status")).otherwise("misnamed")
    )
    _warn_of_rejected_files(JobOutput(spark, "melt_export_folder", out_dir), sheets)
    return melt_sheets(sheets, exports.data_rows)


def load_manifest_paths(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the series files listed by path in a manifest into a single long table of dates and values.

    ``data_dir`` is the manifest, either Parquet or a ``.csv`` with a header row, with columns ``entry_id``,
    ``area_id``, ``series_name``, ``path``, ``date_col`` and ``data_col``. Relative paths are resolved against the
    manifest's directory. A loaded entry yields every data row of its file, numbered from 1, with null for unparseable
    periods or values. Any other entry is reported and yields a single row with ``row_no`` 0 and its ``status``.
    """
    manifest_path = StorePath(spark, data_dir).in_full()
    if manifest_path.lower().endswith(".csv"):
        id_casts = {name: col(name).cast("long") for name in ("entry_id", "area_id")}
        manifest = (
            read_csv(spark, manifest_path).withColumns(id_casts).fillna("", "date_col")
        )
    else:
        manifest = spark.read.parquet(manifest_path)
    entries = materialize(
        load_paths(
            manifest.withColumn(
                "path", resolve_path(col("path"), manifest_path.rpartition("/")[0])
            )
        )
    )
    entry_cols = ["entry_id", "area_id", "series_name", "status"]
    is_loaded = col("status") == "loaded"
    with JobOutput(spark, "load_manifest_paths", out_dir) as output:
        output.warn(
            "skipped_entries", entries.where(~is_loaded).select(*entry_cols, "path")
        )
    rows = entries.select(
        *entry_cols,
        posexplode_outer(when(is_loaded, col("points"))).alias("index", "point"),
    )
    row_no = zeroifnull(col("index") + 1).alias("row_no")
    return rows.select(
        *entry_cols,
        row_no,
        "point.period_start",
        col("point.value").alias("series_value"),
    )
