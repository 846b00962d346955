"""Read wide-format exports, which have label columns followed by one column per period.

Files are parsed into *sheets* (one row per file), exploded into *data rows*, and unpivoted into *cells*. Column counts
and headers vary by file, so value columns are described in the ``columns`` array rather than in the schema. No step
requires a shuffle, and rows can be filtered by label before they are unpivoted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    get,
    inline_outer,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from panelwright.functions.columns import bind_once, occurrence_indices, find_indices
from panelwright.functions.numbers import to_number
from panelwright.functions.periods import is_provisional, without_provisional_mark
from panelwright.functions.text import clean_text
from panelwright.sources.delimited import (
    cell_at,
    with_columns_evaluated_once,
    parse_header_cells,
    find_header_index,
    split_raw_cells,
    decode_lines,
)
from panelwright.sources.layouts import KNOWN_LAYOUTS, Layout


def _layout_for_dataset(layouts: Sequence[Layout]) -> Column:
    def to_struct(layout: Layout) -> Column:
        return struct(
            lit(layout.title_lines).alias("title_lines"),
            lit(layout.header_lines).alias("header_lines"),
            lit(list(layout.labels.values())).cast("array<string>").alias("labels"),
        )

    return coalesce(
        *[
            when(col("dataset") == layout.dataset, to_struct(layout))
            for layout in layouts
        ]
    )


def read_sheets(
    files_df: DataFrame, layouts: Sequence[Layout] = KNOWN_LAYOUTS
) -> DataFrame:
    """Parse each file's headers using the layout for its ``dataset``. Malformed content never fails the job.

    Replaces ``file_bytes`` with ``charset``, ``has_bom``, ``status`` (``unreadable``, ``unknown_dataset``,
    ``missing_column``, ``empty`` or ``ok``), ``label_positions``, ``body`` (the data lines) and ``columns``. The latter
    has one struct per value column, with its ``position`` in the line, 1-based ``col_no``, ``header`` (upper header
    row) and ``measure`` (lower header row).
    """
    return parse_headers(decode_lines(files_df), layouts)


def parse_headers(files_df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Parse headers as in :func:`read_sheets`, for files that are already decoded into ``lines``."""
    layout = col("_layout")
    lines = col("lines")
    upper_headers = col("_upper")
    lower_headers = col("_lower")
    label_positions = col("label_positions")
    body_start = layout["title_lines"] + layout["header_lines"]
    has_two_headers = layout["header_lines"] == 2

    def find_label_position(label: Column) -> Column:
        return when(label.isNull(), 0).otherwise(
            find_header_index(
                when(has_two_headers, lower_headers).otherwise(upper_headers), label
            )
        )

    def build_column_metadata(position: Column, index: Column) -> Column:
        return struct(
            position.alias("position"),
            (index + 1).alias("col_no"),
            get(upper_headers, position).alias("header"),
            when(
                has_two_headers, coalesce(get(lower_headers, position), lit(""))
            ).alias("measure"),
        )

    status = (
        when(lines.isNull(), "unreadable")
        .when(layout.isNull(), "unknown_dataset")
        .when(
            (size(lines) < body_start) | array_contains(label_positions, -1),
            "missing_column",
        )
        .when(size(lines) == body_start, "empty")
        .otherwise("ok")
    )
    sheets = with_columns_evaluated_once(
        files_df.withColumn("_layout", _layout_for_dataset(layouts)),
        _upper=parse_header_cells(get(lines, layout["title_lines"])),
        _lower=when(has_two_headers, parse_header_cells(get(lines, body_start - 1))),
    )
    sheets = with_columns_evaluated_once(
        sheets, label_positions=transform(layout["labels"], find_label_position)
    )
    value_positions = array_except(
        find_indices(upper_headers, lambda header: header.isNotNull()), label_positions
    )
    sheets = with_columns_evaluated_once(
        sheets,
        status=status,
        columns=transform(value_positions, build_column_metadata),
        body=F.slice(lines, body_start + 1, size(lines)),
    )
    return sheets.drop("lines", "_layout", "_upper", "_lower")


def data_rows(
    sheets: DataFrame,
    labels: Sequence[str] = (),
    statuses: Sequence[str] | None = ("ok",),
) -> DataFrame:
    """Explode sheets into one row per data line, with a 1-based ``row_no``, ``cells`` and the named label columns.

    Keeps only sheets whose status is in ``statuses``, or all sheets if it is ``None``. A sheet with no data lines
    produces a single row of empty cells.
    """
    filtered_df = (
        sheets if statuses is None else sheets.where(col("status").isin(*statuses))
    )
    lines_df = filtered_df.select(
        "*", posexplode_outer("body").alias("row_no", "line")
    ).drop("body")
    return with_cells(
        lines_df.withColumn("row_no", coalesce(col("row_no"), lit(0)) + 1), labels
    )


def with_cells(lines_df: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Replace each data ``line`` with its ``cells`` array and the named label columns."""
    label_columns = {
        name: cell_at("cells", col("label_positions")[index])
        for index, name in enumerate(labels)
    }
    return (
        with_columns_evaluated_once(lines_df, cells=split_raw_cells("line"))
        .drop("line")
        .withColumns(label_columns)
    )


def unpivot_value_cells(rows_df: DataFrame, **required: Column) -> DataFrame:
    """Unpivot data rows into one row per entry of ``columns``, with that entry's fields and the ``cell`` text.

    ``required`` adds parsed columns, such as the header's month. Rows where any of them is null are dropped.
    """
    cells_df = (
        rows_df.select("*", inline_outer("columns"))
        .where(col("position").isNotNull())
        .withColumn("cell", cell_at("cells", col("position")))
        .drop("columns", "cells", "position", "label_positions")
    )
    return (
        with_columns_evaluated_once(cells_df, **required).dropna(subset=list(required))
        if required
        else cells_df
    )


def with_column_fields(
    sheets: DataFrame, **fields: Callable[[Column], Column]
) -> DataFrame:
    """Add header-derived fields to each entry of ``columns``, computed once per file instead of once per cell."""

    def add_fields(column: Column) -> Column:
        result = column
        for name, parse_header in fields.items():
            result = result.withField(name, parse_header(column["header"]))
        return result

    return sheets.withColumn("columns", transform("columns", add_fields))


def number_repeated_columns(sheets: DataFrame, *fields: str) -> DataFrame:
    """Add ``occurrence`` to each entry of ``columns``: the number of preceding entries with the same ``fields``."""
    occurrences = occurrence_indices(
        transform("columns", lambda column: struct(*[column[name] for name in fields]))
    )
    numbered_columns = zip_with(
        "columns",
        occurrences,
        lambda column, occurrence: column.withField("occurrence", occurrence),
    )
    return sheets.withColumn("columns", numbered_columns)


def audit_sheets(sheets: DataFrame) -> DataFrame:
    """Replace each sheet's content with ``data_rows``, ``value_columns`` and ``number_cells`` counts.

    The counts are null unless ``status`` is ``ok``.
    """

    def count_numeric_cells(cells: Column) -> Column:
        return size(
            F.filter(
                "columns",
                lambda column: to_number(
                    cell_at(cells, column["position"])
                ).isNotNull(),
            )
        )

    counts = {
        "data_rows": size("body"),
        "value_columns": size("columns"),
        "number_cells": aggregate(
            "body",
            lit(0).cast("long"),
            lambda acc, line: acc
            + bind_once(split_raw_cells(line), count_numeric_cells),
        ),
    }
    audit_columns = {
        name: when(col("status") == "ok", count.cast("long"))
        for name, count in counts.items()
    }
    return sheets.withColumns(audit_columns).drop("label_positions", "columns", "body")


def melt_sheets(
    sheets: DataFrame, get_data_rows: Callable[[DataFrame], DataFrame] = data_rows
) -> DataFrame:
    """Unpivot valid sheets of any layout into one row per value cell, with its position, labels and period.

    Pass ``get_data_rows`` to supply the data rows for sheets that do not contain their own ``body``.
    """
    sheets = with_column_fields(
        sheets, period_label=without_provisional_mark, provisional=is_provisional
    )
    labels = transform(
        "label_positions", lambda position: clean_text(cell_at("cells", position))
    )
    rows_df = get_data_rows(number_repeated_columns(sheets, "period_label", "measure"))
    return unpivot_value_cells(
        rows_df.withColumn("row_labels", array_join(labels, "|"))
    ).select(
        "file_id",
        "row_no",
        "col_no",
        "row_labels",
        "period_label",
        "provisional",
        col("measure").alias("measure_name"),
        "occurrence",
        to_number("cell").alias("cell_value"),
    )
