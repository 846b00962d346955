"""Filling missing values in existing rows. To add rows for missing periods, see :mod:`panelwright.operators.align`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide, when

from panelwright.functions.columns import as_column
from panelwright.functions.numbers import finite_or_null
from panelwright.operators.timeline import Timeline


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinities with null, the only value that the other operators treat as missing."""
    return df.withColumns({column: finite_or_null(column) for column in columns})


def fill_constant(
    df: DataFrame, columns: Sequence[str], value: float = 0.0
) -> DataFrame:
    """Replace null, NaN and infinities with ``value``."""
    return df.withColumns(
        {column: coalesce(finite_or_null(column), lit(value)) for column in columns}
    )


def forward_fill(
    df: DataFrame, timeline: Timeline, columns: Sequence[str]
) -> DataFrame:
    """Replace nulls with the previous non-null value in the series."""
    return timeline.carry(df, forward={column: column for column in columns})


def backward_fill(
    df: DataFrame, timeline: Timeline, columns: Sequence[str]
) -> DataFrame:
    """Replace nulls with the next non-null value in the series."""
    return timeline.carry(df, backward={column: column for column in columns})


def interpolate(
    df: DataFrame,
    timeline: Timeline,
    column: str,
    forward: str | None = None,
    both: str | None = None,
) -> DataFrame:
    """Linearly interpolate nulls by row position, and forward-fill trailing nulls.

    The output column named by ``forward`` keeps leading nulls; the one named by ``both`` backfills them with the first
    non-null value. If neither is given, ``column`` is overwritten with the ``forward`` result.
    """
    value = as_column(column)
    row_number = col("_row")
    anchor = when(
        value.isNotNull(), struct(row_number.alias("row"), value.alias("value"))
    )

    def add_anchors(series_df: DataFrame) -> DataFrame:
        return timeline.carry(
            timeline.number(series_df, "_row"),
            forward={"_left": anchor},
            backward={"_right": anchor},
        )

    left, right = col("_left"), col("_right")
    slope = try_divide(right["value"] - left["value"], right["row"] - left["row"])
    filled = coalesce(
        value, left["value"] + slope * (row_number - left["row"]), left["value"]
    )
    output_cols = {forward or column: filled} if forward or not both else {}
    if both:
        output_cols[both] = coalesce(filled, right["value"])
    return (
        timeline.together(df, add_anchors)
        .withColumns(output_cols)
        .drop("_row", "_left", "_right")
    )
