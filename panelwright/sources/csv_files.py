"""Read and write the CSV directories (with header rows) exchanged between pipeline stages."""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    concat_ws,
    element_at,
    get,
    lit,
    monotonically_increasing_id,
    repeat,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from panelwright.functions.columns import as_column
from panelwright.functions.numbers import to_number
from panelwright.functions.periods import parse_period
from panelwright.operators.selection import trim_column_names

# Standard CSV escapes quotes by doubling them and preserves whitespace. Spark's defaults differ on both.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_DATE_HEADER = "date"


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write UTF-8 CSV files with a header row in parallel, creating or overwriting the output directory."""
    writer = df.write.options(
        **_CSV_OPTIONS, emptyValue="", partitionOverwriteMode="static"
    )
    writer.partitionBy(*partition_by).mode("overwrite").csv(path)


def write_wide_csv(
    cells_df: DataFrame, keys: Sequence[str], headers: Sequence[str], path: str
) -> None:
    """Write long-format rows ``(*keys, column_no, value)`` as wide CSV: the keys, then one column per header.

    ``column_no`` is a 1-based index into ``headers``. Keys and values must be numbers or dates. Each line is built only
    from the cells present, so a missing cell adds just a delimiter and the query plan does not grow with the number of
    headers.
    """
    header_buffer = io.StringIO()
    csv.writer(header_buffer, lineterminator="\n").writerow([*keys, *headers])

    def prepend_delimiters(cell: Column, index: Column) -> Column:
        delimiter_count = cell["column_no"] - zeroifnull(
            get("cells", index - 1)["column_no"]
        )
        return concat_ws(
            "", repeat(lit(","), delimiter_count), cell["value"].cast("string")
        )

    grouped_df = cells_df.groupBy(*keys).agg(
        sort_array(collect_list(struct("column_no", "value"))).alias("cells")
    )
    is_first_in_partition = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("long"), 33
    )
    line = concat_ws(
        "",
        when(is_first_in_partition, header_buffer.getvalue()),
        concat_ws(",", *keys),
        transform("cells", prepend_delimiters),
        repeat(lit(","), len(headers) - element_at("cells", -1)["column_no"]),
    )
    grouped_df.sortWithinPartitions(*keys).select(line).write.mode("overwrite").text(
        path
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read UTF-8 CSV with a header row and an optional BOM. Cells may span lines; empty cells are read as null.

    Without a schema, all columns are strings. A value that does not match its declared type fails the read.
    """
    return spark.read.csv(
        path, schema=schema, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )


def write_panel_csv(panel: DataFrame, path: str) -> None:
    """Write a panel for :func:`read_panel_csv`, renaming ``month_start`` to ``date``. Numbers round-trip exactly."""
    write_csv(panel.withColumnRenamed("month_start", _DATE_HEADER), path)


def read_panel_csv(
    spark: SparkSession,
    path: str,
    date_column: str | None = None,
    keys: Sequence[str] = ("area_id",),
) -> DataFrame:
    """Read a panel with integer ``keys``, a period column parsed into ``month_start``, and numeric measures.

    ``date_column`` defaults to ``date`` if present, otherwise to the first non-key column, whose header may be empty.
    A missing key column is filled with 0, so single-area panels can omit it. Raises ``FileNotFoundError`` if the path
    does not exist.
    """
    try:
        raw_df = trim_column_names(
            spark.read.csv(str(path), enforceSchema=True, **_CSV_OPTIONS)
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"There is no saved panel at {path}.") from error
        raise
    non_key_columns = [name for name in raw_df.columns if name not in keys]
    date_column = date_column or (
        _DATE_HEADER if _DATE_HEADER in non_key_columns else non_key_columns[0]
    )
    return raw_df.select(
        *[
            (as_column(key) if key in raw_df.columns else lit(0))
            .cast("long")
            .alias(key)
            for key in keys
        ],
        parse_period(date_column).alias("month_start"),
        *[
            to_number(name).alias(name)
            for name in non_key_columns
            if name != date_column
        ],
    )
