"""Parse downloaded CSV files, stored as one binary value per row, into lines and cells.

Spark's CSV reader requires the same charset and header for all files. Downloads vary in both, and in column count, so
they are parsed with column expressions, which run in the JVM, in parallel across files and without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    decode,
    get,
    inline,
    is_valid_utf8,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
)

from panelwright.functions.columns import ColumnOrName, as_column
from panelwright.functions.text import trim_whitespace
from panelwright.session import session_settings

BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Windows code page 949. The JVM's "cp949" charset is an IBM variant that lacks syllables such as 똠.
CP949_CHARSET = "x-windows-949"

# Invalid CP949 bytes decode to the replacement character or, in the charset's unassigned rows, to private-use characters.
UNDECODABLE_CHAR_PATTERN = r"[\x{FFFD}\x{E000}-\x{F8FF}]"

# Spark reads these at analysis time. They allow any JVM charset and replace malformed bytes instead of failing the job.
LENIENT_CHARSET_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator so that each is evaluated only once.

    Predicate pushdown inlines projected expressions into the filter, which would reparse a file for every column
    reference. Catalyst cannot push a filter below the generator that produces its columns.
    """
    return rows.select(
        "*",
        inline(
            array(struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def decode_lines(files_df: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with ``charset``, ``has_bom`` and an array of non-empty ``lines``.

    Decodes as UTF-8 if valid, falling back to CP949. ``charset`` and ``lines`` are null if the content is null or
    invalid in both encodings.
    """
    content = col("file_bytes")
    text = col("_text")
    has_bom = coalesce(
        content.startswith(lit(BYTE_ORDER_MARK).cast("string")), lit(False)
    )
    utf8_text = (
        when(has_bom, substr(content, lit(len(BYTE_ORDER_MARK) + 1)))
        .otherwise(content)
        .cast("string")
    )
    with session_settings(files_df.sparkSession, LENIENT_CHARSET_SETTINGS):
        decoded_df = files_df.withColumn(
            "_is_utf8", is_valid_utf8(content.cast("string"))
        ).withColumn(
            "_text",
            when(col("_is_utf8"), utf8_text).otherwise(decode(content, CP949_CHARSET)),
        )
    charset = when(col("_is_utf8"), "utf-8").when(
        ~text.rlike(UNDECODABLE_CHAR_PATTERN), "cp949"
    )
    lines = when(col("charset").isNotNull(), array_remove(split(text, "\r?\n"), ""))
    return with_columns_evaluated_once(
        decoded_df.withColumns({"charset": charset, "has_bom": has_bom}), lines=lines
    ).drop("file_bytes", "_is_utf8", "_text")


def split_raw_cells(line: ColumnOrName) -> Column:
    """Split a line on unquoted commas. Cells keep their quotes; :func:`cell_at` removes them on access."""
    line = as_column(line)
    quote_aware_cells = regexp_extract_all(
        concat(lit(","), line), lit(rf',((?:"{_QUOTED_TEXT_PATTERN}"?)?[^,]*+)'), 1
    )
    return when(line.contains('"'), quote_aware_cells).otherwise(split(line, ","))


def _unquote(cell: Column) -> Column:
    quoted_text, suffix = (
        regexp_extract(cell, rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    return when(
        cell.startswith('"'), concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    ).otherwise(cell)


def cell_at(cells: ColumnOrName, position: Column | int) -> Column:
    """Return the unquoted cell at the 0-based ``position``, or an empty string if it is out of range."""
    return coalesce(_unquote(get(as_column(cells), position)), lit(""))


def parse_header_cells(line: ColumnOrName) -> Column:
    """Split a header line into unquoted, trimmed column names."""
    return transform(
        split_raw_cells(line), lambda cell: trim_whitespace(_unquote(cell))
    )


def find_header_index(headers: ColumnOrName, name: Column) -> Column:
    """Return the 0-based index of the first header equal to ``name``, or -1 if there is no match."""
    return coalesce(array_position(as_column(headers), name), lit(0)).cast("int") - 1
