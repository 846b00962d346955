"""Parallel reader for UTF-8 or CP949 CSV files of any size.

Neither charset uses the line feed byte inside a multibyte character, so a file can be split into lines before its
charset is known. File-level metadata comes from small tables that are joined back to the lines: the charset and each
split's first line number from a per-split aggregate, and the column definitions from each file's header lines. The
lines themselves are not shuffled as long as those tables are small enough to broadcast.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count,
    decode,
    expr,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    nullif,
    size,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)

from panelwright.functions.text import map_code
from panelwright.operators.partitioning import broadcast_if_small
from panelwright.session import allocate_unique_path, materialize, session_settings
from panelwright.sources.delimited import (
    LENIENT_CHARSET_SETTINGS,
    UNDECODABLE_CHAR_PATTERN,
    CP949_CHARSET,
    cell_at,
    with_columns_evaluated_once,
    parse_header_cells,
    split_raw_cells,
)
from panelwright.sources.exports import parse_headers, with_cells
from panelwright.sources.layouts import KNOWN_LAYOUTS, Layout

# Spark's default open cost of 4 MB per file would create one task and one output file for every 32 small input files.
_PACKED_FILES = {"spark.sql.files.openCostInBytes": "128k"}


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file``, ``charset``, 1-based ``line_no`` and ``line`` for each non-empty line in a file or directory.

    A file is decoded as UTF-8 if it is entirely valid UTF-8, otherwise as CP949. If it is neither, its charset and
    lines are null. A byte-order mark is dropped, and lines may end in LF or CRLF. The path is literal, not a glob.
    """
    raw_lines = _raw_lines(spark, path)
    content = col("content")
    cp949_text = decode(content, CP949_CHARSET)
    with session_settings(spark, LENIENT_CHARSET_SETTINGS):
        splits = raw_lines.groupBy("file", "split").agg(
            count("*").alias("lines"),
            F.min("place").alias("first_place"),
            bool_and(is_valid_utf8(content.cast("string"))).alias("is_utf8"),
            bool_and(~cp949_text.rlike(UNDECODABLE_CHAR_PATTERN)).alias("is_korean"),
        )
    file_window = Window.partitionBy("file")
    is_utf8, is_cp949 = (
        bool_and(name).over(file_window) for name in ("is_utf8", "is_korean")
    )
    lines_before = F.sum("lines").over(file_window.orderBy("split")) - col("lines")
    charset = when(is_utf8, "utf-8").when(is_cp949, "cp949")
    offset = lines_before + 1 - col("first_place")
    splits = broadcast_if_small(
        splits.select("file", "split", charset.alias("charset"), offset.alias("shift"))
    )

    line = when(col("charset") == "utf-8", content.cast("string")).when(
        col("charset") == "cp949", cp949_text
    )
    with session_settings(spark, LENIENT_CHARSET_SETTINGS):
        joined = raw_lines.join(splits, ["file", "split"])
        return joined.select(
            "file", "charset", expr("place + shift AS line_no"), line.alias("line")
        )


def _raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each line's raw bytes, with a ``place`` ID that is sequential within its ``split``.

    The result is written to Parquet because a rescan may split the files differently, e.g. after an executor is lost.
    """
    text_df = spark.read.text(
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path)), lineSep="\n"
    )
    content = col("value").cast("binary")
    length = F.length(content) - col("value").endswith("\r").cast("int")
    lines = text_df.where(length > 0).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        substr(content, lit(1), length).alias("content"),
    )
    staging_dir = allocate_unique_path(spark, "lines")
    with session_settings(spark, _PACKED_FILES):
        lines.write.parquet(staging_dir)
    return spark.read.schema(
        "file string, split long, place long, content binary"
    ).parquet(staging_dir)


def read_encoded_csv(spark: SparkSession, path: str, title_lines: int = 0) -> DataFrame:
    """Read a UTF-8 or CP949 CSV file with one header line, or a directory of such files with the same header.

    All columns are strings, and empty cells are null. Duplicate column names get the suffixes ``.1``, ``.2`` and so on.
    Multiline cells are not supported. Raises ``ValueError`` if a file is unreadable, or if there is not exactly one
    distinct header.
    """
    lines = scan_lines(spark, path)
    header_lines = lines.where(col("line_no") == title_lines + 1)
    headers = [
        row[0]
        for row in header_lines.select(parse_header_cells("line")).distinct().head(2)
    ]
    if len(headers) != 1 or headers[0] is None:
        raise ValueError(
            f"Expected files in UTF-8 or CP949 with one common header at {path}, but found {headers}."
        )
    header_counts, columns = Counter(), []
    for position, header in enumerate(headers[0]):
        name = f"{header}.{header_counts[header]}" if header_counts[header] else header
        columns.append(nullif(cell_at("cells", position), lit("")).alias(name))
        header_counts[header] += 1
    return with_columns_evaluated_once(
        lines.where(col("line_no") > title_lines + 1), cells=split_raw_cells("line")
    ).select(columns)


class LineSplitExports:
    """Exports held as one row per line: :func:`scan_lines` output plus ``dataset`` and any other file-level columns.

    ``sheets`` holds the parsed headers. It matches the output of ``read_sheets``, except that it omits the body and
    any files with no lines.
    """

    def __init__(
        self, lines: DataFrame, layouts: Sequence[Layout] = KNOWN_LAYOUTS
    ) -> None:
        data_offset = map_code(
            "dataset", {layout.dataset: layout.lines_above_data for layout in layouts}
        )
        lines = lines.withColumn(
            "row_no", col("line_no") - zeroifnull(data_offset)
        ).drop("line_no")
        first_lines = sort_array(collect_list(struct("row_no", "line")))["line"]
        file_heads = lines.where(col("row_no") <= 1).groupBy(
            lines.drop("row_no", "line").columns
        )
        file_heads = file_heads.agg(
            when(col("charset").isNotNull(), first_lines).alias("lines")
        )
        self.sheets = materialize(parse_headers(file_heads, layouts).drop("body"))
        self._body = lines.where(col("row_no") >= 1).select("file", "row_no", "line")

    def data_rows(self, sheets: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
        """Return the same rows as the whole-file reader. ``sheets`` is ``self.sheets``, optionally filtered or extended."""
        headers = materialize(sheets.where(col("status") == "ok"))
        header_cell_count = headers.agg(F.sum(size("columns") + 1)).first()[0] or 0
        return with_cells(
            self._body.join(broadcast_if_small(headers, header_cell_count), "file"),
            labels,
        )
