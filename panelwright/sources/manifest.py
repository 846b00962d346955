"""Load the series listed in a manifest from long-format CSV files.

The manifest is a DataFrame that is joined to the files rather than iterated over, so one query plan loads any number
of entries. Each entry specifies a file (by path, or as one of its area's uploads), a period column and a value
column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    desc,
    get,
    inline_outer,
    least,
    length,
    lower,
    size,
    struct,
    transform,
    when,
)

from panelwright.functions.columns import bind_once
from panelwright.functions.numbers import to_number
from panelwright.functions.periods import parse_period
from panelwright.operators.partitioning import join_summary, spread
from panelwright.operators.selection import first_per_group
from panelwright.session import materialize
from panelwright.sources.delimited import (
    cell_at,
    with_columns_evaluated_once,
    parse_header_cells,
    find_header_index,
    split_raw_cells,
    decode_lines,
)
from panelwright.sources.listed_files import open_files

_UPLOAD_KEY = ("area_id", "file_name")
_COLUMN_SELECTORS = ("date_col", "data_col")
_SERIES_KEY = ("area_id", "series_name")


def _is_csv(path_col: str) -> Column:
    return lower(path_col).endswith(".csv")


def _parse_requested_columns(requests: DataFrame, path_col: str) -> DataFrame:
    """Parse the requested columns from ``file_bytes``, adding a ``status`` and, if loaded, one point per data row."""
    parsed = with_columns_evaluated_once(
        decode_lines(requests), _headers=parse_header_cells(get("lines", 0))
    )
    parsed = with_columns_evaluated_once(
        parsed,
        _date_at=find_header_index("_headers", col("date_col")),
        _data_at=find_header_index("_headers", col("data_col")),
    )
    row_count = size("lines") - 1
    status = (
        when(~col("is_found"), "missing_file")
        .when(~_is_csv(path_col), "unsupported")
        .when(col("lines").isNull(), "unreadable")
        .when(least("_date_at", "_data_at") < 0, "missing_column")
        .when(row_count == 0, "empty")
        .otherwise("loaded")
    )

    def select_cells(cells: Column) -> Column:
        return array(cell_at(cells, col("_date_at")), cell_at(cells, col("_data_at")))

    def parse_point(cells: Column) -> Column:
        return struct(
            parse_period(cells[0]).alias("period_start"),
            to_number(cells[1]).alias("value"),
        )

    points = transform(
        transform(
            F.slice("lines", 2, row_count),
            lambda line: bind_once(split_raw_cells(line), select_cells),
        ),
        parse_point,
    )
    return parsed.withColumn("status", status).withColumn(
        "points", when(col("status") == "loaded", points)
    )


def _flag_superseded_entries(entries: DataFrame) -> DataFrame:
    """Mark a loaded entry as ``replaced`` if a later entry loads the same series."""
    is_loaded = col("status") == "loaded"
    latest = (
        entries.where(is_loaded)
        .groupBy(*_SERIES_KEY)
        .agg(F.max("entry_id").alias("_latest"))
    )
    status = when(is_loaded & (col("entry_id") < col("_latest")), "replaced").otherwise(
        col("status")
    )
    return (
        join_summary(entries, latest, _SERIES_KEY)
        .withColumn("status", status)
        .drop("_latest")
    )


def load_manifest(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per manifest entry, with its ``status``, ``data_rows``, ``usable_rows`` and valid ``points``.

    The status is ``missing_file``, ``unsupported`` (not a ``.csv``), ``unreadable``, ``missing_column``, ``empty``,
    ``replaced`` (a later entry loads the same series) or ``loaded``. An invalid entry does not block the others.
    """
    request_key = [*_UPLOAD_KEY, *_COLUMN_SELECTORS]
    latest_uploads = first_per_group(
        spread(files, *_UPLOAD_KEY), _UPLOAD_KEY, [desc("upload_id")]
    )
    requests = (
        manifest.select(request_key)
        .distinct()
        .join(latest_uploads.hint("merge"), list(_UPLOAD_KEY), "left")
    )
    results = _parse_requested_columns(
        requests.withColumn("is_found", col("upload_id").isNotNull()), "file_name"
    )
    valid_points = F.filter(
        "points",
        lambda point: point["period_start"].isNotNull() & point["value"].isNotNull(),
    )
    row_count = array_size("points").cast("long").alias("data_rows")
    results = materialize(
        results.select(*request_key, "status", row_count, valid_points.alias("points"))
    )
    results = results.withColumn("usable_rows", array_size("points").cast("long"))
    return _flag_superseded_entries(join_summary(manifest, results, request_key))


def load_paths(manifest: DataFrame) -> DataFrame:
    """Like :func:`load_manifest`, but for entries with a ``path``. Return each ``status`` and one point per data row.

    The executors open only the listed paths, and each only once even if several entries reference it. A zero-byte file
    has the status ``empty``.
    """
    request_key = ["path", *_COLUMN_SELECTORS]
    files = open_files(manifest, wanted=_is_csv("path")).withColumn(
        "_has_no_bytes", length("file_bytes") == 0
    )
    results = _parse_requested_columns(
        join_summary(
            manifest.select(request_key).distinct(), files.hint("merge"), ["path"]
        ),
        "path",
    )
    status = (
        when(col("_has_no_bytes"), "empty").otherwise(col("status")).alias("status")
    )
    return _flag_superseded_entries(
        join_summary(
            manifest,
            materialize(results.select(*request_key, status, "points")),
            request_key,
        )
    )


def explode_loaded_series(entries: DataFrame) -> DataFrame:
    """Explode the loaded entries' points into long format. An entry with no points yields one row with a null point."""
    return entries.where(col("status") == "loaded").select(
        *_SERIES_KEY, inline_outer("points")
    )
