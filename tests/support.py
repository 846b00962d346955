"""Test helpers for comparing results and building small input tables."""

import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from panelwright.session import create_small_dataframe

NAN, INF = math.nan, math.inf


def parametrize_runs(*jobs, on: Sequence[str] = ("tables", "odd_tables")):
    """Parametrize a test's ``run`` fixture with every combination of job and table fixture named in ``on``."""
    cases = [
        pytest.param((job, fixture_name), id=f"{job.__name__}-{fixture_name}")
        for job in jobs
        for fixture_name in on
    ]
    return pytest.mark.parametrize("run", cases, indirect=True)


def month(offset: int, year: int = 2020) -> date:
    """Return the first day of the month ``offset`` months after January of ``year``."""
    return date(year + offset // 12, offset % 12 + 1, 1)


def read_records(folder: str, table: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def as_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return [tuple(row) for row in rows]


def _sort_key(row: tuple, float_columns: set[int]) -> tuple:
    exact_keys = [
        (value is None, value) for i, value in enumerate(row) if i not in float_columns
    ]
    rounded_keys = [
        (row[i] is None, row[i] and float(f"{row[i]:.6g}"))
        for i in sorted(float_columns)
    ]
    return (*exact_keys, *rounded_keys)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, ignoring order.

    Floats are compared within ``tolerance``, which is absolute below magnitude 1 and relative otherwise.
    """
    actual, expected = as_tuples(actual), as_tuples(expected)
    float_columns = {
        i
        for row in actual + expected
        for i, value in enumerate(row)
        if isinstance(value, float)
    }
    actual, expected = (
        sorted(rows, key=lambda row: _sort_key(row, float_columns))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            source_path = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source_path}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual: pa.Table, folder: str, sql: str) -> None:
    expected = run_sql(folder, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, expected, tolerance=1e-7)


def write_table(
    spark, folder: Path, name: str, rows: Iterable[Sequence], schema: str
) -> str:
    """Write ``rows`` as a Parquet table in ``folder`` and return the folder path."""
    pq.write_table(
        create_small_dataframe(spark, rows, schema).toArrow(),
        folder / f"{name}.parquet",
    )
    return str(folder)


EXPORT_FILES_SCHEMA = "file_id long, area_id long, dataset string, file_name string, fetched_at timestamp_ntz, file_bytes binary"


def make_export_file_row(
    file_id: int,
    dataset: str,
    content: str | bytes | None,
    area_id: int = 1,
    fetched_at: datetime | None = None,
) -> tuple:
    """Build an ``export_files`` row, encoding string content as UTF-8."""
    content = content.encode() if isinstance(content, str) else content
    return (
        file_id,
        area_id,
        dataset,
        f"{dataset}.csv",
        fetched_at or datetime(2026, 1, 15),
        content,
    )


def physical_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out
