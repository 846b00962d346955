"""Helpers for the jobs' Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

# A monthly panel has at most one row per area and month; its other columns are the measures.
PANEL_KEY = ("area_id", "month_start")


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def get_measure_columns(panel: DataFrame, exclude: str | None = None) -> list[str]:
    """Return the names of a panel's double columns, optionally excluding one, such as the target."""
    return [
        field.name
        for field in panel.schema
        if isinstance(field.dataType, DoubleType) and field.name != exclude
    ]
