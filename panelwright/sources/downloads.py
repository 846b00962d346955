"""Load directories of downloaded files into DataFrames with one row per file, the input format the readers expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, split_part, xxhash64

from panelwright.functions.text import label_part
from panelwright.operators.partitioning import broadcast_if_small
from panelwright.session import materialize
from panelwright.sources.listed_files import list_files, open_files


def _path_part(position_from_end: int) -> Column:
    return split_part("path", lit("/"), lit(-position_from_end))


def read_export_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read the files at ``<root>/<area_id>/<dataset>/<file_name>`` as an ``export_files`` table."""
    files_df = spark.read.format("binaryFile").load(f"{root}/*/*")
    return files_df.select(
        xxhash64("path").alias("file_id"),
        _path_part(3).cast("long").alias("area_id"),
        _path_part(2).alias("dataset"),
        _path_part(1).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        col("content").alias("file_bytes"),
    )


def with_file_name_parts(files_df: DataFrame) -> DataFrame:
    """Parse a ``file_name`` of the form ``<area_id>.<file_id>.<dataset>.csv`` and prepend those three columns."""
    area_id, file_id, dataset = (
        label_part("file_name", ".", position) for position in range(3)
    )
    return files_df.select(
        file_id.try_cast("long").alias("file_id"),
        area_id.try_cast("long").alias("area_id"),
        dataset.alias("dataset"),
        "*",
    )


def has_valid_file_name() -> Column:
    """Return a predicate that is true when :func:`with_file_name_parts` parsed all three parts."""
    return expr("file_id IS NOT NULL AND area_id IS NOT NULL AND dataset IS NOT NULL")


def read_named_exports(
    spark: SparkSession, directory: str
) -> tuple[DataFrame, DataFrame]:
    """Read the files at ``<directory>/<area_id>.<file_id>.<dataset>.csv`` as an ``export_files`` table.

    Returns the table and a DataFrame of the file names that do not match the pattern. Files are listed and read on the
    executors. Empty files also produce a row, so that failed downloads can be detected.
    """
    listing_df = materialize(
        with_file_name_parts(list_files(spark, directory)).withColumnRenamed(
            "modified_at", "fetched_at"
        )
    )
    valid_df = listing_df.where(has_valid_file_name())
    files_df = open_files(valid_df).join(
        broadcast_if_small(valid_df, valid_df.count()), "path"
    )
    return files_df.select(
        *valid_df.drop("path").columns, "file_bytes"
    ), listing_df.where(~has_valid_file_name()).select("file_name")


def read_series_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read the files at ``<root>/<area_id>/<file_name>`` as a ``series_files`` table."""
    files_df = spark.read.format("binaryFile").load(f"{root}/*")
    return files_df.select(
        xxhash64("path").alias("upload_id"),
        _path_part(2).cast("long").alias("area_id"),
        _path_part(1).alias("file_name"),
        col("content").alias("file_bytes"),
    )
