"""Helpers for normalizing input documents and materializing intermediate tables in shared storage."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from panelwright.operators.partitioning import broadcast_if_small
from panelwright.operators.timeline import Timeline
from panelwright.session import allocate_unique_path, session_settings
from panelwright.sources.files import StorePath

# Both the JVM and Python hold Arrow batches off-heap. Spark's default batch size suits short rows, not documents.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "7m"}

_MATERIALIZE_CONF = SMALL_ARROW_BATCH_CONF | {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_DELTA_ENCODING_OPTIONS = {"parquet.writer.version": "v2"}

# Minimum rows per block when a large group is split for row numbering.
_MIN_BLOCK_ROWS = 1024

_owned_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, cast to long, and ``text``, with nulls replaced by empty strings."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply :func:`select_texts` and drop rows with a null ``doc_id``."""
    return select_texts(docs).where(col("doc_id").isNotNull())


def store(
    df: DataFrame, name: str, sorted_by: str | list[str] | None = None
) -> DataFrame:
    """Materialize ``df`` as compressed Parquet in shared storage, where it survives executor loss.

    Upstream shuffle files are cleaned up immediately, so a job only needs scratch space for its largest step. If
    ``sorted_by`` names integer columns, each file is sorted by them and they are delta-encoded.
    """
    spark = df.sparkSession
    path = allocate_unique_path(spark, name)
    writer = (
        df.sortWithinPartitions(sorted_by).write.options(**_DELTA_ENCODING_OPTIONS)
        if sorted_by
        else df.write
    )
    with session_settings(spark, _MATERIALIZE_CONF):
        writer.option("compression", "zstd").parquet(path)
    stored_df = spark.read.schema(df.schema).parquet(path)
    _owned_folders[stored_df] = path
    return stored_df


def discard(*tables: DataFrame) -> None:
    """Delete tables that will not be read again. Only accepts DataFrames returned by :func:`store` in this run."""
    for table in tables:
        StorePath(table.sparkSession, _owned_folders.pop(table)).remove_scratch()


def materialize_lookup_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize a table of a few fixed-width columns and add a broadcast hint if its row count is small enough.

    Joins against the result tolerate hot keys with or without the broadcast. Spark only splits a skewed join between
    two plain shuffles, so it would not if an aggregate were joined directly back to its input rows.
    """
    stored_df = store(df, name)
    return broadcast_if_small(stored_df, stored_df.count())


def numbered(
    stored_df: DataFrame, group_col: str, order_by: Column, output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group. Large groups are split into blocks and spread across tasks.

    ``stored_df`` must come directly from :func:`store`. Ties in ``order_by`` are broken by file and row index, which
    distinguishes even duplicate rows and is deterministic across task retries.
    """
    sort_cols = {
        "_order": order_by,
        "_file": xxhash64("_metadata.file_name"),
        "_row": col("_metadata.row_index"),
    }
    df = stored_df.withColumns(sort_cols)
    ranked_df = (
        Timeline([group_col], list(sort_cols))
        .split_large(df, _MIN_BLOCK_ROWS)
        .number(df, output_col)
    )
    return ranked_df.withColumn(output_col, col(output_col) - 1).drop(*sort_cols)


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``doc_id`` appears in ``ids``."""
    id_lookup = materialize_lookup_table(
        ids.select(col("doc_id").alias("listed")), "ids"
    )
    return docs.join(id_lookup, docs["doc_id"] == id_lookup["listed"], "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``doc_id`` is not in ``ids``. Rows with a null id are kept."""
    id_lookup = materialize_lookup_table(
        ids.select(col("doc_id").alias("listed")), "ids"
    )
    return docs.join(id_lookup, docs["doc_id"] == id_lookup["listed"], "left_anti")
