"""Splittable, parallel WARC reader that does not mistake payload content for a record boundary.

Spark's text reader splits the archives into *fragments* at every line that starts with the WARC magic string, so each
fragment is a candidate record whose header gives the offset of the next record. Valid records are those reachable from
the start of their file; pointer jumping finds them in a logarithmic number of iterations using only offsets. A second
scan then parses the records in place. Only records whose payload contains the magic string are shuffled for reassembly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    substring_index,
    when,
    xxhash64,
)

from panelwright.llm.tables import store
from panelwright.operators.partitioning import broadcast_if_small

BLANK_LINE = "\r\n\r\n"

_MAGIC = "WARC/1."
_RECORD_SEPARATOR = "\n" + _MAGIC


def get_header_field(header: Column, name: str) -> Column:
    """Return the value of the first WARC or HTTP header field called ``name`` (case-insensitive), or null if absent."""
    return nullif(regexp_extract(header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), lit(""))


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the archives at ``path`` into one row per record, with main header fields, full headers and ``payload``.

    For HTTP records the payload is the content after ``http_header``; for other records it is the entire block. Empty
    files yield no records. A truncated or corrupt file raises ``ValueError`` if ``strict``; otherwise its records are
    returned up to the last verified boundary.
    """
    fragments = _read_fragments(spark, path)
    candidates = _find_candidate_records(fragments)
    records = _filter_reachable_records(candidates, strict)

    # The two scans may use different input splits, so join fragments on content hash rather than position.
    join_keys = ["archive", "digest"]
    single_fragment_records = records.where("last_number = number").select(
        "archive", "number"
    )
    partial_keys = store(
        candidates.join(single_fragment_records, ["archive", "number"], "left_anti")[
            join_keys
        ].distinct(),
        "warc-entangled",
    )
    partial_keys = broadcast_if_small(partial_keys, partial_keys.count())
    parts = records.select(
        "archive", "offset", explode(sequence("number", "last_number")).alias("number")
    )
    parts = parts.join(candidates.select(*join_keys, "number"), ["archive", "number"])
    parts = parts.join(
        fragments.drop("split").join(partial_keys, join_keys, "left_semi").distinct(),
        join_keys,
    )
    ordered_values = sort_array(collect_list(struct("number", "value")))["value"]
    reassembled = parts.groupBy("file", "offset").agg(
        array_join(ordered_values, _RECORD_SEPARATOR).alias("value")
    )
    return _parse_records(
        fragments.join(partial_keys, join_keys, "left_anti")[["file", "value"]].union(
            reassembled[["file", "value"]]
        )
    )


def index_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Return the ``file``, byte ``offset`` and ``length`` of each record that :func:`read_archives` returns."""
    records = _filter_reachable_records(
        _find_candidate_records(_read_fragments(spark, path)), strict
    )
    return records.select(
        "file", "offset", (col("successor") - col("offset")).alias("length")
    )


def _read_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw bytes between separators as ``value``. Only a file's first fragment retains the magic string."""
    return spark.read.text(path, lineSep=_RECORD_SEPARATOR).select(
        "value",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        xxhash64("_metadata.file_path").alias("archive"),
        xxhash64("value").alias("digest"),
    )


def _extract_header(message: Column) -> Column:
    """Return the text before the first blank line of a message."""
    return substring_index(message.cast("string"), BLANK_LINE, 1)


def _content_length(header: Column) -> Column:
    return regexp_extract(
        get_header_field(header, "Content-Length"), r"^(\d{1,15})[ \t]*$", 1
    ).try_cast("long")


def _find_candidate_records(fragments: DataFrame) -> DataFrame:
    """Compute each fragment's ``number`` and ``offset`` in its file, and the ``successor`` offset its header implies.

    ``successor`` is null without a valid header. Consecutive fragments in an input split that each point to the next
    form a ``run``, and ``exit`` is the successor offset of the run's last fragment.
    """
    header = _extract_header(col("value"))
    declared_length = (
        octet_length(header) + _content_length(header) + 2 * len(BLANK_LINE)
    )
    fragment_sizes = fragments.withColumns(
        {
            "order": monotonically_increasing_id(),
            "size": octet_length("value").cast("long") + len(_RECORD_SEPARATOR),
            "claimed": when(header.rlike(r"\A(WARC/1\.)?\d\r\n"), declared_length),
        }
    )
    fragment_sizes = store(fragment_sizes.drop("value"), "warc-fragments")

    splits = fragment_sizes.groupBy("archive", "split").agg(
        F.sum("size").alias("size"), count("*").alias("count")
    )
    file_window = Window.partitionBy("archive")
    splits = splits.select(
        "archive",
        "split",
        (F.sum("size").over(file_window.orderBy("split")) - col("size")).alias(
            "bytes_before"
        ),
        (F.sum("count").over(file_window.orderBy("split")) - col("count")).alias(
            "count_before"
        ),
        (F.sum("size").over(file_window) - len(_RECORD_SEPARATOR)).alias("file_end"),
    )

    split_window = Window.partitionBy("archive", "split").orderBy("order")
    start = col("bytes_before") + F.sum("size").over(split_window) - col("size")
    candidates = fragment_sizes.join(splits, ["archive", "split"]).withColumns(
        {
            "number": col("count_before") + row_number().over(split_window),
            "offset": greatest(start - len(_MAGIC), lit(0)),
            "successor": start + col("claimed"),
            "next_offset": least(start + col("size") - len(_MAGIC), "file_end"),
        }
    )
    is_run_end = (
        ~col("successor").eqNullSafe(col("next_offset"))
        | lead("order").over(split_window).isNull()
    )
    run_end = when(
        col("ends_run"),
        struct(col("number").alias("run"), col("successor").alias("exit")),
    )
    reverse_window = Window.partitionBy("archive", "split").orderBy(desc("order"))
    candidates = candidates.withColumn("ends_run", is_run_end).withColumn(
        "end", last(run_end, True).over(reverse_window)
    )
    columns = [
        "file",
        "archive",
        "digest",
        "number",
        "offset",
        "successor",
        "next_offset",
        "file_end",
        "end.*",
    ]
    return store(candidates.select(*columns), "warc-candidates")


def _filter_reachable_records(candidates: DataFrame, strict: bool) -> DataFrame:
    """Keep the candidates reachable from the start of their file, adding their final fragment's ``last_number``."""
    offset_keys = ["archive", "offset"]
    entry_offsets = candidates.select(
        "archive", explode(array(lit(0), "exit")).alias("offset")
    ).distinct()
    nodes = candidates.join(entry_offsets, offset_keys).selectExpr(
        *offset_keys, "run", "exit AS jump", "offset = 0 AS reached"
    )
    nodes = store(nodes, "warc-chain")
    max_chain_length = (
        nodes.groupBy("archive").count().agg(F.max("count")).first()[0] or 1
    )
    for _ in range((max_chain_length - 1).bit_length()):
        jump_targets = nodes.where("reached").selectExpr(
            "archive", "jump AS offset", "true AS landed"
        )
        next_jumps = nodes.selectExpr(
            "archive", "offset AS jump", "jump AS double_jump"
        )
        nodes = nodes.join(next_jumps, ["archive", "jump"], "left").join(
            jump_targets, offset_keys, "left"
        )
        nodes = nodes.selectExpr(
            *offset_keys,
            "run",
            "double_jump AS jump",
            "reached OR landed IS NOT NULL AS reached",
        )
        nodes = store(nodes, "warc-chain")

    reachable_runs = nodes.where("reached").selectExpr(
        "archive", "run", "offset AS entry"
    )
    boundaries = candidates.selectExpr(
        "archive", "next_offset AS successor", "number AS last_number"
    )
    records = candidates.join(reachable_runs, ["archive", "run"]).where(
        "offset >= entry"
    )
    records = store(
        records.join(boundaries, ["archive", "successor"], "left"), "warc-records"
    )
    if strict and (
        first_invalid := records.where("last_number IS NULL")
        .agg(F.min(struct("file", "offset")))
        .first()[0]
    ):
        raise ValueError(
            f"{first_invalid['file']} has no complete record at byte {first_invalid['offset']}."
        )
    return records.where("last_number IS NOT NULL")


def _parse_records(records: DataFrame) -> DataFrame:
    def extract_body(message_col: str, header_col: str, length: Column) -> Column:
        return substring(
            col(message_col).cast("binary"),
            octet_length(header_col) + len(BLANK_LINE) + 1,
            length,
        )

    header = col("header")
    is_http = lower(get_header_field(header, "Content-Type")).startswith(
        "application/http"
    )
    records = (
        records.withColumn("header", _extract_header(col("value")))
        .withColumn("block", extract_body("value", "header", _content_length(header)))
        .withColumn("http_header", when(is_http, _extract_header(col("block"))))
    )
    return records.select(
        "file",
        get_header_field(header, "WARC-Type").alias("record_type"),
        get_header_field(header, "WARC-Record-ID").alias("record_id"),
        get_header_field(header, "WARC-Target-URI").alias("url"),
        get_header_field(header, "WARC-Refers-To").alias("refers_to"),
        regexp_replace(header, r"\A(WARC/1\.)?", _MAGIC).alias("header"),
        make_valid_utf8("http_header").alias("http_header"),
        coalesce(
            extract_body("block", "http_header", F.length("block")), "block"
        ).alias("payload"),
    )
