"""Boilerplate removal: drop lines that appear on too large a fraction of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from panelwright.functions.columns import ColumnOrName, as_column, bind_once
from panelwright.llm.tables import materialize_lookup_table, store

MAX_RATIO = 0.02
STANDARD_ERRORS = 3.0

_PADDING_CHARS = " \t\r"


def remove_boilerplate(
    docs: DataFrame,
    site: ColumnOrName = "source",
    max_ratio: float = MAX_RATIO,
    standard_errors: float = STANDARD_ERRORS,
    with_counts: bool = True,
) -> DataFrame:
    """Drop lines that also appear on significantly more than ``max_ratio`` of the same site's other pages.

    The observed ratio must exceed ``max_ratio`` by more than ``standard_errors`` standard errors, so the same rule
    applies to sites of any size. Pages with the same set of lines are deduplicated before counting, so copies of an
    article do not turn it into boilerplate.

    Returns all rows and columns of ``docs`` with ``text`` cleaned, regardless of its length. ``with_counts`` adds
    ``n_lines`` and ``n_dropped``, overwriting existing columns with those names. Lines are split on LF and compared
    after trimming spaces, tabs and CR. A line is counted once per page, and blank lines are never dropped. A row counts
    as a page if it has a non-blank line, even if its id is null. Rows with a null site are grouped as one site. Null
    text stays null, and empty input produces empty output.

    Only hashes are counted, using map-side aggregation, and pages are never collected per site, so site size is not
    limited.
    """
    site_key = xxhash64(as_column(site))
    page_keys = ["number", "content"]
    pages = docs.select(
        struct("*"), site_key, xxhash64("doc_id"), xxhash64(site_key, "text")
    )
    pages = pages.toDF("row", "site", *page_keys)
    lines = split(col("row.text"), "\n")
    line_hashes = transform(lines, _hash_line)

    unique_pages = pages.select(
        "site", sort_array(array_distinct(array_compact(line_hashes))).alias("lines")
    ).distinct()
    unique_pages = store(unique_pages, "page-contents").where(size("lines") > 0)
    site_totals = materialize_lookup_table(
        unique_pages.groupBy("site").agg((count("*") - 1).alias("others")), "site-pages"
    )
    line_counts = (
        unique_pages.select("site", explode("lines").alias("line"))
        .groupBy("site", "line")
        .count()
    )
    variance = max_ratio * (1 - max_ratio)
    ratio = try_divide(col("count") - 1, "others")
    std_error = sqrt(try_divide(lit(variance), "others"))
    boilerplate = (
        line_counts.where("count > 1")
        .join(site_totals, "site")
        .where(ratio > max_ratio + standard_errors * std_error)
    )
    drop_positions = (
        pages.select("site", *page_keys, posexplode(line_hashes).alias("place", "line"))
        .join(
            materialize_lookup_table(boilerplate.select("site", "line"), "boilerplate"),
            ["site", "line"],
            "left_semi",
        )
        .groupBy(*page_keys)
        .agg(collect_set("place").alias("unwanted"))
    )

    def filter_lines(all_lines: Column) -> Column:
        keep_positions = array_except(
            sequence(lit(0), array_size(all_lines) - 1), "unwanted"
        )
        kept_lines = coalesce(
            transform(keep_positions, lambda pos: get(all_lines, pos)), all_lines
        )
        return struct(kept_lines.alias("kept"), array_size(all_lines).alias("count"))

    cleaned = pages.join(drop_positions.hint("shuffle_hash"), page_keys, "left").select(
        "row", bind_once(lines, filter_lines).alias("lines")
    )
    row = col("row").withField("text", array_join("lines.kept", "\n"))
    if with_counts:
        n_dropped = col("lines.count") - array_size("lines.kept")
        row = row.withField("n_lines", zeroifnull("lines.count")).withField(
            "n_dropped", zeroifnull(n_dropped)
        )
    return cleaned.select(row.alias("row")).select("row.*")


def _hash_line(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    trimmed = btrim(line, lit(_PADDING_CHARS))
    return when(trimmed != "", xxhash64(trimmed))
