"""Write web pages to WARC 1.1 archives with payload deduplication, and audit the resulting archives."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    when,
)

from panelwright.llm.tables import materialize_lookup_table, store
from panelwright.llm.warc_reader import BLANK_LINE, get_header_field

_PAGE_ID_FIELD = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    path: str,
    min_dedup_bytes: int = 100,
    written_at: datetime | None = None,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to the new directory ``path``, one archive per task.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Among identical payloads of at least
    ``min_dedup_bytes``, the smallest ``page_id`` is written as a response and the others as revisits of it. All other
    rows, including those with a null id, are responses. Duplicate rows produce duplicate records. A null URL is written
    as ``about:blank``, and line breaks in URLs are percent-encoded. Deduplication aggregates digests, never payloads.
    """
    page_id = col("page_id")
    payload = col("payload")
    pages = pages.select("page_id", "url", coalesce("html", lit("")).alias("payload"))
    pages = pages.withColumn("digest", sha2(payload, 256))
    by_digest = pages.where(octet_length(payload) >= min_dedup_bytes).groupBy("digest")
    duplicate_digests = by_digest.agg(
        F.min(page_id).alias("original"), F.max(page_id).alias("last")
    ).where("original < last")
    pages = pages.join(
        materialize_lookup_table(duplicate_digests.drop("last"), "shared-payloads"),
        "digest",
        "left",
    )

    is_revisit = coalesce(page_id > col("original"), lit(False))
    http_headers = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length(payload),
    }
    pages = pages.withColumn(
        "block",
        _format_message(
            "HTTP/1.1 200 OK", http_headers, when(is_revisit, "").otherwise(payload)
        ),
    )
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    warc_headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": lit(
            f"{(written_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("original"))),
        _PAGE_ID_FIELD: page_id,
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length("block"),
    }
    pages.select(_format_message("WARC/1.1", warc_headers, col("block"))).write.text(
        path, compression="none", lineSep=BLANK_LINE
    )


def _format_message(
    start_line: str, headers: dict[str, Column], body: Column
) -> Column:
    """Format a message as its start line, non-null headers, a blank line and the body."""
    header_lines = [
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    return concat(
        concat_ws("\r\n", lit(start_line), *header_lines), lit(BLANK_LINE), body
    )


def _record_id(page_id: Column) -> Column:
    """Derive a name-based UUID from the page id and digest, so a revisit can reference its response without a lookup."""
    md5_hex = md5(concat_ws(":", page_id, "digest"))
    return regexp_replace(
        md5_hex, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def describe_payloads(records: DataFrame) -> DataFrame:
    """Return the page id, payload size and payload SHA-256 of each response and revisit from ``read_archives``.

    Size and digest are computed from the archived bytes, not copied from headers. A revisit takes both from the
    response it references, whose page id is ``refers_to``; all three are null if that response is not in ``records``.
    """
    payload_stats = records.where(
        col("record_type").isin("response", "revisit")
    ).select(
        get_header_field(col("header"), _PAGE_ID_FIELD)
        .try_cast("long")
        .alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "record_id",
        col("refers_to").alias("response_id"),
    )
    payload_stats = store(payload_stats, "warc-payloads")
    responses = payload_stats.where(col("record_type") == "response")
    payload_cols = ["payload_bytes", "payload_digest"]
    response_lookup = responses.selectExpr(
        "record_id AS response_id", "page_id AS refers_to", *payload_cols
    ).distinct()
    revisits = (
        payload_stats.where(col("record_type") == "revisit")
        .drop(*payload_cols)
        .join(response_lookup, "response_id", "left")
    )
    resolved_records = responses.unionByName(revisits, allowMissingColumns=True)
    return resolved_records.select("page_id", *payload_cols, "record_type", "refers_to")
