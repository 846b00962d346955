"""WARC round-trip tests, including payloads that look like records. The corrupt archives are synthetic."""

import gzip
import hashlib
import re

import pytest

from panelwright.llm.warc import describe_payloads, write_archives
from panelwright.llm.warc_reader import index_archives, read_archives
from panelwright.session import session_settings, create_small_dataframe
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows_equal


def record(block: bytes, length: int | None = None) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d" % (
        len(block) if length is None else length
    )
    return header + b"\r\n\r\n" + block + b"\r\n\r\n"


def scan_record_ranges(archive: bytes) -> list[tuple[int, int]]:
    """Scan the archive sequentially and return the offset and length of each record."""
    offset, ranges = 0, []
    while offset < len(archive):
        header = archive[offset : archive.index(b"\r\n\r\n", offset)]
        length = (
            len(header) + int(re.search(rb"(?i)\ncontent-length: (\d+)", header)[1]) + 8
        )
        assert header.startswith(b"WARC/1.") and archive[: offset + length].endswith(
            b"\r\n\r\n"
        )
        ranges.append((offset, length))
        offset += length
    return ranges


def reference_payloads(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, rows = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100 and page_id is not None
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        rows.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    return rows


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    nested_records = "<pre>\r\n\r\n" + (record(b"one") + record(b"two")).decode()
    htmls = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        "é" * 50,
        nested_records,
        nested_records,
        "\r\n\r\n",
        "long " * 400_000,
    ]
    urls = [
        None,
        "http://a.org/WARC/1.1\r\nContent-Length: 3\r\n\r\n",
        "http://a.org/é",
    ]
    pages = [(5 - i, urls[i % 3], html) for i, html in enumerate(htmls)]
    pages += [pages[5], pages[6], (None, None, nested_records)]
    pages_df = with_clashing_columns(
        create_small_dataframe(spark, pages, "page_id long, url string, html string")
    )
    write_archives(pages_df.coalesce(2), f"{tmp_path}/warc")
    assert_rows_equal(
        describe_payloads(read_archives(spark, f"{tmp_path}/warc")),
        reference_payloads(pages),
    )
    archives = [path.read_bytes() for path in tmp_path.glob("warc/part-*")]
    assert sum(len(scan_record_ranges(archive)) for archive in archives) == len(pages)
    assert b"".join(archives).count(("é" * 50).encode()) == 2


@pytest.mark.parametrize("split_bytes", [101, 10**6])
def test_reads_only_records_reachable_from_start_of_file(spark, tmp_path, split_bytes):
    plain_block = bytes(range(256))
    blocks = [
        plain_block,
        b"",
        b"\r\n\r\n" + record(plain_block) + record(b"a chain of two"),
        b"\n" + record(b"claims the true next record as its successor")[:-4],
        b"\n" + record(b"claims too much", 10**9),
        b"\nWARC/1.WARC/1.\nWARC/1.\nWARC/1.",
        plain_block,
        b"ends with the magic\nWARC/1.",
    ]
    archive = b"".join(map(record, blocks))
    (tmp_path / "a.warc").write_bytes(archive)
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block)) for block in blocks)
    )
    (tmp_path / "empty.warc").touch()
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        index_df = index_archives(spark, str(tmp_path))
        records_df = read_archives(spark, str(tmp_path))
    assert_rows_equal(
        index_df.select("offset", "length"), scan_record_ranges(archive) * 2
    )
    assert_rows_equal(
        records_df.select("record_type", "payload"),
        [("resource", block) for block in blocks] * 2,
    )


def test_corrupt_archive_raises_if_strict_and_is_partially_read_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc").write_bytes((record(b"whole") + record(b"cut short"))[:-7])
    (tmp_path / "other.warc").write_bytes(b"no archive\n" + record(b"unreachable"))
    with pytest.raises(
        ValueError,
        match=f"cut.warc has no complete record at byte {len(record(b'whole'))}",
    ):
        read_archives(spark, str(tmp_path))
    assert_rows_equal(
        read_archives(spark, str(tmp_path), strict=False).select("payload"),
        [(b"whole",)],
    )
