"""Tests for file sources, CSV I/O, stored tables and the shared directory. Malformed inputs are synthetic."""

import csv
import itertools
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import transform, unhex

from panelwright.indicators.extractor import parse_shared_sheets
from panelwright.indicators.investment import CapitalFormation, LoanRate
from panelwright.session import materialize, get_shared_dir, create_small_dataframe
from panelwright.sources.csv_files import read_csv, read_panel_csv, write_csv
from panelwright.sources.delimited import (
    LENIENT_CHARSET_SETTINGS,
    cell_at,
    split_raw_cells,
    decode_lines,
)
from panelwright.sources.downloads import (
    read_export_folders,
    read_named_exports,
    read_series_folders,
)
from panelwright.sources.manifest import load_manifest, explode_loaded_series
from panelwright.sources.outputs import JobOutput
from panelwright.sources.stored_table import StoredTable
from panelwright.sources.tables import read_table
from tests import plain_exports
from tests.odd_tables import SCHEMAS
from tests.support import (
    EXPORT_FILES_SCHEMA,
    assert_rows_equal,
    make_export_file_row,
    month,
)


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(1, max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_cell_splitting_matches_csv_module(spark):
    lines = generate_all_strings('a", ', 6) + ['"' + 'long, ""remark"" ' * 5000]
    cells = transform(
        split_raw_cells("line"),
        lambda _, position: cell_at(split_raw_cells("line"), position),
    )
    actual = (
        create_small_dataframe(spark, zip(lines), "line string").select(cells).collect()
    )
    assert [row[0] for row in actual] == [next(csv.reader([line])) for line in lines]


def test_keeps_only_lines_containing_label_regardless_of_quoting(spark):
    lines = [
        "계정항목별,2019",
        "farming,1",
        '"soft"ware,2',
        '" so""ftware",3',
        "other software,4",
        "mining,5",
    ]
    files_df = create_small_dataframe(
        spark,
        [make_export_file_row(1, "capital", "\n".join(lines))],
        EXPORT_FILES_SCHEMA,
    )
    extractor = CapitalFormation(account="software")
    [sheets_df] = parse_shared_sheets(files_df, [extractor])
    assert sheets_df.first()["body"] == lines[2:5]
    assert_rows_equal(
        extractor.series(sheets_df), [(1, 1, 2019, 2.0), (1, 1, 2019, 3.0)]
    )


def test_charset_detection_matches_python_for_two_byte_files(spark):
    files_df = spark.range(0x8000, 0x10000).withColumn("file_bytes", unhex(F.hex("id")))
    actual_df = decode_lines(files_df).select("id", "charset")
    assert_rows_equal(
        actual_df,
        [
            (code, plain_exports.decode(code.to_bytes(2))[0])
            for code in range(0x8000, 0x10000)
        ],
    )
    assert {spark.conf.get(name) for name in LENIENT_CHARSET_SETTINGS} == {"false"}


def test_reads_export_folders_in_utf8_and_cp949(spark, tmp_path):
    content = "계정항목별,2020.01\n기업대출 (연리%),3.5\n똠,1\n"
    encodings = {
        "7/loans/a.csv": "utf-8-sig",
        "8/loans/대출 (1)+%.csv": "cp949",
        "8/gdp/c.csv": "utf-8",
    }
    for name, encoding in encodings.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes(content.encode(encoding))
    rates_df = LoanRate(origin=("area_id", "file_name")).extract(
        read_export_folders(spark, str(tmp_path))
    )
    assert_rows_equal(
        rates_df, [(7, "a.csv", month(0), 3.5), (8, "대출 (1)+%.csv", month(0), 3.5)]
    )


def test_manifest_loads_series_from_folders(spark, tmp_path):
    (tmp_path / "7").mkdir()
    (tmp_path / "7" / "rates.csv").write_text("date,rate\n2020-01-01,3.5\n")
    manifest_df = create_small_dataframe(
        spark,
        [(1, 7, "loan_rate", "rates.csv", "date", "rate")],
        SCHEMAS["load_manifest"],
    )
    entries_df = load_manifest(manifest_df, read_series_folders(spark, str(tmp_path)))
    assert_rows_equal(
        explode_loaded_series(entries_df), [(7, "loan_rate", month(0), 3.5)]
    )


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    texts = generate_all_strings('가",\\ \n\r#', 4)
    texts += [
        "\0",
        "a\0b",
        "\N{BYTE ORDER MARK}x",
        "\t",
        "null",
        "\x85\x1a",
        "x" * 100_000,
    ]
    df = create_small_dataframe(
        spark,
        [(text, i, text) for i, text in enumerate(texts)],
        "first string, id long, last string",
    )
    for _ in range(2):
        write_csv(df, str(tmp_path / "texts"))
    assert_rows_equal(read_csv(spark, str(tmp_path / "texts"), df.schema), df)


def test_reads_csv_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "sheet.csv").write_bytes(
        '"id",label\r\n1,"가, ""나"""\r\n2,\r\n'.encode("utf-8-sig")
    )
    assert_rows_equal(
        read_csv(spark, str(tmp_path), "id long, label string"),
        [(1, '가, "나"'), (2, None)],
    )


def test_reads_panel_csv_with_unnamed_date_column(spark, tmp_path):
    (tmp_path / "panel.csv").write_bytes(
        ", gdp.real \n2020-01-01,1.5\n2020.02,-\n".encode("utf-8-sig")
    )
    panel_df = read_panel_csv(spark, str(tmp_path), keys=())
    assert panel_df.columns == ["month_start", "gdp.real"]
    assert_rows_equal(panel_df, [(month(0), 1.5), (month(1), None)])


def test_snapshot_rejects_unknown_file_format(spark, tmp_path):
    with pytest.raises(ValueError, match="xlsx"):
        JobOutput(spark, "job", tmp_path).snapshot("stage", spark.range(1), "xlsx")


def test_upserts_are_idempotent_and_reads_start_at_latest_full_snapshot(
    spark, tmp_path
):
    table = StoredTable(
        spark, str(tmp_path / "table"), "id int, name string", ["id"], full_copy_every=3
    )
    assert table.read().isEmpty() and table.next_version() == 0
    upserts = [
        {1: "a", 2: "a"},
        {8: "failed"},
        {},
        {9: "failed"},
        {2: "b"},
        {3: "c"},
        {3: "c"},
        {1: "d"},
    ]
    for version, changes in zip([0, 1, 1, 2, 2, 3, 3, 4], upserts):
        table.upsert(
            create_small_dataframe(spark, changes.items(), table.schema), version
        )
    assert_rows_equal(table.read(), [(1, "d"), (2, "b"), (3, "c")])
    assert_rows_equal(
        table.read(
            before=3, matching=create_small_dataframe(spark, [(2,), (3,)], "id int")
        ),
        [(2, "b")],
    )
    for stale_file in (tmp_path / "table" / "version=0").rglob("*.parquet"):
        stale_file.write_bytes(b"expired")
    assert table.read().count() == 3 and table.next_version() == 5
    assert {file.split("/")[-3] for file in table.read().inputFiles()} == {
        "version=3",
        "version=4",
    }
    with pytest.raises(ValueError, match="no version 5"):
        table.upsert(table.read(), 6)


def test_single_key_lookup_reads_one_bucket(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id long", ["id"])
    table.upsert(spark.range(500), 0)
    matched_df = table.read(matching=create_small_dataframe(spark, [(7,)], "id int"))
    assert (
        len(table.read().inputFiles()) == table.buckets
        and len(matched_df.inputFiles()) == 1
    )
    assert_rows_equal(matched_df, [(7,)])


def test_read_named_exports_parses_file_names_and_keeps_empty_files(spark, tmp_path):
    for name, content in {
        "7.1.wage_a.csv": b"x",
        "-8.2.loans.csv": b"",
        "read me 100%.txt": b"x",
    }.items():
        (tmp_path / name).write_bytes(content)
    files_df, misnamed_df = read_named_exports(spark, str(tmp_path))
    assert_rows_equal(
        files_df["area_id", "file_id", "dataset", "file_bytes"],
        [(7, 1, "wage_a", b"x"), (-8, 2, "loans", b"")],
    )
    assert_rows_equal(misnamed_df, [("read me 100%.txt",)])


def test_checkpoints_use_configured_directory(spark):
    assert materialize(spark.range(3)).count() == 3
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert get_shared_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
