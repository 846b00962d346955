"""Test split-based file reads against whole-file reads, and loading files by path."""

import pytest
from pyspark.sql.functions import count_distinct

from panelwright.plans.files import (
    load_manifest_paths,
    melt_export_folder,
    melt_large_export,
)
from panelwright.session import session_settings, create_small_dataframe
from panelwright.sources import large_files
from panelwright.sources.exports import melt_sheets, read_sheets
from panelwright.sources.large_files import read_encoded_csv, scan_lines
from panelwright.sources.listed_files import list_files
from tests.odd_files import EXPORTS
from tests.support import (
    EXPORT_FILES_SCHEMA,
    assert_rows_equal,
    month,
    physical_plan,
    read_records,
)


@pytest.fixture
def small_splits(spark, monkeypatch):
    """Use 300-byte input splits while scanning lines. Later steps keep the usual partition sizes."""
    original_raw_lines = large_files._raw_lines
    settings = {
        "spark.sql.files.maxPartitionBytes": "300",
        "spark.sql.files.maxPartitionNum": "8",
    }

    def read_with_small_splits(*args):
        with session_settings(spark, settings):
            return original_raw_lines(*args)

    monkeypatch.setattr(large_files, "_raw_lines", read_with_small_splits)


def test_line_numbering_and_charset_detection_span_all_splits(
    spark, tmp_path, small_splits
):
    ascii_lines = [f"line {i}," + "x" * (i % 7 * 60) for i in range(40)]
    contents = {
        "late [1].csv": (
            "cp949",
            "\r\n\r\n".join([*ascii_lines, "똠"]).encode("cp949"),
        ),
        "marked.csv": ("utf-8", "\n".join([*ascii_lines, "똠\n"]).encode("utf-8-sig")),
        "mixed.csv": (
            None,
            "\n".join(["똠", *ascii_lines[1:], ""]).encode() + "똠".encode("cp949"),
        ),
    }
    for name, (_, content) in contents.items():
        (tmp_path / name).write_bytes(content)
    numbered_lines = list(enumerate([*ascii_lines, "똠"], 1))
    expected = [
        (charset, line_no, charset and line)
        for charset, _ in contents.values()
        for line_no, line in numbered_lines
    ]
    assert_rows_equal(scan_lines(spark, str(tmp_path)).drop("file"), expected)
    assert (
        large_files._raw_lines(spark, str(tmp_path / "late [1].csv"))
        .agg(count_distinct("split"))
        .first()[0]
        > 20
    )


def test_split_melt_matches_whole_file_melt_for_every_layout(
    spark, tiny_tables, tmp_path, small_splits, capsys
):
    sample_by_dataset = {
        row["dataset"]: tuple(row.values())
        for row in read_records(tiny_tables, "export_files")
    }
    exports = [
        (i, *row[1:]) for i, row in enumerate([*EXPORTS, *sample_by_dataset.values()])
    ]
    (tmp_path / "in").mkdir()
    for file_id, area_id, dataset, _, _, content in exports:
        (tmp_path / "in" / f"{area_id}.{file_id}.{dataset}.csv").write_bytes(
            content or b""
        )
    (tmp_path / "in" / "x.y.loans.csv").write_text("계정항목별,2020.01\n기업대출,1")
    cells = melt_export_folder(spark, str(tmp_path / "in"), tmp_path)
    assert "Exchange hashpartitioning" not in physical_plan(cells, capsys)
    assert_rows_equal(
        cells,
        melt_sheets(
            read_sheets(create_small_dataframe(spark, exports, EXPORT_FILES_SCHEMA))
        ),
        tolerance=0,
    )
    rejected = "".join(
        part_file.read_text()
        for part_file in tmp_path.glob("melt_export_folder/rejected_files/part-*")
    )
    assert "misnamed" in rejected and "unreadable" in rejected


def test_yearly_export_parses_years_and_measures_from_headers(
    spark, tmp_path, small_splits
):
    labels = "area_id,sheet_row_id,level1,level2,level3,unit_name"
    lines = ["제목, 2020", f"{labels},2021 p),비고,1999", f"{labels},금액,, 지수 "]
    lines += [f'7,{i}," 정보,""통신"" ",,똠,원,{i}.5,note,-' for i in range(1, 31)] + [
        "x, 31 "
    ]
    (tmp_path / "sheet.csv").write_bytes("\n".join(lines).encode("cp949"))
    rows = [
        ((i, i, 7, "정보,통신", None, "똠", "원"), i + 0.5) for i in range(1, 31)
    ] + [((31, 31, *[None] * 5), None)]
    expected = [
        ("cp949", *row, *cell)
        for row, value in rows
        for cell in ((2021, "금액", value), (1999, "지수", None))
    ]
    assert_rows_equal(melt_large_export(spark, str(tmp_path / "sheet.csv")), expected)


def test_empty_file_yields_no_cells(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    assert not melt_large_export(spark, str(tmp_path)).collect()


def test_read_encoded_csv_parses_cp949_header_and_rejects_mismatched_headers(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_bytes(
        '산업 ,2020.01,2020.01\r\n"똠,방",1\r\n,2,3,4\r\n'.encode("cp949")
    )
    df = read_encoded_csv(spark, str(tmp_path))
    assert df.columns == ["산업", "2020.01", "2020.01.1"]
    assert_rows_equal(df, [("똠,방", "1", None), (None, "2", "3")])
    (tmp_path / "b.csv").write_text("another header")
    with pytest.raises(ValueError, match="one common header"):
        read_encoded_csv(spark, str(tmp_path))


def test_manifest_loads_only_listed_paths_without_glob_expansion(spark, tmp_path):
    contents = {
        "a [1]/깊은 폴더/100%20 {x}.CSV": ",값\n2020.01,1.5\n2020.01,-\n\n주: 똠\n".encode(
            "cp949"
        ),
        "a 1/깊은 폴더/100  x.CSV": b",decoy",
        "_hidden*.csv": "day, 값 \r\n2020.2/4,2".encode("utf-8-sig"),
        "none.csv": b"",
        "head.csv": "day,값".encode(),
        "wide.csv": "day,값".encode("utf-16"),
        "book.xlsx": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    entries = [
        ("rate", f"file://{tmp_path}/_hidden*.csv", "day", "replaced"),
        ("rate", "a [1]/깊은 폴더/100%20 {x}.CSV", "", "loaded"),
        ("gdp", f"{tmp_path}/_hidden*.csv", "day", "loaded"),
        ("gdp", "*.csv", "day", "missing_file"),
        ("gdp", "", "day", "missing_file"),
        ("gdp", "a [1]", "day", "missing_file"),
        ("gdp", "none.csv/below.csv", "day", "missing_file"),
        ("gdp", "none.csv", "day", "empty"),
        ("gdp", "head.csv", "day", "empty"),
        ("gdp", "head.csv", "month", "missing_column"),
        ("gdp", "wide.csv", "day", "unreadable"),
        ("gdp", "book.xlsx", "day", "unsupported"),
    ]
    lines = [
        f"{entry_id},7,{series},{path},{date_col},값"
        for entry_id, (series, path, date_col, _) in enumerate(entries)
    ]
    (tmp_path / "list.csv").write_text(
        "\n".join(["entry_id,area_id,series_name,path,date_col,data_col", *lines])
    )
    points_by_entry = {
        1: [(1, month(0), 1.5), (2, month(0), None), (3, None, None)],
        2: [(1, month(3), 2.0)],
    }
    expected = [
        (entry_id, 7, series, status, *point)
        for entry_id, (series, _, _, status) in enumerate(entries)
        for point in points_by_entry.get(entry_id, [(0, None, None)])
    ]
    assert_rows_equal(
        load_manifest_paths(spark, str(tmp_path / "list.csv"), tmp_path), expected
    )
    assert (
        spark.read.csv(
            str(tmp_path / "load_manifest_paths/skipped_entries"), header=True
        ).count()
        == 10
    )


def test_list_files_raises_on_missing_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no folder"):
        list_files(spark, str(tmp_path / "absent"))


def test_small_files_are_compacted_into_few_partitions(spark, tmp_path):
    for i in range(400):
        (tmp_path / f"{i}.csv").write_text(f"{i}\n")
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "2"}):
        lines = large_files._raw_lines(spark, tmp_path)
    assert len(lines.inputFiles()) <= 3
    assert sorted(int(row.content) for row in lines.collect()) == list(range(400))
