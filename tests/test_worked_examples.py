"""Check jobs on small synthetic inputs against hand-computed results."""

from datetime import date, datetime

import pytest

from panelwright.operators.align import Calendar
from panelwright.plans import evaluation, panels, series, text_tables
from tests.odd_tables import PANEL_MEASURES, SCHEMAS
from tests.support import INF, NAN, assert_rows_equal, month, write_table


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_tables(**tables: list[tuple]) -> str:
        for name, rows in tables.items():
            write_table(spark, tmp_path, name, rows, SCHEMAS[name])
        return str(tmp_path)

    return write_tables


@pytest.fixture
def predictions(folder_of) -> str:
    label_pairs = ["SS", "SS", "SA", "AA", "AB", ("S", None), ("?", "C")]
    return folder_of(
        prediction_log=[
            (i, 1, 1, *pair, *[None] * 6) for i, pair in enumerate(label_pairs)
        ]
    )


def make_panel_row(
    panel: str, area_id: int, month_offset: int, **values: float
) -> tuple:
    return (
        area_id,
        month(month_offset),
        *[values.get(name, 1.0) for name in PANEL_MEASURES[panel]],
    )


def test_confusion_matrix(spark, predictions):
    counts = {
        "SS": 2,
        "SA": 1,
        "SB": 0,
        "AS": 0,
        "AA": 1,
        "AB": 1,
        "BS": 0,
        "BA": 0,
        "BB": 0,
    }
    assert_rows_equal(
        evaluation.confusion_matrix(spark, predictions),
        [(1, *pair, count) for pair, count in counts.items()],
    )


def test_classification_report(spark, predictions):
    expected = [
        ("S", 1.0, 2 / 3, 0.8, 3),
        ("A", 0.5, 0.5, 0.5, 2),
        ("B", 0.0, 0.0, 0.0, 0),
        ("macro", 0.5, 7 / 18, 13 / 30, 5),
        ("weighted", 0.8, 0.6, 0.68, 5),
    ]
    assert_rows_equal(
        evaluation.classification_report(spark, predictions),
        [(1, *row, 0.6) for row in expected],
    )


def test_missing_audit_and_joined_targets(spark, folder_of):
    targets = {0: 2.0, 1: NAN, 5: -INF, 6: None}
    data_dir = folder_of(
        hiring_base=[
            make_panel_row("hiring_base", 1, offset, growth_rate_qoq=value)
            for offset, value in targets.items()
        ],
        project_base=[make_panel_row("project_base", 1, 1, bsi_composite=3.0)],
        investing_base=[make_panel_row("investing_base", 2, 0, gdp_telecom=4.0)],
    )
    audit_df = panels.missing_audit(spark, data_dir)
    assert audit_df.count() == 6 + 6 + 10
    assert_rows_equal(
        audit_df.where("NOT is_complete"),
        [("hiring_base", 1, "growth_rate_qoq", 4, 1, 1, 1, False)],
    )
    expected = [
        (1, month(0), True, False, False, 2.0, None, None),
        (1, month(1), True, True, False, None, 3.0, None),
        (2, month(0), False, False, True, None, None, 4.0),
        (2, month(1), False, False, False, None, None, None),
    ]
    joined_df = panels.join_subject_panels(
        spark, data_dir, Calendar(month(0), month(6))
    )
    assert joined_df.count() == 2 * 7
    assert_rows_equal(joined_df.where("month_start < '2020-03-01'"), expected)


def test_sector_totals_fall_back_by_area(spark, folder_of):
    sheet_rows = [
        (1, 1, "서비스업", "정보통신업", None, "천원", None, "1.5", "-", None),
        (2, 1, "정보통신업", None, None, "원", None, "20", "3", "X"),
        (3, 1, "전부문", None, None, "원", None, "999", "999", "999"),
        (4, 2, "전부문 합계", None, None, "원", None, "7", "8", "9"),
        (5, 3, "제조업", None, None, "원", None, "1", "1", "1"),
    ]
    totals_df = text_tables.sheet_sector_totals(
        spark, folder_of(annual_sheet=sheet_rows)
    )
    expected = [
        (1, year, "sector", total, 2)
        for year, total in {1995: 1520.0, 1996: 3.0, 2024: 0.0}.items()
    ]
    expected += [
        (2, year, "fallback", total, 1)
        for year, total in {1995: 7.0, 1996: 8.0, 2024: 9.0}.items()
    ]
    assert_rows_equal(totals_df, expected)


def test_deduplication_keeps_first_reported_observation_per_month(spark, folder_of):
    early = datetime(2020, 2, 1)
    late = datetime(2020, 3, 1)
    observations = [
        (5, 1, date(2020, 1, 20), 1.0, early),
        (5, 1, date(2020, 1, 20), 1.0, early),
        (2, 1, date(2020, 1, 3), 2.0, late),
        (6, 1, date(2020, 1, 3), 3.0, early),
        (7, 1, date(2020, 2, 3), 4.0, late),
        (8, 1, None, 5.0, early),
    ]
    deduplicated_df = series.keep_first_per_month(
        spark, folder_of(observations=observations)
    )
    expected = [(month(0), 5, 1.0, 2), (month(1), 7, 4.0, 0)]
    assert_rows_equal(
        deduplicated_df.select("month_start", "obs_id", "obs_value", "dropped_count"),
        expected,
    )


def test_head_and_tail_do_not_duplicate_rows_of_short_series(spark, folder_of):
    observations = [(obs_id, 1, month(9 - obs_id), 0.0, None) for obs_id in range(6)]
    observations += [(obs_id, 2, month(0), 0.0, None) for obs_id in (7, 8, 9, 9)]
    head_tail_df = series.series_head_tail(
        spark, folder_of(observations=observations), count=2
    )
    expected = [
        (5, 1, 6),
        (4, 2, 5),
        (1, 5, 2),
        (0, 6, 1),
        (7, 1, 3),
        (8, 2, 2),
        (9, 3, 1),
    ]
    assert_rows_equal(head_tail_df.select("obs_id", "from_start", "from_end"), expected)
