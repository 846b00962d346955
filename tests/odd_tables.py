"""Small edge-case tables with null and non-finite values, duplicates, ties, gaps and unmatched keys.

All data is synthetic, and the malformed labels are intentional.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from panelwright.plans.subjects import INVESTING
from tests import odd_files
from tests.support import EXPORT_FILES_SCHEMA, INF, NAN, month, write_table

PANEL_MEASURES = {
    "hiring_base": [
        "population",
        "unemployment_rate",
        "productivity_index",
        "growth_rate_qoq",
        "total_wage",
        "bsi",
    ],
    "project_base": [
        "bsi_composite",
        "gdp",
        "exchange_rate",
        "ccsi",
        "ict_production",
        "corporate_loan_rate",
    ],
    "investing_base": [*INVESTING.features, INVESTING.target],
}

SCHEMAS = {
    "export_files": EXPORT_FILES_SCHEMA,
    "series_files": "upload_id long, area_id long, file_name string, file_bytes binary",
    "load_manifest": (
        "entry_id long, area_id long, series_name string, file_name string, date_col string, data_col string"
    ),
    "annual_sheet": (
        "sheet_row_id long, area_id long, level1 string, level2 string, level3 string, unit_name string, "
        "footnote string, y1995 string, y1996 string, y2024 string"
    ),
    "staged_cells": (
        "cell_id long, area_id long, dataset string, category string, period_label string, measure_name string, "
        "unit_name string, cell_text string"
    ),
    "series_catalog": "series_id long, area_id long, series_name string, frequency string, is_flow boolean",
    **dict.fromkeys(
        ["observations", "seasonal_observations"],
        "obs_id long, series_id long, obs_date date, obs_value double, received_at timestamp_ntz",
    ),
    "prediction_log": (
        "prediction_id long, run_id long, fold int, actual_tier string, predicted_tier string, "
        "p_s double, p_a double, p_b double, p_c double, actual_value double, predicted_value double"
    ),
    "orders": "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate timestamp_ntz",
    "customer": "c_custkey long, c_nationkey int",
    **{
        panel: "area_id long, month_start date, "
        + ", ".join(f"{name} double" for name in measures)
        for panel, measures in PANEL_MEASURES.items()
    },
}

CELL_VALUES = [
    None,
    "",
    "-",
    "NaN",
    "inf",
    "1,234",
    "12.3f",
    "1e999",
    "٣",
    " 1.2E+03\t",
    "-.5",
    "7.",
    "+2",
    "3\n",
    "0",
]
UNITS = [None, "원", "천원", "천원 "]
PERIODS = [
    None,
    "",
    "2025",
    "1899",
    "2025 p)",
    "2025.1",
    " 2025.01 p) ",
    "2025.01  p)",
    "2025.01 p) p)",
    "2025.10",
    "2025.13",
    "2025.01.1",
    "2025.01.12 p)",
    "2025.1 월",
    "2025.1월",
    "2025 월",
    "2025.2/4",
    "2025.5/4",
    "2024-02-29",
    "2025-02-30",
]


def _make_observation_rows(rng: random.Random) -> list[tuple]:
    noisy_points = [
        (month(n, 2015) + timedelta(n % 28), 50 + rng.gauss(0, 5))
        for n in range(130)
        if n % 7
    ]
    points_by_series = {
        1: noisy_points
        + [
            (day, rng.choice([None, NAN, INF, 0.0, -3.0]))
            for day, _ in noisy_points[::5]
        ],
        2: [(None, 1.0), (month(0), None), (month(1), NAN)],
        3: [
            (date(1994, 12, 31), 9.0),
            (date(1995, 3, 1), 1.0),
            (date(1995, 6, 30), 4.0),
            (date(2026, 1, 1), 99.0),
        ],
        4: [(date(1990, 1, 1), 1.0), (date(1993, 12, 31), 37.0)],
        5: [(month(n, 2024), rng.random()) for n in range(24)],
        6: [(month(n - 1, 2024), rng.random()) for n in range(25)],
        7: [(month(n), 0.1) for n in range(40)],
        8: [(date(2025, 12, 31), 5.0)],
        9: [(month(-n, 2025), 1.5**n) for n in range(30)],
        10: [(month(n), 1e5 if n == 2 else n / 7) for n in range(20)],
        11: [(None, 2.0)],
        12: [(month(10, 2025), 1.0), (month(11, 2025), 3.0), (month(11, 2025), 4.0)],
    }
    arrival_times = [datetime(2025, 1, 1)] * 5 + [
        datetime(2026, 2, 28, 23, 59),
        datetime(2026, 3, 1),
    ]
    rows = [
        (series_id, day, value, rng.choice(arrival_times))
        for series_id, points in points_by_series.items()
        for day, value in points
    ]
    rng.shuffle(rows)
    rows = [(obs_id, *row) for obs_id, row in enumerate(rows)]
    return rows + rows[::9] + rows[:1] * 20


def _make_prediction_rows(rng: random.Random) -> list[tuple]:
    def make_prediction(run_id: int, fold: int) -> tuple:
        tiers = rng.choices([*"SABC" * 4, None, "s", " A"], k=2)
        numeric_values = rng.choices(
            [0.0, -0.0, 0.25, 0.5, 1.0] * 8 + [None, NAN, INF], k=6
        )
        return run_id, fold, *tiers, *numeric_values

    rows = [
        make_prediction(run_id, fold)
        for run_id in (1, 2)
        for fold in (1, 2, 3)
        for _ in range(40 // fold**3)
    ]
    rows += [(3, 1, "S", "A", 1.0, 0.0, 0.0, 0.0, 0.1, 0.1)] * 3 + [
        (3, 2, "S", "S", 1.0, 0.0, 0.0, 0.0, 0.1, 0.2)
    ] * 3
    rows += [(4, 1, *[None] * 8)]
    return [(prediction_id, *row) for prediction_id, row in enumerate(rows)]


def _make_panel_rows(rng: random.Random, measures: list[str]) -> list[tuple]:
    def make_value(area_id: int, measure: str) -> float | None:
        if area_id == 4 or rng.random() < 0.04:
            return rng.choice([None, NAN, INF, -INF])
        return 0.1 if measure == "index_base" else rng.randrange(12) / 4

    months_by_area = {
        1: [month(n, 2017) for n in range(60) if n % 11],
        3: [month(n, 2021) for n in range(3)],
        4: [month(0)],
    }
    return [
        (area_id, month_start, *[make_value(area_id, measure) for measure in measures])
        for area_id, months in months_by_area.items()
        for month_start in months
    ]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    sectors = [
        None,
        "",
        ' "" ',
        "\N{IDEOGRAPHIC SPACE}정보통신업",
        '"정보통신업"',
        "전부문 합계",
        "광업",
        "광업",
        "a\\b",
    ]
    footnotes = [None, "", ' a, "b"\nc ', "x\r\ny\rz", '""', "\\", '\\"', "#1", "NaN"]
    categories = [
        None,
        "수출",
        ' "수출"',
        "반도체 제조용 기계\t",
        "전기기기 및 장치",
        '"컴퓨터사무용기계"',
    ]
    index_types = [None, "원지수 (2020=100)", " 계절조정지수 (2020=100)"]
    staged_column_values = (
        [1, 2],
        ["survey", "equipment", "SURVEY"],
        categories,
        PERIODS,
        index_types,
        UNITS,
        CELL_VALUES,
    )
    series_names = [
        "bsi_production",
        "bsi_export",
        "bsi_production",
        "loan_rate",
        "BSI_EXPORT",
        "bsi_domestic",
    ]
    series_types = [
        ("Y", True),
        ("Y", False),
        ("Q", None),
        ("Y", None),
        (None, False),
        ("y", False),
    ]
    prices = [10.0, 25.5, 0.0, -10.0, None, NAN]
    order_dates = [None, *[datetime(2020, m, 28, 23) for m in (1, 2, 5, 6, 11)]]
    return {
        "export_files": odd_files.EXPORTS,
        "series_files": odd_files.SERIES_FILES,
        "load_manifest": odd_files.MANIFEST,
        "annual_sheet": [
            (
                n,
                n // 3,
                *rng.choices(sectors, k=3),
                rng.choice(UNITS),
                rng.choice(footnotes),
                *rng.choices(CELL_VALUES, k=3),
            )
            for n in range(90)
        ],
        "staged_cells": [
            (n, *map(rng.choice, staged_column_values)) for n in range(1500)
        ],
        "series_catalog": [
            (n, n // 8, series_names[n % 6], *series_types[n % 6])
            for n in (*range(1, 11), 99)
        ],
        "observations": _make_observation_rows(rng),
        "prediction_log": _make_prediction_rows(rng),
        "orders": [
            (
                n,
                rng.choice([1, 2, 3, 4, 9, None]),
                rng.choice(prices),
                rng.choice(order_dates),
            )
            for n in range(40)
        ],
        "customer": [(1, 0), (2, 1), (3, 2), (4, None), (5, 3)],
        **{
            panel: _make_panel_rows(rng, measures)
            for panel, measures in PANEL_MEASURES.items()
        },
    }


def write_tables(spark, output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table in ``SCHEMAS``. Tables missing from ``rows_by_table`` are written empty."""
    for table_name, schema in SCHEMAS.items():
        write_table(
            spark, output_dir, table_name, rows_by_table.get(table_name, []), schema
        )
    return str(output_dir)
