"""Per-series NumPy and pandas reference implementations of the Spark alignment, backcast and panel jobs."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd

from tests import plain_exports as exports
from tests.plain_exports import means
from tests.support import month, read_records


def month_number(day: date) -> int:
    return day.year * 12 + day.month - 1


def monthly_series(points) -> dict[tuple, dict[int, float]]:
    """Average the finite values of (series key, day, value) points by series and month number."""
    valid_points = (
        (key, day, value)
        for key, day, value in points
        if day and value is not None and math.isfinite(value)
    )
    series = defaultdict(dict)
    for (key, month_num), mean in means(
        ((key, month_number(day)), value) for key, day, value in valid_points
    ).items():
        series[key][month_num] = mean
    return series


def spread(yearly_values: dict[int, float], divisor: float) -> dict[int, float]:
    month_nums = range(min(yearly_values), max(yearly_values) + 1)
    return dict(
        zip(
            month_nums,
            np.interp(month_nums, *zip(*sorted(yearly_values.items()))) / divisor,
        )
    )


def align_to_calendar(
    values: dict[int, float], first_year: int = 1995
) -> list[tuple[date, str, float | None]]:
    """Return (month, fill method, value) for every month through 2025.

    Gaps are linearly interpolated, and the edges are filled with the nearest observed value.
    """
    month_nums = range(first_year * 12, 2026 * 12)
    observed = sorted(item for item in values.items() if item[0] in month_nums)
    if not observed:
        return [(month(month_num, 0), "none", None) for month_num in month_nums]
    first, last = observed[0][0], observed[-1][0]
    methods = [
        (
            "leading"
            if n < first
            else (
                "carried" if n > last else "observed" if n in values else "interpolated"
            )
        )
        for n in month_nums
    ]
    return list(
        zip(
            [month(month_num, 0) for month_num in month_nums],
            methods,
            np.interp(month_nums, *zip(*observed)).tolist(),
        )
    )


def known_values(rows: list[tuple]) -> np.ndarray:
    return np.array(
        [value for _, method, value in rows if method not in ("leading", "none")]
    )


def initial_slope(history: np.ndarray) -> float:
    return float(np.diff(history[:4]).mean()) if len(history) > 1 else 0.0


def backcast_with_trend(rows: list[tuple]) -> list[tuple]:
    history = known_values(rows)
    num_leading = len(rows) - len(history)
    trend_rows = [
        (
            rows[i][0],
            "trend",
            float(history[0] - (num_leading - i) * initial_slope(history)),
        )
        for i in range(num_leading)
    ]
    return trend_rows + rows[num_leading:]


def autoregressive_backcast(history: np.ndarray, horizon: int) -> list[float] | None:
    """Backcast the ``horizon`` months before ``history``, oldest first, using an AR(1) model of its differences.

    Return None if the history is too short, its differences are constant or the fitted model is non-stationary.
    """
    diffs = np.diff(history[::-1])
    if len(history) <= 24 or np.ptp(diffs[:-1]) <= 1e-6:
        return None
    phi, intercept = np.polyfit(diffs[:-1], diffs[1:], 1)
    if abs(phi) >= 1:
        return None
    levels, diff = [float(history[0])], diffs[-1]
    for _ in range(horizon):
        diff = intercept + phi * diff
        levels.append(float(levels[-1] + diff))
    return levels[:0:-1]


def load_aligned_observations(folder: str) -> dict[int, list[tuple]]:
    """Deduplicate the observations and align each series, dropping series with no value in the calendar range."""
    deduplicated = {
        row["obs_id"]: row for row in read_records(folder, "observations")
    }.values()
    series = monthly_series(
        (row["series_id"], row["obs_date"], row["obs_value"]) for row in deduplicated
    )
    return {
        key: rows
        for key, values in series.items()
        if (rows := align_to_calendar(values))[0][1] != "none"
    }


def _align_without_backcast(series: dict, first_year: int = 1995) -> list[tuple]:
    return [
        (*key, day, *(("backcast", None) if method == "leading" else (method, value)))
        for key, values in series.items()
        for day, method, value in align_to_calendar(values, first_year)
    ]


def _extract_points(rows, name: str, day_at: int = 2, value_at: int = -1):
    for row in rows:
        day = row[day_at]
        yield (row[1], name), date(day, 1, 1) if isinstance(day, int) else day, row[
            value_at
        ]


def hiring_panel(folder: str) -> list[tuple]:
    base_rows = read_records(folder, "hiring_base")
    files = read_records(folder, "export_files")
    names = [
        "population",
        "unemployment_rate",
        "productivity_index",
        "growth_rate_qoq",
        "total_wage",
    ]
    series = monthly_series(
        ((row["area_id"], name), row["month_start"], row[name])
        for row in base_rows
        for name in names
    )
    series |= monthly_series(
        _extract_points(exports.survey_index_second(files), "bsi_composite")
    )
    capital = monthly_series(
        _extract_points(exports.capital_formation(files), "gfcf_ict_real")
    )
    series |= {key: spread(yearly_values, 12) for key, yearly_values in capital.items()}
    keys = {
        (row["area_id"], name)
        for row in base_rows
        for name in (*names, "bsi_composite", "gfcf_ict_real")
    }
    return _align_without_backcast({key: series[key] for key in keys})


def manifest_panel(folder: str) -> list[tuple]:
    entries = exports.manifest_entries(
        read_records(folder, "load_manifest"), read_records(folder, "series_files")
    )
    series = {
        (entry["area_id"], entry["series_name"]): monthly_series(
            (0, *point) for point in entry["points"]
        )[0]
        for entry in entries
        if entry["status"] == "loaded"
    }
    return _align_without_backcast(series, first_year=1985)


def investing_panel(folder: str) -> list[tuple]:
    files = read_records(folder, "export_files")
    yearly_series = monthly_series(
        [
            *_extract_points(exports.trade_totals(files), "ict_import", value_at=3),
            *_extract_points(exports.trade_totals(files), "ict_export"),
            *_extract_points(exports.exchange_rate_yearly(files), "exchange_rate"),
            *_extract_points(exports.capital_formation(files), "gfcf_real"),
            *_extract_points(
                exports.software_spending(files), "software_investment", day_at=3
            ),
        ]
    )
    equipment_points = [
        ((area_id, f"{domain}_{index_type}".replace(" (2020=100)", "")), day, value)
        for _, area_id, domain, day, index_type, value in exports.equipment_investment(
            files
        )
    ]
    loan_points = _extract_points(
        exports.loan_rate_monthly(files), "corporate_loan_rate"
    )
    series = monthly_series(
        [
            *loan_points,
            *_extract_points(exports.sector_gdp(files), "sector_gdp", day_at=4),
            *equipment_points,
        ]
    )
    series |= {
        key: spread(yearly_values, 1 if key[1] == "exchange_rate" else 12)
        for key, yearly_values in yearly_series.items()
    }
    return [
        (*key, day, value)
        for key in series
        for day, method, value in align_to_calendar(series[key])
        if method != "none"
    ]


def hiring_sources_panel(folder: str) -> list[tuple]:
    files = read_records(folder, "export_files")
    productivity = exports.productivity_quarterly(files)
    wages = [
        row for row in exports.wage_history(files) if row[2] > 0 and 1 <= row[3] <= 12
    ]
    series = monthly_series(
        [
            *_extract_points(
                [row for row in exports.working_age_population(files) if row[-1] != 0],
                "population",
            ),
            *_extract_points(exports.unemployment_monthly(files), "unemployment_rate"),
            *_extract_points(productivity, "productivity_index", value_at=3),
            *_extract_points(productivity, "change_qoq", value_at=4),
            *_extract_points(productivity, "growth_rate_qoq"),
            *[
                ((area_id, "total_wage"), date(year, month_of_year, 1), wage)
                for _, area_id, year, month_of_year, wage in wages
            ],
            *_extract_points(exports.survey_index_first(files), "bsi"),
        ]
    )
    panel = {key: align_to_calendar(values) for key, values in series.items()}
    return [
        (*key, *row)
        for key, rows in panel.items()
        if rows[0][1] != "none"
        for row in backcast_with_trend(rows)
    ]


def pandas_to_rows(pdf: pd.DataFrame) -> list[tuple]:
    return list(
        pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None)
    )


def _rolling_std(values: pd.Series, size: int) -> pd.Series:
    return values.rolling(size).apply(lambda window: np.std(window, ddof=1), raw=True)


def hiring_features(folder: str) -> pd.DataFrame:
    files = read_records(folder, "export_files")
    panel = pd.read_parquet(f"{folder}/hiring_base.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    for name, rows, to_period in (
        ("gfcf_ict_real", exports.capital_formation(files), lambda day: day.year),
        ("bsi_composite", exports.survey_index_second(files), lambda day: day),
        ("cpi_growth", exports.price_growth(files), lambda day: day),
    ):
        period_means = means(
            ((area_id, period), value) for _, area_id, period, value in rows
        )
        panel[name] = [
            period_means.get((area_id, to_period(day)), np.nan)
            for area_id, day in zip(panel.area_id, panel.month_start)
        ]

    def add_features(area_df: pd.DataFrame) -> pd.DataFrame:
        wage = area_df.total_wage.ffill()
        unemployment = area_df.unemployment_rate
        sentiment = area_df.bsi_composite
        wage_growth = (wage / wage.shift().replace(0, np.nan) - 1) * 100
        return area_df.assign(
            wage_growth=wage_growth,
            real_wage_growth=wage_growth - area_df.cpi_growth,
            unemployment_rate_ma3=unemployment.rolling(3).mean(),
            unemployment_rate_ma6=unemployment.rolling(6).mean(),
            unemployment_rate_change3=unemployment.diff(3),
            unemployment_rate_std3=_rolling_std(unemployment, 3),
            bsi_composite_ma3=sentiment.rolling(3).mean(),
            bsi_composite_ma12=sentiment.rolling(12).mean(),
            bsi_composite_change3=sentiment.diff(3),
            bsi_composite_std6=_rolling_std(sentiment, 6),
            real_wage_growth_change12=(wage_growth - area_df.cpi_growth).diff(12),
            growth_rate_qoq_lag1=area_df.growth_rate_qoq.shift(),
        )

    return pd.concat(
        [
            add_features(area_df)
            for _, area_df in panel.sort_values("month_start").groupby("area_id")
        ]
    )


def investing_lagged_series(folder: str) -> list[tuple]:
    files = read_records(folder, "export_files")
    readers = {
        "exchange_rate": exports.exchange_rate_yearly,
        "loan_rate": exports.loan_rate_monthly,
        "gfcf_real": exports.capital_formation,
    }
    points_df = pd.DataFrame(
        [
            (
                file_id,
                area_id,
                name,
                date(period, 1, 1) if isinstance(period, int) else period,
                np.nan if value is None else value,
            )
            for name, reader in readers.items()
            for file_id, area_id, period, value in reader(files)
        ],
        columns=["file", "area", "name", "day", "value"],
    )
    series_df = points_df.groupby(
        ["file", "area", "name", "day"], as_index=False
    ).mean()
    values_by_file = series_df.groupby("file").value
    moving_avg = values_by_file.transform(lambda values: values.rolling(6).mean())
    return pandas_to_rows(
        series_df.assign(
            lag_1=values_by_file.shift(1),
            lag_6=values_by_file.shift(6),
            ma_6=moving_avg,
        )
    )
