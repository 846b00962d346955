"""Tests for calendars, series alignment and backcast model selection."""

from datetime import date

import numpy as np
import pytest
from pytest import approx

from panelwright.operators.align import (
    OPEN_YEARS,
    Calendar,
    Frequency,
    align_to_calendar,
    compute_period_means,
    upsample_yearly_to_monthly,
)
from panelwright.operators.arima import best_arima, best_autoregression
from panelwright.operators.backcast import backcast
from panelwright.operators.summaries import yearly_average
from panelwright.session import create_small_dataframe
from tests.support import assert_rows_equal, month

KEYS = ["name"]


def long_form(spark, series: dict):
    rows = [
        (name, day, float(value))
        for name, points in series.items()
        for day, value in points
    ]
    return create_small_dataframe(
        spark, rows, "name string, period_start date, value double"
    )


def align_series(spark, series: dict, calendar: Calendar = Calendar()):
    return align_to_calendar(
        compute_period_means(long_form(spark, series), KEYS, calendar), KEYS, calendar
    )


def test_yearly_averages_of_aligned_series_match_known_values(spark):
    series = {
        "jobless": zip(
            [month(n, 2000) for n in range(12)],
            [5.7, 5.7, 5.1, 4.5, 4.1, 3.9, 4, 4.1, 4, 3.7, 3.9, 4.4],
        ),
        "year end": [(date(1995, 12, 31), 31899511), (date(1996, 12, 31), 32326522)],
        "quarterly": zip(
            [month(n, 2011) for n in (0, 3, 6, 9, 12, 168)],
            [95.7, 94.0, 93.5, 94.8, 90.5, 107.6],
        ),
    }
    rows = yearly_average(align_series(spark, series), KEYS, "period_start").collect()
    averages = {(row["name"], row["stat_year"]): row["value"] for row in rows}
    keys_to_check = [
        ("jobless", 2000),
        ("year end", 1996),
        ("quarterly", 2011),
        ("quarterly", 2025),
    ]
    assert [averages[key] for key in keys_to_check] == approx(
        [4.425, 32130808.625, 94.06666666666666, 107.6], rel=1e-12
    )


@pytest.mark.parametrize(
    ("frequency", "periods"),
    [
        (
            Frequency.DAY,
            [
                date(1969, 12, 30),
                date(1969, 12, 31),
                date(1970, 1, 1),
                date(1970, 1, 2),
                date(1970, 1, 3),
            ],
        ),
        (Frequency.QUARTER, [month(3 * n, 1969) for n in range(2, 7)]),
        (Frequency.YEAR, [date(year, 1, 1) for year in range(1968, 1973)]),
    ],
)
def test_aligns_non_monthly_frequencies(spark, frequency, periods):
    aligned_df = align_series(
        spark,
        {"a": [(periods[1], 1), (periods[3], 5)]},
        Calendar(periods[0], periods[-1], frequency),
    )
    methods = ["leading", "observed", "interpolated", "observed", "carried"]
    assert_rows_equal(
        aligned_df.drop("name"),
        zip(periods, methods, [1.0, 1.0, 3.0, 5.0, 5.0], [0, 1, 0, 1, 0]),
    )


def test_calendar_rejects_end_before_start():
    with pytest.raises(ValueError):
        Calendar(month(1), month(0))


def test_upsampling_interpolates_january_to_january_across_missing_years(spark):
    yearly_df = compute_period_means(
        long_form(spark, {"a": [(date(2020, 12, 31), 120), (month(24), 408)]}),
        KEYS,
        OPEN_YEARS,
    )
    assert_rows_equal(
        upsample_yearly_to_monthly(yearly_df, KEYS),
        [("a", month(n), 10.0 + n) for n in range(25)],
    )


def test_backcast_falls_back_to_trend_when_ar_is_unusable(spark):
    noise = np.random.default_rng(0).normal(size=30)
    histories = {
        "25 months": noise[:25],
        "24 months": noise[:24],
        "straight": np.arange(30) / 10,
        "explosive": 2.0 ** np.arange(30),
        "overflowing": noise * 1e307,
    }
    series = {
        name: [(month(11 - n, 2025), x) for n, x in enumerate(values)]
        for name, values in histories.items()
    }
    first_month_df = (
        backcast(align_series(spark, series), KEYS)
        .where("period_start = '1995-01-01'")
        .toPandas()
        .set_index("name")
    )
    assert first_month_df["fill_method"].to_dict() == dict.fromkeys(
        histories, "trend"
    ) | {"25 months": "ar"}
    assert np.isfinite(first_month_df["value"]).all()


def test_noise_depends_on_seed_and_not_on_other_series(spark):
    target_series = {"a": [(month(0, 2025), 1), (month(5, 2025), 9)]}
    other_series = {"b": [(month(0), 3)]}

    def collect_backcast(series, seed):
        return sorted(
            backcast(align_series(spark, series), KEYS, seed=seed)
            .where("name = 'a'")
            .collect()
        )

    assert (
        collect_backcast(target_series, 1)
        == collect_backcast(target_series | other_series, 1)
        != collect_backcast(target_series, 2)
    )


def simulate_arma(
    length: int, ar: dict | None = None, ma: dict | None = None, seed: int = 0
) -> np.ndarray:
    shocks = np.random.default_rng(seed).normal(size=length + 100)
    values = np.zeros(length + 100)
    for t in range(13, len(values)):
        values[t] = shocks[t] + sum(
            coef * values[t - lag] for lag, coef in (ar or {}).items()
        )
        values[t] += sum(coef * shocks[t - lag] for lag, coef in (ma or {}).items())
    return values[100:]


def test_autoregression_recovers_simulated_coefficients():
    model = best_autoregression(
        simulate_arma(3000, ar={1: 0.5, 2: -0.3, 12: 0.3}).cumsum()
    )
    assert model["seasonal"] and [
        model["phi_1"],
        model["phi_2"],
        model["phi_12"],
    ] == approx([0.5, -0.3, 0.3], abs=0.05)


def test_autoregression_selects_simplest_model_on_perfect_fit():
    model = best_autoregression(np.arange(40) * 0.3)
    assert (model["ar_order"], model["seasonal"], model["intercept"]) == (
        0,
        False,
        approx(0.3),
    )


def test_arima_detects_moving_average_terms():
    model = best_arima((simulate_arma(372, ma={1: 0.7}) + 0.5).cumsum(), 12)
    assert (
        model["differences"] == 1
        and model["ma_order"] >= 1
        and model["seasonal_differences"] == 0
    )


@pytest.mark.parametrize("seed", range(5))
def test_arima_forecasts_holdout_months_of_seasonal_series(seed):
    months = np.arange(204)
    series = (
        1000
        + 0.5 * months
        + 10 * np.sin(months * np.pi / 6)
        + simulate_arma(204, ar={1: 0.4}, seed=seed)
    )
    error = best_arima(series[:180], 24)["forecast"] - series[180:]
    assert np.abs(error).mean() < 0.25 * np.abs(series[180:] - series[179]).mean()


@pytest.mark.parametrize("slope", [0, 0.1])
def test_arima_extrapolates_linear_trend(slope):
    line = 7 + slope * np.arange(125)
    assert best_arima(line[:25], 100)["forecast"] == approx(line[25:])
