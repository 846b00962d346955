"""Tests for backcast jobs that cannot be expressed in SQL, checked against NumPy reference implementations."""

import itertools
import math

import numpy as np
from pytest import approx

from panelwright.plans import alignment
from tests.odd_tables import SCHEMAS
from tests.plain_series import (
    align_to_calendar,
    autoregressive_backcast,
    load_aligned_observations,
    known_values,
    month_number,
    initial_slope,
    backcast_with_trend,
)
from tests.support import assert_rows_equal, parametrize_runs, month, write_table


@parametrize_runs(alignment.backcast_trend)
def test_trend_backcast_matches_reference_with_white_noise(run):
    expected = []
    for series_id, rows in load_aligned_observations(run.folder).items():
        history = known_values(rows)
        model_params = initial_slope(history), (
            float(history.std(ddof=1)) if len(history) > 1 else 0.0
        )
        expected += [
            (series_id, day, *model_params, value)
            for day, method, value in backcast_with_trend(rows)
            if method == "trend"
        ]
    assert_rows_equal(
        run.result.drop_columns("backcast_value"), expected, tolerance=1e-7
    )

    noisy_df = run.frame.query("sigma > 1e-9")
    z_scores = (noisy_df["backcast_value"] - noisy_df["trend_value"]) / noisy_df[
        "sigma"
    ]
    assert [z_scores.mean(), z_scores.std(), z_scores.autocorr()] == approx(
        [0, 1, 0], abs=4 / math.sqrt(len(z_scores))
    )


@parametrize_runs(alignment.select_ar_order, on=["tables"])
def test_selected_ar_model_minimises_aicc(run):
    histories = {
        key: known_values(rows)[::-1]
        for key, rows in load_aligned_observations(run.folder).items()
    }
    selected_models = {row["series_id"]: row for row in run.result.to_pylist()}
    assert set(selected_models) == {
        key for key, history in histories.items() if len(history) > 24
    }
    for series_id, model in selected_models.items():
        diffs = np.diff(histories[series_id])
        n = len(diffs) - 12

        def compute_aicc(order, seasonal, coefficients=None):
            lags = [1, 2, 3][:order] + [12] * seasonal
            design = np.column_stack(
                [np.ones(n), *[diffs[12 - lag : -lag] for lag in lags]]
            )
            coefficients = (
                coefficients or np.linalg.pinv(design, rcond=1e-11) @ diffs[12:]
            )
            mse = np.mean((diffs[12:] - design @ coefficients) ** 2)
            k = len(lags) + 2
            return n * math.log(max(mse, 1e-9)) + 2 * k * n / (n - k - 1)

        fitted_coefs = [
            model[name] for name in ("intercept", "phi_1", "phi_2", "phi_3", "phi_12")
        ]
        fitted_aicc = compute_aicc(
            model["ar_order"],
            model["seasonal"],
            [coef for coef in fitted_coefs if coef is not None],
        )
        min_aicc = min(
            itertools.starmap(compute_aicc, itertools.product(range(4), (False, True)))
        )
        assert (model["fit_rows"], model["aicc"], fitted_aicc) == approx(
            (n, min_aicc, min_aicc)
        )


@parametrize_runs(alignment.backcast_seasonal_arima)
def test_arima_fills_every_leading_month_of_long_series(run):
    expected = [
        (series_id, day)
        for series_id, rows in load_aligned_observations(run.folder).items()
        if len(known_values(rows)) > 24
        for day, method, _ in rows
        if method == "leading"
    ]
    assert_rows_equal(run.result.select(["series_id", "month_start"]), expected)
    assert np.isfinite(run.frame["backcast_value"]).all()


@parametrize_runs(alignment.backcast_holdout_errors)
def test_holdout_errors_match_reference(run):
    expected = []
    for series_id, rows in load_aligned_observations(run.folder).items():
        observed = {
            month_number(day): value
            for day, method, value in rows
            if method == "observed"
        }
        train = {
            month_num: value
            for month_num, value in observed.items()
            if month_num >= min(observed) + 12
        }
        if train:
            holdout_months = sorted(observed.keys() - train.keys())
            baseline_errors = [
                float(
                    np.mean(
                        [
                            abs(
                                estimates[month_num - 1995 * 12][2]
                                - observed[month_num]
                            )
                            for month_num in holdout_months
                        ]
                    )
                )
                for estimates in (
                    align_to_calendar(train),
                    backcast_with_trend(align_to_calendar(train)),
                )
            ]
            ar_estimates = autoregressive_backcast(
                known_values(align_to_calendar(train)), min(train) - min(observed)
            )
            ar_error = ar_estimates and float(
                np.mean(
                    [
                        abs(
                            ar_estimates[month_num - min(observed)]
                            - observed[month_num]
                        )
                        for month_num in holdout_months
                    ]
                )
            )
            expected.append(
                (series_id, len(holdout_months), *baseline_errors, ar_error)
            )
    assert_rows_equal(run.result.drop_columns("arima_error"), expected, tolerance=1e-7)


def test_arima_recovers_synthetic_seasonality_and_beats_flat_baseline(spark, tmp_path):
    def true_signal(month_offset: int) -> float:
        return 100 + 0.2 * month_offset + 15 * math.sin(math.tau * month_offset / 12)

    noise = np.random.default_rng(0).normal(0, 0.2, 372)
    observations = [
        (i, 1, month(i, 1995), float(true_signal(i) + noise[i]), None)
        for i in range(12, 372)
    ]
    folder = write_table(
        spark, tmp_path, "observations", observations, SCHEMAS["observations"]
    )
    errors = alignment.backcast_holdout_errors(spark, folder).first()
    folder = write_table(
        spark, tmp_path, "observations", observations[12:], SCHEMAS["observations"]
    )
    estimates = (
        alignment.backcast_seasonal_arima(spark, folder)
        .toPandas()
        .sort_values("month_start")["backcast_value"]
    )
    assert list(estimates) == approx(list(map(true_signal, range(24))), abs=1)
    assert errors["arima_error"] == approx(
        np.abs(estimates[12:] - [row[3] for row in observations[:12]]).mean()
    )
    assert errors["arima_error"] < errors["flat_error"] / 10


@parametrize_runs(alignment.seasonal_backcast_errors, on=["tables"])
def test_arima_beats_flat_baseline_on_most_seasonal_series(run):
    errors_df = run.frame.dropna(subset="arima_error")
    assert (
        len(errors_df) > 40
        and (errors_df["arima_error"] < errors_df["flat_error"]).mean() > 0.7
    )


@parametrize_runs(alignment.backcast_holdout_errors, on=["tables"])
def test_ar_and_arima_beat_trend_on_holdout_for_most_series(run):
    errors_df = run.frame.dropna()
    assert len(errors_df) > 100
    assert all(
        (errors_df[error_col] < errors_df["trend_error"]).mean() > 0.6
        for error_col in ("ar_error", "arima_error")
    )
