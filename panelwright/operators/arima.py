"""Per-series time-series model selection for backcasting.

Spark aggregates the series to monthly means and distributes them across the cluster. Each series becomes an array
bounded by the calendar length, on which a task solves a few small least-squares problems. A series' history is in
reverse time order, from the end of the calendar back to its first mean, so forecasting it produces a backcast. Periods
after the last mean are forward-filled, and gaps are linearly interpolated.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    pandas_udf,
    posexplode_outer,
    struct,
)

from panelwright.operators.align import Calendar
from panelwright.operators.backcast import SHORT_SERIES_PERIODS
from panelwright.operators.partitioning import partition_for_compute
from panelwright.session import register_module_by_value

register_module_by_value(__name__)

SEASONAL_PERIOD = 12
MAX_AR_ORDER = 3
MAX_ARMA_ORDER = 2

# Without this floor, perfect fits would all have an AICc of -inf, so the score could not favour the simplest one.
_MIN_MEAN_SQUARED_ERROR = 1e-9

# Keeps the normal equations solvable when a regressor is unused, constant or a duplicate of another.
_RIDGE_PENALTY = 1e-10

# The 5% critical value of the KPSS level-stationarity test, and the strength threshold for seasonal differencing.
_KPSS_CRITICAL_VALUE = 0.463
_SEASONAL_STRENGTH_THRESHOLD = 0.64

_AR_FIELDS = {
    "ar_order": "int",
    "seasonal": "boolean",
    "fit_rows": "int",
    "aicc": "double",
    "intercept": "double",
    **{
        f"phi_{lag}": "double" for lag in (*range(1, MAX_AR_ORDER + 1), SEASONAL_PERIOD)
    },
}
_ARIMA_FIELDS = {
    "ar_order": "int",
    "differences": "int",
    "ma_order": "int",
    "seasonal_ar_order": "int",
    "seasonal_differences": "int",
    "seasonal_ma_order": "int",
    "aicc": "double",
    "forecast": "array<double>",
}


def select_autoregression(
    means_df: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Select the lowest-AICc autoregression on the first differences of each sufficiently long monthly series.

    Candidates use an intercept, an AR order from 0 to 3 and optionally lag 12. Unused coefficients are null.
    """

    def fit_batch(ages: pd.Series, values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(best_autoregression, map(_interpolate_history, ages, values)),
            columns=list(_AR_FIELDS),
        )

    best_model = pandas_udf(fit_batch, _format_schema_ddl(_AR_FIELDS))(
        "means.age", "means.value"
    )
    return (
        _collect_long_series(means_df, keys, calendar)
        .select(*keys, best_model.alias("model"))
        .select(*keys, "model.*")
    )


def backcast_arima(
    means_df: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Backcast the leading months of each sufficiently long monthly series with a per-series seasonal ARIMA model.

    Return the keys, ``period_start``, ``value``, and the model's orders and ``aicc``.
    """

    def fit_batch(
        ages: pd.Series, values: pd.Series, horizons: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            map(best_arima, map(_interpolate_history, ages, values), horizons),
            columns=list(_ARIMA_FIELDS),
        )

    horizon = col("first_period") - calendar.first_index()
    return (
        _collect_long_series(means_df, keys, calendar)
        .where(horizon > 0)
        .withColumn(
            "model",
            pandas_udf(fit_batch, _format_schema_ddl(_ARIMA_FIELDS))(
                "means.age", "means.value", horizon
            ),
        )
        .select(*keys, "first_period", "model.*")
        .select("*", posexplode_outer("forecast").alias("step", "value"))
        .withColumn(
            "period_start",
            calendar.frequency.start(col("first_period") - col("step") - 1),
        )
        .drop("first_period", "forecast", "step")
    )


def _format_schema_ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


def _collect_long_series(
    means_df: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Aggregate each sufficiently long series into one row with its ``first_period`` and an array of ``means``.

    Each mean has an ``age``: the number of periods before the end of the calendar.
    """
    if not (calendar.first and calendar.last):
        raise ValueError("Backcasting needs a calendar with both ends.")
    period = calendar.frequency.index("period_start")
    mean_struct = struct((calendar.last_index() - period).alias("age"), "value")
    return (
        partition_for_compute(means_df.where(col("period_start").isNotNull()), *keys)
        .groupBy(*keys)
        .agg(
            collect_list(mean_struct).alias("means"),
            F.min(period).alias("first_period"),
        )
        .where(calendar.last_index() - col("first_period") >= SHORT_SERIES_PERIODS)
    )


def _interpolate_history(ages: np.ndarray, values: np.ndarray) -> np.ndarray:
    order = np.argsort(ages)
    return np.interp(np.arange(ages.max() + 1), ages[order], values[order])


def _build_lag_matrix(
    values: np.ndarray, lags: Sequence[int], start: int
) -> np.ndarray:
    """Build a matrix with one column per lag and one row per value from index ``start`` onwards."""
    return values[np.arange(start, len(values))[:, None] - np.array(lags, dtype=int)]


def _fit_least_squares(
    target: np.ndarray, regressors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ordinary least squares and return the coefficients (intercept first) and the residuals."""
    design = np.column_stack([np.ones(len(target)), regressors])
    coefficients = np.linalg.lstsq(design, target)[0]
    return coefficients, target - design @ coefficients


def _aicc(residuals: np.ndarray, parameters: int) -> float:
    num_obs = len(residuals)
    if num_obs <= parameters + 1:
        return np.inf
    mse = max(residuals @ residuals / num_obs, _MIN_MEAN_SQUARED_ERROR)
    return num_obs * np.log(mse) + 2 * parameters * num_obs / (num_obs - parameters - 1)


def best_autoregression(history: np.ndarray) -> dict:
    """Fit all AR candidates to the same first differences and return the one with the lowest AICc.

    Ties go to fewer parameters, then to the non-seasonal candidate.
    """
    diffs = np.nan_to_num(np.diff(history))
    fits = []
    for order, seasonal in itertools.product(range(MAX_AR_ORDER + 1), (False, True)):
        lags = [*range(1, order + 1), *[SEASONAL_PERIOD] * seasonal]
        coefficients, residuals = _fit_least_squares(
            diffs[SEASONAL_PERIOD:], _build_lag_matrix(diffs, lags, SEASONAL_PERIOD)
        )
        fit = {"ar_order": order, "seasonal": seasonal, "fit_rows": len(residuals)}
        fit |= dict(zip(["intercept", *[f"phi_{lag}" for lag in lags]], coefficients))
        fits.append(fit | {"aicc": _aicc(residuals, len(lags) + 2)})
    return min(
        fits,
        key=lambda fit: (
            fit["aicc"],
            fit["ar_order"] + fit["seasonal"],
            fit["seasonal"],
        ),
    )


def _is_seasonal(values: np.ndarray) -> bool:
    """Return whether fixed yearly seasonality explains most of the variance left after moving-average detrending."""
    if len(values) < 4 * SEASONAL_PERIOD:
        return False
    trend_kernel = np.convolve(np.ones(SEASONAL_PERIOD), [0.5, 0.5]) / SEASONAL_PERIOD
    detrended = values[SEASONAL_PERIOD // 2 : -SEASONAL_PERIOD // 2] - np.convolve(
        values, trend_kernel, "valid"
    )
    month = np.arange(len(detrended)) % SEASONAL_PERIOD
    monthly_means = np.bincount(month, detrended) / np.bincount(month)
    return (
        np.var(detrended - monthly_means[month])
        < (1 - _SEASONAL_STRENGTH_THRESHOLD) * np.var(detrended)
        - _MIN_MEAN_SQUARED_ERROR
    )


def _is_level_stationary(values: np.ndarray) -> bool:
    """Run the KPSS test for level stationarity, with a Bartlett estimate of the long-run variance."""
    centred = values - values.mean()
    num_obs = len(values)
    max_lag = int(3 * np.sqrt(num_obs) / 13)
    scaled_long_run_var = centred @ centred + sum(
        2 * (1 - lag / (max_lag + 1)) * (centred[lag:] @ centred[:-lag])
        for lag in range(1, max_lag + 1)
    )
    return (
        np.square(centred.cumsum()).sum()
        <= _KPSS_CRITICAL_VALUE * num_obs * scaled_long_run_var
    )


def _lag_polynomial(lags: Sequence[int], coefficients: Sequence[float]) -> np.ndarray:
    polynomial = np.zeros(max(lags) + 1)
    polynomial[[0, *lags]] = [1, *coefficients]
    return np.trim_zeros(polynomial, "b")


def _is_stable(polynomial: np.ndarray) -> bool:
    return bool((np.abs(np.roots(polynomial)) < 0.999).all())


def _select_best_arma(
    values: np.ndarray, constant: bool
) -> tuple[dict, float, np.ndarray, np.ndarray, np.ndarray]:
    """Return the orders, intercept, polynomials and residuals of the lowest-AICc stable and invertible ARMA model.

    Uses the Hannan-Rissanen method: a long autoregression estimates the shocks, which then serve as regressors. All
    candidates share one design matrix, so they are solved in one batch. The ARMA(0, 0) candidate is always stable.
    """
    long_order = min(SEASONAL_PERIOD + MAX_ARMA_ORDER + 1, len(values) // 4)
    shocks = np.zeros(len(values))
    shocks[long_order:] = _fit_least_squares(
        values[long_order:],
        _build_lag_matrix(values, range(1, long_order + 1), long_order),
    )[1]
    # Consider seasonal terms only if enough rows remain for even the largest candidate to have a finite AICc.
    max_parameters = 2 * (MAX_ARMA_ORDER + 1) + 2
    arma_orders = range(MAX_ARMA_ORDER + 1)
    seasonal_orders = range(
        1 + (len(values) - long_order - SEASONAL_PERIOD > max_parameters + 1)
    )
    lags = np.array([*arma_orders[1:], *[SEASONAL_PERIOD] * seasonal_orders[-1]])
    start = long_order + lags[-1]
    target = values[start:]
    design = np.column_stack(
        [
            np.ones(len(target)),
            _build_lag_matrix(values, lags, start),
            _build_lag_matrix(shocks, lags, start),
        ]
    )

    orders = np.array(
        list(
            itertools.product(
                arma_orders, arma_orders, seasonal_orders, seasonal_orders
            )
        )
    )
    lag_mask = np.where(
        lags == SEASONAL_PERIOD, orders[:, 2:, None], lags <= orders[:, :2, None]
    ).reshape(len(orders), -1)
    term_mask = np.column_stack([np.full(len(orders), constant), lag_mask])
    gram = design.T @ design * term_mask[:, None, :] * term_mask[
        :, :, None
    ] + _RIDGE_PENALTY * np.eye(design.shape[1])
    coefficients = np.linalg.solve(gram, (target @ design * term_mask)[..., None])[
        ..., 0
    ]
    residuals = target - coefficients @ design.T
    scores = list(map(_aicc, residuals, term_mask.sum(axis=1) + 1))

    def build_candidate(index: int) -> tuple:
        ar, ma = np.split(coefficients[index, 1:], 2)
        names = ("ar_order", "ma_order", "seasonal_ar_order", "seasonal_ma_order")
        model = dict(zip(names, orders[index]), aicc=scores[index])
        return (
            model,
            coefficients[index, 0],
            _lag_polynomial(lags, -ar),
            _lag_polynomial(lags, ma),
            residuals[index],
        )

    ranked_candidates = map(build_candidate, np.argsort(scores, kind="stable"))
    return next(
        candidate
        for candidate in ranked_candidates
        if _is_stable(candidate[2]) and _is_stable(candidate[3])
    )


def best_arima(history: np.ndarray, horizon: int) -> dict:
    """Choose differencing from seasonality and KPSS tests, fit the best ARMA model, and return its point forecast."""
    max_abs = np.abs(history).max() or 1.0
    scale = max_abs * (np.std(history / max_abs) or 1.0)
    values = history / scale - history[-1] / scale

    seasonal_differences = int(_is_seasonal(values))
    diff_polynomial = _lag_polynomial([SEASONAL_PERIOD], [-seasonal_differences])
    differences = int(
        not _is_level_stationary(np.convolve(values, diff_polynomial, "valid"))
    )
    diff_polynomial = np.convolve(diff_polynomial, _lag_polynomial([1], [-differences]))
    stationary = np.convolve(values, diff_polynomial, "valid")
    model, intercept, ar, ma, residuals = _select_best_arma(
        stationary, constant=differences + seasonal_differences < 2
    )

    intercept_and_ma_terms = intercept + np.pad(
        np.convolve(residuals, ma)[len(residuals) :], (0, horizon)
    )
    ar_weights = -np.convolve(ar, diff_polynomial)[:0:-1]
    extended_series = np.concatenate([values, intercept_and_ma_terms[:horizon]])
    for step in range(len(values), len(extended_series)):
        extended_series[step] += (
            extended_series[step - len(ar_weights) : step] @ ar_weights
        )

    return model | {
        "differences": differences,
        "seasonal_differences": seasonal_differences,
        "aicc": model["aicc"] + 2 * len(residuals) * np.log(scale),
        "forecast": history[-1] + scale * extended_series[len(values) :],
    }
