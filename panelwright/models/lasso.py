"""Cross-validated lasso regression, for a whole table or per group.

A lasso fit and its test error depend on the data only through its means and covariances. Spark aggregates these per
fold in a single pass, so the hundreds of fits along the regularization path only need these small matrices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    covar_pop,
    flatten,
    inline,
    lit,
    pandas_udf,
    posexplode,
    size,
    sort_array,
    struct,
)

from panelwright.functions.columns import as_column
from panelwright.models.spec import ModelSpec, NumericModel
from panelwright.operators.splits import with_random_folds
from panelwright.session import register_module_by_value

register_module_by_value(__name__)

NUM_FOLDS = 5

# Penalties decrease geometrically, from the smallest one that selects no features to 1/1000 of that value.
PENALTY_STEPS = 100
PENALTY_RANGE = 1000

MAX_SWEEPS = 10_000
_SWEEPS_PER_CHECK = 10
_TOLERANCE = 1e-10
_GROUPS_PER_STEP = 32

_RESULT_COLUMN_TYPES = {
    "alpha": "double",
    "cv_mse": "double",
    "intercept": "double",
    "coefficients": "array<double>",
    "means": "array<double>",
    "deviations": "array<double>",
    "alphas": "array<double>",
    "mean_mse": "array<double>",
    "std_mse": "array<double>",
}


def fit_lassos(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    keys: Sequence[str] = (),
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Fit one cross-validated lasso per group. ``df`` must have a ``fold`` column and no missing values.

    Minimises half the mean squared error plus ``alpha`` times the L1 norm of the standardised features' coefficients.
    Returns the keys, ``row_count``, the selected ``alpha`` with its ``cv_mse``, ``intercept`` and ``coefficients``, the
    features' ``means`` and ``deviations``, and the regularization path: ``alphas`` with the ``mean_mse`` and
    ``std_mse`` across folds. A group is omitted if a fold is empty or no feature covaries with the target.
    """
    variables = [as_column(name).cast("double") for name in (*features, target)]
    value_col = col("_own")
    num_variables = len(variables)
    # Use one group per row of the covariance matrix. A single aggregation over all its cells would be too wide for the
    # JVM to compile, and would run many times slower.
    moments = [
        F.count("*"),
        avg(value_col),
        F.min(value_col),
        F.max(value_col),
        *[covar_pop(value_col, other) for other in variables],
    ]
    sorted_moments = sort_array(collect_list(struct("fold", "_variable", "moments")))[
        "moments"
    ]

    def fit_groups(group_moments: pd.Series) -> pd.DataFrame:
        stacked = np.stack(group_moments).reshape(
            len(group_moments), num_folds, num_variables, -1
        )
        batches = np.array_split(
            stacked, math.ceil(len(group_moments) / _GROUPS_PER_STEP)
        )
        return pd.concat(map(_cross_validate, batches), ignore_index=True)

    return (
        df.select("*", posexplode(array(*variables)).alias("_variable", "_own"))
        .groupBy(*keys, "fold", "_variable")
        .agg(
            count_if(col("_variable") == 0).alias("rows"),
            array(*moments).alias("moments"),
        )
        .groupBy(*keys)
        .agg(F.sum("rows").alias("row_count"), sorted_moments.alias("moments"))
        .where(size("moments") == num_folds * num_variables)
        .withColumn(
            "fit",
            pandas_udf(
                fit_groups, ", ".join(map(" ".join, _RESULT_COLUMN_TYPES.items()))
            )(flatten("moments")),
        )
        .select(*keys, "row_count", inline(array("fit")))
        .where(col("alpha") > 0)
    )


class Lasso(NumericModel):
    """Lasso regression with the penalty cross-validated on random folds. Irrelevant features get a coefficient of 0."""

    def __init__(self, spec: ModelSpec) -> None:
        super().__init__(spec)
        self.result: Row | None = None

    def fit(self, train_df: DataFrame) -> Self:
        folds_df = with_random_folds(
            train_df, self.spec.ids, NUM_FOLDS, seed=self.spec.seed
        )
        self.result = fit_lassos(folds_df, self.spec.features, self.spec.target).first()
        self.train_rows = self.result["row_count"] if self.result else train_df.count()
        return self

    def coefficients(self) -> dict[str, float]:
        """Return the coefficient of each standardised feature, or an empty dict if no model could be fitted."""
        self._require_fit()
        return (
            dict(zip(self.spec.features, self.result["coefficients"]))
            if self.result
            else {}
        )

    def score(self, df: DataFrame) -> DataFrame:
        self._require_fit()
        if not self.result:
            return df.withColumn("prediction", lit(None).cast("double"))
        result = self.result
        feature_params = zip(
            self.spec.features,
            result["means"],
            result["deviations"],
            result["coefficients"],
        )
        terms = (
            (as_column(name) - mean) / std * coef
            for name, mean, std, coef in feature_params
        )
        return df.withColumn("prediction", sum(terms, lit(result["intercept"])))


def _pool_moments(
    weights: np.ndarray, mean: np.ndarray, covariance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool the per-fold means and covariances. ``weights`` holds row counts, indexed by group, pool and fold."""
    normalized_weights = weights / weights.sum(axis=-1, keepdims=True)
    pooled_mean = normalized_weights @ mean
    offset = mean[:, None] - pooled_mean[:, :, None]
    within_covariance = np.einsum("gpf,gfij->gpij", normalized_weights, covariance)
    return pooled_mean, within_covariance + np.einsum(
        "gpf,gpfi,gpfj->gpij", normalized_weights, offset, offset
    )


def _cross_validate(moments: np.ndarray) -> pd.DataFrame:
    """Compute the :func:`fit_lassos` results from moments indexed by group, fold and variable (target last)."""
    num_groups, num_folds, num_variables = moments.shape[:3]
    (count, mean, minimum, maximum), covariance = (
        np.moveaxis(moments[..., :4], -1, 0),
        moments[..., 4:],
    )

    fold_counts = count[:, None, :, 0]
    pooled_mean, pooled_covariance = _pool_moments(fold_counts, mean, covariance)
    has_variance = (maximum.max(axis=1) > minimum.min(axis=1))[:, None]
    std = np.where(
        has_variance & (np.arange(num_variables) < num_variables - 1),
        np.sqrt(np.einsum("gpii->gpi", pooled_covariance)),
        1.0,
    )
    scale = has_variance / std
    mean = (mean - pooled_mean) * scale
    covariance = covariance * scale[..., None] * scale[..., None, :]

    scaled_covariance = _pool_moments(fold_counts, mean, covariance)[1]
    alpha_max = np.abs(scaled_covariance[:, 0, -1, :-1]).max(axis=1)
    alphas = alpha_max[:, None] * float(PENALTY_RANGE) ** -np.linspace(
        0, 1, PENALTY_STEPS
    )

    train_mean, train_covariance = _pool_moments(
        fold_counts * (1 - np.eye(num_folds)), mean, covariance
    )
    path_coefs = _descend(train_covariance[:, :, None], alphas[:, None])
    residual_coefs = np.concatenate(
        [-path_coefs, np.ones((*path_coefs.shape[:-1], 1))], axis=-1
    )
    bias = np.einsum("gfai,gfi->gfa", residual_coefs, mean - train_mean)
    fold_mse = (
        np.einsum("gfai,gfai->gfa", residual_coefs @ covariance, residual_coefs)
        + bias**2
    )

    mean_mse = fold_mse.mean(axis=1)
    best_alpha = alphas[np.arange(num_groups), mean_mse.argmin(axis=1)]
    best_fit = (
        best_alpha,
        mean_mse.min(axis=1),
        pooled_mean[:, 0, -1],
        _descend(scaled_covariance[:, 0], best_alpha),
    )
    columns = (
        *best_fit,
        pooled_mean[:, 0, :-1],
        std[:, 0, :-1],
        alphas,
        mean_mse,
        fold_mse.std(axis=1),
    )
    return pd.DataFrame(
        dict(zip(_RESULT_COLUMN_TYPES, map(list, columns), strict=True))
    )


def _descend(covariance: np.ndarray, alpha: np.ndarray) -> np.ndarray:
    """Solve a batch of lasso problems by coordinate descent. Each converges independently of the others."""
    batch_shape = np.broadcast_shapes(covariance.shape[:-2], alpha.shape)
    num_variables = covariance.shape[-1]
    # Put the problem axis last so that every update operates on long contiguous vectors.
    covariance = (
        np.broadcast_to(covariance, (*batch_shape, num_variables, num_variables))
        .reshape(-1, num_variables, num_variables)
        .T.copy()
    )
    alpha = np.broadcast_to(alpha, batch_shape).ravel()
    solution = np.zeros((num_variables - 1, len(alpha)))

    active, coefs = np.arange(len(alpha)), solution.copy()
    for _ in range(MAX_SWEEPS // _SWEEPS_PER_CHECK):
        previous_coefs = coefs.copy()
        for feature in [*range(num_variables - 1)] * _SWEEPS_PER_CHECK:
            coefs[feature] = 0
            residual_covariance = covariance[feature, -1] - np.einsum(
                "ip,ip->p", covariance[feature, :-1], coefs
            )
            variance = covariance[feature, feature]
            np.divide(
                residual_covariance - np.clip(residual_covariance, -alpha, alpha),
                variance,
                out=coefs[feature],
                where=variance > 0,
            )
        solution[:, active] = coefs
        is_unconverged = np.abs(coefs - previous_coefs).max(
            axis=0
        ) > _TOLERANCE * np.sqrt(covariance[-1, -1])
        if not is_unconverged.any():
            break
        active, coefs, covariance, alpha = (
            values.compress(is_unconverged, axis=-1)
            for values in (active, coefs, covariance, alpha)
        )
    return solution.T.reshape(*batch_shape, num_variables - 1)
