"""NumPy reference implementations of tier assignment, nearest neighbours and linear models for the Spark jobs."""

import itertools

import numpy as np
import pandas as pd

PANEL_KEY = ["area_id", "month_start"]


def assign_tiers(target: pd.Series) -> pd.Series:
    conditions = [target >= target.quantile(level) for level in (0.85, 0.60, 0.30)]
    return pd.Series(np.select(conditions, ["S", "A", "B"], "C"), target.index).where(
        target.notna(), None
    )


def scaled(features: pd.DataFrame, fit_df: pd.DataFrame | None = None) -> np.ndarray:
    fit_df = features if fit_df is None else fit_df
    return (
        (features - fit_df.mean()) / fit_df.std(ddof=0).where(fit_df.nunique() > 1, 1)
    ).to_numpy()


def sorted_distances(points: np.ndarray) -> np.ndarray:
    """Return each point's Euclidean distances to all other points in ascending order."""
    return np.sort(np.linalg.norm(points[:, None] - points, axis=2), axis=1)[:, 1:]


def softmax(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(np.column_stack([np.ones(len(design)), design]) @ weights.T)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_logistic_newton(design: np.ndarray, one_hot_labels: np.ndarray) -> np.ndarray:
    """Fit multinomial logistic regression with Newton's method and return each class's intercept and coefficients.

    Minimises log loss plus an L2 penalty of half the sum of squared coefficients.
    """
    augmented = np.column_stack([np.ones(len(design)), design])
    weights = np.zeros((one_hot_labels.shape[1], augmented.shape[1]))
    penalty_mask = np.broadcast_to(np.arange(augmented.shape[1]) > 0, weights.shape)
    for _ in range(30):
        probs = softmax(design, weights)
        gradient = (probs - one_hot_labels).T @ augmented + weights * penalty_mask
        softmax_jacobian = probs[:, :, None] * (
            np.eye(len(weights)) - probs[:, None, :]
        )
        hessian = np.einsum(
            "nab,ni,nj->aibj", softmax_jacobian, augmented, augmented, optimize=True
        ).reshape(weights.size, -1)
        step = np.linalg.lstsq(
            hessian + np.diag(penalty_mask.ravel()), gradient.ravel(), rcond=1e-12
        )[0]
        weights -= step.reshape(weights.shape)
    return weights


def fit_exact_lasso(
    design: np.ndarray, target: np.ndarray, alphas: np.ndarray
) -> np.ndarray:
    """Return the lasso coefficients for each alpha by solving every sign pattern and keeping the lowest objective."""
    centred = design - design.mean(axis=0)
    gram = centred.T @ centred / len(target)
    target_cov = centred.T @ target / len(target)
    non_constant = np.flatnonzero(np.ptp(design, axis=0) > 0)
    best_coefs = np.zeros((len(alphas), len(target_cov)))
    best_objective = np.zeros(len(alphas))
    for signs in map(np.array, itertools.product((-1, 0, 1), repeat=len(non_constant))):
        active_set = non_constant[signs != 0]
        candidate = np.zeros_like(best_coefs)
        rhs = target_cov[active_set, None] - np.outer(signs[signs != 0], alphas)
        candidate[:, active_set] = np.linalg.solve(
            gram[np.ix_(active_set, active_set)], rhs
        ).T
        objective = ((candidate @ gram / 2 - target_cov) * candidate).sum(
            axis=1
        ) + alphas * np.abs(candidate).sum(axis=1)
        best_coefs[objective < best_objective] = candidate[objective < best_objective]
        best_objective = np.minimum(best_objective, objective)
    return best_coefs


def lasso_path(design: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return 100 alphas and the per-fold MSE at each, using unshuffled 5-fold cross-validation."""
    alphas = (
        np.abs(design.T @ (target - target.mean())).max()
        / len(target)
        * np.logspace(0, -3, 100)
    )
    fold_errors = []
    for test_idx in np.array_split(np.arange(len(target)), 5):
        x_train = np.delete(design, test_idx, axis=0)
        y_train = np.delete(target, test_idx)
        predicted = (design[test_idx] - x_train.mean(axis=0)) @ fit_exact_lasso(
            x_train, y_train, alphas
        ).T + y_train.mean()
        fold_errors.append(np.square(predicted - target[test_idx, None]).mean(axis=0))
    return alphas, np.array(fold_errors)
