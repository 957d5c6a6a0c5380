"""Lasso solver with one categorical feature, one-hot encoded with its first level dropped.

Given the other coefficients, each indicator's coefficient is the soft-thresholded mean residual of its
level. Substituting this back leaves a Huber loss on the level means that depends only on the few other
coefficients. Newton's method minimises it with one small Lasso per step, so the cost is linear in the
number of levels.
"""

import numpy as np
import pyarrow as pa

from solarcast.numerics.lasso import (
    to_matrix,
    to_product_matrices,
    solve_lasso,
    standardize,
)

MAX_STEPS = 500
BISECTION_STEPS = 80

# Keeps the Newton step finite when a feature is collinear with the indicators.
DAMPING = 1e-10


def fit_categorical_batch(
    origin: pa.Array, level_sums: pa.Array, column: int, alpha: float
) -> pa.Array:
    """Fit unscaled slopes and per-level intercepts for each series, from its sums by level of feature `column`."""
    series = zip(to_matrix(origin), level_sums)
    return pa.array(
        [
            fit_categorical_series(
                series_origin, to_product_matrices(sums.values), column, alpha
            )
            for series_origin, sums in series
        ]
    )


def fit_categorical_series(
    origin: np.ndarray, level_products: np.ndarray, column: int, alpha: float
) -> dict:
    """Fit one series from its per-level cross-product matrices."""
    mean, scale, gram, xty = (
        batched[0]
        for batched in standardize(origin[None], level_products.sum(axis=0)[None])
    )
    feature_mask = (np.arange(len(xty)) != column) & (gram.diagonal() > 0)
    weights = level_products[:, 0, 0] / level_products[:, 0, 0].sum()
    centred_means = level_products[:, 0, 1:] / level_products[:, 0, :1]
    centred_means -= weights @ centred_means
    thresholds = np.r_[np.inf, alpha * np.sqrt((1 - weights) / weights)[1:]]

    # The intercept comes first. `ols_system` holds the least-squares normal equations without the indicators.
    design = np.c_[np.ones(len(weights)), centred_means[:, :-1] * feature_mask / scale]
    targets = centred_means[:, -1]
    ols_system = (
        np.pad(gram * np.outer(feature_mask, feature_mask), (1, 0)),
        np.r_[0, xty * feature_mask],
    )
    ols_system[0][0, 0] = 1
    coef = _solve_newton(ols_system, design, targets, weights, thresholds, alpha)

    slopes = coef[1:] / scale
    offsets = _soft_threshold(targets - design @ coef, thresholds)
    return {
        "slopes": slopes,
        "intercepts": mean[-1] + coef[0] - slopes @ mean[:-1] + offsets,
    }


def _soft_threshold(residuals: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return residuals - np.clip(residuals, -thresholds, thresholds)


def _solve_newton(
    ols_system: tuple,
    design: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
    alpha: float,
) -> np.ndarray:
    gram, xty = ols_system

    def gradient(w: np.ndarray) -> np.ndarray:
        return (
            gram @ w
            - xty
            + (weights * _soft_threshold(targets - design @ w, thresholds)) @ design
        )

    coef = _solve_lasso_with_intercept(gram, xty, alpha, np.zeros(len(xty)))
    for _ in range(MAX_STEPS):
        active = np.abs(targets - design @ coef) > thresholds * (1 + 1e-9)
        hessian = (
            gram - (design.T * weights * active) @ design + DAMPING * np.eye(len(coef))
        )
        step = (
            _solve_lasso_with_intercept(
                hessian, hessian @ coef - gradient(coef), alpha, coef
            )
            - coef
        )
        low, high = 0.0, 1.0
        for _ in range(BISECTION_STEPS):
            step_size = (low + high) / 2
            candidate = coef + step_size * step
            is_increasing = (
                gradient(candidate) @ step + alpha * np.sign(candidate[1:]) @ step[1:]
                > 0
            )
            low, high = (low, step_size) if is_increasing else (step_size, high)
        coef = coef + high * step
        if np.abs(high * step).max() <= 1e-11 * (1 + np.abs(coef).max()):
            break
    return coef


def _solve_lasso_with_intercept(
    gram: np.ndarray, xty: np.ndarray, alpha: float, start: np.ndarray
) -> np.ndarray:
    """Like `solve_lasso`, for a single problem whose first coefficient is unpenalised."""
    multipliers = gram[0, 1:] / gram[0, 0]
    reduced = (
        gram[1:, 1:] - np.outer(multipliers, gram[0, 1:]),
        xty[1:] - multipliers * xty[0],
    )
    coef = solve_lasso(reduced[0][None], reduced[1][None], alpha, start[1:])[0][0]
    return np.r_[xty[0] / gram[0, 0] - multipliers @ coef, coef]
