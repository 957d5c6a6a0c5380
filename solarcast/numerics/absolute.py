"""The numeric step of a least-absolute-error fit: one bounded shard of rows, inside a task."""

import numpy as np

# The search ends when the error is within this fraction of the proven floor. If it runs out of steps
# first, the floor that it returns shows the caller how much is left to do.
DUALITY_GAP_TOLERANCE = 1e-4
MAX_STEPS = 200


def fit_least_absolute(
    features: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Weights (intercept first), their summed absolute error, and a floor that no model can beat.

    This is affine scaling (Meketon, 1986) on the dual programme: maximise target·u over |u| <= 1
    with u orthogonal to the features. Every such u proves a floor.
    """
    centre = np.median(features, axis=0)
    spread = np.ptp(features, axis=0)
    unit = np.divide(1, spread, out=np.zeros_like(spread), where=spread > 1e-12)
    design = np.c_[np.ones(len(target)), (features - centre) * unit]
    dual = np.zeros(len(target))
    best, error, floor = None, np.inf, 0.0
    for _ in range(MAX_STEPS):
        slack = 1 - np.abs(dual)
        weights = np.linalg.lstsq(design * slack[:, None], target * slack, rcond=1e-11)[
            0
        ]
        residual = target - design @ weights
        if np.abs(residual).sum() < error:
            best, error = weights, np.abs(residual).sum()
        floor = max(floor, dual @ residual)
        if error - floor <= DUALITY_GAP_TOLERANCE * error + 1e-9 * len(target):
            break
        dual += 0.9 * slack**2 * residual / np.abs(slack * residual).max()
    slopes = best[1:] * unit
    return np.r_[best[0] - slopes @ centre, slopes], float(error), float(floor)
