"""Cumulative-link ordinal regression on sparse binary features (McCullagh, 1980).

P(grade <= k) = sigmoid(threshold_k - margin), where the margin is the sum of the weights of a row's
active features. The weights are shared across all thresholds, and the thresholds increase with k.
"""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

from solarcast.llm.arrays import sigmoid

MAX_STEPS = 1_000
LBFGS_HISTORY_SIZE = 10
MAX_LINE_SEARCH_STEPS = 40

# Stop when the relative decrease in the objective over the history window falls below this tolerance.
MIN_IMPROVEMENT = 1e-4

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def grade_probabilities(margins: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of each grade, with one row per margin."""
    return np.diff(sigmoid(thresholds - margins[:, None]), axis=1, prepend=0, append=1)


def fit_cumulative_link(
    rows: np.ndarray,
    columns: np.ndarray,
    grades: np.ndarray,
    counts: np.ndarray,
    width: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with an L1 `penalty` on the weights.

    `rows` and `columns` are the coordinates of the nonzero features. `grades` must cover at least two
    consecutive classes starting at 0, and `counts` holds each row's sample weight. The loss is
    infinite unless the thresholds are strictly increasing.
    """

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        edges = np.concatenate([[-np.inf], params[width:], [np.inf]])
        if (np.diff(edges) <= 0).any():
            return np.inf, params
        margins = np.bincount(rows, params[columns], len(grades))
        lower = edges[grades] - margins
        upper = edges[grades + 1] - margins
        gap_term = -np.expm1(-np.diff(edges))[grades]
        d_lower = counts * (sigmoid(lower) + 1 / gap_term - 1)
        d_upper = counts * (sigmoid(upper) - 1 / gap_term)
        d_edges = np.bincount(grades, d_lower, len(edges)) + np.bincount(
            grades + 1, d_upper, len(edges)
        )
        d_weights = -np.bincount(columns, (d_lower + d_upper)[rows], width)
        value = counts @ (
            np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_term)
        )
        return value, np.concatenate([d_weights, d_edges[1:-1]])

    cdf = np.cumsum(np.bincount(grades, counts))[:-1] / counts.sum()
    initial = np.concatenate([np.zeros(width), np.log(cdf / (1 - cdf))])
    support = np.concatenate(
        [np.bincount(columns, counts[rows], width), np.full(len(cdf), counts.sum())]
    )
    solution = _minimise_owlqn(
        loss,
        initial,
        np.where(np.arange(len(initial)) < width, penalty, 0),
        1 / (support + 1),
    )
    return solution[:width], solution[width:]


def _minimise_owlqn(
    loss: LossFunction, x: np.ndarray, penalties: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Minimise a convex loss plus `penalties @ |x|` using orthant-wise L-BFGS (Andrew and Gao, 2007).

    `scales` is a diagonal preconditioner that estimates the inverse Hessian up to a constant factor.
    """
    value, gradient = loss(x)
    values = deque([value], LBFGS_HISTORY_SIZE)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_STEPS):
        pseudo_gradient = gradient + np.where(
            x == 0, -np.clip(gradient, -penalties, penalties), penalties * np.sign(x)
        )
        orthant = np.sign(np.where(x == 0, -pseudo_gradient, x))
        direction = -_apply_inverse_hessian(pseudo_gradient, history, scales)
        for step_size in 0.5 ** np.arange(MAX_LINE_SEARCH_STEPS):
            trial = x + step_size * direction
            trial[(np.sign(trial) != orthant) & (penalties > 0)] = 0
            value, trial_gradient = loss(trial)
            value += penalties @ np.abs(trial)
            if value < values[-1]:
                break
        else:
            break
        if (trial - x) @ (trial_gradient - gradient) > 0:
            history.append((trial - x, (trial_gradient - gradient) * (trial != x)))
        x, gradient = trial, trial_gradient
        values.append(value)
        if (
            len(values) == LBFGS_HISTORY_SIZE
            and values[0] - value < MIN_IMPROVEMENT * value
        ):
            break
    return x


def _apply_inverse_hessian(
    vector: np.ndarray, history: Sequence[tuple], scales: np.ndarray
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over the stored (step, gradient difference) pairs."""
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    vector = vector * scales
    if history:
        step, grad_diff = history[-1]
        vector *= step @ grad_diff / (grad_diff @ (scales * grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector += step * (alpha - grad_diff @ vector / (step @ grad_diff))
    return vector
