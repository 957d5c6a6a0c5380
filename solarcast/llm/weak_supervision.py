"""Weak supervision from noisy labeling functions that vote 1, -1 or 0 (abstain).

Both fit functions take distinct rows and their `counts`, so the input size is independent of the corpus size.
"""

from dataclasses import dataclass

import numpy as np

from solarcast.llm.arrays import sigmoid

MAX_STEPS = 500
TOLERANCE = 1e-9

# Prior accuracy of each labeling function, as pseudo-counts: 16 correct votes out of 20. This breaks
# the symmetry between the classes and prevents a small corpus from flipping them.
PRIOR_RIGHT, PRIOR_VOTES = 16, 20

# Clip the estimates so that no labeling function or group base rate is too confident to be outvoted.
RELIABILITY_RANGE = (0.55, 0.98)
BASE_RATE_RANGE = (0.2, 0.8)


@dataclass(frozen=True)
class LabelModel:
    """The accuracy of each labeling function when it does not abstain, and the positive rate of each group."""

    reliabilities: np.ndarray
    base_rates: np.ndarray

    def posterior(self, votes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return the probability that each item is positive, assuming independent labeling errors."""
        return sigmoid(
            _logit(self.base_rates)[groups] + votes @ _logit(self.reliabilities)
        )


def fit_label_model(
    votes: np.ndarray, groups: np.ndarray, counts: np.ndarray, n_groups: int
) -> LabelModel:
    """Estimate reliabilities and base rates by expectation-maximisation (Dawid and Skene, 1979)."""
    model = LabelModel(
        np.full(votes.shape[1], PRIOR_RIGHT / PRIOR_VOTES), np.full(n_groups, 0.5)
    )
    for _ in range(MAX_STEPS):
        n_positive = counts * model.posterior(votes, groups)
        n_correct = n_positive @ (votes > 0) + (counts - n_positive) @ (votes < 0)
        reliabilities = (n_correct + PRIOR_RIGHT) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        base_rates = (np.bincount(groups, n_positive, n_groups) + 1) / (
            np.bincount(groups, counts, n_groups) + 2
        )
        model = LabelModel(
            np.clip(reliabilities, *RELIABILITY_RANGE),
            np.clip(base_rates, *BASE_RATE_RANGE),
        )
        if np.allclose(counts * model.posterior(votes, groups), n_positive, TOLERANCE):
            break
    return model


def fit_soft_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, ridge: float = 0.1
) -> np.ndarray:
    """Fit a logistic regression to soft `targets` between 0 and 1 and return its weights.

    Each step minimises a quadratic upper bound on the loss (Jaakkola and Jordan), so it cannot overshoot.
    """
    weights = np.zeros(features.shape[1])
    rhs = features.T @ (counts * (targets - 0.5))
    for _ in range(MAX_STEPS):
        margins = np.maximum(np.abs(features @ weights), TOLERANCE)
        curvature = (
            features.T * counts * np.tanh(margins / 2) / (2 * margins)
        ) @ features
        prev_weights = weights
        weights = np.linalg.solve(curvature + ridge * np.eye(len(weights)), rhs)
        if np.abs(weights - prev_weights).max() < TOLERANCE:
            break
    return weights


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
