"""Configuration for a training run."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from solarcast.columns import CANDIDATE_FEATURES, FEATURES, POWER


@dataclass(frozen=True)
class ModelSpec:
    """A model's features and target, and how its history is trimmed, split and cross-validated.

    Attributes:
        keys: The columns that identify a series; each series gets its own model.
        alphas: The Lasso penalties to search, in ascending order.
        tail_rows: The number of most recent historical rows to exclude from each series.
        train_pct: The percentage of the remaining rows used for training, oldest first.
        validation_pct: The percentage that follows, used for validation; the rest is the test split.
        folds: The number of expanding-window cross-validation folds.
    """

    keys: tuple[str, ...] = ("site_id",)
    features: tuple[str, ...] = FEATURES
    target: str = POWER
    alphas: tuple[float, ...] = (0.001, 0.01, 0.1, 1.0, 10.0)
    tail_rows: int = 96
    train_pct: int = 80
    validation_pct: int = 10
    folds: int = 5

    def __post_init__(self):
        if not (self.keys and self.features and self.alphas):
            raise ValueError(
                "a recipe needs at least one key, one feature and one alpha"
            )
        if self.alphas[0] < 0 or list(self.alphas) != sorted(set(self.alphas)):
            raise ValueError("alphas must rise and not be negative")
        if not 0 < self.train_pct <= self.train_pct + self.validation_pct <= 100:
            raise ValueError("the train and validation shares must fit in 100 percent")
        if self.tail_rows < 0 or self.folds < 1:
            raise ValueError("tail_rows must be at least 0 and folds at least 1")

    @classmethod
    def of_view_features(cls, features: Sequence[str]) -> Self:
        """Return the default spec with the given view columns, deduplicated, as its features."""
        if unknown := [name for name in features if name not in CANDIDATE_FEATURES]:
            raise ValueError(
                f"unknown feature {', '.join(unknown)}; choose from {', '.join(CANDIDATE_FEATURES)}"
            )
        return cls(features=tuple(dict.fromkeys(features)))

    @property
    def columns(self) -> tuple[str, ...]:
        """The feature columns followed by the target column."""
        return (*self.features, self.target)

    @property
    def min_train_rows(self) -> int:
        """The minimum row count that gives every fold non-empty training and validation sets."""
        return self.folds + 1
