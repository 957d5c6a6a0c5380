"""Validate the executor-side solvers against optimality conditions and exhaustive search."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pytest import approx

from solarcast.numerics.absolute import fit_least_absolute
from solarcast.numerics.arbitrage import optimize_daily_schedule
from solarcast.numerics.categories import fit_categorical_series
from solarcast.numerics.lasso import solve_lasso, standardize

many_examples = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def tables(max_rows: int, max_columns: int):
    """Generate matrices with few distinct values, so constant, duplicate and collinear columns are common."""
    shapes = st.tuples(st.integers(1, max_rows), st.integers(2, max_columns))
    return arrays(
        float, shapes, elements=st.integers(-3, 3).map(lambda value: value / 10)
    )


@many_examples
@given(
    tables(12, 9),
    st.sampled_from([0.0, 0.001, 1.0, 10.0]),
    st.sampled_from([1.0, 1e5]),
    st.booleans(),
)
def test_lasso_satisfies_optimality_conditions(data, alpha, target_scale, warm_start):
    data[:, -1] *= target_scale
    shifted = np.c_[np.ones(len(data)), data - data[0]]
    mean, scale, gram, xty = standardize(data[:1], (shifted.T @ shifted)[None])
    (coef,), (converged,) = solve_lasso(
        gram, xty, alpha, solve_lasso(gram, xty, 0.01)[0] * warm_start
    )
    assert converged

    scaled = (data - mean)[:, :-1] / scale
    neg_gradient = scaled.T @ (data[:, -1] - mean[0, -1] - scaled @ coef) / len(data)
    assert neg_gradient[coef != 0] == approx(
        alpha * np.sign(coef[coef != 0]), abs=1e-10 * target_scale
    )
    assert (np.abs(neg_gradient) <= alpha + 1e-10 * target_scale).all()
    assert (coef[np.ptp(data[:, :-1], axis=0) == 0] == 0).all()


@pytest.mark.parametrize("alpha", [0.0, 1.0])
def test_lasso_converges_when_rounding_error_makes_gram_matrix_indefinite(alpha):
    sqrt_half = np.sqrt(0.5)
    gram = np.array(
        [[[1, 0, sqrt_half], [0, 1, sqrt_half], [sqrt_half, sqrt_half, 1 - 1e-10]]]
    )
    xty = np.array([[100, 100, 200 * sqrt_half + 1e-8]])
    (coef,), (converged,) = solve_lasso(
        gram, xty, alpha, start=np.array([50.0, 50.0, 0.0])
    )
    assert converged and np.abs(xty[0] - gram[0] @ coef).max() <= alpha + 1e-6


def test_lasso_flags_overflow_and_solves_rest_of_batch():
    coef, converged = solve_lasso(
        np.array([[[np.nan]], [[1.0]]]), np.array([[np.inf], [5.0]]), 1.0
    )
    assert converged.tolist() == [False, True] and coef[1] == approx([4])


def assert_category_model_optimal(data: np.ndarray, alpha: float) -> None:
    """Assert that the fit satisfies the Lasso optimality conditions with column 0 (the category) one-hot encoded."""
    levels = np.unique(data[:, 0], return_inverse=True)[1]
    shifted = np.c_[np.ones(len(data)), data - data[0]]
    sums = np.array(
        [
            shifted[levels == level].T @ shifted[levels == level]
            for level in range(levels.max() + 1)
        ]
    )
    slopes, intercepts = fit_categorical_series(data[0], sums, 0, alpha).values()

    encoded = np.c_[data[:, 1:-1], np.eye(len(sums))[levels][:, 1:]]
    scale = np.where(np.ptp(encoded, axis=0) > 0, encoded.std(axis=0), 1)
    coef = np.r_[slopes[1:], intercepts[1:] - intercepts[0]] * scale
    residual = data[:, -1] - data[:, :-1] @ slopes - intercepts[levels]
    neg_gradient = (encoded - encoded.mean(axis=0)).T @ residual / len(data) / scale
    active = np.abs(coef) > 1e-5
    assert (
        residual.mean() == approx(0, abs=1e-5)
        and (np.abs(neg_gradient) <= alpha + 1e-5).all()
    )
    assert neg_gradient[active] == approx(alpha * np.sign(coef[active]), abs=1e-5)


@many_examples
@given(tables(14, 6))
def test_category_model_satisfies_optimality_conditions(data):
    data[:, -1] *= 1000
    assert_category_model_optimal(data, 1.0)


def test_category_model_handles_high_cardinality():
    rng = np.random.default_rng(0)
    codes = rng.integers(0, 2000, 6000)
    features = rng.normal(size=(6000, 5))
    target = features @ [300, -200, 0, 50, 1] + codes % 7 * 90 + rng.normal(0, 99, 6000)
    assert_category_model_optimal(np.c_[codes, features, target], 1.0)


@many_examples
@given(tables(8, 4))
def test_least_absolute_fit_matches_exhaustive_search(data):
    features = data[:, :-1]
    target = data[:, -1] * 1000
    design = np.c_[np.ones(len(data)), features]
    subsets = map(list, combinations(range(len(data)), np.linalg.matrix_rank(design)))
    planes = (np.linalg.lstsq(design[subset], target[subset])[0] for subset in subsets)
    min_error = min(np.abs(target - design @ plane).sum() for plane in planes)

    weights, error, lower_bound = fit_least_absolute(features, target)
    assert error == approx(np.abs(target - design @ weights).sum(), abs=1e-6)
    assert lower_bound - 1e-6 <= min_error and error <= min_error * 1.0002 + 1e-6


small_ints = st.integers(0, 4)
days = st.lists(
    st.tuples(small_ints, small_ints, st.integers(0, 9), small_ints),
    min_size=1,
    max_size=10,
)


@many_examples
@given(days, st.integers(0, 6))
def test_battery_schedule_profit_matches_dynamic_programming(quarters, capacity):
    offers = [
        (max_charge, gain + spread, max_discharge, gain)
        for max_charge, max_discharge, gain, spread in quarters
    ]
    best_profits = {0: 0}
    for max_charge, cost, max_discharge, gain in offers:
        previous_profits, best_profits = best_profits, {}
        for charge, profit in previous_profits.items():
            for delta in range(
                -min(max_discharge, charge), min(max_charge, capacity - charge) + 1
            ):
                candidate = profit - delta * (cost if delta > 0 else gain)
                best_profits[charge + delta] = max(
                    candidate, best_profits.get(charge + delta, candidate)
                )

    profit = charge = 0
    for (max_charge, cost, max_discharge, gain), delta in zip(
        offers, optimize_daily_schedule(offers, capacity), strict=True
    ):
        charge += delta
        assert -max_discharge <= delta <= max_charge and 0 <= charge <= capacity
        profit -= delta * (cost if delta > 0 else gain)
    assert profit == max(best_profits.values())
