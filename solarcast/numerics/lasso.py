"""The numeric step of a Lasso fit: from a batch of moment sums to coefficients, inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# How much floating-point noise a problem's sums are taken to have, relatively. Nearly all problems
# are solved at the first level; exactly collinear features can turn noise into a slope that needs more.
NOISE_TOLERANCES = (1e-13, 1e-11, 1e-9, 1e-7)

# The steps that a problem may take at each of those levels, for each of its features and one more.
MAX_STEPS_PER_FEATURE = 20

# Problems are solved this many at a time, which keeps the working arrays in the CPU cache.
CHUNK_SIZE = 512


def fit_variants(origin: pa.Array, sums: pa.Array, variants: list[tuple]) -> pa.Array:
    """For each row of moments, one fit per `(alpha, used)`, where `used` flags the features."""
    return _fit_from_products(to_matrix(origin), to_product_matrices(sums), variants)


def fit_cumulative(
    origin: pa.Array, steps: pa.Array, variants: list[tuple]
) -> pa.Array:
    """For each row's list of sums, the fits of the first one, the first two together, and so on."""
    counts = steps.value_lengths().to_numpy()
    offsets = np.r_[0, counts.cumsum()]
    products = to_product_matrices(steps.flatten())
    for depth in range(1, counts.max()):
        later = offsets[:-1][counts > depth] + depth
        products[later] += products[later - 1]
    return pa.ListArray.from_arrays(
        offsets,
        _fit_from_products(to_matrix(origin).repeat(counts, 0), products, variants),
    )


def fit_cumulative_batches(
    batches: Iterable[tuple[pa.Array, pa.Array]], variants: list[tuple]
) -> Iterator[pa.Array]:
    """`fit_cumulative` for a few rows at a time, as the working arrays are many times the size of their sums."""
    for origin, steps in batches:
        for first in range(0, len(origin), CHUNK_SIZE):
            yield fit_cumulative(
                origin.slice(first, CHUNK_SIZE),
                steps.slice(first, CHUNK_SIZE),
                variants,
            )


def _fit_from_products(
    origin: np.ndarray, products: np.ndarray, variants: list[tuple]
) -> pa.Array:
    mean, scale, gram, pull = standardize(origin, products)
    coefs = np.zeros((len(pull), len(variants), pull.shape[1]))
    converged = np.ones(len(pull), bool)
    for first in range(0, len(pull), CHUNK_SIZE):
        part = slice(first, first + CHUNK_SIZE)
        for index, (alpha, used) in enumerate(variants):
            problem = gram[part] * np.outer(used, used), pull[part] * used
            coefs[part, index], solved = solve_lasso(
                *problem, alpha, start=coefs[part, index - 1] * used
            )
            converged[part] &= solved
    parts = [mean[:, -1], mean[:, :-1], scale, coefs, converged]
    names = ["intercept", "mean", "scale", "coefs", "converged"]
    return pa.StructArray.from_arrays([_to_list_array(part) for part in parts], names)


def to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _to_list_array(values: np.ndarray) -> pa.Array:
    column = pa.array(values.ravel())
    for width in reversed(values.shape[1:]):
        column = pa.ListArray.from_arrays(np.arange(0, len(column) + 1, width), column)
    return column


def to_product_matrices(sums: pa.Array) -> np.ndarray:
    """The symmetric matrices whose upper triangles are in `sums`."""
    triangles = to_matrix(sums)
    size = int(np.sqrt(2 * triangles.shape[1]))
    upper, lower = np.triu_indices(size)
    products = np.empty((len(sums), size, size))
    products[:, upper, lower] = products[:, lower, upper] = triangles
    return products


def standardize(origin: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, ...]:
    """Means, feature scales, feature correlations and each scaled feature's target covariance.

    The target is the last column. A feature whose variance is only floating-point noise is
    constant: it has scale 1 and no covariance with anything, so it never enters a model.
    """
    raw = products / products[:, :1, :1]
    shift = raw[:, 0, 1:]
    mean = origin + shift
    covariance = raw[:, 1:, 1:] - shift[:, :, None] * shift[:, None, :]
    variance = np.einsum("nii->ni", covariance)
    noise_of_sums = 1e-11 * shift**2
    noise_of_values = 1e-29 * np.maximum(mean**2, 1)
    varies = (variance > noise_of_sums + noise_of_values)[:, :-1]
    scale = np.sqrt(np.where(varies, variance[:, :-1], 1.0))
    unit = varies / scale
    gram = covariance[:, :-1, :-1] * unit[:, :, None] * unit[:, None, :]
    return mean, scale, gram, covariance[:, :-1, -1] * unit


def solve_lasso(
    gram: np.ndarray, pull: np.ndarray, alpha: float, start: np.ndarray | float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise w·gram·w / 2 - pull·w + alpha * sum(|w|) for each problem of a batch.

    This is the active-set method of Osborne, Presnell and Turlach (2000). It ends on the exact
    minimiser after a few steps, where coordinate descent needs thousands of sweeps for features
    as collinear as elevation and the azimuth's cosine. A `start` nearby saves steps.

    Also tells which problems converged. The others have their last step, and disturb no neighbour.
    """
    coef = np.zeros_like(pull) + start
    converged = np.zeros(len(pull), bool)
    unsolved = np.flatnonzero(
        np.isfinite(gram).all(axis=(1, 2)) & np.isfinite(pull).all(axis=1)
    )
    for level in np.repeat(
        NOISE_TOLERANCES, int(MAX_STEPS_PER_FEATURE * (pull.shape[1] + 1))
    ):
        if not len(unsolved):
            break
        coef[unsolved], solved = _active_set_step(
            gram[unsolved], pull[unsolved], coef[unsolved], alpha, level
        )
        converged[unsolved], unsolved = solved, unsolved[~solved]
    return coef, converged


def _active_set_step(
    gram: np.ndarray, pull: np.ndarray, coef: np.ndarray, alpha: float, level: float
) -> tuple[np.ndarray, np.ndarray]:
    """One step for each problem, and whether the problem was already solved."""
    problem = np.arange(len(coef))
    identity = np.eye(coef.shape[1])
    slope = pull - np.einsum("nij,nj->ni", gram, coef)
    noise = level * (np.abs(pull).max(axis=1) + np.abs(coef).sum(axis=1))[:, None]
    sign = np.sign(coef)
    settled = ~(np.abs(slope - alpha * sign) * (sign != 0) > noise).any(axis=1)

    # Once the active features are settled, the one that gains most enters; the first on a tie.
    gain = (np.abs(slope) - alpha) * (sign == 0)
    entrant = (gain >= gain.max(axis=1, keepdims=True) - noise).argmax(axis=1)
    enters = settled & (gain[problem, entrant] > 10 * noise[:, 0])
    sign[enters, entrant[enters]] = np.sign(slope[enters, entrant[enters]])

    # The damping keeps the step finite when the active features are collinear.
    active = sign != 0
    system = np.where(
        active[:, :, None] & active[:, None, :], gram + level * identity, identity
    )
    step = np.linalg.solve(system, ((slope - alpha * sign) * active)[:, :, None])[
        :, :, 0
    ]

    # The step stops where a coefficient reaches zero, and that feature leaves.
    reach = np.divide(
        -coef, step, out=np.full_like(coef, np.inf), where=sign * step < 0
    )
    length = np.minimum(reach.min(axis=1, keepdims=True), 1.0)
    solved = settled & ~enters
    moved = np.where(reach <= length, 0.0, coef + length * step)
    return np.where(solved[:, None], coef, moved), solved
