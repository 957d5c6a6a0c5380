"""Tests for the memory usage of model fitting in a Python worker."""

import tracemalloc

import numpy as np
import pyarrow as pa

from solarcast.numerics.lasso import CHUNK_SIZE, fit_cumulative, fit_cumulative_batches

VARIANTS = [(0.01, [True] * 3)]


def make_batch(num_series: int) -> tuple[pa.Array, pa.Array]:
    values = np.random.default_rng(1).normal(size=(num_series, 3, 8, 5))
    values[..., 0] = 1
    gram_entries = np.einsum("nsri,nsrj->nsij", values, values)[
        :, :, *np.triu_indices(5)
    ]
    return pa.array([[0.0] * 4] * num_series), pa.array(gram_entries.tolist())


def test_peak_memory_does_not_grow_with_batch_size():
    def measure_peak_memory(num_series: int) -> int:
        batch = make_batch(num_series)
        tracemalloc.start()
        try:
            assert (
                sum(map(len, fit_cumulative_batches([batch], VARIANTS))) == num_series
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert 1.5 * measure_peak_memory(2 * CHUNK_SIZE) > measure_peak_memory(
        10 * CHUNK_SIZE
    )


def test_chunked_fit_matches_full_batch_fit():
    batch = make_batch(2 * CHUNK_SIZE + 7)
    assert pa.concat_arrays(
        list(fit_cumulative_batches([batch], VARIANTS))
    ) == fit_cumulative(*batch, VARIANTS)
