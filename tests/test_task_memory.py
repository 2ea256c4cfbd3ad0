"""Tests for per-task memory overhead beyond the input and output."""

import tracemalloc

import numpy as np
import pyarrow as pa

from marquee.functions.arrays import pack_arrays, to_packed_column, unpack
from marquee.functions.best_products import MovieBlockIndex, TopKMovies
from marquee.functions.least_squares import coordinate_descent, compute_weighted_sums
from marquee.operators.factorization.by_shuffle import _pack_tile

MB = 2**20


def measure_peak_memory(func):
    """Call `func` and return its result and its peak Python and NumPy allocation in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_top_k_memory_is_bounded_when_all_movies_tie():
    index = MovieBlockIndex(np.arange(256), np.random.default_rng(0).random((256, 10)))
    top_k = TopKMovies(np.zeros((5_000, 10)), np.full(5_000, 2), 0.0)
    rows = np.arange(5_000)
    _, peak = measure_peak_memory(lambda: index.improve(top_k, rows, rows % 2))
    assert top_k.settle()[1].tolist() == [1, 2, 0, 2] * 2_500
    assert peak < 50 * MB


def test_weighted_sums_avoid_input_sized_allocations():
    rng = np.random.default_rng(0)
    rows, cols = rng.integers(100, size=(2, 1_000_000), dtype=np.int32)
    scores = rng.random(len(rows))
    vectors = rng.random((100, 10))
    sums, peak = measure_peak_memory(
        lambda: compute_weighted_sums(rows, 100, cols, scores, vectors)
    )
    dense = np.bincount(rows * 100 + cols, scores).reshape(100, 100)
    np.testing.assert_allclose(sums, dense @ vectors)
    assert peak < 5 * MB


def test_coordinate_descent_has_low_memory_overhead():
    targets = np.random.default_rng(0).random((200_000, 10))
    initial_weights = np.zeros_like(targets)
    weights, peak = measure_peak_memory(
        lambda: coordinate_descent(initial_weights, targets, 2 * np.eye(10), 2)
    )
    np.testing.assert_allclose(weights, targets / 2)
    assert peak < weights.nbytes + 5 * MB


def test_unpack_copies_arrays_once():
    values = np.arange(1_000_000)
    packed = pa.scalar(pack_arrays(values))
    [unpacked], peak = measure_peak_memory(lambda: unpack(packed))
    np.testing.assert_array_equal(unpacked, values)
    assert peak < values.nbytes + 2 * MB


def test_packed_column_arrow_conversion_is_zero_copy():
    rows = [[np.arange(500_000), np.eye(3)], [], [np.empty((0, 3))]]
    bytes_before = pa.total_allocated_bytes()
    column = to_packed_column(rows)
    assert pa.total_allocated_bytes() - bytes_before < MB
    assert column.to_pylist() == [pack_arrays(*arrays) for arrays in rows]
    assert to_packed_column([]).to_pylist() == []


def test_pack_tile_does_not_buffer_all_input_rows():
    user_ids, movie_ids = np.random.default_rng(0).integers(
        -20_000, 20_000, size=(2, 1_000_000)
    )

    def generate_batches():
        for ids in zip(np.split(user_ids, 100), np.split(movie_ids, 100)):
            columns = {
                "part": np.zeros(10_000, np.int32),
                "interaction_score": ids[0] / 7,
            }
            for key, values in zip(["user_id", "movie_id"], ids):
                columns |= {
                    key: values.copy(),
                    f"{key}_shard": (values % 5).astype(np.int32),
                }
            yield pa.record_batch(columns)

    input_bytes = sum(batch.nbytes for batch in generate_batches())
    [tile], peak = measure_peak_memory(lambda: list(_pack_tile(generate_batches())))
    assert peak < input_bytes
    np.testing.assert_array_equal(unpack(tile["scores"][0])[0], user_ids / 7)
    for key, expected in {"user_id": user_ids, "movie_id": movie_ids}.items():
        ids, shards, indices = unpack(tile[key][0])
        np.testing.assert_array_equal(ids[indices], expected)
        np.testing.assert_array_equal(shards, ids % 5)
        np.testing.assert_array_equal(
            np.lexsort((ids, shards)), range(len(set(expected)))
        )
