from contextlib import closing
from itertools import islice, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import Broadcast
from pyspark.sql.functions import expr, lit, spark_partition_id

from marquee.functions.least_squares import solve_nnls
from marquee.operators.factorization import by_shuffle, fit, sums
from marquee.operators.factorization.fit import (
    Factorizer,
    FitSettings,
    MatrixTooSmallError,
)
from marquee.operators.matrix import matrix_cells
from marquee.queries import training
from marquee.sources.model_store import ModelStore
from tests.dense import CELLS_SCHEMA, DenseMatrix, make_model, sweep
from tests.support import assert_same_rows, create_dataframe, sorted_rows, write_source


def random_cells(seed=0):
    """Generate a sparse matrix with a hot user, a hot movie, and IDs whose only score is 0."""
    rng = np.random.default_rng(seed)
    cells = [
        (user * 2**33, movie - 5, float(rng.choice([0, 0.7, 2.1, 3.8])))
        for user, movie in product(range(60), range(25))
        if user == 0 or movie == 0 or rng.random() < 0.15
    ]
    return [*cells, (-1, 500, 0.0)]


def fit_model(spark, cells, settings, partitions=1):
    with Factorizer(
        create_dataframe(spark, CELLS_SCHEMA, cells).repartition(partitions)
    ) as factorizer:
        model = factorizer.fit(settings)
        assert (model.users.count(), model.movies.count()) == DenseMatrix.of(
            cells
        ).scores.shape
        return DenseMatrix.of(cells).factors(model)


@pytest.mark.parametrize(
    "limits",
    [
        {"sweep.MAX_CELLS_PER_TASK": 20},
        {
            "sweep.MAX_CELLS_PER_TASK": 50,
            "sums.MAX_FETCHED_ELEMENTS": 1,
            "sums.ELEMENTS_PER_PIECE": 16,
            "sums.FAN_IN": 4,
        },
        {"fit.MAX_BROADCAST_ELEMENTS": 1, "sweep.MAX_CELLS_PER_TASK": 20},
        {
            "fit.MAX_BROADCAST_ELEMENTS": 1,
            "sweep.MAX_CELLS_PER_TASK": 20,
            "by_shuffle.MAX_GRID_ROWS": 2,
        },
    ],
    ids=[
        "many tasks",
        "sums added by Spark",
        "shuffled, with the busy user spread out",
        "a grid",
    ],
)
def test_fit_is_independent_of_partitioning_and_row_order(spark, monkeypatch, limits):
    cells = random_cells()
    settings = FitSettings(n_components=4, max_iter=5)
    expected_factors = fit_model(spark, cells, settings)
    for name, value in limits.items():
        monkeypatch.setattr(f"marquee.operators.factorization.{name}", value)
    for actual, expected in zip(
        fit_model(spark, cells[::-1], settings, partitions=5), expected_factors
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-9)


@pytest.mark.usefixtures("any_limits")
def test_fit_is_unaffected_by_cache_eviction(spark, monkeypatch):
    cells = random_cells()
    settings = FitSettings(n_components=3, max_iter=2)
    expected_factors = fit_model(spark, cells, settings)
    # Each sweep logs on completion, so this clears the cache after every sweep.
    monkeypatch.setattr(fit.logger, "info", lambda *_: spark.catalog.clearCache())
    for actual, expected in zip(fit_model(spark, cells, settings), expected_factors):
        np.testing.assert_allclose(actual, expected, atol=1e-9)


@pytest.mark.usefixtures("any_limits")
def test_refine_matches_dense_reference(spark):
    cells = random_cells()
    rng = np.random.default_rng(1)
    dense = DenseMatrix.of(cells)
    initial_model = make_model(
        spark,
        {key: rng.random(3) for key in [*dense.user_ids[5:], 123]},
        {key: rng.random(3) * [1, 0, 1] for key in [*dense.movie_ids[3:], 456]},
    )
    users, movies = dense.factors(initial_model)
    expected_errors = []
    for _ in range(4):
        sweep(dense.scores, users, movies)
        expected_errors.append(np.linalg.norm(dense.scores - users @ movies.T))

    with Factorizer(create_dataframe(spark, CELLS_SCHEMA, cells)) as factorizer:
        model, errors = factorizer.refine(initial_model, 4)
        assert (model.users.count(), model.movies.count()) == dense.scores.shape
        for actual, expected in zip(dense.factors(model), (users, movies)):
            np.testing.assert_allclose(actual, expected, atol=1e-9)
    assert errors == pytest.approx(expected_errors)


@pytest.mark.usefixtures("any_limits")
def test_zero_matrix_yields_zero_factors(spark):
    users, movies = fit_model(
        spark, [(1, 1, 0.0), (2, 2, 0.0), (3, 3, 0.0)], FitSettings()
    )
    assert not users.any() and not movies.any()


@pytest.mark.parametrize(
    "cells", [[(1, 1, 3.8), (1, 2, 0.7)], [(1, 1, 3.8), (2, 1, 0.7)]]
)
def test_fit_rejects_single_user_or_single_movie(spark, cells):
    with pytest.raises(MatrixTooSmallError, match="must be at least 1"):
        fit_model(spark, cells, FitSettings())


def block_diagonal_cells(group_sizes):
    """Build a block-diagonal matrix in which each user group scores only its own two movies."""
    groups = np.repeat(range(len(group_sizes)), group_sizes).tolist()
    return [
        (user, 2 * group + i, 3.8) for user, group in enumerate(groups) for i in (0, 1)
    ]


def test_training_reconstructs_every_user_group(spark, tmp_path):
    cells = block_diagonal_cells([20] * 9)
    ratings = [
        (key, user, movie, 5.0, True) for key, (user, movie, _) in enumerate(cells)
    ]
    folder = write_source(spark, tmp_path, ratings=ratings).folder

    weights = np.array(
        [row[3] for row in sorted_rows(training.fit_factors(spark, folder))]
    )
    movies, users = np.split(weights.reshape(-1, 10), [18])
    np.testing.assert_allclose(users @ movies.T, DenseMatrix.of(cells).scores, atol=0.1)
    assert training.train_and_register_model(spark, folder).first().rmse < 0.02
    explained_ratios = [
        row[-1] for row in sorted_rows(training.rank_sweep(spark, folder))
    ]
    assert explained_ratios == pytest.approx([2 / 9, 5 / 9, 1], rel=0.01)


@pytest.mark.parametrize(
    ("sizes", "length"),
    [
        ([20] * 10, 10),
        ([3, 30] * 6, 10),
        ([2, 5, 40, 9, 30, 2, 35, 20], 5),
        ([30, 4, 28, 3], 2),
    ],
)
def test_block_diagonal_fit_is_near_unconstrained_optimum(spark, sizes, length):
    dense = DenseMatrix.of(block_diagonal_cells(sizes))
    users, movies = fit_model(spark, block_diagonal_cells(sizes), FitSettings(length))
    residual_norm = np.linalg.norm(dense.scores - users @ movies.T)
    assert (
        dense.scores**2
    ).sum() - residual_norm**2 >= 0.95 * dense.best_explained(length)


@pytest.mark.usefixtures("any_limits")
def test_zero_component_is_reinitialized(spark, monkeypatch):
    def init_with_zero_component(key, length, mean, seed):
        return expr(f"array(double({key} < 2), 0D)" if length > 1 else "array(1D)")

    monkeypatch.setattr(fit, "random_vector", init_with_zero_component)
    users, movies = fit_model(
        spark, block_diagonal_cells([4, 3]), FitSettings(2, max_iter=6)
    )
    np.testing.assert_allclose(
        users @ movies.T, DenseMatrix.of(block_diagonal_cells([4, 3])).scores, atol=1e-6
    )


def test_tree_aggregation_limits_fan_in_per_task(spark, monkeypatch):
    for name, value in {
        "MAX_FETCHED_ELEMENTS": 10,
        "ELEMENTS_PER_PIECE": 4,
        "FAN_IN": 5,
    }.items():
        monkeypatch.setattr(sums, name, value)
    original_gather = sums._gathered
    partition_sizes = []

    def gather_spy(*args):
        gathered_df = original_gather(*args)
        partition_sizes.append(
            dict(gathered_df.groupBy(spark_partition_id()).count().collect()).values()
        )
        return gathered_df

    monkeypatch.setattr(sums, "_gathered", gather_spy)
    arrays_df = create_dataframe(
        spark,
        sums.PIECES,
        [(part, sums.split_array(np.arange(6.0))) for part in range(30)],
    )
    assert sums.sum_partition_arrays(arrays_df, 30, 6).tolist() == [
        0,
        30,
        60,
        90,
        120,
        150,
    ]
    assert [(len(level), max(level)) for level in partition_sizes] == [
        (12, 5),
        (4, 5),
        (2, 2),
    ]


def test_shuffle_message_count_is_subquadratic_in_tile_count(spark, monkeypatch):
    monkeypatch.setattr(by_shuffle, "MAX_GRID_ROWS", 2)
    cells_df = create_dataframe(
        spark,
        CELLS_SCHEMA,
        [(user, movie, 1.0) for user in range(90) for movie in range(90)],
    )
    original_meet = by_shuffle.ShuffleSweeper._meet

    def get_max_message_count(num_tiles):
        counts = []

        def meet_spy(self, parts, messages, *args):
            counts.append(messages.count())
            return original_meet(self, parts, messages, *args)

        monkeypatch.setattr(by_shuffle.ShuffleSweeper, "_meet", meet_spy)
        monkeypatch.setattr(by_shuffle, "task_count", lambda *_: num_tiles)
        monkeypatch.setattr(fit, "MAX_BROADCAST_ELEMENTS", 1)
        with Factorizer(cells_df) as factorizer:
            factorizer.fit(FitSettings(1, max_iter=1))
        return max(counts)

    assert [get_max_message_count(num_tiles) for num_tiles in (4, 16)] == [
        4 * 2,
        16 * 4,
    ]


def test_stale_broadcasts_are_destroyed(spark, monkeypatch):
    original_destroy = Broadcast.destroy
    destroy_calls = []
    monkeypatch.setattr(
        Broadcast, "destroy", lambda self: destroy_calls.append(original_destroy(self))
    )
    with Factorizer(
        create_dataframe(spark, CELLS_SCHEMA, random_cells())
    ) as factorizer:
        factorizer.fit(FitSettings(max_iter=6, tolerance=0))
        assert len(destroy_calls) == 4


def unskewed_cells(users=60, movies=25):
    """Generate a matrix with no hot users, plus a user and a movie whose only score is 0."""
    rng = np.random.default_rng(2)
    cells = [
        (user, int(movie), float(rng.choice([0, 0.7, 2.1, 3.8])))
        for user in range(users)
        for movie in rng.choice(movies, 3, replace=False)
    ]
    return [*cells, (-1, 500, 0.0)]


@pytest.mark.parametrize(
    "movies", [25, 5], ids=["many movies", "shards without movies"]
)
def test_tile_local_user_updates_match_broadcast_fit(spark, monkeypatch, movies):
    cells = unskewed_cells(movies=movies)
    settings = FitSettings(n_components=3, max_iter=4)
    expected_factors = fit_model(spark, cells, settings)
    monkeypatch.setattr(fit, "MAX_BROADCAST_ELEMENTS", 1)
    monkeypatch.setattr(by_shuffle, "task_count", lambda *_: 8)
    monkeypatch.delattr(by_shuffle.ShuffleSweeper, "_moving_both")
    for actual, expected in zip(fit_model(spark, cells, settings), expected_factors):
        np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_previous_shuffle_sweep_remains_readable(spark):
    cells_df = create_dataframe(spark, CELLS_SCHEMA, unskewed_cells())
    initial_movies_df = cells_df.selectExpr(
        "movie_id", "array(1D) AS features"
    ).distinct()
    with closing(by_shuffle.ShuffleSweeper(cells_df, cells_df.count())) as sweeper:
        *_, previous_sweep, _ = islice(sweeper.sweeps(initial_movies_df, None, 1, 1), 4)
        assert [df.count() for df in previous_sweep.vectors()] == [
            61,
            initial_movies_df.count(),
        ]


def test_large_catalog_factors_are_not_collected_to_driver(spark, monkeypatch):
    pairs_df = spark.range(60_000).selectExpr(
        "id % 997 AS user_id", "id % 20000 AS movie_id"
    )
    cells_df = pairs_df.withColumn("interaction_score", lit(1.0))
    monkeypatch.setattr(
        type(cells_df), "toArrow", lambda _: pytest.fail("a table was fetched")
    )
    with Factorizer(cells_df) as factorizer:
        model = factorizer.fit(FitSettings(max_iter=2))
        assert (model.users.count(), model.movies.count()) == (997, 20_000)


def test_duplicate_pairs_can_be_averaged(spark):
    scores_df = create_dataframe(
        spark, CELLS_SCHEMA, [(1, 1, 1.0), (1, 1, 2.0), (1, 1, None), (1, 2, None)]
    )
    assert_same_rows(matrix_cells(scores_df, average_repeats=True), [(1, 1, 1.5)])


def brute_force_min_error(vectors, scores):
    """Return the minimum NNLS squared error by trying every subset of nonzero components."""
    errors = [scores @ scores]
    for mask in product([False, True], repeat=vectors.shape[1]):
        weights = np.linalg.lstsq(vectors[:, mask], scores)[0]
        if (weights >= 0).all():
            errors.append(((scores - vectors[:, mask] @ weights) ** 2).sum())
    return min(errors)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 6),
    st.integers(1, 12),
    st.sampled_from([0, 1e-3, 1]),
)
def test_nnls_handles_collinear_components(seed, n_components, num_movies, noise_scale):
    rng = np.random.default_rng(seed)
    vectors = rng.random((num_movies, 1)) + noise_scale * rng.random(
        (num_movies, n_components)
    )
    vectors *= rng.choice([0, 1e-4, 1, 1, 100], n_components)
    scores = rng.random((4, num_movies)) * (rng.random((4, num_movies)) < 0.6)
    for row, weights in zip(scores, solve_nnls(scores @ vectors, vectors.T @ vectors)):
        assert (weights >= 0).all()
        error = ((row - vectors @ weights) ** 2).sum()
        assert error <= brute_force_min_error(vectors, row) * (1 + 1e-6) + 1e-10


def test_fold_in_finds_optimal_factors_for_new_users(odd):
    model = ModelStore(odd.spark, odd.folder).latest()
    dense = DenseMatrix.of_source(odd)
    movies = dict(model.movies.collect())
    vectors = np.array(list(movies.values()))
    rows = sorted_rows(training.fold_in_new_users(odd.spark, odd.folder))

    new_users = set(dense.user_ids) - dict(model.users.collect()).keys()
    assert new_users and [row[:2] for row in rows] == sorted(
        product(new_users, range(3))
    )
    for user in new_users:
        scores_by_movie = dict(
            zip(dense.movie_ids, dense.scores[dense.user_ids.index(user)])
        )
        scores = np.array([scores_by_movie.get(movie, 0) for movie in movies])
        _, _, weights, errors = zip(*(row for row in rows if row[0] == user))
        assert errors[0] == pytest.approx(((scores - vectors @ weights) ** 2).sum())
        assert errors[0] == pytest.approx(brute_force_min_error(vectors, scores))
