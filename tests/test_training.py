import logging
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from marquee.operators.factorization.fit import Factorizer, FitSettings
from marquee.plans.training import backtest, compare_model_sizes, train_model
from marquee.plans.warm_start import warm_start
from marquee.queries import training
from marquee.queries.common import load_scored_pairs
from marquee.queries.common_sql import build_scored_pairs_cte as scored_pairs_sql
from marquee.sources.model_store import ModelStore
from tests.dense import DenseMatrix, sweep
from tests.support import AS_OF, assert_same_rows, failing_on_call, sorted_rows, run_sql

FAST_FIT_SETTINGS = FitSettings(max_iter=2)


@pytest.fixture
def pairs(odd):
    return load_scored_pairs(odd.spark, odd.folder)


def test_logged_run_matches_saved_model(odd, pairs, models, caplog):
    with caplog.at_level(logging.INFO, "marquee"):
        trained_model = train_model(pairs, models, AS_OF)
    loaded_model = ModelStore(odd.spark, models.path).latest()
    dense = DenseMatrix.of_source(odd)
    user_factors, movie_factors = dense.factors(loaded_model)
    residuals = dense.scores - user_factors @ movie_factors.T

    [run], [metadata] = models.runs().collect(), models.read("model_metadata").collect()
    assert run.run_id == metadata.run_id == loaded_model.run_id == trained_model.run_id
    assert (run.run_name, run.status) == ("training_20260108_000000", "FINISHED")
    assert run.params.matrix_shape == "x".join(map(str, residuals.shape))
    assert (metadata.num_users, metadata.num_movies) == residuals.shape
    assert run.metrics.asDict() == pytest.approx(
        {
            "rmse": np.sqrt(np.mean(residuals**2)),
            "mae": np.mean(np.abs(residuals)),
            "sparsity": np.mean(dense.scores == 0),
            "reconstruction_error": np.linalg.norm(residuals),
        }
    )
    preview_counts = Counter(
        r.args[0] for r in caplog.records if r.msg.startswith("Preview")
    )
    assert preview_counts == dict.fromkeys(dense.user_ids[:3], 5)


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_nmf_fit_is_close_to_unconstrained_optimum(request, data):
    source = request.getfixturevalue(data)
    dense = DenseMatrix.of_source(source)
    rows = sorted_rows(training.fit_factors(source.spark, source.folder))
    assert [row[1] for row in rows[::10]] == dense.movie_ids + dense.user_ids
    weights = np.array([row[3] for row in rows]).reshape(-1, 10)
    movie_factors, user_factors = np.split(weights, [len(dense.movie_ids)])
    residual_norm = np.linalg.norm(dense.scores - user_factors @ movie_factors.T)
    assert (weights >= 0).all()
    assert (dense.scores**2).sum() - residual_norm**2 >= 0.9 * dense.best_explained(10)

    [run] = training.train_and_register_model(source.spark, source.folder).collect()
    assert run[:6] == ("training_20260108_000000", "FINISHED", "NMF", "random", 200, 10)
    assert run.reconstruction_error == pytest.approx(residual_norm)


def test_partially_saved_run_is_not_served(pairs, models, monkeypatch):
    first_model = train_model(pairs, models, AS_OF, FAST_FIT_SETTINGS)
    with failing_on_call(monkeypatch, ModelStore, "_write", call=4):
        train_model(pairs, models, AS_OF + timedelta(days=1), FAST_FIT_SETTINGS)
    assert models.serving_run_ids(5) == [first_model.run_id]


def test_rank_sweep_fit_is_near_optimal_at_each_rank(sample):
    dense = DenseMatrix.of_source(sample)
    rows = sorted_rows(training.rank_sweep(sample.spark, sample.folder))
    assert [row[0] for row in rows] == [2, 5, 10]
    for rank, sum_of_squares, error, rmse, explained_ratio in rows:
        assert sum_of_squares == pytest.approx((dense.scores**2).sum())
        assert rmse == pytest.approx(error / np.sqrt(dense.scores.size))
        assert 0.9 <= explained_ratio * sum_of_squares / dense.best_explained(rank) <= 1


def test_model_size_comparison_runs_are_logged_but_not_served(pairs, models):
    comparison_df = compare_model_sizes(pairs, models, AS_OF, [1, 2, 500])
    assert sorted(row.n_components for row in comparison_df.collect()) == [1, 2]
    assert models.runs().count() == 2
    assert models.serving_run_ids() == []


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_warm_start_matches_ten_dense_solver_iterations(request, data):
    source = request.getfixturevalue(data)
    dense = DenseMatrix.of_source(source)
    user_factors, movie_factors = dense.factors(
        ModelStore(source.spark, source.folder).latest()
    )
    expected = []
    for iteration in range(11):
        expected.append(
            (
                iteration,
                float(np.linalg.norm(dense.scores - user_factors @ movie_factors.T)),
            )
        )
        sweep(dense.scores, user_factors, movie_factors)
    assert_same_rows(
        training.warm_start_training(source.spark, source.folder), expected
    )


def test_interrupted_warm_start_resumes_with_same_result(
    pairs, models, tmp_path, monkeypatch
):
    base_model = train_model(pairs, models, AS_OF, FAST_FIT_SETTINGS)
    saved_user_factors = sorted_rows(base_model.users)
    next_day = AS_OF + timedelta(days=1)
    reference_store = ModelStore(models.spark, str(tmp_path / "uninterrupted"))
    expected = warm_start(
        base_model, pairs, reference_store, next_day, sweeps=4, save_every=4
    )

    with failing_on_call(monkeypatch, Factorizer, "refine", call=2):
        warm_start(base_model, pairs, models, next_day, sweeps=4, save_every=2)
    assert models.serving_run_ids(5) == [base_model.run_id]

    original_refine, calls = Factorizer.refine, []
    monkeypatch.setattr(
        Factorizer, "refine", lambda *args: calls.append(args) or original_refine(*args)
    )
    for _ in range(2):
        assert_same_rows(
            warm_start(base_model, pairs, models, next_day, sweeps=4, save_every=2),
            expected,
        )
    assert len(calls) == 1
    assert models.serving_run_ids(5)[1:] == [base_model.run_id]
    assert sorted_rows(models.load(base_model.run_id).users) == saved_user_factors


def test_model_predicts_holdout_watches(sample):
    train_cte = scored_pairs_sql(
        "known",
        "(FROM watched_movies WHERE coalesce(watched_at < '2025-12-01', true))",
        "(FROM ratings WHERE coalesce(rated_at < '2025-12-01', true))",
    )
    sql = f"WITH {train_cte} SELECT user_id, movie_id FROM known WHERE interaction_score IS NOT NULL"
    train_pairs = set(sorted_rows(run_sql(sample.folder, sql)))
    sql = (
        "SELECT user_id, movie_id FROM watched_movies WHERE watched_at >= '2025-12-01'"
    )
    holdout_pairs = set(sorted_rows(run_sql(sample.folder, sql)))
    user_ids = {user_id for user_id, _ in holdout_pairs} & {
        user_id for user_id, _ in train_pairs
    }
    popular_movies = [
        movie_id
        for movie_id, _ in Counter(m for _, m in sorted(train_pairs)).most_common()
    ]
    baseline_hits = sum(
        len(
            holdout_pairs.intersection(
                [
                    (user_id, m)
                    for m in popular_movies
                    if (user_id, m) not in train_pairs
                ][:5]
            )
        )
        for user_id in user_ids
    )

    recommendations = sorted_rows(
        training.holdout_recommendations(sample.spark, sample.folder)
    )
    assert [row[:2] for row in recommendations] == [
        (u, rank) for u in sorted(user_ids) for rank in range(1, 6)
    ]
    assert all(
        (u, m) not in train_pairs and hit == ((u, m) in holdout_pairs)
        for u, _, m, _, hit in recommendations
    )
    assert sum(row[-1] for row in recommendations) >= baseline_hits / 2


def test_holdout_rows_do_not_leak_into_training(odd):
    watches_df = odd.read("watched_movies")
    ratings_df = odd.read("ratings")
    train_ratings_df = ratings_df.filter(
        "coalesce(rated_at < TIMESTAMP_NTZ '2025-12-01', true)"
    )
    perturbed_id_expr = (
        "if(watched_at >= TIMESTAMP_NTZ '2025-12-01', movie_id + 777, movie_id)"
    )
    perturbed_watches_df = watches_df.withColumn("movie_id", expr(perturbed_id_expr))
    baseline_df = backtest(watches_df, ratings_df, training.HOLDOUT_FROM)
    result_df = backtest(perturbed_watches_df, train_ratings_df, training.HOLDOUT_FROM)
    assert train_ratings_df.count() < ratings_df.count() and sorted_rows(
        perturbed_watches_df
    ) != sorted_rows(watches_df)
    assert_same_rows(
        baseline_df.drop("movie_id", "hit"), result_df.drop("movie_id", "hit")
    )


@pytest.mark.parametrize(
    "query",
    [
        training.train_and_register_model,
        training.fit_factors,
        training.warm_start_training,
        training.fold_in_new_users,
        training.rank_sweep,
        training.holdout_recommendations,
    ],
)
def test_training_returns_no_rows_without_interactions(empty, query):
    assert query(empty.spark, empty.folder).collect() == []
