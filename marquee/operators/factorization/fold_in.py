"""Compute vectors for users who became active after training, without retraining."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from marquee.functions.arrays import to_matrix, matrix_to_list_array
from marquee.functions.least_squares import solve_nnls
from marquee.model import Model
from marquee.operators.interactions import interactions
from marquee.operators.joins import salted_join
from marquee.operators.matrix import matrix_cells
from marquee.operators.scoring import gram_matrix
from marquee.session import create_empty_df

_SCHEMA = "user_id BIGINT, features ARRAY<DOUBLE>, squared_error DOUBLE"


def fold_in_users(model: Model, watched: DataFrame, ratings: DataFrame) -> DataFrame:
    """Fit a vector for each active user missing from the model, holding movie vectors fixed.

    `squared_error` is computed over all movies in the model. Other movies are ignored.
    """
    length = model.n_components
    if not length:
        return create_empty_df(watched.sparkSession, _SCHEMA)
    [flat_gram] = model.movies.agg(gram_matrix(length)).first()
    gram = np.reshape([value or 0.0 for value in flat_gram], (length, length))

    def fit_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets = to_matrix(batch["target"], length)
            vectors = solve_nnls(targets, gram)
            explained = (vectors * (2 * targets - vectors @ gram)).sum(axis=1)
            errors = (batch["squares"].to_numpy() - explained).clip(min=0)
            columns = [batch["user_id"], matrix_to_list_array(vectors), errors]
            yield pa.record_batch(columns, ["user_id", "features", "squared_error"])

    new_watches, new_ratings = (
        salted_join(df, model.users.select("user_id"), "user_id", "left_anti")
        for df in (watched, ratings)
    )
    cells = matrix_cells(interactions(new_watches, new_ratings))
    target = (
        expr(f"zeroifnull(sum(interaction_score * features[{i}]))")
        for i in range(length)
    )
    sum_squares = expr(
        "sum(if(features IS NULL, 0, interaction_score * interaction_score))"
    )
    return (
        salted_join(cells, model.movies, "movie_id", "left", like=watched)
        .groupBy("user_id")
        .agg(array(*target).alias("target"), sum_squares.alias("squares"))
        .mapInArrow(fit_users, _SCHEMA)
    )
