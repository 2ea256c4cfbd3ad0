"""Vector search with bound-based pruning for very large catalogs.

The bounds hold for each individual result list at any data size. When the data does not allow
pruning, the search scans more candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from marquee.model import Model
from marquee.operators.recommend import DEFAULT_LIST_LENGTH, Recommender
from marquee.operators.search.shards import Shards, with_geometry

# Number of largest movie vectors scored against every user.
SHORTLIST_SIZE = 4096


def recommend_from_candidates(
    model: Model, watched: DataFrame, n: int = DEFAULT_LIST_LENGTH
) -> DataFrame:
    """Return the top `n` unwatched movies for each user in the model.

    For most users, the top `n` provably lie within a small shortlist, so only their watches of
    shortlisted movies are shuffled. For users with niche preferences, the search expands to the
    relevant parts of the catalog.
    """
    return Recommender(model, SHORTLIST_SIZE).best_unseen(watched, n)


def similar_movies(
    model: Model,
    movies: DataFrame,
    n: int = DEFAULT_LIST_LENGTH,
    tolerance: float = 0.009,
) -> DataFrame:
    """Return `n` approximate nearest neighbours for each catalog movie with a nonzero vector.

    Each neighbour's cosine `similarity` is at most `tolerance` below that of the true n-th nearest.
    The search terminates earlier on denser catalogs.
    """
    eligible_movies = model.movies.filter("array_max(features) > 0").join(
        movies, "movie_id", "left_semi"
    )
    unit_norm_columns = {"features": col("direction"), "norm": lit(1.0), "band": lit(0)}
    unit_vectors = with_geometry(eligible_movies, model.n_components).withColumns(
        unit_norm_columns
    )
    shards = Shards(unit_vectors, model.n_components, model.num_movies, tolerance)
    return shards.neighbours(n).selectExpr(
        "owner AS movie_id",
        "rank",
        "movie_id AS similar_movie_id",
        "score AS similarity",
    )
