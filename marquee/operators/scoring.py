"""Model predictions and full-matrix reconstruction error, computed without scoring zero cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, expr, inline, lit, sqrt, struct

from marquee.functions.vectors import dot
from marquee.model import Model
from marquee.operators.joins import salted_join
from marquee.operators.ordering import top_per_group
from marquee.sources.schemas import USER_MOVIE_KEY


def with_predictions(
    pairs: DataFrame, model: Model, like: DataFrame | None = None
) -> DataFrame:
    """Add `predicted_score` to each pair, dropping those whose user or movie is not in the model.

    `like` is a cheaper DataFrame with roughly the same pairs, used to detect skewed join keys.
    """
    like = pairs if like is None else like
    users = model.users.withColumnRenamed("features", "taste")
    movies = model.movies.withColumnRenamed("features", "profile")
    with_user_factors = salted_join(pairs, users, "user_id", like=like)
    with_factors = salted_join(with_user_factors, movies, "movie_id", like=like)
    prediction = dot("taste", "profile", model.n_components)
    return with_factors.select(*pairs.columns, prediction.alias("predicted_score"))


def preview_recommendations(
    model: Model, interactions: DataFrame, users: int, n: int
) -> DataFrame:
    """Return the top `n` movies for the first `users` users by ID.

    Movies with a positive interaction score for the user are excluded. For a small number of
    users, a single scan of the movies is cheaper than building a search index.
    """
    user_vectors = dict(model.users.orderBy("user_id").take(users))
    user_structs = [
        struct(lit(user_id).cast("bigint").alias("user_id"), lit(vector).alias("taste"))
        for user_id, vector in user_vectors.items()
    ]
    seen = interactions.filter(
        col("user_id").isin(*user_vectors) & (col("interaction_score") > 0)
    )
    candidates = (
        model.movies.select("*", inline(array(*user_structs)))
        .select(
            *USER_MOVIE_KEY, dot("taste", "features", model.n_components).alias("score")
        )
        .join(seen, USER_MOVIE_KEY, "left_anti")
    )
    top_movies = top_per_group(candidates, ["user_id"], [desc("score"), "movie_id"], n)
    return top_movies.select("user_id", "rank", "movie_id", "score")


def gram_matrix(n_components: int) -> Column:
    """Return an aggregate expression for the Gram matrix of `features`, in row-major order."""
    indices = range(n_components)
    sums = [
        f"sum(features[{min(i, j)}] * features[{max(i, j)}])"
        for i in indices
        for j in indices
    ]
    return expr(f"CAST(array({', '.join(sums)}) AS ARRAY<DOUBLE>)")


def compute_reconstruction_errors(
    interactions: DataFrame, model: Model, like: DataFrame | None = None
) -> DataFrame:
    """Return one row of `rmse`, `mae` and `reconstruction_error` over the full user-movie matrix.

    For an all-zero matrix, the squared error is the inner product of the two Gram matrices and,
    since predictions are non-negative, the absolute error is the inner product of the two vector
    sums. Only nonzero cells need a correction. Returns no rows if the model has no users or no
    movies. See `with_predictions` for `like`.
    """
    n_components = model.n_components
    element_sums = array(*(expr(f"sum(features[{i}])") for i in range(n_components)))
    moments = struct(
        element_sums.cast("array<double>").alias("sums"),
        gram_matrix(n_components).alias("gram"),
    )
    corrections = with_predictions(
        interactions.filter("interaction_score != 0"), model, like
    ).selectExpr(
        "zeroifnull(sum(interaction_score * (interaction_score - 2 * predicted_score))) AS squared",
        "zeroifnull(sum(abs(interaction_score - predicted_score) - predicted_score)) AS absolute",
    )

    def build_error_expr(moment: str, correction: str) -> str:
        products = f"zip_with(users.{moment}, movies.{moment}, (a, b) -> a * b)"
        return f"greatest(0, aggregate({products}, {correction}, (a, b) -> a + b)) AS {correction}"

    num_cells = float(model.num_users * model.num_movies)
    return (
        corrections.withColumn("users", model.users.agg(moments).scalar())
        .withColumn("movies", model.movies.agg(moments).scalar())
        .selectExpr(
            build_error_expr("gram", "squared"), build_error_expr("sums", "absolute")
        )
        .filter(lit(num_cells > 0))
        .select(
            sqrt(col("squared") / num_cells).alias("rmse"),
            (col("absolute") / num_cells).alias("mae"),
            sqrt("squared").alias("reconstruction_error"),
        )
    )
