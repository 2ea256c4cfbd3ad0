"""Build the sparse user-movie training matrix. Missing cells are implicitly 0."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc

from marquee.operators.joins import salted_join
from marquee.operators.ordering import with_rank
from marquee.session import run_concurrently
from marquee.sources.schemas import USER_MOVIE_KEY
from marquee.sources.scratch import materialize

MAX_COMPONENTS = 10


def matrix_cells(interactions: DataFrame, average_repeats: bool = False) -> DataFrame:
    """Select pairs with a non-null score. Zero scores are kept so their ids stay in the matrix.

    The interaction mart has one row per pair. Set `average_repeats` for input with duplicates.
    """
    cells = interactions.select(*USER_MOVIE_KEY, "interaction_score").filter(
        "interaction_score IS NOT NULL"
    )
    if average_repeats:
        return cells.groupBy(*USER_MOVIE_KEY).agg(
            avg("interaction_score").alias("interaction_score")
        )
    return cells


def with_axis_positions(cells: DataFrame) -> DataFrame:
    """Add zero-based `user_index` and `movie_index` columns, assigned in id order."""
    cells = materialize(cells)

    def build_index(entity: str) -> DataFrame:
        ids = materialize(cells.select(f"{entity}_id").distinct())
        return with_rank(ids, ids.columns).selectExpr(
            f"{entity}_id", f"rank - 1 AS {entity}_index"
        )

    users, movies = run_concurrently(cells.sparkSession, build_index, ["user", "movie"])
    indexed = salted_join(
        salted_join(cells, users, "user_id"), movies, "movie_id", like=cells
    )
    return indexed.select(
        *USER_MOVIE_KEY, "user_index", "movie_index", "interaction_score"
    )


def pivot_top_movies(cells: DataFrame, num_movies: int) -> DataFrame:
    """Pivot to one row per user, with score columns for the top `num_movies` by cell count."""
    cells = materialize(cells)
    top_movies = (
        cells.groupBy("movie_id")
        .count()
        .orderBy(desc("count"), "movie_id")
        .take(num_movies)
    )
    score_exprs = [
        f"max(if(movie_id = {movie.movie_id}, interaction_score, 0))"
        for movie in top_movies
    ]
    score_exprs += ["double(NULL)"] * (num_movies - len(top_movies))
    columns = [
        F.expr(f"{expr} AS movie_{rank}") for rank, expr in enumerate(score_exprs, 1)
    ]
    return cells.groupBy("user_id").agg(*columns)


def matrix_summary(cells: DataFrame) -> DataFrame:
    """Return one row with the matrix shape, sparsity, score sums and default component count."""
    stats = cells.selectExpr(
        "count(DISTINCT user_id) AS num_users",
        "count(DISTINCT movie_id) AS num_movies",
        "count(*) AS stored_cells",
        "count_if(interaction_score != 0) AS nonzero_cells",
        "sum(interaction_score) AS total_score",
        "sum(interaction_score * interaction_score) AS total_squares",
    )
    components_expr = f"int(least({MAX_COMPONENTS}, num_users - 1, num_movies - 1))"
    return stats.selectExpr(
        "*",
        "1 - try_divide(nonzero_cells, double(num_users) * num_movies) AS sparsity",
        f"if(stored_cells > 0, {components_expr}, NULL) AS n_components",
    )
