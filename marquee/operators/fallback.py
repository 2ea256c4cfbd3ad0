"""Fallback recommendations without a model: the top-rated movies a user has not watched."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, expr, negate

from marquee.functions.ratings import exact_ratio
from marquee.operators.joins import prefilter_by_keys, salted_join
from marquee.operators.ordering import top, explode_range, with_rank
from marquee.operators.totals import mean_rating, rating_totals, count_watches
from marquee.session import estimate_size_bytes
from marquee.sources.schemas import USER_MOVIE_KEY
from marquee.sources.scratch import materialize

# Number of top-rated movies to broadcast.
HEAD_SIZE = 4096


def with_mean_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add each movie's `mean_rating` (0 if unrated) and an exact sort key for that mean."""
    totals = rating_totals(ratings, "movie_id").filter("star_votes > 0")
    coarse, fine = exact_ratio(col("star_tenths"), col("star_votes"))
    metrics = {"mean_rating": mean_rating(), "mean_coarse": coarse, "mean_fine": fine}
    means = totals.select(
        "movie_id", *(value.alias(name) for name, value in metrics.items())
    )
    return movies.join(means, "movie_id", "left").fillna(0, list(metrics))


def _ranking_order() -> list[Column]:
    """Return the sort keys: mean rating descending, IMDb rating descending (nulls first), id."""
    descending = [negate(name) for name in ("mean_coarse", "mean_fine", "imdb_rating")]
    return [*descending, col("movie_id")]


def rank_movies_by_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the full catalog with each movie's `mean_rating` and `rank`."""
    rated = materialize(with_mean_rating(movies, ratings))
    return with_rank(rated, _ranking_order()).select(
        "rank", *movies.columns, "mean_rating"
    )


class RankingCache:
    """Caches the top-ranked movies until the input files change."""

    def __init__(self):
        self._files, self._head = None, None

    def head(self, movies: DataFrame, ratings: DataFrame) -> pa.Table:
        """Return the `place`, `movie_id` and `score` of up to `HEAD_SIZE` top-ranked movies."""
        cache_key = [
            (set(df.inputFiles()), estimate_size_bytes(df)) for df in (movies, ratings)
        ]
        if cache_key != self._files or not all(paths for paths, _ in cache_key):
            top_movies = top(
                with_mean_rating(movies, ratings), _ranking_order(), HEAD_SIZE
            )
            top_movies = top_movies.selectExpr(
                "rank AS place", "movie_id", "mean_rating AS score"
            )
            self._files, self._head = cache_key, top_movies.toArrow()
        return self._head


def get_top_unwatched(
    asks: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
    watched: DataFrame,
    ranking_cache: RankingCache | None = None,
) -> DataFrame:
    """Return `rank`, `movie_id` and `score` rows for each distinct (`user_id`, `n`) request.

    All users share one ranking, so nearly every request is served from its top movies, and only
    watches of those movies are shuffled. The full ranking is computed only if a request needs it.
    """
    movies = movies.select("movie_id", "imdb_rating")
    watched = prefilter_by_keys(watched.select(*USER_MOVIE_KEY), asks, ["user_id"])
    head = (ranking_cache or RankingCache()).head(movies, ratings)
    top_movies = broadcast(asks.sparkSession.createDataFrame(head))

    # A user has at most one watch per movie, so these arrays are bounded by `HEAD_SIZE`.
    watched_ranks = (
        watched.join(top_movies, "movie_id")
        .repartition("user_id")
        .groupBy("user_id")
        .agg(collect_list("place").alias("seen"))
    )
    unseen_expr = f"array_except(sequence(1, int(least(bigint(n) + size(seen), {len(head)}))), seen)"
    candidates = (
        asks.filter("n > 0")
        .join(watched_ranks, "user_id", "left")
        .withColumn("seen", expr("coalesce(seen, array())"))
        .selectExpr(
            "user_id", "n", f"slice({unseen_expr}, 1, least(n, {len(head)})) AS free"
        )
    )

    def explode_recommendations(df: DataFrame) -> DataFrame:
        exploded = df.selectExpr(
            "user_id", "n", "posexplode(free) AS (position, place)"
        )
        return exploded.join(top_movies, "place").selectExpr(
            "user_id", "n", "position + 1 AS rank", "movie_id", "score"
        )

    if len(head) < HEAD_SIZE:
        return explode_recommendations(candidates)
    candidates = materialize(candidates)
    incomplete = candidates.filter("size(free) < n").drop("free")
    if incomplete.isEmpty():
        return explode_recommendations(candidates)
    remaining_recs = _recommend_from_full_ranking(
        incomplete, materialize(rank_movies_by_rating(movies, ratings)), watched
    )
    return explode_recommendations(candidates.filter("size(free) = n")).unionByName(
        remaining_recs
    )


def _recommend_from_full_ranking(
    asks: DataFrame, ranking: DataFrame, watched: DataFrame
) -> DataFrame:
    """Return the top `n` unwatched movies. With `w` watches, the first `n + w` ranks suffice."""
    watched = materialize(salted_join(watched, asks, "user_id", "left_semi"))
    depths = asks.join(count_watches(watched, "user_id"), "user_id", "left").selectExpr(
        "user_id",
        "n",
        f"least(n + zeroifnull(total_watches), {ranking.count()}) AS depth",
    )
    movie_ranks = ranking.selectExpr(
        "rank AS place", "movie_id", "mean_rating AS score"
    )
    candidates = explode_range(depths, "1L", "depth", "place").join(
        movie_ranks, "place"
    )
    unwatched = materialize(candidates.join(watched, USER_MOVIE_KEY, "left_anti"))
    ranked = with_rank(unwatched, ["place"], ["user_id", "n"]).filter("rank <= n")
    return ranked.selectExpr("user_id", "n", "int(rank)", "movie_id", "score")
