"""Batch implementations of the service's read endpoints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least

from marquee.functions.times import descending_time_key
from marquee.operators.joins import (
    select_referenced_rows,
    prefilter_by_keys,
    salted_join,
    drop_unknown,
)
from marquee.operators.ordering import explode_range, with_rank
from marquee.sources.schemas import MOVIE_DETAILS, USER_DETAILS
from marquee.sources.scratch import materialize

DEFAULT_PAGE_SIZE = 20


def get_raw_requests(
    endpoint: str, read_requests: DataFrame, *arguments: Column | str
) -> DataFrame:
    """Return the `seq` and arguments of an endpoint's requests, including duplicate deliveries."""
    return read_requests.filter(col("endpoint") == endpoint).select("seq", *arguments)


def get_deduplicated_requests(
    endpoint: str, read_requests: DataFrame, *arguments: Column | str
) -> DataFrame:
    """Return the `seq` and arguments of an endpoint's requests, with duplicates removed."""
    return get_raw_requests(endpoint, read_requests, *arguments).distinct()


def with_user_profiles(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Inner join `requests` to public user profiles on `user_id`."""
    return _with_details(requests, users, "user_id", USER_DETAILS)


def with_movie_details(movies: DataFrame, requests: DataFrame) -> DataFrame:
    """Inner join `requests` to public movie details on `movie_id`."""
    return _with_details(requests, movies, "movie_id", MOVIE_DETAILS)


def numbered_users(users: DataFrame) -> DataFrame:
    """Return all public profiles, ranked by `user_id`."""
    return with_rank(users, ["user_id"]).select("rank", "user_id", *USER_DETAILS)


def catalog_pages(movies: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the catalog page for each request (`seq`, `genre`, `page_limit`, `page_offset`).

    Movies are ordered by IMDb rating descending, nulls first. A null or empty genre selects all
    movies. The catalog is ranked once, and each distinct page is computed once for all requests.
    """
    page_key = ["shelf", "first", "last"]
    page_requests = requests.selectExpr(
        "seq",
        "coalesce(genre, '') AS shelf",
        "coalesce(page_offset, 0L) + 1 AS first",
        f"coalesce(page_offset, 0L) + coalesce(page_limit, {DEFAULT_PAGE_SIZE}) AS last",
    ).filter("first BETWEEN 1 AND last")
    movies_by_genre = movies.selectExpr(
        "movie_id",
        "imdb_rating",
        "explode(if(genre != '', array('', genre), array(''))) AS shelf",
    )
    ranked = with_rank(movies_by_genre, [-col("imdb_rating"), "movie_id"], ["shelf"])
    pages = (
        page_requests.select(*page_key)
        .distinct()
        .join(movies_by_genre.groupBy("shelf").count(), "shelf")
        .withColumn("end", least("last", "count"))
    )
    page_ranks = explode_range(pages, "first", "end", "rank").join(
        ranked, ["shelf", "rank"]
    )
    page_items = materialize(page_ranks.select(*page_key, "rank", "movie_id"))
    details = select_referenced_rows(
        movies.select("movie_id", *MOVIE_DETAILS), page_items, "movie_id"
    )
    responses = salted_join(
        salted_join(page_requests, page_items, page_key), details, "movie_id"
    )
    return responses.select("seq", "rank", "movie_id", *MOVIE_DETAILS)


def watch_history(
    watched: DataFrame, movies: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Return each user's watched movies, ranked newest first, optionally filtered to `users`."""
    history = _build_history(
        watched, "watched_at", movies.select("movie_id", *MOVIE_DETAILS), users
    )
    return history.select("user_id", "rank", "movie_id", *MOVIE_DETAILS, "watched_at")


def rating_history(
    ratings: DataFrame, movies: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Return each user's ratings, ranked newest first, optionally filtered to `users`."""
    history = _build_history(
        ratings, "rated_at", movies.select("movie_id", "title", "genre"), users
    )
    return history.select(
        "user_id", "rank", "movie_id", "rating", "liked", "rated_at", "title", "genre"
    )


def _with_details(
    requests: DataFrame, dimension: DataFrame, join_key: str, detail_columns: list[str]
) -> DataFrame:
    candidates = prefilter_by_keys(
        dimension.select(join_key, *detail_columns), requests, [join_key]
    )
    return salted_join(requests, candidates, join_key).select(
        *requests.columns, *detail_columns
    )


def _build_history(
    facts: DataFrame, time_column: str, movies: DataFrame, users: DataFrame | None
) -> DataFrame:
    """Rank each user's facts for known movies. Wide text columns are joined only after the sort."""
    if users is not None:
        user_ids = materialize(users.select("user_id").distinct())
        facts = materialize(salted_join(facts, user_ids, "user_id", "left_semi"))
    valid_facts = drop_unknown(facts, movies, "movie_id")
    ranked = with_rank(
        valid_facts,
        [descending_time_key(col(time_column)), "movie_id"],
        ["user_id"],
        like=facts,
    )
    ranked = ranked.withColumn("rank", col("rank").cast("int"))
    return salted_join(ranked, movies, "movie_id", like=facts)
