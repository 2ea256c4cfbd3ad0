"""Build the interaction state and score for each user-movie pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when, zeroifnull

from marquee.functions.ratings import interaction_score
from marquee.operators.joins import lookup_join
from marquee.sources.schemas import USER_MOVIE_KEY


def watches(watched: DataFrame) -> DataFrame:
    """Select the user-movie key and a `watched` flag from the watch table."""
    return watched.selectExpr(*USER_MOVIE_KEY, "1 AS watched")


def select_rating_state(ratings: DataFrame) -> DataFrame:
    """Select the user-movie key, a `rated` flag, `rating` and `liked` from the ratings table."""
    return ratings.selectExpr(
        *USER_MOVIE_KEY, "1 AS rated", "double(rating)", "int(liked)"
    )


def build_pair_states(watched: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per watched or rated user-movie pair, with flags encoded as 1 or 0.

    A single full outer join covers both watches and ratings without a watch, so each table is
    scanned once. Joining on the composite user-movie key avoids skew.
    """
    return (
        watches(watched)
        .join(select_rating_state(ratings), USER_MOVIE_KEY, "full")
        .fillna(0, ["watched", "rated"])
    )


def zero_fill_if_watched(value: Column, watched: Column) -> Column:
    """Replace a null rating or like with 0 if the pair is watched, as the mart expects."""
    return coalesce(value, when(watched == 1, 0))


def with_interaction_score(states: DataFrame) -> DataFrame:
    """Add the interaction score. Watches do not contribute, so an unrated watch scores 0."""
    filled_cols = {
        name: zero_fill_if_watched(col(name), col("watched"))
        for name in ("rating", "liked")
    }
    score = interaction_score(filled_cols["rating"], filled_cols["liked"])
    return states.withColumns(filled_cols | {"interaction_score": score})


def interactions(watched: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return watched or rated pairs with `watched`, `rating`, `liked` and `interaction_score`."""
    return with_interaction_score(build_pair_states(watched, ratings)).drop("rated")


def unwatched_interactions(watched: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the `interactions` rows for ratings with no matching watch."""
    unwatched = select_rating_state(ratings).join(watched, USER_MOVIE_KEY, "left_anti")
    return with_interaction_score(unwatched.withColumn("watched", lit(0))).drop("rated")


def positive_interactions(watched: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the key and `interaction_score` of the `interactions` rows that score above 0.

    Only ratings contribute to the score. Watch status matters only for the few with a null
    `rating` or `liked`, so all other ratings skip the join.
    """
    is_complete = isnotnull("rating") & isnotnull("liked")
    incomplete = lookup_join(
        select_rating_state(ratings.filter(~is_complete)),
        watched,
        USER_MOVIE_KEY,
        "left_semi",
    )
    score = interaction_score(zeroifnull("rating"), zeroifnull("liked"))
    scorable = select_rating_state(ratings.filter(is_complete)).unionByName(incomplete)
    return scorable.select(*USER_MOVIE_KEY, score.alias("interaction_score")).filter(
        "interaction_score > 0"
    )
