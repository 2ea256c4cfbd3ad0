"""Compute point-in-time recommendations as of each request's timestamp.

A request's candidates are the movies the user never watches, plus those first watched at or after
the request time. With new watches numbered from latest to earliest, the latter form a prefix of
that numbering. Joining every request to its full prefix would be quadratic for very active users.
Instead, watches are bucketed into ranges of size 1, 2, 4, ... that keep only their top movies, and
each request covers its prefix with a logarithmic number of ranges.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    length,
    lit,
    negate,
    sequence,
)

from marquee.functions.times import descending_time_key, request_time
from marquee.model import Model
from marquee.operators.joins import lookup_join, salted_join
from marquee.operators.ordering import first_n_per_group, with_running_total
from marquee.operators.recommend import Recommender
from marquee.operators.scoring import with_predictions
from marquee.sources.schemas import USER_MOVIE_KEY
from marquee.sources.scratch import materialize

# Range (level, part) contains every number for which `number >> level == part`.
_BINARY_PREFIXES = """transform(
    sequence(0, length(bin(number)) - 1),
    level -> named_struct('level', level, 'part', shiftright(number, level))
)"""

# For positive integers, a < b if a has fewer bits or, at equal length, the first differing bit is 0.
_CONTAINING_RANGES = f"filter({_BINARY_PREFIXES}, r -> r.part = 1 OR (r.part & 1) = 0)"
_PRECEDING_RANGES = f"""flatten(transform(
    filter({_BINARY_PREFIXES}, r -> r.part > 1),
    r -> transform(
        if((r.part & 1) = 1, array(1L, r.part - 1), array(1L)),
        part -> named_struct('level', r.level, 'part', part)
    )
))"""
_NEVER_WATCHED_RANGE = "named_struct('level', 0, 'part', 0L)"


def recommend_point_in_time(
    requests: DataFrame,
    watch_requests: DataFrame,
    watched: DataFrame,
    model: Model,
    as_of: datetime,
) -> DataFrame:
    """Return the top `n` movies not watched before each request's `ts`, for users in the model."""
    requests = materialize(requests.withColumn("ts", request_time(as_of)))
    max_n = requests.agg(F.max("n")).first()[0] or 1
    user_requests = requests.groupBy("user_id").agg(F.max("n").alias("n"))

    first_watches = watch_requests.groupBy(*USER_MOVIE_KEY).agg(
        F.min(request_time(as_of)).alias("ts")
    )
    new_watches = lookup_join(first_watches, watched, USER_MOVIE_KEY, "left_anti")
    new_watches = salted_join(
        new_watches, user_requests, "user_id", like=watch_requests
    )
    new_watches = with_predictions(new_watches, model, like=watch_requests)
    new_watches = materialize(new_watches.withColumnRenamed("predicted_score", "score"))

    timeline = _build_timeline(new_watches, requests)
    ever_watched = watched.select(*USER_MOVIE_KEY).unionByName(
        new_watches.select(*USER_MOVIE_KEY)
    )
    never_watched = Recommender(model).best_unseen(ever_watched, user_requests)
    range_candidates = _rank_candidates_by_range(
        timeline.filter("seq IS NULL"), never_watched, max_n
    )
    request_ranges = _explode_request_ranges(timeline.filter("seq IS NOT NULL"))
    candidates = salted_join(
        request_ranges, range_candidates, ["user_id", "range", "tier"]
    ).filter("rank <= n")
    recommendations = first_n_per_group(
        candidates.drop("rank"), ["seq"], _ranking_order(), max_n
    )
    return recommendations.select("seq", "user_id", "rank", "movie_id", "score")


def _build_timeline(new_watches: DataFrame, requests: DataFrame) -> DataFrame:
    """Union watches and requests. `number` counts the user's new watches from each row onward."""
    events = new_watches.unionByName(requests, allowMissingColumns=True)
    latest_first = [descending_time_key(col("ts")), "seq", "movie_id"]
    is_watch = isnull("seq").cast("int")
    return materialize(
        with_running_total(events, is_watch, latest_first, ["user_id"], "number")
    )


def _rank_candidates_by_range(
    numbered_watches: DataFrame, never_watched: DataFrame, max_n: int
) -> DataFrame:
    """Return the top movies per user and `range`, with their `rank` and rank `tier`."""
    watch_ranges = numbered_watches.withColumn(
        "range", explode(expr(_CONTAINING_RANGES))
    )
    top_watched = first_n_per_group(
        watch_ranges, ["user_id", "range"], _ranking_order(), max_n
    )
    top_unwatched = never_watched.withColumn("range", expr(_NEVER_WATCHED_RANGE))
    columns = ["user_id", "range", "rank", "movie_id", "score"]
    return (
        top_watched.select(columns)
        .union(top_unwatched.select(columns))
        .withColumn("tier", _rank_tier("rank"))
    )


def _explode_request_ranges(numbered_requests: DataFrame) -> DataFrame:
    """Explode each request into one row per eligible `range` and `tier` needed for its top `n`."""
    return (
        numbered_requests.selectExpr("seq", "user_id", "n", "number + 1 AS number")
        .withColumn(
            "range",
            expr(f"explode(array_append({_PRECEDING_RANGES}, {_NEVER_WATCHED_RANGE}))"),
        )
        .withColumn("tier", explode(sequence(lit(1), _rank_tier("n"))))
    )


def _rank_tier(rank_col: str) -> Column:
    """Bucket ranks into tiers: 1 up to rank 16, 2 up to rank 256, and so on.

    This stops one large request from inflating the join for the same user's smaller requests.
    """
    return length(F.hex(col(rank_col) - 1))


def _ranking_order() -> list[Column]:
    return [negate("score"), col("movie_id")]
