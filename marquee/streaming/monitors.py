"""Streaming jobs that monitor the request feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from marquee.functions.times import request_time, truncate_to_hour
from marquee.operators.joins import salted_join, drop_unknown
from marquee.operators.ordering import top_per_group
from marquee.operators.validation import with_rejection_reason, filter_valid_rows
from marquee.sources.schemas import USER_MOVIE_KEY
from marquee.sources.scratch import materialize
from marquee.sources.store import Snapshot
from marquee.streaming.job import Changes, StreamJob
from marquee.streaming.live_table import PROCESSED_REQUESTS, LiveTable

TOP_N_MOVIES = 10
RATING_WINDOW = "INTERVAL 24 HOURS"

DAILY_VIEWS = LiveTable(
    "daily_views", "watch_day DATE, user_id BIGINT, movie_id BIGINT"
)
DAILY_VIEWERS = LiveTable(
    "daily_viewers",
    "watch_day DATE, movie_id BIGINT, viewers BIGINT",
    ("watch_day", "movie_id"),
)
MOST_WATCHED = LiveTable(
    "most_watched",
    "watch_day DATE, rank INT, movie_id BIGINT, title STRING, viewers BIGINT",
    ("watch_day", "rank"),
)
VALIDATION_COUNTS = LiveTable(
    "verdicts",
    "hour_start TIMESTAMP_NTZ, verdict STRING, requests BIGINT",
    ("hour_start", "verdict"),
)
SUBMITTED_RATINGS = LiveTable(
    "sent_ratings",
    "user_id BIGINT, movie_id BIGINT, ts TIMESTAMP_NTZ, seq BIGINT, rating DOUBLE",
    looked_up_by=tuple(USER_MOVIE_KEY),
)
WATCH_RATING_MATCHES = LiveTable(
    "matches",
    """user_id BIGINT, movie_id BIGINT,
    watched_at TIMESTAMP_NTZ, rated_at TIMESTAMP_NTZ, rating DOUBLE""",
    tuple(USER_MOVIE_KEY),
)


class MostWatchedStream(StreamJob):
    """Maintains the daily top N movies by distinct viewer count.

    Views are deduplicated by day, user and movie. Counts never decrease, so only a day's previous
    top N and the movies whose counts changed in this batch need to be re-ranked.
    """

    def stream(self) -> DataFrame:
        return filter_valid_rows(self.feeds.stream("watch_requests"), "watch").select(
            *USER_MOVIE_KEY, "ts"
        )

    def changes(self, batch_df: DataFrame, snapshot: Snapshot) -> Changes:
        batch_df = batch_df.select(
            request_time(self.now()).cast("date").alias("watch_day"), *USER_MOVIE_KEY
        )
        new_views = DAILY_VIEWS.unseen(batch_df, snapshot)
        key_columns = list(DAILY_VIEWERS.key)
        counts = materialize(
            drop_unknown(new_views, self.source.read("users"), "user_id")
            .groupBy(*key_columns)
            .count()
            .join(DAILY_VIEWERS.read(snapshot, batch_df), key_columns, "left")
            .join(self.source.read("movies"), "movie_id")
            .selectExpr(*key_columns, "title", "zeroifnull(viewers) + count AS viewers")
        )
        unchanged_top_movies = (
            MOST_WATCHED.read(snapshot)
            .join(counts.select("watch_day").distinct(), "watch_day", "left_semi")
            .join(counts, key_columns, "left_anti")
        )
        candidates = counts.unionByName(unchanged_top_movies.drop("rank"))
        sort_order = [desc("viewers"), "movie_id"]
        top_movies = top_per_group(candidates, ["watch_day"], sort_order, TOP_N_MOVIES)
        return {DAILY_VIEWS: new_views, DAILY_VIEWERS: counts, MOST_WATCHED: top_movies}

    def result(self) -> DataFrame:
        return MOST_WATCHED.read(self.target.snapshot())


class RejectMonitorStream(StreamJob):
    """Counts rating requests per hour by validation result: accepted or the rejection reason."""

    def stream(self) -> DataFrame:
        return self.feeds.stream("rating_requests").drop("liked")

    def changes(self, batch_df: DataFrame, snapshot: Snapshot) -> Changes:
        users = self.source.read("users")
        movies = self.source.read("movies")
        hour_start = truncate_to_hour(request_time(self.now())).alias("hour_start")
        new_requests = PROCESSED_REQUESTS.unseen(batch_df, snapshot)
        counts = (
            with_rejection_reason(new_requests, "rating", users, movies)
            .groupBy(hour_start, expr("coalesce(reason, 'accepted') AS verdict"))
            .count()
            .join(VALIDATION_COUNTS.read(snapshot), list(VALIDATION_COUNTS.key), "left")
            .withColumn("requests", expr("zeroifnull(requests) + count"))
        )
        return {VALIDATION_COUNTS: counts, PROCESSED_REQUESTS: new_requests}

    def result(self) -> DataFrame:
        return VALIDATION_COUNTS.read(self.target.snapshot())


class WatchToRatingStream(StreamJob):
    """Joins each user-movie pair's earliest watch to its first rating in the following 24 hours.

    A late-arriving watch can shift that window arbitrarily far back, so all ratings are retained.
    They are stored in a table because a hot key may have too many for one streaming state entry.
    """

    def stream(self) -> DataFrame:
        watches = filter_valid_rows(self.feeds.stream("watch_requests"), "watch")
        ratings = filter_valid_rows(
            self.feeds.stream("rating_requests"), "rating"
        ).drop("liked")
        return watches.unionByName(ratings, allowMissingColumns=True).filter(
            "ts IS NOT NULL"
        )

    def changes(self, batch_df: DataFrame, snapshot: Snapshot) -> Changes:
        first_watches = materialize(
            batch_df.groupBy(*USER_MOVIE_KEY)
            .agg(expr("min(if(rating IS NULL, ts, NULL)) AS first_in_batch"))
            .join(WATCH_RATING_MATCHES.read(snapshot, batch_df), USER_MOVIE_KEY, "left")
            .selectExpr(
                *USER_MOVIE_KEY, "least(watched_at, first_in_batch) AS watched_at"
            )
            .filter("watched_at IS NOT NULL")
        )
        batch_ratings = SUBMITTED_RATINGS.conform(batch_df.filter("rating IS NOT NULL"))
        all_ratings = batch_ratings.unionByName(
            SUBMITTED_RATINGS.read(snapshot, first_watches)
        )
        first_ratings = (
            salted_join(all_ratings, first_watches, USER_MOVIE_KEY)
            .filter(f"ts BETWEEN watched_at AND watched_at + {RATING_WINDOW}")
            .groupBy(*USER_MOVIE_KEY)
            .agg(
                expr("min(ts) AS rated_at"),
                expr("min_by(rating, struct(ts, seq)) AS rating"),
            )
        )
        return {
            SUBMITTED_RATINGS: batch_ratings,
            WATCH_RATING_MATCHES: first_watches.join(
                first_ratings, USER_MOVIE_KEY, "left"
            ),
        }

    def result(self) -> DataFrame:
        return WATCH_RATING_MATCHES.read(self.target.snapshot())
