"""Streaming jobs that incrementally update data marts between refreshes."""

from pyspark.sql import DataFrame

from marquee.operators.changes import (
    changed_states,
    corrected_totals,
    movie_corrections,
    net_requests,
    rating_events,
    transitions,
    watch_events,
)
from marquee.operators.interactions import build_pair_states, with_interaction_score
from marquee.operators.totals import rating_metrics, rating_totals
from marquee.sources.schemas import USER_MOVIE_KEY
from marquee.sources.scratch import materialize
from marquee.sources.store import Snapshot
from marquee.streaming.job import Changes, StreamJob
from marquee.streaming.live_table import LiveTable

_PAIR_STATE_SCHEMA = """
    user_id BIGINT, movie_id BIGINT, watched INT, rated INT, rating DOUBLE, liked INT, seq BIGINT
"""
_TOTALS_COLUMNS = [
    "movie_id",
    "total_ratings",
    "star_votes",
    "star_tenths",
    "like_votes",
    "likes",
]
_METRICS_SCHEMA = "average_rating DOUBLE, total_likes BIGINT, like_percentage DOUBLE"

INTERACTIONS = LiveTable(
    "interactions",
    f"{_PAIR_STATE_SCHEMA}, interaction_score DOUBLE",
    tuple(USER_MOVIE_KEY),
)
RATED_PAIRS = LiveTable("rated_pairs", _PAIR_STATE_SCHEMA, tuple(USER_MOVIE_KEY))
MOVIE_RATINGS = LiveTable(
    "movie_ratings",
    ", ".join([*(f"{name} BIGINT" for name in _TOTALS_COLUMNS), _METRICS_SCHEMA]),
    ("movie_id",),
)


class _PairStream(StreamJob):
    """Base class for jobs that process watch and rating events per user-movie pair."""

    def _transitions(
        self, batch_df: DataFrame, state_table: LiveTable, snapshot: Snapshot
    ) -> DataFrame:
        net_changes = net_requests(
            batch_df, self.source.read("users"), self.source.read("movies")
        )
        return transitions(state_table.read(snapshot, batch_df), net_changes)


class InteractionStream(_PairStream):
    """Upserts watch and rating events into the interaction mart to keep it ready for training."""

    def initial_tables(self) -> Changes:
        states = build_pair_states(
            self.source.read("watched_movies"), self.source.read("ratings")
        )
        return {INTERACTIONS: with_interaction_score(states)}

    def stream(self) -> DataFrame:
        watches = watch_events(self.feeds.stream("watch_requests"))
        return watches.unionByName(rating_events(self.feeds.stream("rating_requests")))

    def changes(self, batch_df: DataFrame, snapshot: Snapshot) -> Changes:
        state_transitions = self._transitions(batch_df, INTERACTIONS, snapshot)
        return {INTERACTIONS: with_interaction_score(changed_states(state_transitions))}

    def result(self) -> DataFrame:
        return INTERACTIONS.read(self.target.snapshot()).drop("rated", "seq")


class RatingsMartStream(_PairStream):
    """Updates per-movie rating aggregates by adding new ratings and retracting superseded ones."""

    def initial_tables(self) -> Changes:
        ratings = self.source.read("ratings")
        pairs = ratings.selectExpr(
            *USER_MOVIE_KEY, "0 AS watched", "1 AS rated", "rating", "int(liked)"
        )
        totals = rating_totals(ratings, "movie_id")
        return {RATED_PAIRS: pairs, MOVIE_RATINGS: _with_rating_metrics(totals)}

    def stream(self) -> DataFrame:
        return rating_events(self.feeds.stream("rating_requests"))

    def changes(self, batch_df: DataFrame, snapshot: Snapshot) -> Changes:
        state_transitions = materialize(
            self._transitions(batch_df, RATED_PAIRS, snapshot)
        )
        totals = MOVIE_RATINGS.read(snapshot, batch_df).select(_TOTALS_COLUMNS)
        updated_totals = corrected_totals(totals, movie_corrections(state_transitions))
        return {
            RATED_PAIRS: changed_states(state_transitions),
            MOVIE_RATINGS: _with_rating_metrics(updated_totals),
        }

    def result(self) -> DataFrame:
        return MOVIE_RATINGS.read(self.target.snapshot()).drop(*_TOTALS_COLUMNS[2:])


def _with_rating_metrics(totals: DataFrame) -> DataFrame:
    return totals.select("movie_id", *_TOTALS_COLUMNS[2:], *rating_metrics())
