"""Streaming jobs that apply write requests to the service tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marquee.operators.merges import rating_changes, watch_changes
from marquee.operators.signups import validate_signups, build_new_users
from marquee.operators.validation import (
    filter_accepted,
    with_rejection_reason,
    rejected,
)
from marquee.sources.schemas import USER_MOVIE_KEY, SCHEMAS
from marquee.sources.scratch import materialize
from marquee.sources.store import Snapshot, TableStore
from marquee.sources.tables import Source
from marquee.streaming.job import Changes, StreamJob
from marquee.streaming.live_table import PROCESSED_REQUESTS, LiveTable


def _define_service_table(
    name: str, id_column: str, key: Sequence[str] = ()
) -> LiveTable:
    """Define a table whose `seq` identifies the request that wrote each row (null if preloaded)."""
    return LiveTable(name, f"{SCHEMAS[name]}, seq BIGINT", tuple(key), serial=id_column)


USERS = _define_service_table("users", "user_id")
WATCHES = _define_service_table("watched_movies", "watched_id", USER_MOVIE_KEY)
RATINGS = _define_service_table("ratings", "rating_id", USER_MOVIE_KEY)

REJECTED_REQUESTS = {
    feed: LiveTable(
        "rejected", f"{SCHEMAS[f'{feed}_requests']}, reason STRING", ("seq",)
    )
    for feed in ("signup", "watch", "rating")
}


@dataclass(frozen=True)
class LiveSource:
    """A source that reads users, watches and ratings from streaming output when available.

    `streams` are the stores that the streaming jobs commit to. Other tables come from `source`.
    """

    source: Source
    streams: Sequence[TableStore]

    def read(self, name: str) -> DataFrame:
        """Read the table as of its stream's last committed batch, falling back to `source`."""
        for snapshot in (store.snapshot() for store in self.streams):
            for table in (USERS, WATCHES, RATINGS):
                if table.name == name and table.base_name in snapshot:
                    return table.read(snapshot).drop("seq")
        return self.source.read(name)


class WatchStream(StreamJob):
    """Merges watches, keeping the earliest request per (user, movie) in any arrival order."""

    def initial_tables(self) -> Changes:
        return {WATCHES: self.source.read("watched_movies")}

    def stream(self) -> DataFrame:
        return self.feeds.stream("watch_requests")

    def changes(self, batch: DataFrame, snapshot: Snapshot) -> Changes:
        users = self.source.read("users")
        movies = self.source.read("movies")
        validated = materialize(with_rejection_reason(batch, "watch", users, movies))
        max_id = WATCHES.greatest_id(snapshot)
        upserts = watch_changes(
            WATCHES.read(snapshot, batch),
            filter_accepted(validated),
            max_id,
            self.now(),
        )
        return {
            WATCHES: upserts,
            REJECTED_REQUESTS["watch"]: rejected(validated).distinct(),
        }

    def result(self) -> DataFrame:
        return WATCHES.read(self.target.snapshot()).drop("seq")


class RatingStream(StreamJob):
    """Upserts ratings, keeping the latest request per (user, movie) in any arrival order."""

    def initial_tables(self) -> Changes:
        return {RATINGS: self.source.read("ratings")}

    def stream(self) -> DataFrame:
        return self.feeds.stream("rating_requests")

    def changes(self, batch: DataFrame, snapshot: Snapshot) -> Changes:
        users = self.source.read("users")
        movies = self.source.read("movies")
        validated = materialize(with_rejection_reason(batch, "rating", users, movies))
        max_id = RATINGS.greatest_id(snapshot)
        upserts = rating_changes(
            RATINGS.read(snapshot, batch),
            filter_accepted(validated),
            max_id,
            self.now(),
        )
        return {
            RATINGS: upserts,
            REJECTED_REQUESTS["rating"]: rejected(validated).distinct(),
        }

    def result(self) -> DataFrame:
        return RATINGS.read(self.target.snapshot()).drop("seq")


class SignupStream(StreamJob):
    """Registers users. Batches must arrive in `seq` order because signups are never rolled back."""

    def initial_tables(self) -> Changes:
        return {USERS: self.source.read("users")}

    def stream(self) -> DataFrame:
        return self.feeds.stream("signup_requests")

    def changes(self, batch: DataFrame, snapshot: Snapshot) -> Changes:
        requests = PROCESSED_REQUESTS.unseen(batch, snapshot)
        validated = materialize(validate_signups(USERS.read(snapshot), requests))
        new_users = build_new_users(validated, USERS.greatest_id(snapshot), self.now())
        return {
            USERS: new_users,
            REJECTED_REQUESTS["signup"]: rejected(validated),
            PROCESSED_REQUESTS: requests,
        }

    def result(self) -> DataFrame:
        return USERS.read(self.target.snapshot())
