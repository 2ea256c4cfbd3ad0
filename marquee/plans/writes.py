"""Jobs that apply a batch of write requests.

Each job reads the current tables from `source` and publishes the updated tables and rejected
requests to `target`. The source and target may be the same store. All jobs are idempotent.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from marquee.operators.deletes import Deletions, cascade_delete
from marquee.operators.ids import greatest_id
from marquee.operators.merges import overlay, rating_changes, watch_changes
from marquee.operators.replay import WriteFeeds, replay
from marquee.operators.signups import validate_signups, build_new_users
from marquee.operators.validation import (
    ROW_RULES,
    filter_accepted,
    validate_rows,
    with_rejection_reason,
    rejected,
)
from marquee.plans.warehouse import Warehouse, build_marts, load_raw
from marquee.sources.schemas import USER_MOVIE_KEY
from marquee.sources.scratch import materialize, scratch_space
from marquee.sources.store import Snapshot, TableStore
from marquee.sources.tables import Source, Tables


def quarantine_invalid_requests(feeds: Source, target: TableStore) -> Snapshot:
    """Validate each write feed's rows and publish `<feed>_passed` and `<feed>_quarantined`."""
    tables = {}
    for feed in ROW_RULES:
        validated = validate_rows(feeds.read(f"{feed}_requests").distinct(), feed)
        tables |= {
            f"{feed}_passed": filter_accepted(validated),
            f"{feed}_quarantined": rejected(validated),
        }
    return target.publish(tables)


def apply_signups(
    source: Source, requests: DataFrame, target: TableStore, as_of: datetime
) -> Snapshot:
    """Append accepted sign-ups to `users` and publish it with `rejected_signups`."""
    users = source.read("users")
    with scratch_space(target.spark):
        validated = materialize(validate_signups(users, requests))
        new_users = build_new_users(
            validated, greatest_id(users, "user_id"), as_of
        ).drop("seq")
        return target.publish(
            {
                "users": users.unionByName(new_users),
                "rejected_signups": rejected(validated),
            }
        )


def apply_watches(
    source: Source, requests: DataFrame, target: TableStore, as_of: datetime
) -> Snapshot:
    """Append new user-movie pairs to `watched_movies` and publish it with `rejected_watches`."""
    watched = source.read("watched_movies")
    with scratch_space(target.spark):
        validated = _validate_against_source(source, requests, "watch")
        new_watches = watch_changes(
            watched,
            filter_accepted(validated),
            greatest_id(watched, "watched_id"),
            as_of,
        )
        return target.publish(
            {
                "watched_movies": watched.unionByName(new_watches.drop("seq")),
                "rejected_watches": rejected(validated).distinct(),
            }
        )


def apply_ratings(
    source: Source, requests: DataFrame, target: TableStore, as_of: datetime
) -> Snapshot:
    """Upsert the latest valid rating per user and movie; publish `ratings` and `rejected_ratings`."""
    ratings = source.read("ratings")
    with scratch_space(target.spark):
        validated = _validate_against_source(source, requests, "rating")
        max_id = greatest_id(ratings, "rating_id")
        changes = rating_changes(ratings, filter_accepted(validated), max_id, as_of)
        return target.publish(
            {
                "ratings": overlay(ratings, changes, USER_MOVIE_KEY),
                "rejected_ratings": rejected(validated).distinct(),
            }
        )


def apply_deletes(source: Source, requests: DataFrame, target: TableStore) -> Snapshot:
    """Cascade user and movie deletes and publish all four tables atomically."""
    with scratch_space(target.spark):
        updated_tables = cascade_delete(
            Tables.of(source), Deletions.requested(requests)
        )
        return target.publish(updated_tables._asdict())


def recover(
    backup: Source,
    feeds: Source,
    target: TableStore,
    warehouse: Warehouse,
    as_of: datetime,
) -> Snapshot:
    """Replay all write feeds onto a backup, publish the four tables and rebuild the marts."""
    with scratch_space(target.spark):
        recovered = target.publish(
            replay(Tables.of(backup), WriteFeeds.of(feeds), as_of)._asdict()
        )
    load_raw(recovered, warehouse)
    build_marts(warehouse, as_of)
    return recovered


def _validate_against_source(
    source: Source, requests: DataFrame, feed: str
) -> DataFrame:
    """Validate requests, keeping redeliveries since they are later deduplicated by user and movie."""
    return materialize(
        with_rejection_reason(
            requests, feed, source.read("users"), source.read("movies")
        )
    )
