"""Rebuild the service tables by replaying write requests on top of a snapshot.

The four feeds are merged by client timestamp. On ties, sign-ups come first, then watches, ratings
and deletes, each in `seq` order. As a result, a user's requests apply only after sign-up, a delete
does not affect an id assigned later, and a deleted user's username and email can be reused.
"""

from datetime import datetime
from decimal import Decimal
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marquee.functions.times import to_epoch_micros, request_time
from marquee.operators.deletes import Deletions
from marquee.operators.freed_names import resolve_signups
from marquee.operators.ids import greatest_id
from marquee.operators.joins import salted_join, drop_unknown
from marquee.operators.merges import overlay, rating_changes, watch_changes
from marquee.operators.signups import (
    UNIQUE_COLUMNS,
    get_signup_candidates,
    validate_signups,
    build_new_users,
)
from marquee.operators.validation import filter_valid_rows
from marquee.sources.schemas import USER_MOVIE_KEY
from marquee.sources.scratch import materialize
from marquee.sources.tables import Source, Tables

_GLOBAL_SEQ_TYPE = "decimal(38,0)"


class WriteFeeds(NamedTuple):
    """The four write request feeds, in order of precedence for equal timestamps."""

    signup_requests: DataFrame
    watch_requests: DataFrame
    rating_requests: DataFrame
    delete_requests: DataFrame

    @classmethod
    def of(cls, source: Source) -> Self:
        """Read all four feeds from a source."""
        return cls(*map(source.read, cls._fields))


def replay(tables: Tables, feeds: WriteFeeds, as_of: datetime) -> Tables:
    """Apply all requests to the tables. Retained new watches and ratings get consecutive ids."""
    feeds = WriteFeeds(
        *(
            _with_global_seq(feed, precedence, as_of)
            for precedence, feed in enumerate(feeds)
        )
    )
    active_accounts = _build_account_history(tables.users, feeds, as_of).filter(
        "deleted_seq IS NULL"
    )
    creation_seqs = materialize(active_accounts.select("user_id", "created_seq"))
    deletions = Deletions.requested(feeds.delete_requests)
    movies = deletions.spare(tables.movies)

    def filter_applicable(requests: DataFrame, feed_name: str) -> DataFrame:
        valid_requests = drop_unknown(
            filter_valid_rows(requests, feed_name), movies, "movie_id"
        )
        joined = salted_join(valid_requests, creation_seqs, "user_id", like=requests)
        return joined.filter("coalesce(seq > created_seq, true)")

    watched = deletions.spare(tables.watched_movies)
    ratings = deletions.spare(tables.ratings)
    max_id = greatest_id(tables.watched_movies, "watched_id")
    watch_inserts = watch_changes(
        watched, filter_applicable(feeds.watch_requests, "watch"), max_id, as_of
    )
    max_id = greatest_id(tables.ratings, "rating_id")
    rating_upserts = rating_changes(
        ratings, filter_applicable(feeds.rating_requests, "rating"), max_id, as_of
    )
    return Tables(
        active_accounts.select(tables.users.columns),
        movies,
        watched.unionByName(watch_inserts.drop("seq")),
        overlay(ratings, rating_upserts, USER_MOVIE_KEY),
    )


def _with_global_seq(feed: DataFrame, precedence: int, as_of: datetime) -> DataFrame:
    """Replace `seq` with a global sequence number encoding timestamp, feed precedence and `seq`.

    This avoids a global sort across all feeds just to number their requests.
    """
    time_key = (
        to_epoch_micros(request_time(as_of)) * len(WriteFeeds._fields) + precedence
    )
    global_seq = time_key.cast("decimal(19,0)") * lit(Decimal(2**64)) + col("seq")
    return feed.withColumn("seq", global_seq.cast(_GLOBAL_SEQ_TYPE))


def _build_account_history(
    users: DataFrame, feeds: WriteFeeds, as_of: datetime
) -> DataFrame:
    """Return all accounts, including deleted ones, with their `created_seq` and `deleted_seq`.

    Deletes depend on the assigned ids, which in turn depend on the usernames and emails released by
    deletes. Sign-ups are therefore first validated assuming no new account is deleted. If one is
    rejected for conflicting with an already deleted new account, they are resolved again with the
    deletes applied.
    """
    deletes = feeds.delete_requests.selectExpr("user_id", "seq AS deleted_seq").dropna()

    def with_deleted_seq(accounts: DataFrame) -> DataFrame:
        first_deletes = (
            salted_join(deletes, accounts.select("user_id", "created_seq"), "user_id")
            .filter("coalesce(deleted_seq > created_seq, true)")
            .groupBy("user_id")
            .agg(F.min("deleted_seq").alias("deleted_seq"))
        )
        return accounts.join(materialize(first_deletes), "user_id", "left")

    existing_accounts = with_deleted_seq(
        users.withColumn("created_seq", lit(None).cast(_GLOBAL_SEQ_TYPE))
    )
    requests = filter_valid_rows(feeds.signup_requests, "signup")
    max_id = greatest_id(users, "user_id")

    def build_accounts(validated_signups: DataFrame) -> DataFrame:
        new_users = materialize(build_new_users(validated_signups, max_id, as_of))
        return with_deleted_seq(new_users.withColumnRenamed("seq", "created_seq"))

    validated_signups = materialize(validate_signups(existing_accounts, requests))
    new_accounts = build_accounts(validated_signups)
    if _has_stale_name_conflict(validated_signups, new_accounts):
        delete_events = deletes.withColumnRenamed("deleted_seq", "seq")
        accepted_seqs = resolve_signups(
            get_signup_candidates(existing_accounts, requests), delete_events, max_id
        )
        accepted_signups = validated_signups.join(accepted_seqs, "seq").withColumn(
            "reason", lit(None).cast("string")
        )
        new_accounts = build_accounts(materialize(accepted_signups))
    return existing_accounts.unionByName(new_accounts)


def _has_stale_name_conflict(
    validated_signups: DataFrame, new_accounts: DataFrame
) -> bool:
    """Check if a rejected sign-up reuses the username or email of an already deleted new account."""
    rejected, deleted = validated_signups.filter(
        "reason = 'taken'"
    ), new_accounts.filter("deleted_seq IS NOT NULL")
    deleted = materialize(deleted.select(*UNIQUE_COLUMNS, "deleted_seq"))
    username_conflicts, email_conflicts = (
        salted_join(rejected, deleted.select(column, "deleted_seq"), column)
        .filter("seq > deleted_seq")
        .select("seq")
        for column in UNIQUE_COLUMNS
    )
    return not username_conflicts.union(email_conflicts).isEmpty()
