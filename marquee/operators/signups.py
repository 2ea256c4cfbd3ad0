"""Batch user registration with the same outcome as processing sign-ups sequentially.

A sign-up is accepted if no earlier accepted sign-up has the same username or email. A rejected
sign-up reserves neither, so each outcome can depend on the previous one: given (x, a), (x, b) and
(y, b), the first and third are accepted.
"""

from collections.abc import Iterator
from datetime import datetime
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from marquee.functions.times import request_time
from marquee.operators.components import connected_components
from marquee.operators.ids import assign_ids
from marquee.operators.joins import prefilter_by_keys, salted_join
from marquee.operators.ordering import with_rank
from marquee.operators.validation import filter_accepted, validate_rows
from marquee.session import get_parallelism
from marquee.sources.schemas import USER_DETAILS
from marquee.sources.scratch import materialize

UNIQUE_COLUMNS = ("username", "email")

# Default values for optional fields missing from a sign-up.
DEFAULTS = {"country": "Brazil", "age": 0}

# Maximum number of conflicting sign-ups per component that a task processes sequentially.
MAX_IN_ORDER = 500_000

# Below this many conflicting sign-ups, resolving them directly is faster than computing components.
MIN_GROUPED = 1000


def validate_signups(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add `username_taken`, `email_taken` and the rejection `reason`.

    If `users` has a `deleted_seq` column, a deleted user's username and email are available to
    requests after that `seq`.
    """
    validated = materialize(
        validate_rows(_flag_existing_user_conflicts(requests, users), "signup")
    )
    accepted = resolve_signup_conflicts(_filter_candidates(validated))

    flagged = validated
    for column in UNIQUE_COLUMNS:
        is_taken = expr(f"{column}_taken OR coalesce(winner < seq, false)")
        accepted_keys = accepted.selectExpr(column, "seq AS winner")
        flagged = salted_join(flagged, accepted_keys, column, "left", like=validated)
        flagged = flagged.withColumn(f"{column}_taken", is_taken).drop("winner")
    reason = """
        CASE WHEN reason = 'missing_field' THEN reason
             WHEN username_taken OR email_taken THEN 'taken'
             ELSE reason END AS reason
    """
    return flagged.selectExpr(
        *requests.columns, "username_taken", "email_taken", reason
    )


def get_signup_candidates(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the `seq`, username and email of valid requests with no existing-user conflict."""
    return _filter_candidates(
        validate_rows(_flag_existing_user_conflicts(requests, users), "signup")
    )


def build_new_users(validated: DataFrame, last_id: int, as_of: datetime) -> DataFrame:
    """Build a user row for each accepted sign-up, keeping the `seq` of its request."""
    return assign_ids(
        filter_accepted(validated).fillna(DEFAULTS), "user_id", last_id
    ).select(
        "seq",
        "user_id",
        *USER_DETAILS,
        request_time(as_of).alias("created_at"),
        request_time(as_of).alias("updated_at"),
    )


def _flag_existing_user_conflicts(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Deduplicate requests and flag usernames and emails taken by existing users."""
    deleted_seq_expr = (
        "deleted_seq" if "deleted_seq" in users.columns else "bigint(NULL)"
    )
    flagged = requests.distinct()
    for column in UNIQUE_COLUMNS:
        existing = users.selectExpr(
            column, "true AS held", f"{deleted_seq_expr} AS held_until"
        )
        existing = prefilter_by_keys(existing, requests, [column])
        is_taken = expr("held IS NOT NULL AND coalesce(seq < held_until, true)")
        flagged = salted_join(flagged, existing, column, "left", like=requests)
        flagged = flagged.withColumn(f"{column}_taken", is_taken).drop(
            "held", "held_until"
        )
    return flagged


def _filter_candidates(validated: DataFrame) -> DataFrame:
    candidates = validated.filter(
        "reason IS NULL AND NOT username_taken AND NOT email_taken"
    )
    return candidates.select("seq", *UNIQUE_COLUMNS)


def resolve_signup_conflicts(pending: DataFrame) -> DataFrame:
    """Resolve username and email conflicts within the batch and return the accepted requests.

    Two steps alternate until no requests are pending:

    1. Accept requests that are the earliest for both keys and drop those that conflict with them.
       This is fully parallel and resolves most requests regardless of key skew, but shortens a
       chain of conflicts by only two requests.
    2. Split the remainder into independent connected components and process them in parallel, each
       in `seq` order. For an oversized component, only the earliest requests are processed, which
       is safe because later requests cannot affect them.
    """
    accepted = []
    while True:
        accepted.append(materialize(get_earliest_requests(pending)))
        pending = materialize(_drop_conflicting_requests(pending, accepted[-1]))
        num_pending = pending.count()
        if not num_pending:
            break
        batch = with_conflict_component(pending, num_pending)
        if num_pending > MAX_IN_ORDER:
            batch = with_rank(batch, ["seq"], ["component"]).filter(
                col("rank") <= MAX_IN_ORDER
            )
        num_partitions = min(
            get_parallelism(pending.sparkSession), ceil(num_pending / MIN_GROUPED)
        )
        accepted.append(
            materialize(
                _settle_in_order(batch.repartition(num_partitions, "component"))
            )
        )
        if num_pending <= MAX_IN_ORDER:
            break
        pending = materialize(_drop_conflicting_requests(pending, accepted[-1]))
    return reduce(DataFrame.unionByName, accepted)


def with_conflict_component(pending: DataFrame, num_pending: int) -> DataFrame:
    """Add a `component` ID shared by conflicting requests.

    Hash collisions are harmless: they only merge two components.
    """
    if num_pending < MIN_GROUPED:
        return pending.withColumn("component", lit(0))
    edges = pending.withColumns(
        {"a": xxhash64("username"), "b": xxhash64("email", lit(1))}
    )
    labels = connected_components(edges).toDF("a", "component")
    return materialize(salted_join(edges, labels, "a").drop("a", "b"))


def get_earliest_requests(pending: DataFrame) -> DataFrame:
    """Return the pending requests that are the earliest for both their username and email."""
    by_username, by_email = (
        pending.groupBy(column).agg(F.min("seq").alias("seq"))
        for column in UNIQUE_COLUMNS
    )
    return by_username.join(by_email, "seq")


def _drop_conflicting_requests(pending: DataFrame, accepted: DataFrame) -> DataFrame:
    """Drop requests whose username or email appears in `accepted`.

    The rest are deduplicated by (username, email), since only the earliest can be accepted.
    """
    remaining = pending
    for column in UNIQUE_COLUMNS:
        remaining = salted_join(
            remaining, accepted.select(column), column, "left_anti", like=pending
        )
    return remaining.groupBy(*UNIQUE_COLUMNS).agg(F.min("seq").alias("seq"))


def _settle_in_order(requests: DataFrame) -> DataFrame:
    """Process each `component` in `seq` order and return the accepted requests.

    Each component must be in a single partition and have at most `MAX_IN_ORDER` requests.
    """

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_component, usernames, emails = None, set(), set()

        def try_reserve(component: int, username: str, email: str) -> bool:
            nonlocal current_component, usernames, emails
            if component != current_component:
                current_component, usernames, emails = component, set(), set()
            if username in usernames or email in emails:
                return False
            usernames.add(username)
            emails.add(email)
            return True

        for batch in batches:
            columns = (
                batch[name].to_pylist() for name in ("component", *UNIQUE_COLUMNS)
            )
            yield batch.filter(pa.array(map(try_reserve, *columns), pa.bool_()))

    ordered = requests.sortWithinPartitions("component", "seq")
    return ordered.mapInArrow(resolve_partition, requests.schema).select(
        "seq", *UNIQUE_COLUMNS
    )
