"""Resolve sign-ups that reuse the username or email of an account created and deleted in one feed.

A delete references an id, and an account's id depends on how many sign-ups were accepted before it.
Whether a name is available therefore depends on every earlier outcome. However, a sign-up with no
conflicts always succeeds, and no name is released within a group of conflicting sign-ups if no
delete targets any of its possible ids. These cases are resolved in parallel, and their accepted
sign-ups only need to be counted. The other groups are processed sequentially in bounded chunks of
the feed, regardless of how often names are reused within a chunk.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, least, lit

from marquee.operators.joins import salted_join
from marquee.operators.ordering import with_rank, with_running_total
from marquee.operators.signups import (
    MIN_GROUPED,
    UNIQUE_COLUMNS,
    resolve_signup_conflicts,
    get_earliest_requests,
    with_conflict_component,
)
from marquee.sources.scratch import materialize

# Chunk size: a single task resolves the conflicts among this many consecutive sign-ups.
STRETCH = 500_000

_FOREVER = 2**63 - 1


def resolve_signups(signups: DataFrame, deletes: DataFrame, last_id: int) -> DataFrame:
    """Return the `seq` of each accepted sign-up. `deletes` has `user_id` and `seq` columns.

    `turn` numbers the unresolved sign-ups in order. A delete takes the `turn` of the last
    unresolved sign-up before it.
    """
    deletes = deletes.filter(col("user_id") > last_id)
    resolved, candidates = _resolve_independent_signups(
        materialize(signups), deletes, last_id
    )
    accepted_dfs = [resolved]
    unresolved = materialize(with_rank(candidates, ["seq"])).join(
        resolved, "seq", "left_anti"
    )
    events = unresolved.unionByName(deletes, allowMissingColumns=True)
    is_signup = isnotnull("rank")
    events = with_running_total(
        materialize(events), is_signup.cast("int"), ["seq"], [], "turn"
    )
    events = materialize(events)

    pending, num_accepted = events.filter(is_signup), 0
    while first := pending.orderBy("rank").first():
        next_id = last_id + (first.rank - first.turn) + num_accepted + 1
        chunk = pending.filter(col("rank") < first.rank + STRETCH).unionByName(
            _get_deletes_in_range(events, next_id, first.turn), allowMissingColumns=True
        )
        sorted_chunk = chunk.repartition(1).sortWithinPartitions(is_signup, "turn")
        schema = f"{chunk.schema.toNullable().toDDL()}, held_through BIGINT"
        accepted = materialize(
            sorted_chunk.mapInArrow(
                partial(_resolve_conflicts, taken=last_id + num_accepted), schema
            )
        )
        accepted_dfs.append(accepted.select("seq"))
        num_accepted += accepted.count()
        remaining = pending.filter(col("rank") >= first.rank + STRETCH)
        pending = materialize(_not_blocked_by(remaining, accepted))
    return reduce(DataFrame.union, accepted_dfs)


def _resolve_independent_signups(
    signups: DataFrame, deletes: DataFrame, last_id: int
) -> tuple[DataFrame, DataFrame]:
    """Return the `seq` of sign-ups accepted regardless of deletes, and all not yet rejected."""
    conflict_free = materialize(_find_conflict_free_signups(signups))
    conflicting = materialize(signups.join(conflict_free, "seq", "left_anti"))
    if (num_conflicting := conflicting.count()) < MIN_GROUPED:
        return conflict_free, signups

    grouped = with_conflict_component(conflicting, num_conflicting)
    maybe_deleted = grouped.join(
        _find_possibly_deleted_signups(conflicting, signups, deletes, last_id), "seq"
    )
    affected_components = materialize(maybe_deleted.select("component").distinct())
    independent = materialize(
        salted_join(grouped, affected_components, "component", "left_anti").drop(
            "component"
        )
    )
    accepted = resolve_signup_conflicts(independent).select("seq")
    candidates = signups.join(
        independent.join(accepted, "seq", "left_anti"), "seq", "left_anti"
    )
    return materialize(conflict_free.union(accepted)), materialize(candidates)


def _find_possibly_deleted_signups(
    conflicting: DataFrame, signups: DataFrame, deletes: DataFrame, last_id: int
) -> DataFrame:
    """Return the `seq` of conflicting sign-ups that could be assigned an id targeted by a delete.

    Earlier sign-ups bound the id: at least those that are first for both their username and email
    succeed, and at most all do. Comparing a running count of deleted ids at the two bounds shows
    whether any falls within that range.
    """
    earliest = get_earliest_requests(signups).select("seq", lit(1).alias("sure"))
    flagged = materialize(
        signups.select("seq").join(earliest, "seq", "left").fillna(0, "sure")
    )
    ranked = materialize(with_rank(flagged, ["seq"]))
    running_counts = with_running_total(ranked, col("sure"), ["seq"], [], "certain")
    bounds = running_counts.join(conflicting, "seq", "left_semi").selectExpr(
        "seq", "stack(2, certain - sure, -1, rank, 1) AS (number, side)"
    )
    deleted_offsets = deletes.select(
        (col("user_id") - last_id).alias("number")
    ).distinct()
    points = materialize(bounds.unionByName(deleted_offsets, allowMissingColumns=True))
    running_deletes = with_running_total(
        points, isnull("seq").cast("int"), ["number", "seq"], [], "named"
    )
    range_counts = (
        running_deletes.dropna().groupBy("seq").agg(expr("sum(side * named) AS named"))
    )
    return range_counts.filter("named > 0").select("seq")


def _find_conflict_free_signups(signups: DataFrame) -> DataFrame:
    """Return the `seq` of sign-ups whose username and email are both unique in the input."""
    by_username, by_email = (
        signups.groupBy(column)
        .agg(F.min("seq").alias("seq"), count("*").alias("wanted"))
        .filter("wanted = 1")
        .select("seq")
        for column in UNIQUE_COLUMNS
    )
    return by_username.join(by_email, "seq")


def _get_deletes_in_range(
    events: DataFrame, first_id: int, first_turn: int
) -> DataFrame:
    """Return deletes for each id in a chunk: one per `turn` within it, plus the first after it."""
    return (
        events.filter(col("user_id").between(first_id, first_id + STRETCH - 1))
        .filter(col("turn") >= first_turn)
        .groupBy("user_id", least("turn", lit(first_turn + STRETCH)))
        .agg(F.min("turn").alias("turn"))
        .select("user_id", "turn")
    )


def _not_blocked_by(signups: DataFrame, accepted: DataFrame) -> DataFrame:
    eligible = signups
    for column in UNIQUE_COLUMNS:
        reservations = accepted.groupBy(column).agg(
            F.max("held_through").alias("held_through")
        )
        eligible = salted_join(eligible, reservations, column, "left", like=signups)
        eligible = eligible.filter("coalesce(turn > held_through, true)").drop(
            "held_through"
        )
    return eligible


def _resolve_conflicts(
    batches: Iterator[pa.RecordBatch], taken: int
) -> Iterator[pa.RecordBatch]:
    """Read a chunk's deletes, then its sign-ups, and yield the accepted sign-ups.

    The added `held_through` column is the last `turn` in which the username and email are reserved.
    `taken` counts the ids already assigned to existing users and earlier conflicting sign-ups.
    """
    delete_turns, reserved_through = defaultdict(list), {}

    def process_event(row: dict) -> int | None:
        nonlocal taken
        if row["rank"] is None:
            delete_turns[row["user_id"]].append(row["turn"])
            return None
        unique_keys = [(column, row[column]) for column in UNIQUE_COLUMNS]
        if any(reserved_through.get(key, 0) >= row["turn"] for key in unique_keys):
            return None
        taken += 1
        end_turns = [*delete_turns.pop(taken + row["rank"] - row["turn"], []), _FOREVER]
        end_turn = end_turns[bisect_left(end_turns, row["turn"])]
        reserved_through.update(dict.fromkeys(unique_keys, end_turn))
        return end_turn

    for batch in batches:
        end_turns = pa.array(
            map(process_event, batch.drop_columns("seq").to_pylist()), pa.int64()
        )
        yield batch.append_column("held_through", end_turns).filter(
            end_turns.is_valid()
        )
