from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from marquee.operators import freed_names, signups
from marquee.operators.replay import WriteFeeds, replay
from marquee.plans import writes
from marquee.queries import writes_sql
from marquee.queries.writes import replay_all_requests
from marquee.sources.files import Folder
from marquee.sources.tables import SERVICE_TABLES, Tables
from tests.one_at_a_time import ReferenceService
from tests.support import (
    AS_OF,
    assert_same_rows,
    counting_jobs,
    failing_on_call,
    create_dataframe,
    sorted_rows,
    run_sql,
    write_source,
)

START = datetime(2026, 1, 1)


def signup(seq, username, email, timestamp=None):
    """Build a complete sign-up request row with synthetic personal details."""
    return seq, username, email, "Ann", "Li", "Recife", "PE", None, None, timestamp


def get_accepted_seqs(spark, requests):
    empty_users_df = create_dataframe(spark, "users", [])
    validated_df = signups.validate_signups(
        empty_users_df, create_dataframe(spark, "signup_requests", requests)
    )
    return sorted(row.seq for row in validated_df.filter("reason IS NULL").collect())


def test_rejected_signup_does_not_reserve_email(spark):
    requests = [signup(1, "x", "a"), signup(2, "x", "b"), signup(3, "y", "b")]
    assert get_accepted_seqs(spark, requests) == [1, 3]


@pytest.mark.parametrize("most_in_order", [500_000, 1500])
def test_long_conflict_chain_accepts_alternate_signups(
    spark, monkeypatch, most_in_order
):
    monkeypatch.setattr(signups, "MAX_IN_ORDER", most_in_order)
    requests = [signup(n, f"user{n // 2}", f"mail{(n + 1) // 2}") for n in range(5000)]
    assert get_accepted_seqs(spark, requests) == list(range(0, 5000, 2))


def test_independent_conflict_chains_are_resolved_in_multiple_partitions(
    spark, monkeypatch
):
    requests = [
        signup(
            30 * n + chain_id,
            f"user{chain_id}.{n // 2}",
            f"mail{chain_id}.{(n + 1) // 2}",
        )
        for n in range(200)
        for chain_id in range(30)
    ]
    original_resolve = signups._settle_in_order
    partition_counts = []

    def spy_resolve(requests_df):
        partition_counts.append(
            requests_df.select(spark_partition_id()).distinct().count()
        )
        return original_resolve(requests_df)

    monkeypatch.setattr(signups, "_settle_in_order", spy_resolve)
    accepted_keys = {
        user[1:3]
        for user in ReferenceService({})
        .replay({"signup_requests": requests})
        .users.values()
    }
    assert get_accepted_seqs(spark, requests) == [
        row[0] for row in requests if row[1:3] in accepted_keys
    ]
    assert len(partition_counts) == 1 and partition_counts[0] > 3


def test_ratings_are_rounded_and_liked_flag_uses_unrounded_value(
    spark, tmp_path, store
):
    source = write_source(
        spark,
        tmp_path,
        users=[(1, "a", "a"), (4, "d", "d")],
        movies=[(10, "Alpha"), (12, "Beta")],
        ratings=[(7, 1, 10, 5.0, True)],
    )
    requests = [
        (1, 1, 10, 2.0),
        (2, 1, 10, 4.35),
        (3, 1, 10, 5.5),
        (4, 4, 12, 3.96),
        (5, 9, 12, 3.0),
    ]
    snapshot = writes.apply_ratings(
        source, create_dataframe(spark, "rating_requests", requests), store, AS_OF
    )
    assert_same_rows(
        snapshot.read("ratings"),
        [
            (7, 1, 10, Decimal("4.4"), True, AS_OF),
            (8, 4, 12, Decimal("4.0"), False, AS_OF),
        ],
    )
    rejected_df = snapshot.read("rejected_ratings").select("seq", "reason")
    assert_same_rows(rejected_df, [(3, "out_of_range"), (5, "unknown_user")])
    assert snapshot.names == ["ratings", "rejected_ratings"]


@pytest.mark.parametrize(
    ("job", "feed", "table", "rejects", "outcomes"),
    [
        (
            writes.apply_signups,
            "signup",
            "users",
            "rejected_signups",
            writes_sql.SIGNUP_OUTCOMES,
        ),
        (writes.apply_watches, "watch", "watched_movies", "rejected_watches", None),
        (writes.apply_ratings, "rating", "ratings", "rejected_ratings", None),
    ],
    ids=["signups", "watches", "ratings"],
)
def test_in_place_batch_write_is_idempotent(
    odd, store, job, feed, table, rejects, outcomes
):
    base_snapshot = store.publish(Tables.of(odd)._asdict())
    first_snapshot = job(store, odd.read(f"{feed}_requests"), store, AS_OF)
    rerun_snapshot = job(store, odd.read(f"{feed}_requests"), store, AS_OF)

    assert_same_rows(base_snapshot.read(table), odd.read(table))
    assert first_snapshot.read(table).count() > base_snapshot.read(table).count()
    assert_same_rows(rerun_snapshot.read(table), first_snapshot.read(table))
    outcomes = outcomes or f"FROM ({writes_sql.WRITE_OUTCOMES}) WHERE feed = '{feed}'"
    rejected_filter = "outcome NOT IN ('created', 'inserted', 'updated', 'unchanged')"
    expected = run_sql(
        odd.folder, f"SELECT seq, outcome FROM ({outcomes}) WHERE {rejected_filter}"
    )
    assert_same_rows(first_snapshot.read(rejects).select("seq", "reason"), expected)


def test_each_request_is_passed_or_quarantined_exactly_once(odd, store):
    snapshot = writes.quarantine_invalid_requests(odd, store)
    for feed in ("signup", "watch", "rating"):
        valid_df = snapshot.read(f"{feed}_passed").select("seq")
        quarantined_df = snapshot.read(f"{feed}_quarantined").select("seq")
        assert_same_rows(
            valid_df.union(quarantined_df),
            odd.read(f"{feed}_requests").select("seq").distinct(),
        )


def test_failed_delete_leaves_tables_unchanged(odd, store, monkeypatch):
    store.publish(Tables.of(odd)._asdict())
    with failing_on_call(monkeypatch, Folder, "create_text"):
        writes.apply_deletes(store, odd.read("delete_requests"), store)
    for name in SERVICE_TABLES:
        assert_same_rows(store.read(name), odd.read(name))


def test_spark_job_count_does_not_scale_with_username_reuse(spark, tmp_path):
    def count_replay_jobs(num_signups):
        timestamps = [START + timedelta(minutes=n) for n in range(num_signups)]
        tables = {
            "signup_requests": [
                signup(n, "same", f"e{n % 2}", ts) for n, ts in enumerate(timestamps)
            ],
            "delete_requests": [
                (n, n + 1, None, ts) for n, ts in enumerate(timestamps[:-2])
            ],
        }
        source = write_source(spark, tmp_path / str(num_signups), **tables)
        with counting_jobs(spark) as job_count:
            users = sorted_rows(
                replay(Tables.of(source), WriteFeeds.of(source), AS_OF).users
            )
        assert users == list(ReferenceService({}).replay(tables).users.values())
        return job_count[0]

    assert count_replay_jobs(200) < 1.2 * count_replay_jobs(8)


def test_only_groups_potentially_affected_by_deletes_are_resolved_sequentially(
    spark, monkeypatch
):
    # The names are synthetic. Only "early" and "late" are reused after a delete, once each.
    signup_keys = [("early", f"early{n}") for n in range(3)] + [("lone", "lone")]
    signup_keys += [
        (f"u{k}.{n // 2}", f"e{k}.{(n + 1) // 2}") for n in range(40) for k in range(30)
    ]
    signup_keys += [(f"lone{n}", f"lone{n}") for n in range(700)]
    signup_keys += [("late", f"late{n}") for n in range(3)]
    requests = [(2 * n, *keys) for n, keys in enumerate(signup_keys)]
    service = ReferenceService({})
    deletes = []
    expected = []
    for seq, username, email in requests:
        service.signup(*signup(seq, username, email)[1:])
        if service.last_user_id > len(expected):
            expected.append(seq)
        if email in ("early0", "late0"):
            deletes.append((service.last_user_id + 100, seq + 1))
            service.delete(service.last_user_id, None, None)
    original_not_blocked_by = freed_names._not_blocked_by
    sequential_usernames = set()

    def spy_not_blocked_by(candidates_df, accepted_df):
        sequential_usernames.update(row.username for row in accepted_df.collect())
        return original_not_blocked_by(candidates_df, accepted_df)

    monkeypatch.setattr(freed_names, "_not_blocked_by", spy_not_blocked_by)
    result_df = freed_names.resolve_signups(
        create_dataframe(spark, "seq BIGINT, username STRING, email STRING", requests),
        create_dataframe(spark, "user_id BIGINT, seq BIGINT", deletes),
        last_id=100,
    )
    assert sorted(row.seq for row in result_df.collect()) == expected
    assert sequential_usernames == {"early", "late"}


def test_replay_returns_no_rows_for_empty_input(empty):
    assert replay_all_requests(empty.spark, empty.folder).isEmpty()
