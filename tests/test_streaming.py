"""Streams reach the same final state regardless of batching, ordering, duplicates or restarts."""

from datetime import timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from marquee.operators import fallback
from marquee.queries import streams_sql, writes_sql
from marquee.sources.files import Folder
from marquee.sources.model_store import ModelStore
from marquee.sources.store import TableStore
from marquee.sources.tables import ParquetSource, Tables
from marquee.streaming.marts import InteractionStream, RatingsMartStream
from marquee.streaming.monitors import (
    WATCH_RATING_MATCHES,
    SUBMITTED_RATINGS,
    MostWatchedStream,
    RejectMonitorStream,
    WatchToRatingStream,
)
from marquee.streaming.serving import RecommendationStream
from marquee.streaming.tables import (
    REJECTED_REQUESTS,
    WATCHES,
    RatingStream,
    SignupStream,
    WatchStream,
)
from tests.dense import make_model
from tests.odd_data import make_edge_case_tables
from tests.support import (
    AS_OF,
    arrow_table,
    assert_same_rows,
    failing_on_call,
    create_dataframe,
    sorted_rows,
    run_sql,
    write_source,
)

FEEDS = ["signup_requests", "watch_requests", "rating_requests", "read_requests"]
NUM_BATCHES = 4

FINAL_STATE_SQL = {
    WatchStream: f"SELECT * EXCLUDE (watched_id) FROM ({streams_sql.STREAM_WATCHES})",
    RatingStream: f"SELECT * EXCLUDE (rating_id) FROM ({streams_sql.STREAM_RATINGS})",
    SignupStream: writes_sql.REGISTER_USERS,
    RatingsMartStream: streams_sql.STREAM_RATINGS_MART,
    InteractionStream: streams_sql.STREAM_INTERACTION_MATRIX,
    MostWatchedStream: streams_sql.STREAM_MOST_WATCHED,
    RejectMonitorStream: streams_sql.STREAM_REJECT_MONITOR,
    WatchToRatingStream: streams_sql.STREAM_WATCH_TO_RATING,
    RecommendationStream: streams_sql.STREAM_RECOMMENDATIONS,
}


@pytest.fixture
def feeds(spark, tmp_path) -> ParquetSource:
    return ParquetSource(spark, str(tmp_path / "feeds"), files_per_batch=1)


def write_feed_file(feeds, name, rows):
    folder = Path(feeds.folder, f"{name}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), folder / "_incomplete")
    (folder / "_incomplete").rename(folder / f"{uuid4().hex}.parquet")


def write_feed_batch(feeds, batch_id):
    """Write one batch of each edge-case feed, plus some redelivered rows. Only sign-ups are ordered."""
    for name in FEEDS:
        rows = make_edge_case_tables(seed=1)[name]
        if name == "signup_requests":
            rows.sort(key=lambda row: row[0])
        start, end = (
            len(rows) * boundary // NUM_BATCHES for boundary in (batch_id, batch_id + 1)
        )
        write_feed_file(feeds, name, rows[start:end] + rows[:start:7])


def set_max_buckets(monkeypatch, count):
    monkeypatch.setattr("marquee.streaming.live_table.BUCKET_BYTES", 1)
    monkeypatch.setattr("marquee.streaming.live_table.MAX_BUCKETS", count)


@pytest.mark.parametrize("kind", FINAL_STATE_SQL)
def test_stream_reaches_expected_state_across_batches_and_failures(
    kind, odd, feeds, store, monkeypatch
):
    monkeypatch.setattr("marquee.operators.joins.LARGE_TABLE_BYTES", 0)
    set_max_buckets(monkeypatch, 4)
    extra_kwargs = (
        {"models": ModelStore(odd.spark, odd.folder)}
        if kind is RecommendationStream
        else {}
    )

    def run_stream():
        target = TableStore(store.spark, store.path)
        return kind(
            odd, feeds, target, AS_OF, compact_after=3, **extra_kwargs
        ).catch_up()

    write_feed_batch(feeds, 0)
    run_stream()
    write_feed_batch(feeds, 1)
    with failing_on_call(monkeypatch, Folder, "create_text"):
        run_stream()
    assert store.snapshot().last_batch == 0
    write_feed_batch(feeds, 2)
    with failing_on_call(monkeypatch, kind, "_compact"):
        run_stream()
    assert store.snapshot().last_batch == 1
    write_feed_batch(feeds, 3)
    result_df = run_stream()

    assert store.snapshot().last_batch == NUM_BATCHES - 1
    expected = run_sql(odd.folder, FINAL_STATE_SQL[kind])
    assert_same_rows(result_df.select(expected.column_names), expected)


@pytest.fixture
def tiny(spark, tmp_path):
    return write_source(
        spark,
        tmp_path / "tiny",
        users=[(1, "a", "a"), (2, "b", "b")],
        movies=[(10, "Alpha"), (11, "Beta")],
        watched_movies=[(50, 2, 10)],
        ratings=[(70, 2, 10, 5.0)],
    )


def test_late_arriving_first_watch_updates_timestamp_and_keeps_id(tiny, feeds, store):
    job = WatchStream(tiny, feeds, store, AS_OF)
    earlier_time = AS_OF - timedelta(days=3)
    write_feed_file(feeds, "watch_requests", [(5, 1, 10), (6, 9, 10)])
    assert sorted_rows(job.catch_up()) == [(50, 2, 10, None), (51, 1, 10, AS_OF)]
    write_feed_file(
        feeds,
        "watch_requests",
        [(2, 1, 10, earlier_time), (1, 2, 10), (3, 1, 11), (6, 9, 10)],
    )
    assert sorted_rows(job.catch_up()) == [
        (50, 2, 10, None),
        (51, 1, 10, earlier_time),
        (52, 1, 11, AS_OF),
    ]
    rejected_df = REJECTED_REQUESTS["watch"].read(store.snapshot())
    assert sorted_rows(rejected_df) == [(6, 9, 10, None, "unknown_user")]


def test_late_arriving_older_rating_is_ignored(tiny, feeds, store):
    job = RatingStream(tiny, feeds, store, AS_OF)
    write_feed_file(feeds, "rating_requests", [(5, 1, 10, 4.0), (6, 2, 10, 2.0)])
    job.catch_up()
    write_feed_file(
        feeds, "rating_requests", [(4, 1, 10, 1.0), (7, 2, 10, 3.0), (1, 1, 11, 1.0)]
    )
    ratings_df = job.catch_up().select("rating_id", "user_id", "movie_id", "rating")
    assert sorted_rows(ratings_df) == [(70, 2, 10, 3), (71, 1, 10, 4), (72, 1, 11, 1)]


def test_batch_writes_only_changed_rows(tiny, feeds, store):
    write_feed_file(feeds, "watch_requests", [(1, 2, 10), (2, 1, 11)])
    WatchStream(tiny, feeds, store, AS_OF).catch_up()
    assert store.read("watched_movies_changes").count() == 1


def test_single_key_batch_reads_and_rewrites_one_bucket(odd, feeds, store, monkeypatch):
    set_max_buckets(monkeypatch, 8)
    job = WatchStream(odd, feeds, store, AS_OF, compact_after=2)
    existing_df = odd.read("watched_movies")
    new_rows = set(sorted_rows(run_sql(odd.folder, writes_sql.RECORD_WATCHES))) - set(
        sorted_rows(existing_df)
    )
    next_id, *key, _ = min(new_rows)
    write_feed_file(feeds, "watch_requests", [(0, None, None)])
    job.catch_up()
    buckets_before = store.snapshot().folders[WATCHES.base_name]
    batch_df = create_dataframe(odd.spark, "watch_requests", [(1, *key)])
    input_files = " ".join(WATCHES.read(store.snapshot(), batch_df).inputFiles())
    [affected_bucket] = [
        folder for folder in buckets_before if f"{folder}/" in input_files
    ]

    # Corrupt the other buckets while the batch runs so that any read of them fails.
    other_buckets = (
        Path(store.path, folder)
        for folder in buckets_before
        if folder != affected_bucket
    )
    backups = {
        file: file.read_bytes()
        for folder in other_buckets
        for file in folder.glob("*.parquet")
    }
    for file in backups:
        file.write_text("not a Parquet file")
    write_feed_file(feeds, "watch_requests", [(1, *key)])
    job.start().awaitTermination()
    for file, contents in backups.items():
        file.write_bytes(contents)

    buckets_after = store.snapshot().folders[WATCHES.base_name]
    assert len(buckets_before) == len(buckets_after) == 8 and set(buckets_before) - set(
        buckets_after
    ) == {affected_bucket}
    assert {f"{store.path}/{folder}" for folder in buckets_before} & set(
        store.superseded_folders()
    ) == {f"{store.path}/{affected_bucket}"}
    assert_same_rows(job.result(), [*sorted_rows(existing_df), (next_id, *key, AS_OF)])


def test_large_first_batch_triggers_early_compaction(odd, store, monkeypatch):
    set_max_buckets(monkeypatch, 4)
    monkeypatch.setattr("marquee.streaming.live_table.EARLY_COMPACTION_BYTES", 1)
    result_df = WatchToRatingStream(odd, odd, store, AS_OF).catch_up()
    bucket_counts = {
        name: len(folders) for name, folders in store.snapshot().folders.items()
    }
    assert bucket_counts == {
        WATCH_RATING_MATCHES.base_name: 4,
        SUBMITTED_RATINGS.base_name: 4,
    }
    assert_same_rows(
        result_df, run_sql(odd.folder, FINAL_STATE_SQL[WatchToRatingStream])
    )


def test_missing_timestamp_defaults_to_batch_time(tiny, feeds, store, monkeypatch):
    job = WatchStream(tiny, feeds, store)
    week_later = AS_OF + timedelta(days=7)
    for movie_id, now in ((10, AS_OF), (11, week_later)):
        monkeypatch.setattr("marquee.streaming.job.utc_now", now.replace)
        write_feed_file(feeds, "watch_requests", [(movie_id, 1, movie_id)])
        job.catch_up()
    assert sorted_rows(job.result())[1:] == [
        (51, 1, 10, AS_OF),
        (52, 1, 11, week_later),
    ]


def test_ratings_are_aggregated_only_when_they_change(
    tiny, feeds, store, models, monkeypatch
):
    original_rating_totals = fallback.rating_totals
    calls = []
    monkeypatch.setattr(
        fallback,
        "rating_totals",
        lambda *args: calls.append(args) or original_rating_totals(*args),
    )
    tables = TableStore(tiny.spark, f"{tiny.folder}/store")
    tables.publish(Tables.of(tiny)._asdict())
    job = RecommendationStream(tables, feeds, store, AS_OF, models=models)

    def get_top_recommendation(seq):
        write_feed_file(
            feeds, "read_requests", [(seq, "recommendations", 1, None, None, 1)]
        )
        return job.catch_up().filter(f"seq = {seq}").first().movie_id

    assert (get_top_recommendation(1), get_top_recommendation(2), len(calls)) == (
        10,
        10,
        1,
    )
    tables.publish({"ratings": tiny.read("ratings").replace(10, 11, "movie_id")})
    assert (get_top_recommendation(3), len(calls)) == (11, 2)


def test_start_fails_when_published_batches_have_no_checkpoint(tiny, feeds, store):
    store.publish({}, batch=3)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        WatchStream(tiny, feeds, store, AS_OF).start()


def test_running_stream_reloads_latest_model(tiny, feeds, store, models):
    def register_model(top_movie_id, as_of):
        movie_factors = {
            movie_id: [float(movie_id == top_movie_id)] for movie_id in (10, 11)
        }
        saved_model = models.save_factors(
            make_model(tiny.spark, {1: [1]}, movie_factors)
        )
        metrics = dict.fromkeys(
            ["rmse", "mae", "sparsity", "reconstruction_error"], 0.0
        )
        models.log_run(saved_model, "collaborative", as_of, "random", 1, metrics)

    def request_recommendation(seq):
        write_feed_file(
            feeds, "read_requests", [(seq, "recommendations", 1, None, None, 1)]
        )

    job = RecommendationStream(tiny, feeds, store, AS_OF, models=models)
    request_recommendation(1)
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        for seq, top_movie_id in ((2, 11), (3, 10)):
            register_model(top_movie_id, AS_OF + timedelta(days=seq))
            request_recommendation(seq)
            while job.result().count() < seq:
                query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_rows(job.result().select("seq", "movie_id", "source")) == [
        (1, 10, "fallback_sql"),
        (2, 11, "ml_model_nmf"),
        (3, 10, "ml_model_nmf"),
    ]
