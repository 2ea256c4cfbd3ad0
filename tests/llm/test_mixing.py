from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import queries
from marquee.llm.mixing import (
    FairSchedule,
    compute_capped_weights,
    mix_sources,
    schedule_mix,
)
from tests.llm.corpus import make_edge_case_texts
from tests.support import assert_same_rows, create_dataframe, sorted_rows

SOURCE_DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def make_corpus(spark, **sizes: int):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return create_dataframe(
        spark,
        SOURCE_DOCS_SCHEMA,
        [(doc_id, str(doc_id), source) for doc_id, source in enumerate(sources)],
    )


def max_share_deviation(order: list, weights: dict) -> Fraction:
    """Return the maximum deviation, in blocks, of any source from its share over all prefixes."""
    counts = Counter()
    total = sum(weights.values())
    max_deviation = 0
    for length, source in enumerate(order, 1):
        counts[source] += 1
        max_deviation = max(
            max_deviation,
            *(abs(counts[s] * total - length * w) for s, w in weights.items()),
        )
    return Fraction(max_deviation, total)


def test_schedule_matches_known_example():
    schedule = FairSchedule([1, 2, 3])
    assert [source for _, source, _ in schedule.between(0, 6)] == [2, 1, 2, 0, 1, 2]
    assert (schedule.release(1, 1), schedule.deadline(1, 1)) == (3, 6)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=9), st.integers(0, 590))
def test_prefixes_are_fair_and_ranges_can_be_computed_independently(weights, start):
    schedule = FairSchedule(weights)
    full_schedule = list(schedule.between(0, 600))
    assert all(
        schedule.release(*job) <= slot < schedule.deadline(*job)
        for slot, *job in full_schedule
    )
    assert (
        max_share_deviation(
            [source for _, source, _ in full_schedule], dict(enumerate(weights))
        )
        < 1
    )
    assert (
        list(schedule.between(start, 600, schedule.lows(0, start)))
        == full_schedule[start:]
    )


def test_late_range_does_not_replay_from_rare_source_release_time():
    schedule = FairSchedule([10**15, 1])
    start = 10**14
    lows = schedule.lows(start - 100, start)
    assert list(schedule.between(start, start + 1, lows)) == [(start, 0, start)]


@pytest.mark.parametrize("slots_per_task", [7, 64])
def test_partitioned_schedule_matches_sequential_with_rare_sources(
    spark, shrink, slots_per_task
):
    shrink("llm.mixing", SLOTS_PER_TASK=slots_per_task)
    sizes = dict(zip("abcdefgh", [1, 61, 2, 37, 3, 5, 17, 2]))
    scheduled = schedule_mix(make_corpus(spark, **sizes), sizes, block_docs=1)
    full_schedule = FairSchedule(sizes.values()).between(0, sum(sizes.values()))
    expected = [
        (slot, "abcdefgh"[source], block) for slot, source, block in full_schedule
    ]
    assert_same_rows(scheduled.select("slot", "source", "block"), expected)


def test_mix_follows_weights_until_a_source_is_exhausted(spark, shrink, tight_limits):
    shrink("llm.mixing", SLOTS_PER_TASK=13)
    docs = make_corpus(spark, web=600, books=60, code=90, spam=5, other=5)
    weights = {"web": 0.5, "books": 0.3, "code": 0.2, "spam": 0, "absent": 4}
    scheduled = schedule_mix(docs, weights, block_docs=3).collect()
    assigned = sorted(
        (r for r in scheduled if r.slot is not None), key=lambda row: row.position
    )
    assert len(scheduled) == 760 and [row.position for row in assigned] == list(
        range(198)
    )
    assert Counter(row.source for row in assigned) == {
        "web": 99,
        "books": 60,
        "code": 39,
    }
    order = [row.source for row in assigned[::3]]
    assert max_share_deviation(order, {"web": 5, "books": 3, "code": 2}) < 1

    mixed = mix_sources(docs.repartition(3), weights, block_docs=3)
    assert [row.doc_id for row in mixed.collect()] == [row.doc_id for row in assigned]


def test_only_a_dominant_source_is_capped(spark):
    small_sources = {f"s{index}": 16 for index in range(29)}
    weights = compute_capped_weights(
        make_corpus(spark, hot=328, stray=1, **small_sources)
    )
    assert weights == {"hot": 10, "stray": 1} | dict.fromkeys(small_sources, 2)


def test_mix_includes_each_distinct_edge_case_row_once(spark):
    rows = [
        (doc_id, text, [None, "", "a"][len(text or "") % 3])
        for doc_id, text in make_edge_case_texts()
    ]
    docs = create_dataframe(spark, SOURCE_DOCS_SCHEMA, rows)
    assert_same_rows(mix_sources(docs, compute_capped_weights(docs)), list(set(rows)))


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(make_corpus(spark, web=1), {"web": -1})


def test_query_schedules_every_document_when_sources_are_balanced(spark, corpus):
    assigned = sorted_rows(
        queries.source_mix(spark, corpus).select("position", "slot", "source")
    )
    assert (
        len({position for position, *_ in assigned})
        == queries.documents(spark, corpus).count()
    )
    order = list({slot: source for _, slot, source in assigned}.values())
    assert max_share_deviation(order, Counter(order)) < 1
