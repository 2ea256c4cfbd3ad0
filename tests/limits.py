"""Lowered size thresholds that force small test inputs onto the large-input execution plans."""

from contextlib import contextmanager

import pytest

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

TIGHT_LIMITS = {
    "components.MAX_LINKS_IN_A_TASK": 20,
    "factorization.fit.MAX_BROADCAST_ELEMENTS": 5,
    "factorization.sweep.MAX_CELLS_PER_TASK": 60,
    "fallback.HEAD_SIZE": 6,
    "joins.LARGE_TABLE_BYTES": 0,
    "joins.MIN_SAMPLED_ROWS": 2,
    "joins.SAMPLED_SHARE": 0.5,
    "ordering.NUMBERS_PER_SPAN": 4,
    "ordering.SAMPLES_PER_SLICE": 3,
    "search.head.HEAD_SIZE": 6,
    "search.shards.MIN_SHARD_SIZE": 4,
    "search.shards.QUERIES_PER_TASK": 7,
    "signups.MAX_IN_ORDER": 3,
    "signups.MIN_GROUPED": 2,
}


@contextmanager
def tightened(spark):
    """Temporarily apply `TIGHT_LIMITS` and disable automatic broadcast joins."""
    with pytest.MonkeyPatch.context() as patch:
        for name, value in TIGHT_LIMITS.items():
            patch.setattr(f"marquee.operators.{name}", value)
        spark.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
        try:
            yield
        finally:
            spark.conf.unset(BROADCAST_THRESHOLD_KEY)
