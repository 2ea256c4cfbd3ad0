import pytest

from marquee.queries import recommendations, writes
from tests.support import assert_same_rows_after_recompute


@pytest.mark.parametrize(
    "query",
    [writes.register_users, writes.upsert_ratings, recommendations.recommend_all_users],
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, data_root, query):
    assert_same_rows_after_recompute(spark, query, str(data_root / "sf0.001"))
