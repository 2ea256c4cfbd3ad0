import pytest

import corpus_pipeline
from marquee.llm import queries
from tests.support import assert_same_rows_after_recompute


@pytest.mark.parametrize(
    "query",
    [corpus_pipeline.run, queries.repeated_substrings, queries.approximate_neighbours],
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, data_root, query):
    assert_same_rows_after_recompute(spark, query, str(data_root / "sf0.001"))
