"""Compare each query's result with its reference SQL, where one exists."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module

import pytest

from marquee.queries.index import discover_queries
from tests.limits import tightened
from tests.support import assert_matches

# Scenario name -> (dataset fixture, whether to force the plans used for very large inputs).
SCENARIOS = {
    "sample": ("sample", False),
    "odd": ("odd", False),
    "empty": ("empty", False),
    "odd with tight limits": ("odd", True),
}


def find_queries_with_sql():
    for name, query in discover_queries().items():
        sql_module = import_module(f"{query.__module__}_sql")
        if hasattr(sql_module, name.upper()):
            yield name, (query, getattr(sql_module, name.upper()))


QUERIES = dict(find_queries_with_sql())


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark):
    """Run a scenario's selected comparisons concurrently, as one alone would underutilize Spark."""
    fixture_name, use_tight_limits = SCENARIOS[request.param]
    source = request.getfixturevalue(fixture_name)
    selected_params = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with tightened(spark) if use_tight_limits else nullcontext(), ThreadPoolExecutor(
        6
    ) as pool:
        yield {
            name: pool.submit(assert_matches, *QUERIES[name], source)
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()
