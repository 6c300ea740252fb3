"""Test that each query with a SQL equivalent returns the same results as that SQL on realistic and edge-case data."""

import pytest

from aeromart.catalog import load_equivalent_sql, discover_queries
from tests.support import assert_matches_sql, run_in_background

QUERIES = [query for query in discover_queries().values() if load_equivalent_sql(query)]


@pytest.fixture(scope="module")
def results(request, spark):
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    return run_in_background(
        spark,
        [
            (case["query"], request.getfixturevalue(case["folder"]))
            for case in selected_cases
        ],
    )


@pytest.mark.parametrize("folder", ["data_dir", "edge_dir"])
@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_equivalent_sql(request, results, query, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(results.pop((query, path)).result(), query, path)
