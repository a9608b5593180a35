"""Tests that every query with exact reference SQL matches DuckDB on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.queries.index import all_queries, exact_sql
from tests.comparison import assert_results_equal, run_sql

QUERIES = {name: query for name, query in all_queries().items() if exact_sql(query)}


@pytest.fixture(scope="module")
def comparisons(request, spark, spread_spark, data_dirs):
    """Yield futures for the selected comparisons, run concurrently because query planning dominates their runtime."""

    def compare(name: str, data: str) -> None:
        session = spread_spark if data == "awkward" else spark
        assert_results_equal(
            QUERIES[name](session, data_dirs[data]),
            run_sql(exact_sql(QUERIES[name]), data_dirs[data]),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["sf0.001", "awkward", "empty"])
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize("name", QUERIES)
def test_reference_sql_returns_rows_on_edge_case_dataset(data_dirs, name):
    assert run_sql(exact_sql(QUERIES[name]), data_dirs["awkward"]).num_rows > 0
