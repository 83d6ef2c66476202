"""Tests that every query with reference SQL exactly matches DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skillsift.queries.registry import all_queries, has_sql
from tests.support import assert_same_rows, run_named_query_sql

QUERIES = all_queries()


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""

    def run_spark_and_duckdb(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow(), run_named_query_sql(
            data_dir, name
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["data"], case["name"]): pool.submit(
            run_spark_and_duckdb, case["name"], request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(has_sql, QUERIES)))
@pytest.mark.parametrize("data", ["awkward_data", "sample_data", "empty_data"])
def test_query_matches_reference_sql(results, data, name):
    actual, expected = results[data, name].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    assert actual.num_rows or data == "empty_data"
