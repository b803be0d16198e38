"""Test every query that has reference SQL against DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from blocklag.queries.expected import load_expected_sql, list_queries_with_expected_sql
from blocklag.queries.index import QUERIES
from tests.support.compare import assert_same_rows, run_duckdb_query

EMPTY_TABLE_QUERIES = (
    "create_store",
    "build_dashboard",
    "kind_detail",
    "sql_views",
    "sql_report_functions",
    "wait_by_size_and_priority",
    "block_chain_heights",
    "sightings_to_reports",
    "stream_enrich_fees",
)
CASES = [
    *(
        (fixture_name, query_name)
        for fixture_name in ("sample_dir", "awkward_dir")
        for query_name in list_queries_with_expected_sql()
    ),
    *(("empty_dir", query_name) for query_name in EMPTY_TABLE_QUERIES),
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently in separate Spark sessions, since one query leaves most cores idle."""

    def run_query(data_dir, query_name):
        return QUERIES[query_name](spark.newSession(), data_dir).toArrow()

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (fixture_name, query_name): pool.submit(
            run_query, request.getfixturevalue(fixture_name), query_name
        )
        for fixture_name, query_name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_expected_sql(request, results, case):
    fixture_name, query_name = case
    expected = run_duckdb_query(
        request.getfixturevalue(fixture_name), load_expected_sql(query_name)
    )
    assert expected.num_rows > 0 or fixture_name == "empty_dir"
    assert_same_rows(results[case].result(), expected)
