"""Compare each exact query with its reference SQL in DuckDB on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.shapes import EXPECTED_SCHEMAS
from tests.support import assert_same_rows, assert_schema_and_unique_key, run_sql
from weeklymart.catalog import all_queries

QUERIES = all_queries()
APPROXIMATE_QUERIES = {
    "approx_staging_cardinality",
    "approx_heavy_symbols",
    "approx_return_quantiles",
    "market_factor",
}
EXACT_QUERIES = [name for name in QUERIES if name not in APPROXIMATE_QUERIES]
SESSION_FIXTURE_BY_DATASET = {
    "sample_tables": "spark",
    "awkward_tables": "spark_as_if_large",
    "empty_tables": "spark",
}
MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="module")
def results(request):
    """Run the selected queries concurrently ahead of their tests, since one small query leaves most cores idle."""

    def run_query(name, spark, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    futures = {}
    for name, tables in dict.fromkeys((case["name"], case["tables"]) for case in cases):
        spark, data_dir = request.getfixturevalue(
            SESSION_FIXTURE_BY_DATASET[tables]
        ), request.getfixturevalue(tables)
        futures[name, tables] = pool.submit(run_query, name, spark, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("tables", SESSION_FIXTURE_BY_DATASET)
def test_query_matches_reference_sql(request, results, tables, name):
    sql_module = import_module(QUERIES[name].__module__.replace(".queries", ".sql"))
    expected = run_sql(
        request.getfixturevalue(tables), getattr(sql_module, name.upper())
    )
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
@pytest.mark.parametrize("tables", ["sample_tables"])
def test_query_has_expected_schema_and_unique_key(results, tables, name):
    assert_schema_and_unique_key(
        results[name, tables].result(), *EXPECTED_SCHEMAS[name]
    )
