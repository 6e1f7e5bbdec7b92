"""Verify that every query with a SQL equivalent returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from crestcast.queries.catalog import discover_queries, get_query_sql
from tests.support import assert_same_rows, connect_duckdb

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
MAIN_JOBS = [
    "read_news_csv",
    "read_prices_csv",
    "scored_headlines",
    "price_windows",
    "training_samples",
    "latest_forecast",
    "regression_metrics",
    "average_weights",
    "refresh_samples",
    "settle_forecasts",
    "forecast_from_deliveries",
]


def assert_matches_sql(spark, name, folder):
    expected = connect_duckdb(folder).sql(get_query_sql(QUERIES[name])).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, folder), expected)


def run_comparisons(request, spark, test_func, folder):
    """Return a future per selected case. Small queries mostly wait, so they run concurrently."""
    selected_cases = [
        item for item in request.session.items if item.function is test_func
    ]
    with ThreadPoolExecutor(4) as pool:
        query_names = [case.callspec.params["name"] for case in selected_cases]
        return {
            name: pool.submit(assert_matches_sql, spark, name, folder)
            for name in query_names
        }


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    return run_comparisons(request, spark, test_on_odd_rows, odd_dir)


@pytest.fixture(scope="module")
def on_the_test_tables(request, spark, data_dir):
    return run_comparisons(request, spark, test_on_the_test_tables, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_on_odd_rows(on_odd_rows, name):
    on_odd_rows[name].result()


@pytest.mark.slow
@pytest.mark.parametrize("name", MAIN_JOBS)
def test_on_the_test_tables(on_the_test_tables, name):
    on_the_test_tables[name].result()
