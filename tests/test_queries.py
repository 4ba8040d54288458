"""Compare each query that has a SQL equivalent against the result of that SQL in DuckDB."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.compare import assert_same_rows, run_duckdb_sql
from tests.conftest import LARGE_DATA_CONF

QUERY_MODULES = (
    "ledger",
    "directional",
    "pooled",
    "one_class",
    "evaluation",
    "network",
    "streams",
)


def queries_with_sql() -> list:
    cases = []
    for module_name in QUERY_MODULES:
        query_module = import_module(f"mulescope.queries.{module_name}")
        statements = vars(import_module(f"mulescope.queries.{module_name}_sql"))
        cases += [
            pytest.param(query, statements[name.upper()], id=name)
            for name, query in inspect.getmembers(query_module, inspect.isfunction)
            if query.__module__ == query_module.__name__ and name.upper() in statements
        ]
    return cases


@pytest.fixture(scope="module", params=["sample", "odd_with_hot_keys"])
def setting(request, spark, samples, odd_dir):
    if request.param == "sample":
        return spark, str(samples / "sf0.001")
    session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        session.conf.set(key, value)
    return session, odd_dir


@pytest.fixture(scope="module")
def answers(request, setting):
    """Run the selected queries concurrently, since each uses only one core on tables this small."""

    def run_query(query) -> tuple[list[str], list]:
        result_df = query(*setting)
        return result_df.columns, result_df.collect()

    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_queries = dict.fromkeys(
        item.callspec.params["query"] for item in test_items
    )
    pool = ThreadPoolExecutor(5)
    yield {query: pool.submit(run_query, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), queries_with_sql())
def test_query_matches_reference_sql(setting, answers, query, sql):
    expected_columns, expected_rows = run_duckdb_sql(sql, setting[1])
    columns, rows = answers[query].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
