"""Check that each query with a SQL equivalent returns the same rows as its SQL statement."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import run_named_sql
from tests.labs import LabBuilder
from tests.sessions import simulate_large_input
from voltloom.registry import discover_queries
from voltloom.statements import list_statement_names

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statement_names()]
# These queries branch on data they measure or write, so empty input needs its own test.
EAGER_QUERIES = [
    name for name, query in QUERIES.items() if ".models." in query.__module__
] + [
    "full_frame",
]


def run_queries_concurrently(spark, data_dir, query_names) -> dict[str, Future]:
    """Run queries in a thread pool, since small jobs spend most of their time in planning."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


@pytest.fixture(scope="module")
def on_lab(spark, lab_dir):
    return run_queries_concurrently(spark, lab_dir, QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def on_messy_lab(spark, messy_dir):
    with simulate_large_input(spark, long_from=80):
        return run_queries_concurrently(spark, messy_dir, QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def on_empty_lab(spark, tmp_path_factory):
    return run_queries_concurrently(
        spark, LabBuilder().write(tmp_path_factory.mktemp("empty")), EAGER_QUERIES
    )


@pytest.mark.parametrize("name", EAGER_QUERIES)
def test_query_handles_empty_input(on_empty_lab, name):
    assert on_empty_lab[name].result().num_rows == (
        1 if name == "ageing_stress_model" else 0
    )
