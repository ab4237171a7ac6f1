"""Check every query that has a reference SQL statement against it, on both sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from barlake.plans.catalog import all_queries
from tests.comparing import assert_matches_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if find_spec(module := f"{query.__module__}_sql")
    and (statement := getattr(import_module(module), name.upper(), None))
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, odd_tables):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    table_dirs = {"sample": str(data_root / "sf0.01"), "odd": odd_tables}

    def compare(name: str, kind: str) -> int:
        return assert_matches_sql(
            QUERIES[name](spark, table_dirs[kind]),
            table_dirs[kind],
            SQL_STATEMENTS[name],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["kind"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("kind", ["sample", "odd"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_result_is_non_empty_and_matches_sql(comparisons, name, kind):
    assert comparisons[name, kind].result() > 0
