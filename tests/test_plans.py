"""Check that every built-in query with reference SQL returns the same result as that SQL."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from earshot.plans.catalog import QUERIES
from tests.comparing import assert_tables_equal, data_folder, connect_duckdb


def _get_sql_statement(query_name: str) -> str | None:
    module = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), query_name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


STATEMENTS = {
    name: statement for name in QUERIES if (statement := _get_sql_statement(name))
}


@pytest.fixture(scope="module")
def folders(awkward_dir):
    return {"sample": data_folder("sf0.01"), "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected test cases' queries concurrently, since running them serially would leave most cores idle."""

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_its_sql(name, tables, results, folders):
    expected = connect_duckdb(folders[tables]).sql(STATEMENTS[name]).to_arrow_table()
    assert expected.num_rows > 0
    assert_tables_equal(results[name, tables].result(), expected)


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
