"""Tests that each named query returns the same rows as its reference SQL, where one is defined."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import assert_same_rows, sql, collect_tuples
from tradelake.queries.catalog import QUERIES

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since stage overhead dominates runtime on small inputs."""

    def run_query(name, snapshot_path):
        df = QUERIES[name](spark, snapshot_path)
        return df.columns, collect_tuples(df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["snapshot"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["snapshot"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["odd", "empty", "sample"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(request, results, name, snapshot):
    expected = sql(request.getfixturevalue(snapshot), STATEMENTS[name])
    columns, rows = results[name, snapshot].result()
    assert columns == list(expected.columns)
    assert_same_rows(rows, expected.fetchall())
