"""Test that every SQL statement has a named query and that queries without one return no rows on empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from forecourt.queries import QUERIES
from forecourt.statements import load_statements

STATEMENTS = load_statements()


class QueryCase(NamedTuple):
    """A query name and the names of the fixtures that provide its data directory and Spark session."""

    query: str
    folder: str
    session: str = "spark"


@pytest.fixture(scope="module")
def results(request):
    """Yield a future per selected case. Cases run concurrently because each leaves most cores idle."""
    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_query(query, spark, data_dir):
        return QUERIES[query](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    get_fixture = request.getfixturevalue
    yield {
        case: pool.submit(
            run_query, case.query, get_fixture(case.session), get_fixture(case.folder)
        )
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


def test_every_statement_has_registered_query():
    assert STATEMENTS.keys() <= QUERIES.keys()


@pytest.mark.parametrize(
    "case",
    [QueryCase(name, "empty_dir") for name in QUERIES if name not in STATEMENTS],
    ids="-".join,
)
def test_query_without_statement_returns_no_rows_for_empty_tables(case, results):
    assert results[case].result().num_rows == 0
