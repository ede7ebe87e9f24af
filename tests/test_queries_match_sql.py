"""Tests that each query with a SQL equivalent matches it on sample, edge-case (``odd``) and empty extracts."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfwise.plans.registry import QUERIES
from shelfwise.plans.sql import load_statements
from tests.support import assert_matches_sql, run_sql

STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, odd, empty):
    """Return a future for each selected comparison. They run concurrently because planning dominates small queries."""
    data_dirs = {"sample": sample, "odd": odd, "empty": empty}
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    ]

    def compare(name, extracts):
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[extracts]),
            STATEMENTS[name],
            data_dirs[extracts],
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            (case["name"], case["extracts"]): pool.submit(compare, **case)
            for case in cases
        }


@pytest.mark.parametrize("extracts", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_its_sql(comparisons, name, extracts):
    comparisons[name, extracts].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_sql_returns_rows_for_edge_case_extracts(odd, name):
    assert run_sql(STATEMENTS[name], odd).num_rows > 0
