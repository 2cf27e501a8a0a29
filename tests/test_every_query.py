"""Tests for invariants shared by all queries."""

import pytest

from radiotrace.queries.catalog import get_named_queries
from radiotrace.schemas import TABLE_SCHEMAS
from tests.support import run_checks_concurrently, write_tables

GLOBAL_AGGREGATE_QUERIES = {"node_map_bounds", "approx_distinct_tags"}


@pytest.fixture(scope="module")
def rows_without_data(request, spark, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )
    return run_checks_concurrently(
        request, lambda query: query(spark, empty_dir).collect()
    )


@pytest.mark.parametrize("query", list(get_named_queries().values()))
def test_empty_input_returns_no_rows_except_for_global_aggregates(
    rows_without_data, query
):
    assert len(rows_without_data[query].result()) == (
        query.__name__ in GLOBAL_AGGREGATE_QUERIES
    )
