"""Test that every query runs on empty input tables."""

import pytest

from ledgerloom.catalog import discover_queries
from tests.support.tables import collect, write_tables

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    expected_count = 5 if name == "dangling_edges" else 0  # One row per edge label.
    assert len(collect(QUERIES[name](spark, empty_dir))) == expected_count
