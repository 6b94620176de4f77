"""Test that each query with a SQL definition matches that definition's schema and rows."""

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.catalog import discover_queries
from ledgerloom.definitions import load_sql_definitions
from tests.support.tables import assert_same_rows, run_sql

QUERIES = discover_queries()
DEFINITIONS = load_sql_definitions()


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    expected = run_sql(data_dir, DEFINITIONS[name])
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert expected.num_rows > 0
    assert_same_rows(result, expected.to_pylist())


@pytest.mark.usefixtures("many_tasks", "hot_keys")
@pytest.mark.parametrize(
    "name",
    [
        "address_balances",
        "address_communities",
        "address_flows",
        "address_statements",
        "change_outputs",
        "round_trips",
        "similar_addresses",
        "wealth_concentration",
    ],
)
def test_hot_key_plan_matches_sql_definition(spark, awkward_dir, name):
    expected = run_sql(awkward_dir, DEFINITIONS[name]).to_pylist()
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)
