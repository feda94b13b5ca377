"""Tests that compare each query's output with its SQL definition."""

import pytest

from crossfoot.catalog import QUERIES
from crossfoot.definitions import load_definition, has_definition
from tests.support import assert_matches_sql

QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if has_definition(name)]
NON_EMPTY_QUERIES = {"sampled_quality_gate", "repair_impact"}


@pytest.mark.parametrize("export", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(spark, request, name, export):
    data_dir = request.getfixturevalue(export)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, load_definition(name))


@pytest.mark.parametrize(
    "name", sorted(set(QUERIES) - set(QUERIES_WITH_DEFINITIONS) - NON_EMPTY_QUERIES)
)
def test_query_without_definition_returns_no_rows_for_empty_ledger(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []
