"""Tests that each job with a reference SQL statement returns the same result as that statement."""

import pytest

from shelfwise.queries.sql import load_statement, list_statement_names
from tests.support.results import assert_matches_sql


@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql(runs_over, data_dir, selected_names, name):
    result_df = runs_over(data_dir).including(selected_names)[name]
    assert_matches_sql(result_df, load_statement(name), data_dir)
