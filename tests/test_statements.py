"""Tests that every query with a reference SQL statement matches the DuckDB result."""

import pytest

from farelake.plans import QUERIES
from farelake.plans.sql import has_statement, load_statement
from farelake.session import map_concurrently
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize("name", list(filter(has_statement, QUERIES)))
def test_query_matches_reference_sql(spark, name, sample_dir, odd_dir, empty_dir):
    def compare_results(data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), load_statement(name), data_dir
        )

    map_concurrently(spark, compare_results, [sample_dir, odd_dir, empty_dir])
