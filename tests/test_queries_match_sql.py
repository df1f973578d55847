"""Check that every query with an exact result matches its reference SQL statement."""

import pytest

from arpent.queries import catalog, sql
from tests.support import as_if_huge, assert_same_rows, run_sql


def assert_query_matches_sql(spark, name, data_dir):
    expected = run_sql(sql.load_statement(name), data_dir)
    actual = catalog()[name](spark, data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
    return expected.num_rows


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert assert_query_matches_sql(spark, name, sample_dir) > 0


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_adversarial_data_with_hot_keys(spark, hostile_dir, name):
    with as_if_huge(spark, max_group_rows=8):
        assert assert_query_matches_sql(spark, name, hostile_dir) > 0
