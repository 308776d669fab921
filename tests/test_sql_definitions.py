"""Tests that each job with a SQL definition returns the same results as its SQL query."""

import pytest

from passata.definitions import get_sql_definitions
from passata.jobs import discover_jobs
from tests.support import assert_rows_equal


@pytest.mark.parametrize("name", get_sql_definitions())
def test_job_matches_sql_definition(spark, data, history, name):
    for dataset in (data, history):
        result, expected = discover_jobs()[name](spark, dataset.folder), dataset.query(
            get_sql_definitions()[name]
        )
        assert all(list(row) == result.columns for row in expected[:1])
        assert_rows_equal(result, expected)
