"""Check that every job with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from railtide.catalogue import discover_jobs
from railtide.plans import sql
from tests.support import assert_same_rows, connect_duckdb


@pytest.mark.parametrize("name", sql.list_job_names())
def test_job_matches_sql_definition(spark, any_dir, name):
    expected = connect_duckdb(any_dir).sql(sql.build_statement(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(discover_jobs()[name](spark, any_dir), expected)
