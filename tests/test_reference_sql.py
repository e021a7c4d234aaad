"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from hypemeter import jobs, sql
from tests.frames import assert_same_bag, duckdb_rows, spark_rows


@pytest.mark.parametrize("name", sql.available())
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    expected = duckdb_rows(sf001, sql.reference_sql(name))
    assert_same_bag(spark_rows(df), expected)
