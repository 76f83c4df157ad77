"""Each query with a SQL statement beside its code returns the same rows in Spark and DuckDB."""

import os

import pytest

from telesight.plans import queries
from tests.oracle import assert_same, sql_queries

SQL = sql_queries()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_root, name, folder):
    root = os.path.join(data_root, folder)
    df = getattr(queries, name)(spark, root)
    assert_same(df, root, SQL[name])
