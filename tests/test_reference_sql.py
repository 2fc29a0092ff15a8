"""Every query with a defining SQL statement equals DuckDB's result on it."""

import pytest

from compare import duckdb_result, multiset_diff, rows, spark_rows
from roadwatch.catalog import batch_queries
from roadwatch.plans import reference_sql, reference_sql_names


def query(name):
    return batch_queries()[name]


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_query_matches_sql(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    cols, got = spark_rows(query(name)(spark, tables_dir))
    expected = rows(duckdb_result(tables_dir, reference_sql(name)), cols)
    extra, missing = multiset_diff(got, expected)
    assert not extra and not missing, (extra[:5], missing[:5])
