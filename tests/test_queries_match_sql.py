"""Check that each built-in query with reference SQL returns the same schema and rows as that SQL does in DuckDB."""

import pytest

from linebook.plans.expected import expected_sql, sql_file
from linebook.plans.registry import ready_made_queries
from tests.support.frames import assert_rows_equal, run_sql

QUERIES = {
    name: query
    for name, query in ready_made_queries().items()
    if sql_file(query).exists()
}
SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    expected = run_sql(data_dir, expected_sql(QUERIES[name]))

    columns = [(column, SQL_TYPES[dtype]) for column, dtype in result_df.dtypes]
    assert columns == [
        (column, str(dtype)) for column, dtype, *_ in expected.description
    ]
    assert_rows_equal(result_df, expected.fetchall())
