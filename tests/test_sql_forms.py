"""Tests that every query with an SQL equivalent returns the same rows as that SQL does in DuckDB."""

import importlib
import pkgutil

import duckdb
import pytest

from tests.helpers import assert_rows_equal
from tripleloom import queries
from tripleloom.queries.inputs import SCHEMAS


def _find_queries_with_sql() -> dict:
    sql_by_query = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql") and not module.name.endswith("inputs_sql"):
            sql_module, query_module = map(
                importlib.import_module, (module.name, module.name.removesuffix("_sql"))
            )
            sql_by_query |= {
                query: getattr(sql_module, name.upper())
                for name, query in vars(query_module).items()
                if callable(query)
                and query.__module__ == query_module.__name__
                and hasattr(sql_module, name.upper())
            }
    return sql_by_query


CASES = _find_queries_with_sql()


@pytest.mark.parametrize("data", ["sample_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize("query", CASES)
def test_query_matches_sql(query, data, data_dir, result):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(CASES[query]).to_arrow_table()
    assert result.column_names == expected.column_names
    assert_rows_equal(result, expected)
    assert expected.num_rows > 0 or data != "odd_tables"
