"""Helpers for comparing Spark results against DuckDB reference queries."""

import importlib.util

import duckdb
import pandas as pd

from outskirts.sources.tables import SCHEMAS, table_path

# Floating-point sums depend on summation order, so they need a tolerance. All other columns must match exactly.
SUMMED_COLUMNS = ["mean_dist"]


def get_reference_sql(query):
    """Return the reference SQL for a built-in query, or None if it has none."""
    module_name = f"{query.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), query.__name__.upper(), None
    )


def run_sql(statement, data_dir, views=SCHEMAS):
    """Run `statement` in DuckDB with the input tables registered as views and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in views:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result, statement, data_dir, views=SCHEMAS):
    """Assert that the Arrow table `result` matches the SQL result's columns, types and rows, ignoring row order."""
    tables = result, run_sql(statement, data_dir, views)
    assert tables[0].column_names == tables[1].column_names
    assert tables[0].schema.types == tables[1].schema.types
    exact_columns = [name for name in result.column_names if name not in SUMMED_COLUMNS]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_columns]).to_pandas(
            integer_object_nulls=True
        )
        for table in tables
    )
    pd.testing.assert_frame_equal(
        actual[exact_columns], expected[exact_columns], check_exact=True
    )
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-12)
