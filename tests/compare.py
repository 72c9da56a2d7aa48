"""Helpers for comparing query results with each other and with DuckDB reference results."""

import duckdb
import pyarrow as pa
import pytest

from tillbook.plans.expected import load_expected_sql, prepend_shared_ctes
from tillbook.sources.tables import SCHEMAS, table_path


def run_sql(statement, data_dir, tables=SCHEMAS):
    """Run a standalone DuckDB statement on the input tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_sql_rows(sql, data_dir):
    """Run a DuckDB query that may reference the shared CTEs and return its sorted rows as tuples."""
    return collect_sorted_rows(run_sql(prepend_shared_ctes(sql), data_dir))


def collect_sorted_rows(result, *columns):
    """Collect the rows of a DataFrame or Arrow table as tuples, sorted with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = _normalize_schema(table.select(list(columns)) if columns else table)
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_tables_equal(actual, expected):
    """Assert that column names, types and rows match. Floats are compared with a tolerance."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert _normalize_schema(actual).schema == _normalize_schema(expected).schema
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        approx_row = tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result, query, data_dir):
    """Assert that a result matches the query's reference SQL run on the tables in `data_dir`."""
    assert_tables_equal(result, run_sql(load_expected_sql(query), data_dir))


def _normalize_schema(table):
    """Make all columns nullable and cast timezone-aware timestamps to UTC."""

    def normalize_type(dtype):
        return (
            pa.timestamp("us", "UTC")
            if pa.types.is_timestamp(dtype) and dtype.tz
            else dtype
        )

    return table.cast(
        pa.schema((field.name, normalize_type(field.type)) for field in table.schema)
    )
