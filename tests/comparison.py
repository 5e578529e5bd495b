"""Helpers for comparing Spark results against each query's reference SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyworth.plans import catalog
from tallyworth.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {table_name} AS FROM read_parquet('{file_pattern}')"
                )
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(
    actual_df: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that `actual_df` has the same columns, types and rows as the reference SQL result."""
    assert_same_rows(
        actual_df.toArrow(), run_sql(catalog.render_sql(query_name), data_dir)
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row and column order.

    Floating-point columns are compared within a tolerance; all others must match exactly.
    """
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name].cast(actual[name].type)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-8, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            mismatched_rows = [
                table.slice(row_index, 1).to_pylist() for table in (actual, expected)
            ]
            raise AssertionError(
                f"{name} differs:\n{mismatched_rows[0]}\n{mismatched_rows[1]}"
            )


def _get_column_types(table: pa.Table) -> dict[str, str]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return {field.name: format_type(field.type) for field in table.schema}


def _sort_rows(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        sortable_fields,
        key=lambda field: (pa.types.is_floating(field.type), field.name),
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])
