"""Compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def _normalize_for_comparison(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match. Floats use a 1e-9 tolerance because their sums are order-dependent."""
    actual_table = _normalize_for_comparison(actual)
    expected_table = _normalize_for_comparison(expected)
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, expected {expected_table.num_rows}"
    for name in actual_table.column_names:
        assert (
            actual_table[name].is_null().equals(expected_table[name].is_null())
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_table[name].type):
            np.testing.assert_allclose(
                actual_table[name].to_numpy(),
                expected_table[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        else:
            assert actual_table[name].equals(
                expected_table[name]
            ), f"values differ in {name}"
