"""Helpers for comparing a Spark result with another table, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from closebell.definitions import get_definition_sql


def run_sql(statement: str, input_dir: Path | str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def get_expected_rows(query_name: str, input_dir: Path | str) -> pa.Table:
    """Compute a query's expected result from its SQL definition."""
    return run_sql(get_definition_sql(query_name), input_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, including nulls and duplicates. Floats use a relative tolerance of 1e-9."""
    actual = _normalize_and_sort(actual)
    expected = _normalize_and_sort(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_column = actual[name]
        expected_column = expected[name]
        if pa.types.is_floating(actual_column.type):
            assert actual_column.is_null().equals(
                expected_column.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_column.to_numpy(),
                expected_column.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        else:
            assert actual_column.equals(expected_column), f"values differ in {name}"


def _normalize_and_sort(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    normalized_columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if getattr(column.type, "tz", None)
            else column
        )
        for column in table.columns
    ]
    exact_columns = [
        column for column in normalized_columns if not pa.types.is_floating(column.type)
    ]
    float32_columns = [
        column.cast(pa.float32())
        for column in normalized_columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(index): column
            for index, column in enumerate(exact_columns + float32_columns)
        }
    )
    sort_indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(normalized_columns, names=table.column_names).take(sort_indices)
