"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa

from earshot.sources.tables import SCHEMAS


def data_folder(name: str) -> str:
    """Return the path of a sample dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not pa.types.is_floating(field.type)
    ]
    return list(
        zip(
            *(column.to_pylist() for column in table.sort_by(sort_keys).columns),
            strict=True,
        )
    )


def _values_equal(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12)
    return first == second


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and order match and that the rows are equal, ignoring row order."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"
