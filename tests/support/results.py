"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.sources.schemas import SCHEMAS
from shelfwise.sources.warehouse import Warehouse


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, preserving order and converting timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def count_stored_rows(warehouse: Warehouse, table: str) -> int:
    """Count the rows written to a table across all versions."""
    return warehouse.spark.read.parquet(f"{warehouse.path}/{table}").count()


def _row_sort_key(row: tuple) -> list:
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows and their duplicate counts match, ignoring order and comparing floats with a tolerance."""
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


@cache
def database(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    expected = database(folder).sql(sql).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_same_rows(actual, collect_rows(expected))
