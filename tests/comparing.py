"""Helpers for comparing a DataFrame with expected rows or a DuckDB query on the same extracts."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}


def connect_duckdb(extracts_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each extract in the directory."""
    connection = duckdb.connect()
    for path in Path(extracts_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def _sort_key(row: Sequence) -> list[str]:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats + [
        f"{value + 0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-10) or repr(
            one
        ) == repr(other)
    return one == other


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(map(tuple, rows), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"got {got}, wanted {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, extracts_dir: str) -> None:
    """Assert that column names, column types and rows match the DuckDB query result."""
    expected = connect_duckdb(extracts_dir).execute(sql)
    expected_dtypes = [
        (name, _SPARK_TYPES[str(dtype)]) for name, dtype, *_ in expected.description
    ]
    assert (
        actual.dtypes == expected_dtypes
    ), f"got {actual.dtypes}, wanted {expected_dtypes}"
    assert_rows_equal(actual, expected.fetchall())


def find_connected_components(edges: Iterable[Sequence]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent: dict = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
