"""Helpers for comparing job output with expected rows or a DuckDB query over the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

QueryResult = tuple[list[str], list[tuple]]


def run_sql(sql: str, data_dir: str) -> QueryResult:
    """Run a DuckDB query over the Parquet tables in ``data_dir``; return column names and rows."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return run_sql(sql, data_dir)[1]


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        normalized = [
            value.normalize() + 0 if isinstance(value, Decimal) else value
            for value in non_floats
        ]
        return repr(normalized), [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, (float, int)):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected and isinstance(found, bool) == isinstance(expected, bool)


def assert_same_rows(
    found: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a small tolerance."""
    found = _sort_rows(found.collect() if isinstance(found, DataFrame) else found)
    expected = _sort_rows(expected)
    for found_row, expected_row in zip(found, expected):
        assert len(found_row) == len(expected_row) and all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} != {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def assert_same_table(found: QueryResult, expected: QueryResult) -> None:
    """Assert that the column names, rows and Python types in each column match."""

    def column_types(rows: list[tuple]) -> list[set[type]]:
        return [set(map(type, column)) for column in zip(*rows)]

    assert found[0] == expected[0]
    assert_same_rows(found[1], expected[1])
    assert column_types(found[1]) == column_types(expected[1])


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table((result_df.columns, result_df.collect()), run_sql(sql, data_dir))
