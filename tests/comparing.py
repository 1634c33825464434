"""Helpers for comparing results as multisets of rows, with a tolerance for floating-point sums."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillroll.queries.definitions import sql_definition
from tillroll.sources.schemas import TABLES


def run_sql(statement: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the source tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(source_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def get_reference_rows(name: str, source_dir: str) -> list[dict]:
    """Run the named reference SQL query and return its rows as dicts."""
    columns, rows = run_sql(sql_definition(name), source_dir)
    return [dict(zip(columns, row)) for row in rows]


def assert_matches_reference_sql(result: DataFrame, name: str, source_dir: str) -> None:
    columns, rows = run_sql(sql_definition(name), source_dir)
    assert result.columns == columns
    assert_same_rows(result, rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or lists of tuples contain the same rows, ignoring order."""
    actual, expected = (
        sorted(_to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _to_tuples(rows) -> list[tuple]:
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, list | tuple):
        return (1, [_sort_key(element) for element in value])
    return (1, float(f"{value:.9g}") if isinstance(value, float) else value)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
