"""Helpers for comparing a DataFrame with expected rows or a DuckDB query result."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.sources.captures import SCHEMAS


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in _to_arrow(result).columns]))


def assert_rows_equal(
    result: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order. Floats use a relative tolerance of 1e-9, and NaN equals NaN."""
    actual_rows = sorted(
        collect_rows(result) if isinstance(result, DataFrame) else result, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row}, wanted {expected_row}; {len(actual_rows)} rows against {len(expected_rows)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run ``sql`` in DuckDB with the capture tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection.execute(sql)


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    actual = _to_arrow(result)
    expected = run_sql(sql, data_dir)
    assert actual.column_names == [column[0] for column in expected.description]
    assert_rows_equal(collect_rows(actual), expected.fetchall())


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return type(found) is type(wanted) and found == wanted


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    exact_values = [
        repr(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else str(value is None)
        for value in row
    ]
