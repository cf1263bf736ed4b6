"""DataFrame assertions that ignore row order and compare floats with a tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPE_NAMES = {"INTEGER": "int", "VARCHAR": "string", "DOUBLE[]": "array<double>"}


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` contains exactly the expected rows, including duplicates."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
        actual_rows[:3],
        expected_rows[:3],
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\nfound  {actual_row}\nwanted {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the schema and rows of ``sql`` run in DuckDB on the same tables."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        schema_rows = connection.execute(f"DESCRIBE {sql}").fetchall()
        expected_rows = connection.execute(sql).fetchall()
    expected_dtypes = [
        (name, SPARK_TYPE_NAMES.get(dtype, dtype.lower()))
        for name, dtype, *_ in schema_rows
    ]
    assert df.dtypes == expected_dtypes
    assert_rows(df, expected_rows, tolerance=1e-7)


def _sort_key(row: Sequence) -> tuple:
    def is_non_integer_float(value: object) -> bool:
        return isinstance(value, float) and not value.is_integer()

    def get_value_key(value: object) -> tuple:
        if value is None or value != value:
            return (0, str(value))
        return (
            1,
            (
                float(f"{value:.9g}")
                if is_non_integer_float(value)
                else _to_sortable(value)
            ),
        )

    return tuple(map(get_value_key, row))


def _to_sortable(value: object) -> object:
    return repr(value) if isinstance(value, (list, tuple, dict)) else value


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
