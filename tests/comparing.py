"""Helpers for comparing Spark and DuckDB results, ignoring row order and allowing floating-point error."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("watchlist", "stocks", "raw_stock_data", "price_feed", "feed_files")
TOLERANCE = 1e-9


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(statement))


def assert_matches_sql(
    result_df: DataFrame, data_dir: Path | str, statement: str
) -> int:
    """Assert that the schema and rows match the DuckDB query result, and return the row count."""
    actual = _normalize_types(result_df.toArrow())
    expected = _normalize_types(run_sql(data_dir, statement))
    assert actual.schema == expected.schema
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
    return actual.num_rows


def assert_same_rows(actual, expected) -> None:
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _normalize_types(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot reorder rows."""
    exact_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value:.6f}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, (float, int)):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(
            ours, theirs, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return ours == theirs
