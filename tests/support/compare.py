"""Assert that a DataFrame and a DuckDB query have the same columns, types and rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _is_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sorted_rows(table: pa.Table) -> list[list]:
    """Sort rows by their non-float columns first, so that rounding errors do not affect the order."""
    rows = [list(row.values()) for row in table.to_pylist()]
    non_float_indexes = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    return sorted(
        rows, key=lambda row: (repr([row[i] for i in non_float_indexes]), repr(row))
    )


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(data_dir, sql))
