"""Convert query results to Python values and compare them, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pingtally.sources.schemas import TABLE_SCHEMAS


def run_sql(statement: str, folder: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files), hive_partitioning=False).create_view(
                name
            )
        return connection.sql(statement).to_arrow_table()


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.cast(
        pa.schema([(field.name, _normalize_type(field.type)) for field in table.schema])
    )


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    return to_arrow_table(result).to_pylist()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, selecting only ``columns`` if given. Nulls sort first."""
    table = to_arrow_table(result)
    table = table.select(columns) if columns else table
    is_float = [pa.types.is_floating(field.type) for field in table.schema]

    def floats_last_key(row: tuple) -> list:
        values = sorted(zip(is_float, row), key=lambda pair: pair[0])
        return [(value is not None, value) for _, value in values]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=floats_last_key
    )


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that schemas and rows match, comparing floats within a small tolerance."""
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"\n{actual.schema}\n--- is not ---\n{expected.schema}"
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
