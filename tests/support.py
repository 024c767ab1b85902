"""Test helpers for running SQL in DuckDB and comparing results regardless of row order."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from oddsmith.storage import get_scratch_root


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert [_type_name(data_type) for data_type in actual.schema.types] == [
        _type_name(data_type) for data_type in expected.schema.types
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""
    actual_rows = sorted(
        actual.collect() if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            tuple(actual_row), tuple(expected_row)
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def list_scratch_entries(spark: SparkSession) -> set[Path]:
    """Return the paths in the session's scratch directory."""
    return set(Path(get_scratch_root(spark).removeprefix("file:")).glob("*"))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, (tuple, list)) and isinstance(theirs, (tuple, list)):
        return len(ours) == len(theirs) and all(map(_is_close, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, (float, int)):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-11)
    return ours == theirs


def _sort_key(row: tuple) -> tuple:
    """Build a key that sorts by non-float columns, using doubles only to break ties."""
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    doubles = [
        f"{value + 0.0:.11e}" if isinstance(value, float) else "" for value in row
    ]
    return exact_values, [value is None for value in row], doubles
