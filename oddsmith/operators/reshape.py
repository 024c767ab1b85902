"""Helpers for unpivoting columns into rows so that one aggregation covers all of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.execution import create_local_dataframe
from oddsmith.functions.columns import quote_identifier, string_literal


def cells(
    df: DataFrame,
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    passthrough_cols: Sequence[Column] = (),
) -> DataFrame:
    """Unpivot ``columns`` into name/value rows, keeping ``passthrough_cols`` on each row.

    The columns must have the same type. Nulls are preserved. An empty column list yields no rows.
    """
    structs_sql = ", ".join(
        f"struct({string_literal(name)}, {quote_identifier(name)} AS v)"
        for name in columns
    )
    array_sql = (
        f"array({structs_sql})"
        if columns
        else "CAST(array() AS array<struct<k string, v string>>)"
    )
    return df.select(
        *passthrough_cols, F.inline(F.expr(array_sql)).alias(name_col, value_col)
    )


def add_missing_keys(
    df: DataFrame, key_col: str, expected_keys: Sequence[str]
) -> DataFrame:
    """Add a null-filled row for each expected key missing from ``df``, whose keys must be unique."""
    keys_df = create_local_dataframe(
        df.sparkSession, [(key,) for key in expected_keys], f"{key_col} string"
    )
    return keys_df.join(F.broadcast(df), key_col, "left")
