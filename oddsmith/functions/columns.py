"""Helpers for quoting column names and handling null, NaN and infinite values."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any special characters."""
    return F.col(quote_identifier(name))


def unique_column_name(prefix: str) -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


def finite_or_null_sql(name: str) -> str:
    """Build SQL that casts a numeric or boolean column to double, with null for NaN or infinity."""
    double_sql = f"CAST({quote_identifier(name)} AS DOUBLE)"
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return f"IF(abs({double_sql}) < double('Infinity'), {double_sql}, NULL)"


def finite_or_null(name: str) -> Column:
    """Cast a numeric or boolean column to double, with null for NaN or infinity."""
    return F.expr(finite_or_null_sql(name))


def equals_value(col: Column, value: object) -> Column:
    """Return true where ``col`` equals ``value``. Never null, and always false for ``None``."""
    return F.lit(False) if value is None else col.eqNullSafe(value)
