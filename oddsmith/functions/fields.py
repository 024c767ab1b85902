"""Strict type inference and parsing for CSV fields.

Spark's built-in inference and casts are lenient: they read ``12d``, ``1,5`` and `` 7`` as numbers
and ``10:30`` as a timestamp. Here a field has a type only if it matches that type's format exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsmith.functions.columns import quote_identifier

# Ordered from narrowest to widest. A column is assigned the first type that fits all its values.
FIELD_TYPES = (
    "int",
    "bigint",
    "decimal",
    "double",
    "date",
    "timestamp",
    "boolean",
    "string",
)
NUMERIC_TYPES = FIELD_TYPES[:4]

_TYPE_BITS = {name: 1 << position for position, name in enumerate(FIELD_TYPES)}
_TYPE_FAMILIES = (NUMERIC_TYPES, ("date", "timestamp"), ("boolean",))
_SPARK_TYPES = {"decimal": "decimal(38,0)", "timestamp": "timestamp_ntz"}

_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": _INTEGER_PATTERN,
    "double": f"{_DECIMAL_PATTERN}|NaN",
    "date": _DATE_PATTERN,
    "timestamp": rf"{_DATE_PATTERN}(?:[ T]\d\d:\d\d:\d\d)?",
    "boolean": "(?i:true|false)",
}


def parse_sql(name: str, field_type: str) -> str:
    """Build SQL that parses a string column as ``field_type``, with null for invalid values."""
    field = quote_identifier(name)
    if field_type == "string":
        return field
    return f"IF({_full_match_sql(field, _TYPE_PATTERNS[field_type])}, {cast_sql(name, field_type)}, NULL)"


def cast_sql(name: str, field_type: str) -> str:
    """Build SQL that casts a string column whose values are known to be valid for ``field_type``."""
    return f"try_cast({quote_identifier(name)} AS {_SPARK_TYPES.get(field_type, field_type)})"


def parse_number_sql(name: str) -> str:
    """Build SQL that parses a decimal number, ignoring surrounding spaces; null if invalid."""
    field = quote_identifier(name)
    is_number = f"{_may_be_numeric_sql(field)} AND {_full_match_sql(field, f' *+{_DECIMAL_PATTERN} *+')}"
    return f"IF({is_number}, CAST({field} AS DOUBLE), NULL)"


def type_bit_sql(name: str, number_col: str | None = None) -> str:
    """Build SQL for the bit flag of a field's narrowest type. Aggregate the flags with ``bit_or``.

    ``number_col`` may name a column computed by ``parse_number_sql``, avoiding a second regex match.
    """
    field = quote_identifier(name)
    is_number = (
        f"{number_col} IS NOT NULL AND NOT contains({field}, ' ')"
        if number_col
        else _full_match_sql(field, _DECIMAL_PATTERN)
    )
    has_fraction = " OR ".join(f"contains({field}, '{char}')" for char in ".eE")
    integer_sql = cast_sql(name, "decimal")
    return f"""CASE
        WHEN {field} IS NULL THEN 0
        WHEN NOT {_may_be_numeric_sql(field)} THEN CASE
            WHEN {field} = 'NaN' THEN {_TYPE_BITS["double"]}
            WHEN octet_length({field}) < 6 AND lower({field}) IN ('true', 'false')
                THEN {_TYPE_BITS["boolean"]}
            ELSE {_TYPE_BITS["string"]} END
        WHEN {is_number} THEN CASE
            WHEN {has_fraction} THEN {_TYPE_BITS["double"]}
            WHEN octet_length({field}) < 10 THEN {_TYPE_BITS["int"]}
            WHEN {integer_sql} IS NULL THEN {_TYPE_BITS["double"]}
            WHEN {integer_sql} BETWEEN {-(2**31)} AND {2**31 - 1} THEN {_TYPE_BITS["int"]}
            WHEN {integer_sql} BETWEEN {-(2**63)} AND {2**63 - 1} THEN {_TYPE_BITS["bigint"]}
            ELSE {_TYPE_BITS["decimal"]} END
        WHEN {parse_sql(name, "timestamp")} IS NULL THEN {_TYPE_BITS["string"]}
        WHEN octet_length({field}) = 10 THEN {_TYPE_BITS["date"]}
        ELSE {_TYPE_BITS["timestamp"]} END"""


def is_number_bit(type_bit: Column) -> Column:
    """Return true if the bit flag denotes a numeric type, which includes NaN values."""
    return type_bit.isin([_TYPE_BITS[name] for name in NUMERIC_TYPES])


def infer_column_type(type_bits: Column) -> Column:
    """Return the name of the narrowest type covering the bitmask, or ``string`` if no bit is set."""
    case_expr = F.when(F.coalesce(type_bits, F.lit(0)) == 0, "string")
    for name in FIELD_TYPES[:-1]:
        compatible_mask = sum(
            _TYPE_BITS[other] for other in FIELD_TYPES if can_widen(other, name)
        )
        case_expr = case_expr.when(type_bits.bitwiseAND(~compatible_mask) == 0, name)
    return case_expr.otherwise("string")


def can_widen(from_type: str, to_type: str) -> bool:
    """Return whether every valid ``from_type`` value is also a valid ``to_type`` value."""
    same_family = any(
        from_type in family and to_type in family for family in _TYPE_FAMILIES
    )
    return to_type == "string" or (
        same_family and _TYPE_BITS[from_type] <= _TYPE_BITS[to_type]
    )


def _may_be_numeric_sql(field: str) -> str:
    """Build a prefilter: digits, signs, dots and spaces sort before ``:``, so most text skips the regex."""
    return f"{field} < ':'"


def _full_match_sql(field: str, pattern: str) -> str:
    return rf"{field} RLIKE r'^(?:{pattern})\z'"
