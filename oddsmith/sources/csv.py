"""Reading, schema inference and schema comparison for CSV files with headers.

All columns are first read as strings. Short rows are padded with nulls, extra fields are dropped
and whitespace is preserved. Types are then inferred in a single aggregation over all rows.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.columns import column, quote_identifier
from oddsmith.functions.fields import (
    NUMERIC_TYPES,
    cast_sql,
    infer_column_type,
    can_widen,
    is_number_bit,
    parse_sql,
    type_bit_sql,
)
from oddsmith.operators.reshape import cells, add_missing_keys

log = logging.getLogger(__name__)

# With enforceSchema off, a file with a mismatched header fails the read instead of being misread.
CSV_OPTIONS = {"header": "true", "mode": "PERMISSIVE", "enforceSchema": "false"}


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header, with every column as a string."""
    return spark.read.options(**CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    declared: Mapping[str, str] | None = None,
    warn: bool = True,
) -> DataFrame:
    """Read CSV files with column names from the header and types inferred from the values.

    ``declared`` overrides the types of selected columns to keep the schema stable across loads.
    If a column's values need a wider type, a warning names the column and values that cannot be
    parsed become null. If every column is declared, disabling ``warn`` skips the schema inference
    pass.
    """
    raw_df = read_raw_csv(spark, path)
    if not warn and all(name in (declared or {}) for name in raw_df.columns):
        return conform_to_schema(
            raw_df, {name: declared[name] for name in raw_df.columns}
        )
    return cast_columns(raw_df, infer_types(raw_df), declared)


def cast_columns(
    raw_df: DataFrame,
    inferred: Mapping[str, str],
    declared: Mapping[str, str] | None = None,
) -> DataFrame:
    """Cast string columns to their declared types, falling back to the inferred types.

    Per-value validation only runs on columns known to contain values invalid for the target type.
    """
    select_exprs = []
    for name, inferred_type in inferred.items():
        target_type = (declared or {}).get(name, inferred_type)
        if can_widen(inferred_type, target_type):
            cast_expr = cast_sql(name, target_type)
        else:
            log.warning(
                "Column %r is %s by its values, but is read as %s",
                name,
                inferred_type,
                target_type,
            )
            cast_expr = parse_sql(name, target_type)
        select_exprs.append(f"{cast_expr} AS {quote_identifier(name)}")
    return raw_df.selectExpr(*select_exprs)


def infer_types(raw_df: DataFrame) -> dict[str, str]:
    """Map each string column, in order, to the narrowest type that fits all of its values."""
    inferred = {
        row.column_name: row.data_type for row in infer_column_types(raw_df).collect()
    }
    return {name: inferred[name] for name in raw_df.columns}


def infer_column_types(raw_df: DataFrame) -> DataFrame:
    """Return a row per string column with ``data_type`` and non-numeric count ``n_not_number``."""
    type_bits = (
        cells(raw_df, raw_df.columns, "column_name", "field")
        .where(F.col("field").isNotNull())
        .select("column_name", F.expr(type_bit_sql("field")).alias("bit"))
        .groupBy("column_name")
        .agg(
            F.bit_or("bit").alias("bits"),
            F.count_if(~is_number_bit(F.col("bit"))).alias("n_not_number"),
        )
    )
    return add_missing_keys(type_bits, "column_name", raw_df.columns).select(
        "column_name",
        infer_column_type(F.col("bits")).alias("data_type"),
        F.coalesce("n_not_number", F.lit(0)).alias("n_not_number"),
    )


def conform_to_schema(
    raw_df: DataFrame, types: Mapping[str, str], misfit_count: str | None = None
) -> DataFrame:
    """Select string columns by name and cast them; values that cannot be parsed become null.

    ``misfit_count`` names an extra column that counts parse failures per row. Supports streaming.
    """
    missing_cols = [name for name in types if name not in raw_df.columns]
    if missing_cols:
        raise ValueError(f"The header lacks the columns {missing_cols}.")
    cast_exprs = [
        f"{parse_sql(name, dtype)} AS {quote_identifier(name)}"
        for name, dtype in types.items()
    ]
    if misfit_count is None:
        return raw_df.selectExpr(*cast_exprs)
    null_count_sql = " + ".join(
        f"int({quote_identifier(name)} IS NULL)" for name in types
    )
    typed_df = raw_df.selectExpr(
        *cast_exprs, f"{null_count_sql} AS {quote_identifier(misfit_count)}"
    )
    return typed_df.withColumn(
        misfit_count, F.expr(null_count_sql) - column(misfit_count)
    )


def compare_inferred_schemas(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compare the independently inferred schemas of the training and test files.

    Returns one row per column in either schema. ``status`` is ``train_only``, ``test_only``,
    ``same``, ``compatible`` (two numeric types) or ``conflict``. For a column that is numeric in
    training, ``n_not_number`` counts the non-numeric test values that would become null.
    """
    train_types_df = infer_column_types(train_df).select(
        "column_name", F.col("data_type").alias("train_type")
    )
    test_types_df = infer_column_types(test_df).withColumnRenamed(
        "data_type", "test_type"
    )
    train_type = F.col("train_type")
    test_type = F.col("test_type")
    status = (
        F.when(test_type.isNull(), "train_only")
        .when(train_type.isNull(), "test_only")
        .when(train_type == test_type, "same")
        .when(
            train_type.isin(*NUMERIC_TYPES) & test_type.isin(*NUMERIC_TYPES),
            "compatible",
        )
        .otherwise("conflict")
    )
    return train_types_df.join(test_types_df, "column_name", "full").select(
        "column_name",
        "train_type",
        "test_type",
        status.alias("status"),
        F.when(train_type.isin(*NUMERIC_TYPES), F.col("n_not_number")).alias(
            "n_not_number"
        ),
    )
