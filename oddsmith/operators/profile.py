"""Table profiling. Each profile runs as a single job that scans every column once.

Wide aggregations are written as one SQL string per column, because building them with the Column
API takes longer than running them on a moderately sized table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from oddsmith.execution import limit_sketch_partitions
from oddsmith.functions.columns import (
    finite_or_null_sql,
    quote_identifier,
    string_literal,
)
from oddsmith.functions.fields import (
    NUMERIC_TYPES,
    infer_column_type,
    parse_number_sql,
    type_bit_sql,
)
from oddsmith.operators.reshape import cells, add_missing_keys

# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000
COLUMNS_PER_AGGREGATE = 11


def profile_table(frame: DataFrame) -> DataFrame:
    """Return one row per column with its type, row and null counts, and summary statistics.

    Numeric columns get ``mean``, ``stddev``, ``min_number`` and ``max_number``, in which NaN and
    infinity propagate. String columns get ``min_text`` and ``max_text``, plus the mean and standard
    deviation of the values that parse as numbers. Other types get only the counts.
    """
    string_fields = [
        field for field in frame.schema if isinstance(field.dataType, StringType)
    ]
    other_fields = [field for field in frame.schema if field not in string_fields]
    # Spark only uses codegen for an aggregation if its buffer is narrow and has no strings, which is
    # several times faster. Profile string columns separately and the rest in small batches.
    batches = [string_fields, *batched(other_fields, COLUMNS_PER_AGGREGATE)]
    return reduce(
        DataFrame.unionByName,
        [_profile_columns(frame, batch) for batch in batches if batch],
    )


def profile_fields(raw_df: DataFrame) -> DataFrame:
    """Infer the types of raw string columns and profile them as those types in a single scan.

    The result matches ``profile_table`` on the typed table, but the source CSV files are parsed
    only once. Each task shuffles one row of partial aggregates per column instead of the raw fields.
    """
    unpivoted_df = cells(raw_df, raw_df.columns, "column_name", "field").withColumn(
        "number", F.expr(parse_number_sql("field"))
    )
    # Collecting the few type bits with collect_set makes Spark use ObjectHashAggregate. It would
    # otherwise sort all fields by column name, because string min/max buffers have no fixed size.
    type_bits = f"collect_set({type_bit_sql('field', 'number')})"
    agg_exprs = (
        f"aggregate({type_bits}, 0, (bits, bit) -> bits | bit) AS bits",
        "count(*) AS n_rows",
        "count(field) AS n_values",
        "count(number) AS n_numbers",
        "avg(number) AS mean",
        "stddev_samp(number) AS stddev",
        "min(number) AS min_number",
        "max(number) AS max_number",
        "min(field) AS min_text",
        "max(field) AS max_text",
    )
    stats_df = unpivoted_df.groupBy("column_name").agg(*map(F.expr, agg_exprs))
    typed_stats_df = (
        add_missing_keys(stats_df, "column_name", raw_df.columns)
        .fillna(0, ["n_rows", "n_values"])
        .withColumn("data_type", infer_column_type(F.col("bits")))
    )

    is_numeric = F.col("data_type").isin(*NUMERIC_TYPES)
    is_string = F.col("data_type") == "string"
    n_values = F.col("n_values")
    n_numbers = F.col("n_numbers")
    nan = F.lit(float("nan"))
    # In a numeric column, NaN is the only non-null value that does not parse as a decimal number.
    has_nan = is_numeric & (n_values > n_numbers)
    return typed_stats_df.select(
        "column_name",
        F.array_position(F.lit(raw_df.columns), F.col("column_name"))
        .cast("int")
        .alias("ordinal"),
        "data_type",
        "n_rows",
        (F.col("n_rows") - n_values).alias("n_null"),
        F.when(has_nan, nan).otherwise(F.col("mean")).alias("mean"),
        F.when(has_nan & (n_values > 1), nan)
        .otherwise(F.col("stddev"))
        .alias("stddev"),
        F.when(is_numeric, F.coalesce("min_number", nan)).alias("min_number"),
        F.when(has_nan, nan).when(is_numeric, F.col("max_number")).alias("max_number"),
        F.when(is_string, F.col("min_text")).alias("min_text"),
        F.when(is_string, F.col("max_text")).alias("max_text"),
    )


def describe_columns(frame: DataFrame) -> DataFrame:
    """Return count, mean, stddev, min and max of the numeric and string columns as typed values."""
    supported_columns = [
        quote_identifier(field.name)
        for field in frame.schema
        if isinstance(field.dataType, (NumericType, StringType))
    ]
    return profile_table(frame.selectExpr(*supported_columns)).select(
        "column_name",
        (F.col("n_rows") - F.col("n_null")).alias("n_values"),
        "mean",
        "stddev",
        "min_number",
        "max_number",
        "min_text",
        "max_text",
    )


def row_count(frame: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return frame.agg(F.count("*").alias("n_rows"))


def null_counts(frame: DataFrame) -> DataFrame:
    """Count the nulls in each column. NaN and empty strings do not count as null."""
    agg_exprs = [
        f"{string_literal(name)} AS column_name, count_if({quote_identifier(name)} IS NULL) AS n_null"
        for name in frame.columns
    ]
    return _aggregate_per_column(frame, agg_exprs)


def approx_distinct_counts(frame: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    agg_exprs = []
    for name in frame.columns:
        # Hash first so that one sketch type supports every data type and empty strings are counted.
        hash_sql = f"IF({quote_identifier(name)} IS NULL, NULL, xxhash64({quote_identifier(name)}))"
        agg_exprs.append(
            f"""{string_literal(name)} AS column_name, count({quote_identifier(name)}) AS n_values,
            hll_sketch_estimate(hll_sketch_agg({hash_sql}, {DISTINCT_SKETCH_BITS})) AS n_distinct"""
        )
    return _aggregate_per_column(limit_sketch_partitions(frame), agg_exprs)


def compute_quantiles(
    frame: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return each numeric ``feature``'s finite count (``n_values``) and quantiles (``points``).

    Each quantile is an observed value with a rank error of at most 0.01% of the rows.
    """
    probabilities_sql = ", ".join(f"{probability!r}D" for probability in probabilities)
    agg_exprs = [
        f"""{string_literal(name)} AS feature, count({finite_or_null_sql(name)}) AS n_values,
        percentile_approx({finite_or_null_sql(name)}, array({probabilities_sql}), {QUANTILE_ACCURACY}) AS points"""
        for name in columns
    ]
    return _aggregate_per_column(limit_sketch_partitions(frame), agg_exprs)


def compute_bin_edges(
    frame: DataFrame, columns: Sequence[str], n_bins: int
) -> DataFrame:
    """Return equal-frequency bin edges per numeric column; null if it has no finite values."""
    quantiles_df = compute_quantiles(
        frame, columns, [edge_no / n_bins for edge_no in range(1, n_bins)]
    )
    edge_numbers = F.explode(F.sequence(F.lit(1), F.lit(n_bins - 1))).alias("edge_no")
    return quantiles_df.select("*", edge_numbers).select(
        "feature",
        "edge_no",
        "n_values",
        F.get("points", F.col("edge_no") - 1).alias("edge"),
    )


def find_rows_with_nulls(
    frame: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the key and null column names of each row with a null in any of ``columns``."""
    null_checks = [f"{quote_identifier(name)} IS NULL" for name in columns]
    return frame.where(" OR ".join(null_checks)).select(
        F.col(quote_identifier(key)),
        _null_column_names(columns).alias("null_columns"),
        F.expr(" + ".join(f"int({check})" for check in null_checks)).alias("n_null"),
    )


def count_null_patterns(
    frame: DataFrame, columns: Sequence[str], site_col: str
) -> DataFrame:
    """Count the rows and distinct sites for each combination of null columns."""
    site_counts_df = frame.groupBy(
        _null_column_names(columns).alias("null_columns"),
        F.col(quote_identifier(site_col)).alias("site"),
    ).count()
    return (
        site_counts_df.groupBy("null_columns")
        .agg(F.sum("count").alias("n_rows"), F.count("site").alias("n_sites"))
        .withColumn("share", F.col("n_rows") / row_count(frame).scalar())
    )


def _profile_columns(frame: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    select_exprs, agg_exprs = [], []
    for i, field in enumerate(fields):
        value_col = f"value{i}"
        quoted_name = quote_identifier(field.name)
        select_exprs.append(f"{quoted_name} AS {value_col}")
        # Inputs for mean/stddev, numeric min/max and string min/max; null where not applicable.
        mean_input = "double(NULL)"
        numeric_input = "double(NULL)"
        string_input = None
        if isinstance(field.dataType, NumericType):
            mean_input = numeric_input = f"double({value_col})"
        elif isinstance(field.dataType, StringType):
            select_exprs.append(f"{parse_number_sql(field.name)} AS number{i}")
            mean_input, string_input = f"number{i}", value_col
        min_text, max_text = (
            (f"min({string_input})", f"max({string_input})")
            if string_input
            else ("NULL", "NULL")
        )
        agg_exprs.append(f"""{string_literal(field.name)} AS column_name,
            {frame.schema.names.index(field.name) + 1} AS ordinal,
            {string_literal(_type_name(field.dataType))} AS data_type,
            count(*) AS n_rows, count(*) - count({value_col}) AS n_null,
            avg({mean_input}) AS mean, stddev_samp({mean_input}) AS stddev,
            min({numeric_input}) AS min_number, max({numeric_input}) AS max_number,
            string({min_text}) AS min_text, string({max_text}) AS max_text""")
    return _aggregate_per_column(frame.selectExpr(*select_exprs), agg_exprs)


def _null_column_names(columns: Sequence[str]) -> Column:
    name_exprs = [
        f"IF({quote_identifier(name)} IS NULL, {string_literal(name)}, NULL)"
        for name in columns
    ]
    return F.expr(f"concat_ws(',', {', '.join(name_exprs)})")


def _aggregate_per_column(frame: DataFrame, agg_exprs: Iterable[str]) -> DataFrame:
    """Evaluate each column's aggregate expressions in a single scan and return one row per column."""
    structs = [
        F.expr(f"struct({agg_expr}) AS column{i}")
        for i, agg_expr in enumerate(agg_exprs)
    ]
    return frame.agg(*structs).select(F.inline(F.array("*")))


def _type_name(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType):
        return "decimal"
    return (
        "timestamp"
        if isinstance(data_type, TimestampNTZType)
        else data_type.simpleString()
    )
