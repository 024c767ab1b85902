"""Frequency-ordered dictionary encoding for string columns.

A column's k distinct values are encoded as 0 to k-1 by descending count, with ties broken by code
point. Null and unseen values get the fallback code k. Dictionaries are stored as DataFrames, so k
can grow with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import create_local_dataframe
from oddsmith.functions.columns import column, unique_column_name, quote_identifier
from oddsmith.operators.features import FeatureLayout
from oddsmith.operators.joins import (
    can_broadcast,
    find_hot_key_hashes,
    join_lookup,
    estimate_text_entry_bytes,
)
from oddsmith.operators.ordering import with_row_number
from oddsmith.operators.reshape import cells, add_missing_keys

CODES_SCHEMA = "column_name string, category string, n_rows bigint, code bigint"
_SLOTS_SCHEMA = "slot int, name string, is_text boolean"


def indexed_name(name: str) -> str:
    """Return the name of the encoded output column for a string column."""
    return f"{name}_indexed"


def fit_dictionaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build dictionaries for string columns in a single scan, with one row per column and value."""
    counts = (
        cells(df, columns, "column_name", "category")
        .where(F.col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("n_rows"))
    )
    return with_row_number(
        counts, ["column_name"], [F.desc("n_rows"), F.asc("category")], "code"
    )


def apply_dictionaries(
    df: DataFrame, codes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_indexed`` for each listed string column, preserving all rows."""
    return _join_dictionaries(df, codes, _measure_dictionaries(codes, columns))


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes rows as feature vectors using a feature layout and its fitted dictionaries."""

    layout: FeatureLayout
    codes: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, layout: FeatureLayout) -> FeatureEncoder:
        """Fit dictionaries for the layout's categorical features."""
        return cls(layout, fit_dictionaries(df, layout.text))

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns, the ``features`` array and ``n_extra`` for every row.

        Features are resolved by name. The array is null if any numeric feature is null, NaN or
        infinite. ``n_extra`` counts the categorical features that got the fallback code.
        """
        sizes = _measure_dictionaries(self.codes, self.layout.text)
        feature_exprs = [
            (
                quote_identifier(indexed_name(name))
                if name in sizes
                else f"CAST({quote_identifier(name)} AS DOUBLE)"
            )
            for name in self.layout.names
        ]
        fallback_flags = [
            f"int({quote_identifier(indexed_name(name))} = {k})"
            for name, (k, _) in sizes.items()
        ]
        vector = F.when(
            self.layout.is_complete(), F.expr(f"array({', '.join(feature_exprs)})")
        )
        return _join_dictionaries(df, self.codes, sizes).select(
            *[column(name) for name in keep],
            vector.alias("features"),
            F.expr(" + ".join(fallback_flags) or "0").alias("n_extra"),
        )

    def with_vector(self, df: DataFrame, name: str = "features") -> DataFrame:
        """Add the features as an MLlib vector with categorical slots marked as nominal.

        The metadata makes MLlib tree learners treat the codes as unordered. The vector is null if
        any numeric feature is null, NaN or infinite. All rows and columns are preserved.
        """
        sizes = _measure_dictionaries(self.codes, self.layout.text)
        code_cols = {feature: unique_column_name("code") for feature in sizes}
        feature_cols = [
            column(code_cols.get(feature, feature)).cast("double")
            for feature in self.layout.names
        ]
        vector = F.when(
            self.layout.is_complete(), array_to_vector(F.array(*feature_cols))
        )
        metadata = self.layout.slot_metadata(
            {feature: k + 1 for feature, (k, _) in sizes.items()}
        )
        encoded = _join_dictionaries(df, self.codes, sizes, code_cols.get)
        return encoded.withColumn(name, vector.alias(name, metadata=metadata)).drop(
            *code_cols.values()
        )

    def save(self, path: str) -> None:
        """Write the layout and the codes as two Parquet tables under a new path."""
        slots = [
            (i, name, name in self.layout.text)
            for i, name in enumerate(self.layout.names)
        ]
        self.codes.write.parquet(f"{path}/codes")
        create_local_dataframe(self.codes.sparkSession, slots, _SLOTS_SCHEMA).coalesce(
            1
        ).write.parquet(f"{path}/layout")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureEncoder:
        """Load a saved encoder. The training data is not required."""
        slots = sorted(
            spark.read.schema(_SLOTS_SCHEMA).parquet(f"{path}/layout").collect()
        )
        layout = FeatureLayout(
            names=tuple(slot.name for slot in slots),
            text=tuple(slot.name for slot in slots if slot.is_text),
        )
        return cls(layout, spark.read.schema(CODES_SCHEMA).parquet(f"{path}/codes"))


def report_unseen_categories(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count the test rows that get the fallback code, per string column.

    The inputs are unioned and aggregated together to avoid a join skewed by frequent values.
    """

    def unpivot_with_flag(df: DataFrame, is_test: bool) -> DataFrame:
        return cells(
            df, columns, "feature", "category", [F.lit(is_test).alias("is_test")]
        )

    category_counts = (
        unpivot_with_flag(train_df, False)
        .unionByName(unpivot_with_flag(test_df, True))
        .groupBy("feature", "category")
        .agg(
            F.bool_or(~F.col("is_test")).alias("is_known"),
            F.count_if("is_test").alias("n"),
        )
    )
    is_null = F.col("category").isNull()
    n = F.col("n")
    is_unseen = ~is_null & ~F.col("is_known")
    report = category_counts.groupBy("feature").agg(
        F.count_if(~is_null & F.col("is_known")).alias("n_known"),
        F.sum(F.when(is_null, n)).alias("n_null"),
        F.sum(F.when(is_unseen, n)).alias("n_unseen"),
        F.count_if(is_unseen).alias("n_unseen_values"),
        F.sum(n).alias("n_test"),
        F.min(F.when(is_unseen, F.struct(-n, "category")))["category"].alias(
            "top_unseen"
        ),
    )
    count_cols = ["n_known", "n_null", "n_unseen", "n_unseen_values"]
    return (
        add_missing_keys(report, "feature", columns)
        .fillna(0, count_cols)
        .select("feature", *count_cols, _extra_code_share(), "top_unseen")
    )


def _extra_code_share() -> Column:
    return F.try_divide(F.col("n_null") + F.col("n_unseen"), F.col("n_test")).alias(
        "extra_share"
    )


def _measure_dictionaries(
    codes: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[int, int]]:
    """Return each column's cardinality and estimated broadcast size in bytes."""
    per_column = codes.groupBy("column_name")
    size_rows = per_column.agg(
        F.count("*"), F.sum(estimate_text_entry_bytes("category"))
    ).collect()
    sizes = {name: (n_values, n_bytes) for name, n_values, n_bytes in size_rows}
    return {name: sizes.get(name, (0, 0)) for name in columns}


def _join_dictionaries(
    df: DataFrame,
    codes: DataFrame,
    sizes: dict[str, tuple[int, int]],
    output_name_fn: Callable[[str], str] = indexed_name,
) -> DataFrame:
    # Detect hot keys up front; doing so between joins would recompute all earlier joins.
    hot_hashes = find_hot_key_hashes(
        df, [name for name, (_, size) in sizes.items() if not can_broadcast(size)]
    )
    for name, (n_values, n_bytes) in sizes.items():
        lookup_df = codes.where(F.col("column_name") == name).select(
            F.col("category").alias("_category"), F.col("code").alias("_code")
        )
        keyed = df.withColumn("_category", column(name))
        joined = join_lookup(
            keyed, lookup_df, "_category", n_bytes, hot_hashes.get(name)
        )
        code = F.coalesce("_code", F.lit(n_values)).cast("double")
        df = joined.withColumn(output_name_fn(name), code).drop("_category", "_code")
    return df
