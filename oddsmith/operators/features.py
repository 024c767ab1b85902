"""Feature column selection and validation for training."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType, StructType

from oddsmith.execution import create_local_dataframe
from oddsmith.functions.columns import (
    column,
    finite_or_null_sql,
    quote_identifier,
    string_literal,
)
from oddsmith.operators.reshape import cells

CATEGORY = "category"
NUMBER = "number"
UNSUPPORTED = "unsupported"

# 31 categories plus the fallback code for null and unseen values fill a tree's 32 bins.
CATEGORY_LIMIT = 31


def get_feature_kind(data_type: DataType) -> str:
    """Classify a type as categorical (strings), numeric (numbers and booleans) or unsupported."""
    if isinstance(data_type, StringType):
        return CATEGORY
    return NUMBER if isinstance(data_type, (NumericType, BooleanType)) else UNSUPPORTED


@dataclass(frozen=True)
class FeatureLayout:
    """A model's feature names in vector slot order, and the subset that is categorical."""

    names: tuple[str, ...]
    text: tuple[str, ...]

    @classmethod
    def of(cls, schema: StructType, exclude: Collection[str] = ()) -> FeatureLayout:
        """Build a layout from all schema columns not in ``exclude`` (matched by exact name)."""
        kinds = {
            field.name: get_feature_kind(field.dataType)
            for field in schema
            if field.name not in exclude
        }
        unsupported = [name for name, kind in kinds.items() if kind == UNSUPPORTED]
        if unsupported:
            raise ValueError(
                f"The columns {unsupported} cannot be features; exclude them."
            )
        if not kinds:
            raise ValueError("The table has no feature columns.")
        return cls(
            tuple(kinds),
            tuple(name for name, kind in kinds.items() if kind == CATEGORY),
        )

    @property
    def numeric(self) -> tuple[str, ...]:
        """The names of the numeric and boolean features."""
        return tuple(name for name in self.names if name not in self.text)

    def field(self, name: str) -> str:
        """Return a feature's field name in the struct built by ``pack()``."""
        return f"f{self.names.index(name)}"

    def pack(self) -> Column:
        """Pack all features into a single struct of doubles and strings.

        Fields are named by slot index, so feature names cannot collide with internal columns.
        """
        fields = [
            f"CAST({quote_identifier(name)} AS {'STRING' if name in self.text else 'DOUBLE'}) "
            f"AS {self.field(name)}"
            for name in self.names
        ]
        return F.expr(f"struct({', '.join(fields)})")

    def slot_metadata(self, cardinalities: Mapping[str, int]) -> dict:
        """Build MLlib column metadata that marks the categorical slots and their cardinalities."""
        slots = {
            name: {"idx": slot, "name": name} for slot, name in enumerate(self.names)
        }
        attrs_by_kind = {
            "nominal": [
                slots[name] | {"num_vals": cardinalities[name]} for name in self.text
            ],
            "numeric": [slots[name] for name in self.numeric],
        }
        attributes = {kind: attrs for kind, attrs in attrs_by_kind.items() if attrs}
        return {"ml_attr": {"attrs": attributes, "num_attrs": len(self.names)}}

    def is_complete(self) -> Column:
        """Return a predicate that is true where no numeric feature is null, NaN or infinite."""
        checks = [f"{finite_or_null_sql(name)} IS NOT NULL" for name in self.numeric]
        return F.expr(" AND ".join(checks) or "true")


def check_columns(frame: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Validate each candidate feature column for training and report a ``verdict``.

    ``n_distinct`` is the cardinality of a categorical column, and ``n_missing`` counts the null,
    NaN and infinite values of a numeric one. The verdict is ``unsupported_type``,
    ``too_many_values``, ``missing_numbers`` or ``ok``.
    """
    kinds = {
        field.name: get_feature_kind(field.dataType)
        for field in frame.schema
        if field.name not in exclude
    }
    categorical_cols = [name for name, kind in kinds.items() if kind == CATEGORY]
    numeric_cols = [name for name, kind in kinds.items() if kind == NUMBER]
    # Each of the two scans reads only the columns it needs.
    counts = _count_distinct_values(frame, categorical_cols).unionByName(
        _count_missing_values(frame, numeric_cols)
    )
    columns_df = create_local_dataframe(
        frame.sparkSession, kinds.items(), "column_name string, kind string"
    )

    kind, n = F.col("kind"), F.coalesce("n", F.lit(0))
    verdict = (
        F.when(kind == UNSUPPORTED, "unsupported_type")
        .when((kind == CATEGORY) & (n > CATEGORY_LIMIT), "too_many_values")
        .when((kind == NUMBER) & (n > 0), "missing_numbers")
        .otherwise("ok")
    )
    return columns_df.join(F.broadcast(counts), "column_name", "left").select(
        "column_name",
        "kind",
        F.when(kind == CATEGORY, n).alias("n_distinct"),
        F.when(kind == NUMBER, n).alias("n_missing"),
        verdict.alias("verdict"),
    )


def describe_slots(frame: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Return one row per feature vector slot. A categorical ``n_codes`` includes the fallback code."""
    slots = create_local_dataframe(
        frame.sparkSession,
        [
            (slot, name, CATEGORY if name in layout.text else NUMBER)
            for slot, name in enumerate(layout.names)
        ],
        "slot int, column_name string, kind string",
    )
    n_codes = F.when(F.col("kind") == CATEGORY, F.coalesce("n", F.lit(0)) + 1)
    joined = slots.join(
        F.broadcast(_count_distinct_values(frame, layout.text)), "column_name", "left"
    )
    return joined.select("slot", "column_name", "kind", n_codes.alias("n_codes"))


def with_rejection_reason(
    frame: DataFrame, layout: FeatureLayout, target: str, is_valid_label: Column
) -> DataFrame:
    """Add a ``rejection`` struct with the ``reason`` and ``column_name`` of the first failed check.

    It is null for rows that are valid for training. The label is checked first, then the numeric
    features in slot order.
    """
    label_error = F.struct(
        F.when(column(target).isNull(), "null_label")
        .otherwise("other_label")
        .alias("reason"),
        F.lit(target).alias("column_name"),
    )
    first_error = F.when(~is_valid_label, label_error)
    for name in layout.numeric:
        numeric_error = f"""struct(
            CASE WHEN {quote_identifier(name)} IS NULL THEN 'null_number'
                WHEN isnan(CAST({quote_identifier(name)} AS DOUBLE)) THEN 'nan_number'
                ELSE 'infinite_number' END AS reason,
            {string_literal(name)} AS column_name)"""
        first_error = first_error.when(
            F.expr(f"{finite_or_null_sql(name)} IS NULL"), F.expr(numeric_error)
        )
    return frame.select("*", first_error.alias("rejection"))


def _count_distinct_values(frame: DataFrame, columns: Collection[str]) -> DataFrame:
    distinct_values = cells(frame, list(columns), "column_name", "category").distinct()
    return distinct_values.groupBy("column_name").agg(F.count("category").alias("n"))


def _count_missing_values(frame: DataFrame, columns: Collection[str]) -> DataFrame:
    map_entries = [
        f"{string_literal(name)}, count_if({finite_or_null_sql(name)} IS NULL)"
        for name in columns
    ]
    counts = F.expr(f"CAST(map({', '.join(map_entries)}) AS map<string, bigint>)")
    return frame.agg(counts.alias("counts")).select(
        F.explode("counts").alias("column_name", "n")
    )
