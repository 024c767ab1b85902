"""Inference of the positive and negative classes of a target column."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from oddsmith.execution import create_local_dataframe
from oddsmith.functions.columns import column, equals_value
from oddsmith.operators.features import NUMBER, get_feature_kind


@dataclass(frozen=True)
class Classes:
    """A target column and its two classes. A class is ``None`` if it is absent from the data."""

    target: str
    negative: str | float | None
    positive: str | float | None

    def is_negative(self) -> Column:
        """Return a null-safe predicate that matches rows of the negative class."""
        return self._holds(self.negative)

    def is_positive(self) -> Column:
        """Return a null-safe predicate that matches rows of the positive class."""
        return self._holds(self.positive)

    def is_class(self) -> Column:
        """Return a null-safe predicate that matches rows of either class."""
        return self.is_negative() | self.is_positive()

    def label(self) -> Column:
        """Encode the target as 1.0 for the positive class, 0.0 for the negative, otherwise null."""
        return F.when(self.is_positive(), 1.0).when(self.is_negative(), 0.0)

    def require_both(self) -> Classes:
        """Return ``self``, or raise ``ValueError`` if either class is missing."""
        if self.negative is None or self.positive is None:
            raise ValueError(f"Training needs two classes in column {self.target!r}.")
        return self

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the target name and both classes to a new single-row Parquet table."""
        label_type = "double" if isinstance(self.positive, float) else "string"
        schema = f"target string, negative {label_type}, positive {label_type}"
        create_local_dataframe(spark, [astuple(self)], schema).coalesce(
            1
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classes:
        """Load saved label classes."""
        return cls(*spark.read.parquet(path).first())

    def _holds(self, value: str | float | None) -> Column:
        labels = column(self.target)
        return equals_value(
            labels.cast("double") if isinstance(value, float) else labels, value
        )


def infer_label_classes(
    df: DataFrame, target: str, positive: str | None = None
) -> Classes:
    """Infer the classes of a target column once, from the full dataset.

    For a numeric or boolean target, 1 is positive and 0 is negative. For a string target, the
    classes are the two most frequent values, with ties broken by code point. The second is
    positive, regardless of its meaning, unless ``positive`` names the first.
    """
    data_type = df.schema[target].dataType
    labels = df.select(column(target).alias("value")).dropna()
    if get_feature_kind(data_type) == NUMBER:
        binary_labels = labels.select(F.col("value").cast("double")).where(
            F.col("value").isin(0, 1)
        )
        observed = {row.value for row in binary_labels.distinct().collect()}
        return Classes(
            target, *[value if value in observed else None for value in (0.0, 1.0)]
        )
    if not isinstance(data_type, StringType):
        raise ValueError(
            f"Column {target!r} of type {data_type.simpleString()} is no target."
        )

    ranked = labels.groupBy("value").count().orderBy(F.desc("count"), "value")
    first, second = ([row.value for row in ranked.limit(2).collect()] + [None, None])[
        :2
    ]
    if positive is None or positive == second:
        return Classes(target, first, second)
    if positive == first:
        return Classes(target, second, first)
    raise ValueError(
        f"{positive!r} is not one of the classes {first!r} and {second!r}."
    )
