"""Partial dependence and residual profiles for each feature of a model.

Partial dependence is the mean prediction over a population as one feature is set to each of its
values. Values that no split distinguishes form one *level*, so the cost scales with model size
rather than feature cardinality. A single pass evaluates every row at every level of every feature,
re-evaluating only the trees that differ from the previous level. Rows are never duplicated, and
only the partial sums per task and level and the counts per distinct value are shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from oddsmith.functions.scores import margin_to_probability, pseudo_residual
from oddsmith.models.leaf_tables import SLICE_WORDS, LeafTables, build_leaf_tables
from oddsmith.models.scoring import margin
from oddsmith.models.trees import TreeModel
from oddsmith.operators.features import FeatureLayout

_MEAN_COLUMNS = ("mean_margin", "mean_probability")
_MAX_EXPONENT = 700


def partial_dependence(
    population_df: DataFrame, model: TreeModel, layout: FeatureLayout
) -> DataFrame:
    """Compute partial dependence, returning one row per ``feature`` and distinct value.

    Rows with a missing numeric feature are excluded. The value is in ``number_value`` or
    ``category``, where null counts as a category, and ``n_rows`` is its frequency. ``mean_margin``
    and ``mean_probability`` are averaged over the whole population with the feature set to that
    value in every row. An empty population produces an empty result.
    """
    features_df = population_df.where(layout.is_complete()).select(
        layout.pack().alias("packed")
    )
    levels = _FeatureLevels(build_leaf_tables(model, layout))
    means = _compute_level_means(features_df, levels)

    @F.arrow_udf(", ".join(f"{name} double" for name in _MEAN_COLUMNS))
    def lookup_means(
        slots: pa.Array, numbers: pa.Array, categories: pa.Array
    ) -> pa.Array:
        return pa.StructArray.from_arrays(
            means[levels.of(slots, numbers, categories)].T, _MEAN_COLUMNS
        )

    counts_df = _group_by_feature_value(features_df, layout).agg(
        F.count("*").alias("n_rows")
    )
    return counts_df.withColumn(
        "means", lookup_means("slot", "number_value", "category")
    ).select(
        F.get(F.lit(list(layout.names)), F.col("slot")).alias("feature"),
        *("number_value", "category", "n_rows", "means.*"),
    )


def residual_profile(
    examples_df: DataFrame, model: TreeModel, layout: FeatureLayout
) -> DataFrame:
    """Summarize residuals per ``feature`` and value for the output of ``select_usable_examples``.

    ``n_expected`` and ``n_positive`` are the predicted and actual numbers of positives among the
    value's ``n_rows``. ``mean_residual`` is the target the next tree would be fitted to, so
    frequent values with a mean residual far from 0 indicate that more trees would help.
    """
    margin_col = F.col("margin")
    label = F.col("label")
    scored_df = examples_df.withColumn(
        "margin", margin(model, layout, F.col("features"))
    )
    profile_df = _group_by_feature_value(
        scored_df.select(F.col("features").alias("packed"), margin_col, label), layout
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(label == 1).alias("n_positive"),
        F.sum(margin_to_probability(margin_col)).alias("n_expected"),
        F.avg(pseudo_residual(margin_col, label)).alias("mean_residual"),
    )
    feature = F.get(F.lit(list(layout.names)), F.col("slot")).alias("feature")
    return profile_df.select(feature, *profile_df.columns[1:])


def _group_by_feature_value(df: DataFrame, layout: FeatureLayout) -> GroupedData:
    """Explode the ``packed`` features and group by feature ``slot`` and value."""

    def build_value_sql(name: str) -> str:
        field = f"packed.{layout.field(name)}"
        number, text = (
            ("double(NULL)", field) if name in layout.text else (field, "string(NULL)")
        )
        return f"struct({number} AS number_value, {text} AS category)"

    exploded_col = F.posexplode(
        F.expr(f"array({', '.join(map(build_value_sql, layout.names))})")
    )
    exploded_df = df.select("*", exploded_col.alias("slot", "value"))
    return exploded_df.groupBy("slot", "value.number_value", "value.category")


def _compute_level_means(features_df: DataFrame, levels: _FeatureLevels) -> np.ndarray:
    """Collect the mean margin and probability per level. The result scales with model size."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n_rows = np.zeros((2, levels.n_levels)), 0
        for batch in batches:
            sums = sums + levels.sums(batch["packed"])
            n_rows = n_rows + batch.num_rows
        columns = [np.arange(levels.n_levels), np.full(levels.n_levels, n_rows), *sums]
        yield pa.record_batch(
            columns, names=["level", "n_rows", "margin", "probability"]
        )

    schema = "level bigint, n_rows bigint, margin double, probability double"
    mean_exprs = [
        F.try_divide(F.sum(name), F.sum("n_rows")) for name in ("margin", "probability")
    ]
    partial_sums_df = features_df.mapInArrow(sum_partition, schema)
    level_ids, *mean_arrays = (
        partial_sums_df.groupBy("level").agg(*mean_exprs).toArrow().columns
    )
    means = np.zeros((levels.n_levels, 2))
    means[level_ids.to_numpy()] = np.column_stack(mean_arrays)
    return means


class _FeatureLevels:
    """The levels of all features, numbered consecutively across features.

    A level is a distinct row of a feature's leaf table: the set of leaves its values can reach.
    """

    def __init__(self, tables: LeafTables) -> None:
        self._tables = tables
        self._allowed = []
        self._level_of_row = []
        self.n_levels = 0
        for allowed in tables.allowed:
            _, first_idx, inverse = np.unique(
                allowed, axis=0, return_index=True, return_inverse=True
            )
            # Keep levels in value order, so adjacent levels differ in only a few trees.
            self._allowed.append(allowed[np.sort(first_idx)])
            self._level_of_row.append(
                self.n_levels + np.argsort(np.argsort(first_idx))[inverse.ravel()]
            )
            self.n_levels += len(first_idx)

    def of(
        self, slots: pa.Array, numbers: pa.Array, categories: pa.Array
    ) -> np.ndarray:
        """Return each value's level, reading ``numbers`` or ``categories`` based on its slot."""
        fields = [
            categories if is_text else numbers for is_text in self._tables.is_text
        ]
        features = pa.StructArray.from_arrays(
            fields, [str(slot) for slot in range(len(fields))]
        )
        level_ids = [
            lookup[rows]
            for lookup, rows in zip(self._level_of_row, self._tables.encode(features))
        ]
        return np.array(level_ids)[slots.to_numpy(), np.arange(len(slots))]

    def sums(self, features: pa.StructArray) -> np.ndarray:
        """Sum the margins and probabilities of a batch of rows at each level."""
        codes = self._tables.encode(features)
        sums = np.zeros((2, self.n_levels))
        chunk_size = max(1, 4 * SLICE_WORDS // max(1, len(self._tables.leaf_values)))
        for start in range(0, len(features), chunk_size):
            margins_by_level = self._margins(
                [rows[start : start + chunk_size] for rows in codes]
            )
            for level, margins in enumerate(margins_by_level):
                probabilities = 1 / (
                    1 + np.exp(np.minimum(-2 * margins, _MAX_EXPONENT))
                )
                sums[:, level] += margins.sum(), probabilities.sum()
        return sums

    def _margins(self, codes: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the margins of the encoded rows at each level, in level order."""
        leaf_values = self._tables.leaf_values
        offsets = np.arange(len(leaf_values))[:, None] * leaf_values.shape[1]
        masks = [
            table.T.take(rows, axis=1)
            for table, rows in zip(self._tables.allowed, codes)
        ]
        for slot, levels in enumerate(self._allowed):
            other_masks = reduce(
                np.bitwise_and,
                masks[:slot] + masks[slot + 1 :],
                ~np.zeros_like(masks[slot]),
            )
            values = np.zeros(other_masks.shape)
            margins = np.zeros(other_masks.shape[1])
            for prev_level, level in zip([~levels[0], *levels], levels):
                changed_words = np.flatnonzero(level != prev_level)
                leaf_masks = other_masks[changed_words] & level[changed_words, None]
                new_values = leaf_values.take(
                    offsets[changed_words] + np.bitwise_count(leaf_masks - 1)
                )
                margins = margins + (new_values - values[changed_words]).sum(axis=0)
                values[changed_words] = new_values
                yield margins


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
