"""Exact Shapley values of a tree model against a full background dataset.

The value of a feature subset is the mean background margin after replacing those features with the
explained row's values. This is a sum over leaves, and each leaf depends only on which of the few
features on its path fail their split conditions (Lundberg et al., "From local explanations to
global understanding with explainable AI for trees", 2020). A single aggregation therefore counts
background rows by leaf and failure mask, and explaining a row takes one lookup per leaf. No join
against the background is needed.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.columns import column
from oddsmith.models.leaf_tables import (
    MAX_TABLE_BYTES,
    SLICE_WORDS,
    LeafTables,
    build_leaf_tables,
)
from oddsmith.models.scoring import margin
from oddsmith.models.trees import TreeModel
from oddsmith.operators.features import FeatureLayout

MAX_PATH_FEATURES = 8


def explain(
    df: DataFrame,
    background_df: DataFrame,
    key_col: str,
    model: TreeModel,
    layout: FeatureLayout,
) -> DataFrame:
    """Return ``margin``, ``base_margin`` and ``contribution`` for each input row and ``feature``.

    A row's contributions sum to its margin minus the base margin, which is the mean margin of the
    background rows with complete numeric features. The margin and contributions are null for rows
    with a missing numeric feature. The base margin and contributions are null if there are no
    complete background rows.
    """
    paths = _LeafPaths(build_leaf_tables(model, layout))
    counts = _count_failures(background_df.where(layout.is_complete()), layout, paths)
    n_rows = counts[0].sum() if len(counts) else 0
    fractions = counts / max(n_rows, 1)
    base_margin = float(paths.values @ fractions[:, 0]) if n_rows else None
    shap_table = np.einsum(
        "l,lb,xbp->lxp", paths.values, fractions, _compute_shapley_weights(paths.depth)
    )

    @F.arrow_udf("array<double>")
    def compute_contributions(features: pa.Array) -> pa.Array:
        result = np.zeros((len(features), len(paths.places)))
        for rows, failure_masks in paths.failures(features):
            for feature_idx, (leaves, bit_positions) in enumerate(paths.places):
                result[rows, feature_idx] = shap_table[
                    leaves, failure_masks[:, leaves], bit_positions
                ].sum(axis=1)
        return pa.ListArray.from_arrays(
            np.arange(len(result) + 1) * result.shape[1], result.ravel()
        )

    explained_df = df.select(
        column(key_col).alias("key"),
        margin(model, layout).alias("margin"),
        compute_contributions(layout.pack()).alias("contributions"),
    )
    is_defined = F.col("margin").isNotNull() & F.lit(base_margin is not None)
    return explained_df.select("key", "margin", F.posexplode("contributions")).select(
        F.col("key").alias(key_col),
        F.get(F.lit(list(layout.names)), F.col("pos")).alias("feature"),
        "margin",
        F.lit(base_margin).cast("double").alias("base_margin"),
        F.when(is_defined, F.col("col")).alias("contribution"),
    )


class _LeafPaths:
    """The features tested on each leaf's path, each assigned a bit in that leaf's failure mask.

    ``places`` holds, per feature, the leaves that test it and its bit position in each leaf's mask.
    """

    def __init__(self, tables: LeafTables) -> None:
        self._tables = tables
        allowed_bits = [
            np.unpackbits(allowed.view(np.uint8), axis=1, bitorder="little").astype(
                bool
            )
            for allowed in tables.allowed
        ]
        # Skip padding bits and leaves that some feature always excludes, as both are unreachable.
        is_reachable = np.all([bits.any(axis=0) for bits in allowed_bits], axis=0)
        failed_by_feature = [~bits[:, is_reachable] for bits in allowed_bits]
        is_tested = np.array([failed.any(axis=0) for failed in failed_by_feature])
        bit_positions = is_tested.cumsum(axis=0) - is_tested
        self.values = tables.leaf_values[:, :-1].ravel()[is_reachable]
        self.depth = int(is_tested.sum(axis=0).max(initial=0))
        n_bytes = 8 * len(self.values) * self.depth * 2**self.depth
        if self.depth > MAX_PATH_FEATURES or n_bytes > MAX_TABLE_BYTES:
            raise ValueError("The model's trees are too deep to be explained exactly.")
        self.places = [
            (np.flatnonzero(tested), pos[tested])
            for tested, pos in zip(is_tested, bit_positions)
        ]
        self._failure_bits = [
            (failed << shift).astype(np.uint8)
            for failed, shift in zip(failed_by_feature, bit_positions)
        ]

    def failures(self, features: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield row slices with their bitmasks of failed features, one column per leaf."""
        codes = self._tables.encode(features)
        chunk_size = max(1, 4 * SLICE_WORDS // max(1, len(self.values)))
        for start in range(0, len(features), chunk_size):
            rows = slice(start, start + chunk_size)
            yield rows, sum(
                bits[feature_codes[rows]]
                for bits, feature_codes in zip(self._failure_bits, codes)
            )


def _count_failures(
    background_df: DataFrame, layout: FeatureLayout, paths: _LeafPaths
) -> np.ndarray:
    """Count background rows by leaf and failure mask. The result size depends only on the model."""
    shape = len(paths.values), 2**paths.depth

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(math.prod(shape), np.int64)
        offsets = np.arange(shape[0]) * shape[1]
        for batch in batches:
            for _, failure_masks in paths.failures(batch["packed"]):
                counts += np.bincount(
                    (offsets + failure_masks).ravel(), minlength=len(counts)
                )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    packed_df = background_df.select(layout.pack().alias("packed"))
    partial_counts_df = packed_df.mapInArrow(count_partition, "cell bigint, n bigint")
    cells, totals = partial_counts_df.groupBy("cell").sum("n").toArrow().columns
    counts = np.zeros(shape)
    counts.flat[cells.to_numpy()] = totals.to_numpy()
    return counts


def _compute_shapley_weights(depth: int) -> np.ndarray:
    """Return Shapley weights indexed by row failure mask, background failure mask and feature bit.

    A leaf is reached when every feature that the background row fails has been replaced, and none
    that the explained row fails has. If both rows fail the same feature, the leaf is unreachable.
    """
    weights = np.zeros((2**depth, 2**depth, depth))
    for row_mask, bg_mask, bit in np.ndindex(weights.shape):
        if not row_mask & bg_mask and (row_mask | bg_mask) >> bit & 1:
            n_row_failures = row_mask.bit_count()
            n_bg_failures = bg_mask.bit_count()
            weight = 1 / math.comb(n_row_failures + n_bg_failures, n_row_failures)
            weights[row_mask, bg_mask, bit] = (
                weight / n_bg_failures
                if bg_mask >> bit & 1
                else -weight / n_row_failures
            )
    return weights


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
