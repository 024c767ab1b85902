"""Vectorized scoring: find the leaf of every tree for each row of an Arrow batch.

Thousands of nested CASE branches would exceed the JVM's compilation limits, so trees are converted
to lookup tables instead (following Lucchese et al., "QuickScorer", 2015). Each leaf is one bit. For
every range of a feature's values, a table holds a bitmask of the leaves that remain reachable.
After ANDing the masks of all features, the single bit left in each tree identifies the row's leaf.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from oddsmith.models.trees import TreeNode, TreeModel
from oddsmith.operators.features import FeatureLayout

MAX_TABLE_BYTES = 512 * 2**20

# Process rows in slices of about this many bitmask words, so that each slice fits in CPU cache.
SLICE_WORDS = 2**16


@dataclass(frozen=True)
class LeafTables:
    """Lookup tables for scoring rows packed by ``FeatureLayout.pack``.

    Per feature, ``cuts`` holds the sorted thresholds or categories used in splits, and ``allowed``
    holds a row of bitmask words for each range or category. A tree's leaves span one or more words,
    and ``tree_ends`` holds the index of each tree's last word. ``leaf_values`` has one row per
    word, with a trailing 0 that is selected when the leaf is in another word.
    """

    is_text: list[bool]
    cuts: list[np.ndarray | list[str]]
    allowed: list[np.ndarray]
    leaf_values: np.ndarray
    tree_ends: np.ndarray

    def encode(self, features: pa.StructArray) -> list[np.ndarray]:
        """Encode each feature's values as row indices into its lookup table."""
        return [
            (
                pc.index_in(values, pa.array(cuts, values.type))
                .fill_null(len(cuts))
                .to_numpy()
                if is_text
                else np.searchsorted(cuts, values.to_numpy(zero_copy_only=False))
            )
            for values, cuts, is_text in zip(
                features.flatten(), self.cuts, self.is_text
            )
        ]

    def is_complete(self, features: pa.StructArray) -> np.ndarray:
        """Return a mask of the rows whose numeric features are all non-null and finite."""
        complete = np.ones(len(features), dtype=bool)
        for values, is_text in zip(features.flatten(), self.is_text):
            if not is_text:
                complete &= np.isfinite(values.to_numpy(zero_copy_only=False))
        return complete

    def margins(self, codes: list[np.ndarray]) -> np.ndarray:
        """Return each row's margin, summed over all trees."""
        return np.concatenate(
            [np.empty(0), *(values.sum(axis=1) for _, values in self._stops(codes))]
        )

    def staged_margins(
        self, codes: list[np.ndarray]
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield row slices with their cumulative margins after each tree, one column per tree."""
        for rows, values in self._stops(codes):
            yield rows, values.cumsum(axis=1)[:, self.tree_ends]

    def _stops(self, codes: list[np.ndarray]) -> Iterator[tuple[slice, np.ndarray]]:
        n_words, width = self.leaf_values.shape
        offsets = np.arange(n_words) * width
        chunk_size = max(1, SLICE_WORDS // max(1, n_words))
        for start in range(0, len(codes[0]), chunk_size):
            rows = slice(start, start + chunk_size)
            leaf_masks = self.allowed[0].take(codes[0][rows], axis=0)
            for table, feature_codes in zip(self.allowed[1:], codes[1:]):
                leaf_masks &= table.take(feature_codes[rows], axis=0)
            # Subtracting 1 sets the bits below the leaf's bit, or all bits if the mask is 0.
            yield rows, self.leaf_values.take(
                offsets + np.bitwise_count(leaf_masks - 1)
            )


def build_leaf_tables(model: TreeModel, layout: FeatureLayout) -> LeafTables:
    """Build the lookup tables for scoring a model with the given feature layout."""
    trees = [_collect_leaves_and_splits(tree) for tree in model.trees.values()]
    max_leaves = max((len(leaves) for leaves, _ in trees), default=1)
    word_bits = next((size for size in (8, 16, 32) if max_leaves <= size), 64)
    word_type = np.dtype(f"uint{word_bits}").type
    full_mask = (1 << word_bits) - 1
    words = [
        leaves[i : i + word_bits]
        for leaves, _ in trees
        for i in range(0, len(leaves), word_bits)
    ]
    tree_ends = (
        np.cumsum([-(-len(leaves) // word_bits) for leaves, _ in trees], dtype=int) - 1
    )

    cut_indices = _index_cuts(
        [node for _, splits in trees for node, *_ in splits], layout
    )
    if (
        sum(len(cuts) + 1 for cuts in cut_indices.values()) * len(words) * word_bits
        > 8 * MAX_TABLE_BYTES
    ):
        raise ValueError("The model is too large to be sent to every task.")
    all_leaves_mask = np.array(
        [(1 << len(word)) - 1 for word in words], dtype=word_type
    )
    allowed = {
        name: np.tile(all_leaves_mask, (len(cuts) + 1, 1))
        for name, cuts in cut_indices.items()
    }
    for first_word, (_, splits) in zip([0, *(tree_ends + 1)], trees):
        for node, start, middle, end in splits:
            goes_left = _build_left_mask(
                node, cut_indices[node.feature], node.feature in layout.text
            )
            left_leaves = (1 << middle) - (1 << start)
            right_leaves = (1 << end) - (1 << middle)
            for word_idx in range(start // word_bits, (end - 1) // word_bits + 1):
                allowed[node.feature][:, first_word + word_idx] &= np.where(
                    goes_left,
                    word_type(~(right_leaves >> word_idx * word_bits) & full_mask),
                    word_type(~(left_leaves >> word_idx * word_bits) & full_mask),
                )

    padded_values = [word + [0.0] * (word_bits + 1 - len(word)) for word in words]
    return LeafTables(
        is_text=[name in layout.text for name in layout.names],
        cuts=[
            list(c) if n in layout.text else np.array(list(c))
            for n, c in cut_indices.items()
        ],
        allowed=list(allowed.values()),
        leaf_values=np.array(padded_values).reshape(len(words), word_bits + 1),
        tree_ends=tree_ends,
    )


def _collect_leaves_and_splits(
    tree: dict[int, TreeNode],
) -> tuple[list[float], list[tuple[TreeNode, int, int, int]]]:
    """Return leaf values from left to right, and each split with its subtrees' leaf index bounds."""
    leaves, splits = [], []

    def visit(node_id: int, parent_value: float) -> None:
        node = tree.get(node_id)
        if node is None or node.feature is None:
            leaves.append(parent_value if node is None else node.value)
            return
        start = len(leaves)
        visit(2 * node_id, node.value)
        middle = len(leaves)
        visit(2 * node_id + 1, node.value)
        splits.append((node, start, middle, len(leaves)))

    visit(1, 0.0)
    return leaves, splits


def _index_cuts(splits: list[TreeNode], layout: FeatureLayout) -> dict[str, dict]:
    """Map each feature's split thresholds or categories to their indices in ascending order."""
    cuts = {name: set() for name in layout.names}
    for node in splits:
        if node.feature not in cuts:
            raise ValueError(
                f"The model splits on {node.feature!r}, which the table lacks."
            )
        node_cuts = (
            (node.left_values or [])
            if node.feature in layout.text
            else [node.threshold]
        )
        cuts[node.feature].update(
            cut for cut in node_cuts if cut is not None and cut == cut
        )
    return {
        name: {cut: i for i, cut in enumerate(sorted(values))}
        for name, values in cuts.items()
    }


def _build_left_mask(node: TreeNode, cut_indices: dict, is_text: bool) -> np.ndarray:
    goes_left = np.zeros(len(cut_indices) + 1, dtype=bool)
    if is_text:
        goes_left[
            [
                cut_indices[value]
                for value in node.left_values or []
                if value is not None
            ]
        ] = True
    else:
        goes_left[: cut_indices.get(node.threshold, -1) + 1] = True
    return goes_left


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
