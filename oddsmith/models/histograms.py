"""Executor-side tree training: aggregate residuals by node and bin over blocks of rows.

Features with few bins are bundled, so that one 16-bit code and one update per row cover several
features. Each histogram cell is a complex number whose real part is the sum of residuals and whose
imaginary part is the row count.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from oddsmith.models.leaf_tables import LeafTables

BLOCKS_SCHEMA = "side int, block binary"

# Sized so that a block's working arrays and a bundle's histograms for one level fit in CPU cache.
BLOCK_ROWS = 50_000
MAX_BUNDLE_CELLS = 4_096

# Buffer this many rows (or bytes, for wide rows) before grouping them into blocks.
BATCH_ROWS = 500_000
BATCH_BYTES = 128 * 2**20

# Each node takes one bit of a 64-bit mask.
MAX_NODES = 64


@dataclass(frozen=True)
class FeatureBundles:
    """The bin count of each feature, and the indices of the features in each bundle.

    A block is a tuple ``(side, sign, codes, log_odds)``. Its rows share one data split (``side``,
    such as a fold) and one label (``sign``, -1 or 1). It holds an array of codes per bundle and,
    for each model that tracks its rows, the log odds of their label. A set of nodes is passed as
    ``node_masks``: per feature and bin, a bitmask of the nodes that a row in that bin can reach.
    """

    sizes: Sequence[int]
    members: Sequence[Sequence[int]]

    @classmethod
    def of(cls, sizes: Sequence[int]) -> FeatureBundles:
        """Bundle features by first-fit decreasing bin packing on their bin counts."""
        members = []
        for feature_idx in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            for bundle in members:
                if (
                    sizes[feature_idx] * math.prod(sizes[i] for i in bundle)
                    <= MAX_BUNDLE_CELLS
                ):
                    bundle.append(feature_idx)
                    break
            else:
                members.append([feature_idx])
        return cls(sizes, members)

    def pack(
        self,
        cuts: Sequence[Sequence],
        init_model: LeafTables | None,
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Bin rows of ``features``, ``label`` and ``side``, and serialize them into blocks.

        Each block has one array of initial log odds shared by all models, or ``None`` for zeros.
        """
        for table in _coalesce_batches(batches):
            labels = table["label"].to_numpy()
            sides = table["side"].to_numpy()
            bins = list(map(_assign_bins, table["features"].flatten(), cuts))
            if init_model:
                chunks = table["features"].chunks
                margins = np.concatenate(
                    [init_model.margins(init_model.encode(chunk)) for chunk in chunks]
                )
            codes = []
            for bundle in self.members:
                shape = self._shape(bundle)
                joint_codes = np.ravel_multi_index([bins[i] for i in bundle], shape)
                codes.append(
                    joint_codes.astype(np.min_scalar_type(math.prod(shape) - 1))
                )
            group_keys = 2 * sides + (labels == 1)
            for group_key in np.unique(group_keys).tolist():
                group_rows = np.flatnonzero(group_keys == group_key)
                sign = group_key % 2 * 2 - 1
                for rows in np.array_split(
                    group_rows, math.ceil(len(group_rows) / BLOCK_ROWS)
                ):
                    log_odds = 2 * sign * margins[rows] if init_model else None
                    block = pickle.dumps(
                        (group_key // 2, sign, [c[rows] for c in codes], log_odds)
                    )
                    side = pa.array([group_key // 2], pa.int32())
                    yield pa.record_batch({"side": side, "block": [block]})

    def by_code(self, tables: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Combine per-feature bitmasks indexed by bin into per-bundle bitmasks indexed by code."""

        def outer_and(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (left[:, None] & right).reshape(
                len(left) * len(right), *left.shape[1:]
            )

        return [
            reduce(outer_and, [tables[i] for i in bundle]) for bundle in self.members
        ]

    def sums(
        self,
        blocks: Iterable[tuple],
        requests: Sequence[tuple[int, int, Sequence[np.ndarray], int]],
    ) -> np.ndarray:
        """Compute the concatenated feature histograms for each model and node in a single pass.

        Each request is a tuple of model index, held-out side, node masks and node count.
        """
        n_cells = [math.prod(self._shape(bundle)) for bundle in self.members]
        tables_by_model = [
            self._tables(node_masks, n_nodes) for *_, node_masks, n_nodes in requests
        ]
        hists_by_model = [
            [np.zeros(n_nodes * n, complex) for n in n_cells]
            for *_, n_nodes in requests
        ]
        buffer = np.full(BLOCK_ROWS, 1j)
        for side, sign, codes, log_odds in blocks:
            codes, counts = [c.astype(np.intp) for c in codes], None
            for (model_idx, held_out, _, n_nodes), tables, hists in zip(
                requests, tables_by_model, hists_by_model
            ):
                if side == held_out:
                    continue
                cell_indices = codes
                row_log_odds = log_odds[model_idx]
                if tables:
                    row_masks = _words(tables, codes)
                    rows = np.flatnonzero(row_masks != 0)
                    cell_indices = [_take_clipped(c, rows) for c in codes]
                    row_log_odds = _take_clipped(row_log_odds, rows)
                    if n_nodes > 1:
                        node_indices = np.bitwise_count(
                            _take_clipped(row_masks, rows) - 1
                        ).astype(np.intp)
                        for indices, n in zip(cell_indices, n_cells):
                            indices += node_indices * n
                with np.errstate(over="ignore"):
                    residuals = 4 * sign / (1 + np.exp(row_log_odds))
                if tables or len(residuals) < max(n_cells):
                    updates = buffer[: len(residuals)]
                    updates.real = residuals
                    for hist, indices in zip(hists, cell_indices):
                        np.add.at(hist, indices, updates)
                    continue
                # A root node covers the whole block, so compute row counts once for all models.
                counts = counts or [
                    np.bincount(c, None, n) for c, n in zip(codes, n_cells)
                ]
                for hist, indices, n_rows in zip(hists, cell_indices, counts):
                    hist.real += np.bincount(indices, residuals, len(hist))
                    hist.imag += n_rows
        return np.vstack(
            [
                self._by_feature(hists, request[-1])
                for request, hists in zip(requests, hists_by_model)
            ]
        )

    def advanced(
        self,
        blocks: Iterable[tuple],
        trees: Sequence[Sequence[tuple[Sequence[np.ndarray], list[float]]]],
    ) -> Iterator[tuple]:
        """Add a tree to each model's log odds. Leaves are given as ``(node_masks, values)`` groups."""
        leaf_groups = [
            [
                (self._tables(node_masks, len(values)), np.array([*values, 0.0]))
                for node_masks, values in tree
            ]
            for tree in trees
        ]
        for side, sign, codes, log_odds in blocks:
            indices = [c.astype(np.intp) for c in codes]
            log_odds = dict(log_odds)
            for model_idx in log_odds:
                for tables, values in leaf_groups[model_idx]:
                    # Subtracting 1 sets the bits below the leaf's bit, or all bits if the mask is 0.
                    leaf_idx = (
                        np.bitwise_count(_words(tables, indices) - 1) if tables else 0
                    )
                    log_odds[model_idx] = log_odds[model_idx] + _take_clipped(
                        2 * sign * values, leaf_idx
                    )
            yield side, sign, codes, log_odds

    def _by_feature(
        self, bundle_hists: Sequence[np.ndarray], n_nodes: int
    ) -> np.ndarray:
        feature_hists = {}
        for bundle, hist in zip(self.members, bundle_hists):
            for feature_idx in bundle:
                hist = hist.reshape(n_nodes, self.sizes[feature_idx], -1)
                feature_hists[feature_idx], hist = hist.sum(axis=2), hist.sum(axis=1)
        return np.hstack([feature_hists[i] for i in range(len(self.sizes))])

    def _shape(self, bundle: Sequence[int]) -> list[int]:
        return [self.sizes[i] for i in bundle]

    def _tables(
        self, node_masks: Sequence[np.ndarray], n_nodes: int
    ) -> dict[int, np.ndarray]:
        """Return a code-to-bitmask lookup table for each bundle that excludes at least one node."""
        tables = self.by_code(node_masks)
        all_nodes_mask = (1 << n_nodes) - 1
        return {
            i: table
            for i, table in enumerate(tables)
            if (table != all_nodes_mask).any()
        }


def accumulate_losses(
    blocks: Iterable[tuple], held_out: Sequence[int], totals: np.ndarray
) -> Iterator[tuple]:
    """Yield blocks unchanged, adding their log loss to each model's train or holdout ``totals``."""
    for block in blocks:
        side, _, _, log_odds_by_model = block
        for model_idx, log_odds in log_odds_by_model.items():
            loss = ((-log_odds).clip(0) + np.log1p(np.exp(-np.abs(log_odds)))).sum()
            totals[model_idx, int(side == held_out[model_idx])] += complex(
                loss, len(log_odds)
            )
        yield block


def _take_clipped(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at the given indices, using clipping as it is faster than bounds checking."""
    return values.take(indices, mode="clip")


def _words(tables: dict[int, np.ndarray], codes: Sequence[np.ndarray]) -> np.ndarray:
    return reduce(
        np.bitwise_and, (_take_clipped(table, codes[i]) for i, table in tables.items())
    )


def _assign_bins(values: pa.ChunkedArray, cuts: Sequence) -> np.ndarray:
    if pa.types.is_floating(values.type):
        bins = np.searchsorted(cuts, values.to_numpy())
    else:
        bins = (
            pc.index_in(values, pa.array(cuts, values.type))
            .fill_null(len(cuts))
            .to_numpy()
        )
    return bins.astype(np.min_scalar_type(len(cuts)))


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        buffered.append(batch)
        n_rows = n_rows + batch.num_rows
        n_bytes = n_bytes + batch.nbytes
        if n_rows >= BATCH_ROWS or n_bytes >= BATCH_BYTES:
            yield pa.Table.from_batches(buffered)
            buffered, n_rows, n_bytes = [], 0, 0
    if n_rows:
        yield pa.Table.from_batches(buffered)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
