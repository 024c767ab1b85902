"""Gradient boosting over cached blocks of bins and margins, with one Spark job per tree level.

MLlib keeps several objects per row and re-bins and re-caches all rows for every tree. Here each row
is binned once and takes about twenty bytes. Tasks aggregate residuals by node and bin, and only the
resulting histograms are sent to the driver, which selects splits using MLlib's rules. Only the
smaller of two siblings is aggregated; the other's histogram is derived by subtracting from the
parent's.

Multiple models, such as those of a cross-validation, can be trained jointly. They share the bins
and every job, and each model adds eight bytes per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import batched
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel

from oddsmith.models.blocks import BlockStore
from oddsmith.models.histograms import MAX_NODES, accumulate_losses
from oddsmith.models.trees import TreeNode
from oddsmith.operators.features import FeatureLayout
from oddsmith.storage import resolve_hadoop_path, get_shared_root

# Maximum histogram cells returned per task, unless one node per model already needs more. If the
# total across tasks exceeds this limit, the histograms are merged on the executors first.
MAX_CELLS = 2**21

# Differences in mean residual below this tolerance are treated as rounding error.
_MIN_GAP = 1e-10


@dataclass(frozen=True)
class _NodeRegion:
    """A node's number, its allowed bins for each feature on its path, and its histogram total."""

    node_no: int
    allowed: dict[int, np.ndarray]
    total: complex


@dataclass(frozen=True)
class ModelSpec:
    """The held-out fold and category encoding of one jointly trained model."""

    held_out: int | None
    categories: Mapping[str, Sequence[str]]


class Booster:
    """Context manager that fits least-squares trees to the residuals of the logistic loss.

    Each model maps the shared category codes in ``blocks`` to its own encoding. Margins for
    held-out rows are tracked only if ``with_losses`` is set.

    Margins are stored with their rows, so a lost partition can be recomputed from the last
    checkpoint regardless of order. A checkpoint is written every ``checkpoint_interval`` trees and
    replaces the previous one.
    """

    def __init__(
        self,
        blocks: BlockStore,
        model_specs: Sequence[ModelSpec],
        checkpoint_interval: int,
        with_losses: bool = False,
    ) -> None:
        self._spark = blocks.spark
        self._bundles = blocks.bundles
        layout = blocks.layout
        self._n_cells = sum(self._bundles.sizes)
        self._splitters = [
            _SplitFinder(layout, blocks.cuts, spec.categories) for spec in model_specs
        ]
        self._interval = checkpoint_interval
        self._n_trees = 0
        self._with_losses = with_losses
        self._cached = []
        self._checkpoint = ExitStack()
        self._roots = None
        get_shared_root(self._spark)
        held_out = self._held_out = [blocks.side(spec.held_out) for spec in model_specs]

        def init_model_odds(block: tuple) -> tuple:
            block_fold, sign, codes, odds = block
            odds = np.zeros(len(codes[0])) if odds is None else odds
            model_ids = [
                i
                for i, fold in enumerate(held_out)
                if with_losses or fold != block_fold
            ]
            return block_fold, sign, codes, dict.fromkeys(model_ids, odds)

        self._cache(blocks.read().map(init_model_odds))
        self._n_parts = self._cached[-1].getNumPartitions()

    def __enter__(self) -> Booster:
        return self

    def __exit__(self, *_) -> None:
        with self._checkpoint:
            while self._cached:
                self._cached.pop().unpersist()

    def grow(
        self, max_depth: int, weights: Sequence[float]
    ) -> list[dict[int, TreeNode]]:
        """Fit each model's next tree on its training rows and add it to the margins."""
        if self._roots is None:
            self._scan()
        trees = [
            _GrowingTree(splitter, max_depth, weight, root)
            for splitter, weight, root in zip(
                self._splitters, weights, self._roots, strict=True
            )
        ]
        batch_size = min(MAX_NODES, max(1, MAX_CELLS // (self._n_cells * len(trees))))
        while batch := {
            i: tree.take(batch_size) for i, tree in enumerate(trees) if tree.waiting
        }:
            histograms = iter(
                self._sums({i: [pair[0] for pair in batch[i]] for i in batch})
            )
            for i, sibling_pairs in batch.items():
                for pair in sibling_pairs:
                    trees[i].settle_both(*pair, next(histograms))
        self._advance(trees)
        return [tree.nodes for tree in trees]

    def losses(self) -> list[tuple[float | None, float | None]]:
        """Return each model's mean training and held-out log loss, or ``None`` for an empty set."""
        return [
            tuple(
                float(total.real / total.imag) if total.imag else None
                for total in totals
            )
            for totals in self._scan()
        ]

    def _scan(self) -> np.ndarray:
        """Materialize the latest margins and compute the next root histograms in the same job."""
        bundles = self._bundles
        held_out = self._held_out
        with_losses = self._with_losses
        requests = self._wanted(
            {i: [_NodeRegion(1, {}, 0j)] for i in range(len(held_out))}
        )

        def compute_root_stats(blocks: Iterable[tuple]) -> np.ndarray:
            losses = np.zeros((len(held_out), 2), complex)
            blocks = (
                accumulate_losses(blocks, held_out, losses) if with_losses else blocks
            )
            return np.hstack([bundles.sums(blocks, requests), losses])

        self._roots, losses = np.hsplit(
            self._total(compute_root_stats, len(requests)), [-2]
        )
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
            if path := self._cached[-1].getCheckpointFile():
                file_system, hadoop_path = resolve_hadoop_path(self._spark, path)
                self._checkpoint.close()
                self._checkpoint.callback(file_system.delete, hadoop_path, True)
        return losses

    def _wanted(
        self, regions_by_model: Mapping[int, Sequence[_NodeRegion]]
    ) -> list[tuple]:
        return [
            (i, self._held_out[i], self._splitters[i].reach(regions), len(regions))
            for i, regions in regions_by_model.items()
        ]

    def _sums(
        self, regions_by_model: Mapping[int, Sequence[_NodeRegion]]
    ) -> np.ndarray:
        bundles = self._bundles
        requests = self._wanted(regions_by_model)
        n_nodes = sum(map(len, regions_by_model.values()))
        return self._total(lambda blocks: bundles.sums(blocks, requests), n_nodes)

    def _total(
        self, agg_fn: Callable[[Iterable[tuple]], np.ndarray], n_nodes: int
    ) -> np.ndarray:
        partial_sums = self._cached[-1].mapPartitions(lambda blocks: [agg_fn(blocks)])
        if self._n_parts * n_nodes * self._n_cells > MAX_CELLS:
            return partial_sums.treeReduce(add, depth=3)
        return sum(partial_sums.collect())

    def _advance(self, trees: Sequence[_GrowingTree]) -> None:
        bundles = self._bundles
        groups = [tree.leaf_groups() for tree in trees]
        self._cache(
            self._cached[-1].mapPartitions(
                lambda blocks: bundles.advanced(blocks, groups)
            )
        )
        self._roots, self._n_trees = None, self._n_trees + 1
        if self._n_trees % self._interval == 0:
            self._cached[-1].checkpoint()

    def _cache(self, blocks: RDD) -> None:
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))


class _GrowingTree:
    """A tree under construction.

    ``waiting`` holds the pending sibling pairs, smaller first, with their parent's histogram.
    """

    def __init__(
        self, splitter: _SplitFinder, max_depth: int, weight: float, root: np.ndarray
    ) -> None:
        self._splitter = splitter
        self._max_depth = max_depth
        self._weight = weight
        self.nodes = {}
        self.waiting = []
        self._leaves = []
        hist = splitter.own(root)
        self._settle(_NodeRegion(1, {}, hist[: splitter.sizes[0]].sum()), hist)

    def take(self, n_pairs: int) -> list[tuple[_NodeRegion, _NodeRegion, np.ndarray]]:
        """Pop pending sibling pairs. LIFO order bounds driver memory use for deep trees."""
        pairs, self.waiting[-n_pairs:] = self.waiting[-n_pairs:], []
        return pairs

    def settle_both(
        self,
        smaller: _NodeRegion,
        larger: _NodeRegion,
        parent_hist: np.ndarray,
        shared_hist: np.ndarray,
    ) -> None:
        smaller_hist = self._splitter.own(shared_hist)
        self._settle(smaller, smaller_hist)
        self._settle(larger, parent_hist - smaller_hist)

    def leaf_groups(self) -> list[tuple[list[np.ndarray], list[float]]]:
        return [
            (
                self._splitter.reach(group),
                [self.nodes[leaf.node_no].value for leaf in group],
            )
            for group in batched(self._leaves, MAX_NODES)
        ]

    def _settle(self, region: _NodeRegion, hist: np.ndarray | None) -> None:
        value = float(self._weight * region.total.real / region.total.imag)
        can_split = region.node_no.bit_length() <= self._max_depth
        split = self._splitter.best_split(hist, region.total) if can_split else None
        rule = self._splitter.rule(*split[:2]) if split else (None, None, None)
        self.nodes[region.node_no] = TreeNode(*rule, value, round(region.total.imag))
        if not split:
            self._leaves.append(region)
        elif region.node_no.bit_length() == self._max_depth:
            for child in _make_child_regions(region, *split):
                self._settle(child, None)
        else:
            children_by_size = sorted(
                _make_child_regions(region, *split), key=lambda r: r.total.imag
            )
            self.waiting.append((*children_by_size, hist))


class _SplitFinder:
    """Finds splits using one model's category encoding, treating unseen categories as null."""

    def __init__(
        self,
        layout: FeatureLayout,
        shared_cuts: Mapping[str, Sequence],
        categories: Mapping[str, Sequence[str]],
    ) -> None:
        self._layout = layout
        self._cuts = {**shared_cuts, **categories}
        self.sizes = [len(self._cuts[name]) + 1 for name in layout.names]
        self._starts = np.cumsum([0, *self.sizes])
        self._own_bins, cells, offset = [], [], 0
        for name, size in zip(layout.names, self.sizes):
            bin_by_cut = {cut: i for i, cut in enumerate(shared_cuts[name])}
            shared_bins = np.array(
                [*map(bin_by_cut.get, self._cuts[name]), len(bin_by_cut)]
            )
            model_bins = np.full(len(bin_by_cut) + 1, size - 1)
            model_bins[shared_bins] = np.arange(size)
            self._own_bins.append(model_bins)
            cells.append(offset + shared_bins)
            offset += len(model_bins)
        self._cells = np.concatenate(cells)

    def own(self, shared_hist: np.ndarray) -> np.ndarray:
        """Map a histogram from the shared bins to this model's bins."""
        return shared_hist[self._cells]

    def reach(self, regions: Sequence[_NodeRegion]) -> list[np.ndarray]:
        """Return, per feature and shared bin, a bitmask of the regions that allow the bin."""
        full_mask = (1 << len(regions)) - 1
        mask_type = np.min_scalar_type(full_mask).type
        masks = [np.full(size, full_mask, mask_type) for size in self.sizes]
        for bit, region in enumerate(regions):
            for slot, allowed in region.allowed.items():
                masks[slot][~allowed] ^= mask_type(1 << bit)
        return [mask[model_bins] for mask, model_bins in zip(masks, self._own_bins)]

    def best_split(
        self, hist: np.ndarray, total: complex
    ) -> tuple[int, np.ndarray, complex] | None:
        """Return the slot, left-bin mask and left total of the best split, or ``None``.

        The best split gives the largest reduction in squared error; ties go to the first. Numeric
        bins are ordered by value and categorical bins by mean residual.
        """
        hist = np.where(hist.imag > 0, hist, 0)
        sort_orders = {}
        cumulative_sums = []
        for slot, name in enumerate(self._layout.names):
            feature_hist = hist[self._starts[slot] : self._starts[slot + 1]]
            if name in self._layout.text:
                means = np.full(len(feature_hist), np.inf)
                np.divide(
                    feature_hist.real,
                    feature_hist.imag,
                    out=means,
                    where=feature_hist.imag > 0,
                )
                sort_orders[slot] = means.argsort(kind="stable")
                feature_hist = feature_hist[sort_orders[slot]]
            cumulative_sums.append(feature_hist.cumsum())
        left = np.concatenate(cumulative_sums)
        right = total - left
        diffs = left.real / np.maximum(left.imag, 1) - right.real / np.maximum(
            right.imag, 1
        )
        gains = np.where(
            np.abs(diffs) > _MIN_GAP, diffs * diffs * left.imag * right.imag, 0
        )
        best = gains.argmax()
        if not gains[best]:
            return None
        slot = int(np.searchsorted(self._starts, best, side="right")) - 1
        goes_left = np.arange(self.sizes[slot]) <= best - self._starts[slot]
        if slot in sort_orders:
            goes_left = goes_left[sort_orders[slot].argsort()]
        # Stored models route nulls and unseen categories right, so swap the sides if needed.
        return (
            (slot, ~goes_left, right[best])
            if goes_left[-1]
            else (slot, goes_left, left[best])
        )

    def rule(
        self, slot: int, goes_left: np.ndarray
    ) -> tuple[str, float | None, list | None]:
        name = self._layout.names[slot]
        cuts = self._cuts[name]
        codes = np.flatnonzero(goes_left)
        if name in self._layout.text:
            return name, None, sorted(cuts[code] for code in codes)
        return name, cuts[codes[-1]], None


def _make_child_regions(
    parent: _NodeRegion, slot: int, goes_left: np.ndarray, left_total: complex
) -> list[_NodeRegion]:
    parent_bins = parent.allowed.get(slot, True)
    return [
        _NodeRegion(
            2 * parent.node_no + side,
            parent.allowed | {slot: parent_bins & bins},
            total,
        )
        for side, (bins, total) in enumerate(
            [(goes_left, left_total), (~goes_left, parent.total - left_total)]
        )
    ]
