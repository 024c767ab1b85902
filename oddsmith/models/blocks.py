"""Store large training sets as compact blocks of binned features for training and evaluation.

Rows are binned and packed map-side. Only the blocks, about ten bytes per row, are shuffled and
persisted, and the source examples are not scanned again.
"""

from __future__ import annotations

import pickle
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.models.histograms import BLOCKS_SCHEMA, FeatureBundles
from oddsmith.models.leaf_tables import LeafTables, build_leaf_tables
from oddsmith.models.trees import TreeModel
from oddsmith.operators.features import FeatureLayout
from oddsmith.storage import StagedTable

# Packed rows are small, so the per-task row limit is higher than for unpacked rows.
MAX_PACKED_TASK_ROWS = 2_500_000


class BlockStore:
    """Context manager that stages examples in shared storage as ``FeatureBundles`` blocks.

    ``cuts`` holds each feature's bin edges or categories; rows are binned as in ``bin_examples``.
    Initial margins come from the ``start`` model.
    """

    def __init__(
        self,
        examples: DataFrame,
        layout: FeatureLayout,
        cuts: Mapping[str, Sequence],
        folds: Collection[int | None],
        start: TreeModel,
        n_partitions: int,
    ) -> None:
        self.spark = examples.sparkSession
        self.layout = layout
        self.cuts = cuts
        self.bundles = FeatureBundles.of([len(cuts[name]) + 1 for name in layout.names])
        self._sides = {
            fold: split_id
            for split_id, fold in enumerate(sorted(set(folds) - {None}), 1)
        }
        fold_cases = [
            F.when(F.col("fold") == fold, split_id)
            for fold, split_id in self._sides.items()
        ]
        rows = examples.select(
            "features", "label", F.coalesce(*fold_cases, F.lit(0)).alias("side")
        )
        pack = partial(
            self.bundles.pack,
            [cuts[name] for name in layout.names],
            build_leaf_tables(start, layout) if start.trees else None,
        )
        self._table = StagedTable(rows.mapInArrow(pack, BLOCKS_SCHEMA), n_partitions)

    def __enter__(self) -> BlockStore:
        return self

    def __exit__(self, *_) -> None:
        self._table.release()

    def side(self, fold: int | None) -> int:
        """Return a fold's split id (``side``). No rows match the id of ``None`` or empty folds."""
        return self._sides.get(fold, -1)

    def read(self, fold: int | None = None, inside: bool = False) -> RDD:
        """Read blocks outside or inside a fold. Log odds are ``None`` if ``start`` has no trees."""
        selected = self._table.rows.where((F.col("side") == self.side(fold)) == inside)
        return selected.rdd.map(lambda row: pickle.loads(row.block))

    def tables(self, model: TreeModel) -> LeafTables:
        """Build leaf tables to score a block's bundle codes with a model trained on these bins."""
        tables = build_leaf_tables(model, self.layout)
        allowed = []
        for name, model_cuts, table in zip(
            self.layout.names, tables.cuts, tables.allowed
        ):
            if name in self.layout.text:
                category_index = {value: i for i, value in enumerate(model_cuts)}
                row_indices = [
                    category_index.get(value, len(model_cuts))
                    for value in [*self.cuts[name], None]
                ]
            else:
                row_indices = np.searchsorted(model_cuts, [*self.cuts[name], np.inf])
            allowed.append(table[row_indices])
        return replace(tables, allowed=self.bundles.by_code(allowed))
