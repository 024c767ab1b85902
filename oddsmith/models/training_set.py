"""Stage training examples and compute the statistics needed to fit models on them."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.execution import choose_wave_aligned_task_count, run_concurrently
from oddsmith.models.blocks import MAX_PACKED_TASK_ROWS, BlockStore
from oddsmith.models.trees import TreeModel
from oddsmith.operators.features import FeatureLayout
from oddsmith.operators.joins import estimate_text_entry_bytes
from oddsmith.operators.labels import Classes
from oddsmith.operators.profile import compute_quantiles
from oddsmith.operators.reshape import cells
from oddsmith.storage import MaterializeFn, StagedTable, scratch_tables

N_BINS = 32

# Quantiles computed per bin; enough to detect low-cardinality features.
_POINTS_PER_BIN = 32

CategoryCounts = dict[str, dict[str, dict[int, int]]]


@dataclass(frozen=True)
class TrainingResources:
    """Resource settings for training. They do not affect which rows or values a model learns from.

    ``concurrent_fits`` and ``n_partitions`` (tasks per fit) default to values derived from the data
    and cluster size. A model embeds its categories and is sent to every task, so input whose
    categories exceed ``max_category_bytes`` is rejected. ``cache_node_ids`` makes MLlib cache each
    row's node ID instead of recomputing it at every level, which can speed up deep trees.
    """

    concurrent_fits: int | None = None
    n_partitions: int | None = None
    max_category_bytes: int = 128 * 2**20
    cache_node_ids: bool = False


def select_usable_examples(
    df: DataFrame,
    layout: FeatureLayout,
    classes: Classes,
    fold: Column | None = None,
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Select rows with a valid label and complete numeric features.

    The result has the ``carry`` columns, ``fold``, ``label`` and packed ``features``.
    """
    return df.where(classes.is_class() & layout.is_complete()).select(
        *carry,
        (F.lit(0) if fold is None else fold).alias("fold"),
        classes.label().alias("label"),
        layout.pack().alias("features"),
    )


class TrainingSet:
    """Training examples in shared storage, with per-fold statistics. Create one with ``staged``.

    ``edges`` holds each numeric feature's candidate thresholds. ``category_counts`` holds row
    counts keyed by text feature, category and fold.
    """

    def __init__(
        self,
        examples: DataFrame,
        layout: FeatureLayout,
        resources: TrainingResources,
        exit_stack: ExitStack,
    ) -> None:
        spark = examples.sparkSession
        keep = exit_stack.enter_context(scratch_tables(spark, "examples"))
        self.rows = keep(examples)
        self.layout = layout
        self.resources = resources
        stats_jobs = [
            lambda: _count_rows_per_fold(self.rows),
            lambda: _edges(self.rows, layout),
            lambda: _count_categories(
                self.rows, layout, resources.max_category_bytes, keep
            ),
        ]
        stats = run_concurrently(spark, lambda job: job(), stats_jobs)
        self.fold_sizes, self.edges, self.category_counts = stats
        self._cleanup, self._prepared = exit_stack, {}
        self._preparing = defaultdict(threading.Lock)

    @cached_property
    def fingerprint(self) -> str:
        """Content hash of the examples. First access scans them, so they must still be staged."""
        row_hash = F.xxhash64("fold", "label", "features", F.lit(repr(self.layout)))
        (hash_sum,) = self.rows.agg(F.sum(row_hash.cast("decimal(38,0)"))).first()
        return f"{int(hash_sum or 0) % 2**64:016x}"

    def inside(self, fold: int) -> DataFrame:
        """Return the held-out examples for a fold."""
        return self.rows.where(F.col("fold") == fold)

    def outside(self, fold: int | None) -> DataFrame:
        """Return the training examples for a fold, or all examples if ``fold`` is ``None``."""
        return self.rows if fold is None else self.rows.where(F.col("fold") != fold)

    def size(self, held_out: int | None = None) -> int:
        """Count the examples, excluding the held-out fold."""
        return sum(
            n_rows for fold, n_rows in self.fold_sizes.items() if fold != held_out
        )

    def categories(self, feature: str, held_out: int | None = None) -> dict[str, int]:
        """Return a text feature's category counts in code order, excluding the held-out fold."""
        counts = {
            value: sum(n_rows for fold, n_rows in per_fold.items() if fold != held_out)
            for value, per_fold in self.category_counts[feature].items()
        }
        ranked = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))
        return {value: n_rows for value, n_rows in ranked if n_rows}

    def prepared(
        self,
        cache_key: Hashable,
        prepare: Callable[[DataFrame], DataFrame],
        held_out: int | None,
        concurrent_fits: int,
    ) -> DataFrame:
        """Return a fold's training examples in a learner's input format, staged once for all fits.

        MLlib zips rows with their checkpointed residuals by position, so a recomputed partition
        must preserve row order. Reading from files guarantees this; a shuffle does not.
        """
        with self._preparing[cache_key, held_out]:
            if (cache_key, held_out) not in self._prepared:
                spark = self.rows.sparkSession
                n_rows = self.size(held_out)
                default_partitions = choose_wave_aligned_task_count(
                    spark, n_rows, concurrent_fits
                )
                n_partitions = self.resources.n_partitions or default_partitions
                table = StagedTable(prepare(self.outside(held_out)), n_partitions)
                self._prepared[cache_key, held_out] = self._cleanup.enter_context(table)
            return self._prepared[cache_key, held_out]

    def blocks(self, concurrent_fits: int = 1) -> BlockStore:
        """Return all examples as binned blocks, staged once for all fits and evaluations."""
        with self._preparing[BlockStore]:
            if BlockStore not in self._prepared:
                blocks = self.blocks_after(TreeModel({}), concurrent_fits)
                self._prepared[BlockStore] = self._cleanup.enter_context(blocks)
            return self._prepared[BlockStore]

    def blocks_after(
        self, initial_model: TreeModel, concurrent_fits: int = 1
    ) -> BlockStore:
        """Stage new blocks initialized with a model's margins. The caller must release them."""
        spark = self.rows.sparkSession
        layout = self.layout
        default_partitions = choose_wave_aligned_task_count(
            spark, self.size(), concurrent_fits, MAX_PACKED_TASK_ROWS
        )
        bins = self.edges | {name: list(self.categories(name)) for name in layout.text}
        n_partitions = self.resources.n_partitions or default_partitions
        return BlockStore(
            self.rows, layout, bins, self.fold_sizes, initial_model, n_partitions
        )


@contextmanager
def staged(
    examples: DataFrame,
    layout: FeatureLayout,
    resources: TrainingResources = TrainingResources(),
) -> Iterator[TrainingSet]:
    """Stage examples in shared storage for the duration of a ``with`` block, then release them.

    The upstream plan runs once regardless of how many models are fitted, and recovering from a lost
    executor only requires rereading the staged files.
    """
    with ExitStack() as exit_stack:
        yield TrainingSet(examples, layout, resources, exit_stack)


def _count_rows_per_fold(df: DataFrame) -> dict[int, int]:
    return dict(sorted(df.groupBy("fold").count().collect()))


def _edges(df: DataFrame, layout: FeatureLayout) -> dict[str, list[float]]:
    """Compute unsupervised bin edges: distinct values if cardinality is low, else quantiles."""
    if not layout.numeric:
        return {}
    n_steps = N_BINS * _POINTS_PER_BIN
    field_to_name = {layout.field(name): name for name in layout.numeric}
    probabilities = [step / n_steps for step in range(n_steps + 1)]
    quantiles_df = compute_quantiles(
        df.select("features.*"), list(field_to_name), probabilities
    )
    edges = {}
    for field, _, quantiles in quantiles_df.collect():
        quantiles = quantiles or [0.0]
        if len(set(quantiles)) > N_BINS:
            quantiles = quantiles[_POINTS_PER_BIN:-1:_POINTS_PER_BIN]
        edges[field_to_name[field]] = sorted(set(quantiles))
    return edges


def _count_categories(
    df: DataFrame, layout: FeatureLayout, max_bytes: int, keep: MaterializeFn
) -> CategoryCounts:
    """Count rows per category and fold, checking the result size before collecting it."""
    counts = {name: defaultdict(dict) for name in layout.text}
    if not counts:
        return counts
    field_to_name = {layout.field(name): name for name in layout.text}
    counts_df = keep(
        cells(
            df.select("fold", "features.*"),
            list(field_to_name),
            "field",
            "category",
            [F.col("fold")],
        )
        .where(F.col("category").isNotNull())
        .groupBy("field", "category", "fold")
        .count()
    )
    sizes = dict(
        counts_df.groupBy("field")
        .agg(F.sum(estimate_text_entry_bytes("category")))
        .collect()
    )
    if sum(sizes.values()) > max_bytes:
        largest = max(sizes, key=sizes.get)
        raise ValueError(
            f"The text values take {sum(sizes.values()):,} bytes, {sizes[largest]:,} of them in "
            f"column {field_to_name[largest]!r}. Exclude it, or raise max_category_bytes from {max_bytes:,}."
        )
    for field, category, fold, n_rows in zip(*counts_df.toArrow().to_pydict().values()):
        counts[field_to_name[field]][category][fold] = n_rows
    return counts
