"""Feature importance and evaluation metrics for fitted models."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsmith.execution import (
    choose_block_count,
    create_local_dataframe,
    choose_task_count,
)
from oddsmith.functions.scores import log_loss
from oddsmith.models.boosting import SEED
from oddsmith.models.leaf_tables import build_leaf_tables
from oddsmith.models.scoring import score_with_models
from oddsmith.models.trees import TreeModel
from oddsmith.operators.features import FeatureLayout
from oddsmith.operators.metrics import compute_auc, fetch_areas
from oddsmith.storage import StagedTable


def split_importance(
    spark: SparkSession, model: TreeModel, layout: FeatureLayout, step_size: float
) -> DataFrame:
    """Rank features by their share of the total split gain (reduction in squared error).

    The model's nodes must have ``n_rows`` set, as they do after fitting. Importances sum to 1
    unless the model has no splits.
    """
    gains, n_splits = Counter(), Counter()
    for tree_idx, tree in enumerate(model.trees.values()):
        weight = step_size if tree_idx else 1.0
        for node_no, node in tree.items():
            if node.feature is not None:
                left = tree[2 * node_no]
                right = tree[2 * node_no + 1]
                diff = (left.value - right.value) / weight
                gains[node.feature] += (
                    diff * diff * left.n_rows * right.n_rows / node.n_rows
                )
                n_splits[node.feature] += 1
    total_gain = sum(gains.values()) or 1.0
    ranked = sorted(layout.names, key=lambda name: -gains[name])
    return create_local_dataframe(
        spark,
        [
            (i, name, gains[name] / total_gain, n_splits[name])
            for i, name in enumerate(ranked, 1)
        ],
        "place int, feature string, importance double, n_splits bigint",
    )


def with_donor_features(
    examples_df: DataFrame, key_col: str, seed: int = SEED
) -> DataFrame:
    """Add a ``donor`` column containing a random permutation of ``features``.

    Rows are hashed into task-sized buckets, and each takes the features of the next row in its
    bucket, wrapping around at the end. Each row is a donor exactly once, every other row is equally
    likely to be its donor, and only one shuffle is needed. The permutation is derived from a hash
    of the unique ``key_col``, so it is deterministic across task retries.
    """
    n_buckets = choose_block_count(examples_df.sparkSession, examples_df.count())
    bucket_id = F.pmod(F.xxhash64(F.lit(seed), key_col), F.lit(n_buckets)).cast("int")
    window = Window.partitionBy("_ring").orderBy(
        F.xxhash64(F.lit(seed + 1), key_col), key_col
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    next_features = F.coalesce(
        F.lead("features").over(window), F.first("features").over(running_window)
    )
    bucketed_df = examples_df.withColumn("_ring", bucket_id).repartitionById(
        n_buckets, "_ring"
    )
    return bucketed_df.withColumn("donor", next_features).drop("_ring")


def permutation_importance(
    examples_df: DataFrame,
    key_col: str,
    model: TreeModel,
    layout: FeatureLayout,
    seed: int = SEED,
) -> DataFrame:
    """Compute the ROC AUC before and after permuting each feature's values.

    All features are evaluated in one pass. Both AUCs are null unless both classes are present. The
    task count scales with the number of scores, so task size stays bounded as the table grows.
    """
    spark = examples_df.sparkSession
    tables = build_leaf_tables(model, layout)

    @F.arrow_udf("array<double>")
    def score_permutations(features: pa.Array, donors: pa.Array) -> pa.Array:
        base_codes = tables.encode(features)
        donor_codes = tables.encode(donors)
        variants = [
            base_codes[:slot] + [donor_codes[slot]] + base_codes[slot + 1 :]
            for slot in range(len(base_codes))
        ]
        margins = np.column_stack(
            [tables.margins(codes) for codes in [*variants, base_codes]]
        )
        offsets = np.arange(len(features) + 1) * margins.shape[1]
        return pa.ListArray.from_arrays(offsets, margins.ravel())

    margins_df = with_donor_features(examples_df, key_col, seed).select(
        "label", score_permutations("features", "donor").alias("margins")
    )
    n_tasks = choose_task_count(spark, examples_df.count() * (len(layout.names) + 1))
    with StagedTable(margins_df, n_tasks) as staged_df:
        # The staged table is read in a separate session, so the caller's config is unaffected.
        conf = staged_df.sparkSession.conf
        partitions_key = "spark.sql.shuffle.partitions"
        conf.set(partitions_key, max(n_tasks, int(conf.get(partitions_key))))
        scored_df = staged_df.select(
            "label", F.posexplode("margins").alias("slot", "score")
        )
        auc_rows = fetch_areas(scored_df, ["slot"])
    auc_by_slot = {
        row.slot: row.roc_area for row in auc_rows if row.n_positive and row.n_negative
    }
    baseline_auc = auc_by_slot.get(len(layout.names))
    return create_local_dataframe(
        spark,
        [
            (name, baseline_auc, auc_by_slot.get(slot))
            for slot, name in enumerate(layout.names)
        ],
        "feature string, base_roc double, shuffled_roc double",
    )


def evaluate_by_group(
    examples_df: DataFrame,
    group_col: str,
    models: Mapping[str, TreeModel],
    layout: FeatureLayout,
) -> DataFrame:
    """Compute ``n_cases``, ``n_positive``, ``roc_area`` and ``log_loss`` per model and group."""
    scored_df = score_with_models(
        examples_df, models, layout, [group_col, "label"], F.col("features")
    )
    score = F.col("score")
    positive_loss = log_loss(score, F.lit(1))
    negative_loss = log_loss(score, F.lit(0))
    weighted_loss = (
        F.col("positives") * positive_loss + F.col("negatives") * negative_loss
    )
    metrics_df = compute_auc(
        scored_df.withColumnRenamed("margin", "score"),
        ["model_name", group_col],
        also=[F.sum(weighted_loss).alias("loss")],
    )
    n_cases = F.col("n_positive") + F.col("n_negative")
    return metrics_df.select(
        "model_name",
        group_col,
        n_cases.alias("n_cases"),
        "n_positive",
        "roc_area",
        (F.col("loss") / n_cases).alias("log_loss"),
    )
