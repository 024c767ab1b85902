"""Boosted-tree models and the node table used to persist them.

Traversal starts at each tree's root, node 1. From node n, a row goes to the left child, 2n, if its
numeric value is at most the threshold or its category is in the left values. Otherwise, including
for null or unseen categories, it goes to the right child, 2n+1. Traversal stops at a node with no
feature, or when the child is missing. The model's margin is the sum of the terminal nodes' values.

Splits reference features and categories by name rather than by slot and code, so a stored model
needs no encoding dictionary.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import astuple, dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import create_local_dataframe
from oddsmith.storage import store

NODES_SCHEMA = (
    "tree_no int, node_no int, feature string, threshold double, left_values array<string>, "
    "node_value double, n_rows bigint"
)

# Models are sent to every task. Their size depends on the hyperparameters, not the data volume.
MAX_STORED_NODES = 2_000_000


@dataclass(frozen=True, slots=True)
class TreeNode:
    """A split or leaf node. ``value`` is already scaled by the tree's weight."""

    feature: str | None
    threshold: float | None
    left_values: list[str] | None
    value: float
    n_rows: int | None = None


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble, with nodes keyed by tree number (ascending) and then by node number."""

    trees: dict[int, dict[int, TreeNode]]

    def first(self, n_trees: int) -> TreeModel:
        """Return the model truncated to its first ``n_trees`` boosting rounds."""
        return TreeModel(dict(islice(self.trees.items(), n_trees)))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame with one row per node."""
        rows = [
            (tree_no, node_no, *astuple(node))
            for tree_no, tree in self.trees.items()
            for node_no, node in sorted(tree.items())
        ]
        return create_local_dataframe(spark, rows, NODES_SCHEMA)


def save_model(
    spark: SparkSession, model: TreeModel, name: str, path: str
) -> DataFrame:
    """Write a named model to a new node table and return the table read back from storage."""
    nodes = model.to_frame(spark).select(F.lit(name).alias("model_name"), "*")
    return store(nodes.coalesce(1), path)


def load_models(nodes: DataFrame) -> dict[str, TreeModel]:
    """Load all models from a node table, keyed by ``model_name``."""
    columns = ["model_name", "tree_no", "node_no"]
    columns += ["feature", "threshold", "left_values", "node_value"]
    if "n_rows" in nodes.columns:
        columns.append("n_rows")
    rows = nodes.select(columns).limit(MAX_STORED_NODES + 1).collect()
    if len(rows) > MAX_STORED_NODES:
        raise ValueError(
            f"More than {MAX_STORED_NODES} nodes; filter to the models you need."
        )
    models = defaultdict(lambda: defaultdict(dict))
    for name, tree_no, node_no, *fields in sorted(rows, key=lambda row: row[:3]):
        models[name][tree_no][node_no] = TreeNode(*fields)
    return {name: TreeModel(dict(trees)) for name, trees in models.items()}


def load_model(nodes: DataFrame, name: str) -> TreeModel:
    """Load a single model by name from a node table."""
    models = load_models(nodes.where(F.col("model_name") == name))
    if name not in models:
        raise ValueError(f"The table holds no model named {name!r}.")
    return models[name]
