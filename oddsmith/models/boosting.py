"""Train gradient-boosted trees as a ``TreeModel``, using MLlib or, for large data, ``Booster``."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import create_local_dataframe
from oddsmith.models.binning import bin_examples
from oddsmith.models.blocks import BlockStore
from oddsmith.models.booster import Booster, ModelSpec
from oddsmith.models.scoring import margin, with_predictions
from oddsmith.models.training_set import (
    N_BINS,
    TrainingResources,
    TrainingSet,
    staged,
    select_usable_examples,
)
from oddsmith.models.trees import TreeNode, TreeModel, load_model, save_model
from oddsmith.operators.features import FeatureLayout
from oddsmith.operators.labels import Classes, infer_label_classes
from oddsmith.storage import scratch_folder

SEED = 42

# Number of trees between checkpoints, which go to the shared directory and truncate lineage.
CHECKPOINT_INTERVAL = 10

# Below this row count job startup dominates the fit time, and MLlib needs no Python workers.
MIN_BOOSTER_ROWS = 100_000

# Node numbers in deeper trees would overflow an integer.
MAX_DEPTH = 30

_MODEL_NAME = "fitted"
_FEATURES_SCHEMA = (
    "names array<string>, categories map<string, array<string>>, n_usable bigint"
)


@dataclass(frozen=True)
class BoostingParams:
    """The number of trees, maximum depth, and learning rate for all trees after the first."""

    max_iter: int = 50
    max_depth: int = 4
    step_size: float = 0.1

    def residual_weight(self, is_first: bool) -> float:
        """Return the weight applied to a tree's mean residuals.

        The first tree uses 0.5 because its residuals are twice the -1/+1 labels.
        """
        return 0.5 if is_first else self.step_size

    def checked(self) -> BoostingParams:
        """Validate the parameters against MLlib's constraints and return ``self``."""
        if self.max_iter < 0 or not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"Need max_iter >= 0 and 0 <= max_depth <= {MAX_DEPTH}.")
        if not 0 < self.step_size <= 1:
            raise ValueError("Need 0 < step_size <= 1.")
        return self


@dataclass(frozen=True)
class FittedModel:
    """A trained model and its scoring metadata. ``categories`` lists values in code order."""

    trees: TreeModel
    layout: FeatureLayout
    classes: Classes
    categories: dict[str, list[str]]
    n_usable: int

    def score(self, frame: DataFrame) -> DataFrame:
        """Add ``margin``, ``probability`` and ``prediction`` columns.

        All three are null for rows with a missing numeric feature.
        """
        return with_predictions(
            frame.withColumn("margin", margin(self.trees, self.layout))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to new ``nodes``, ``classes`` and ``features`` tables under ``path``."""
        save_model(spark, self.trees, _MODEL_NAME, f"{path}/nodes")
        self.classes.save(spark, f"{path}/classes")
        features = (self.layout.names, list(self.categories.items()), self.n_usable)
        create_local_dataframe(spark, [features], _FEATURES_SCHEMA).write.parquet(
            f"{path}/features"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedModel:
        """Load a saved model from ``path``."""
        trees = load_model(spark.read.parquet(f"{path}/nodes"), _MODEL_NAME)
        names, categories, n_usable = spark.read.parquet(f"{path}/features").first()
        layout = FeatureLayout(
            tuple(names), tuple(name for name in names if name in categories)
        )
        return cls(
            trees, layout, Classes.load(spark, f"{path}/classes"), categories, n_usable
        )


def train(
    frame: DataFrame,
    target: str,
    exclude: Collection[str] = ("id",),
    settings: BoostingParams = BoostingParams(),
    positive: str | None = None,
    resources: TrainingResources = TrainingResources(),
) -> FittedModel:
    """Train a model on the usable rows, using all columns except ``target`` and ``exclude``."""
    layout = FeatureLayout.of(frame.schema, {target, *exclude})
    classes = infer_label_classes(frame, target, positive).require_both()
    with staged(
        select_usable_examples(frame, layout, classes), layout, resources
    ) as training:
        return fit_full_model(training, classes, settings)


def fit_full_model(
    training: TrainingSet, classes: Classes, settings: BoostingParams
) -> FittedModel:
    """Fit one model on all staged examples."""
    if not training.size():
        raise ValueError("No row has both a class and complete numeric features.")
    categories = {
        name: list(training.categories(name)) for name in training.layout.text
    }
    trees = fit_trees(training, settings)
    return FittedModel(trees, training.layout, classes, categories, training.size())


def fit_trees(
    training: TrainingSet,
    settings: BoostingParams,
    held_out: int | None = None,
    concurrent_fits: int = 1,
) -> TreeModel:
    """Fit boosted trees with logistic loss on the examples outside the held-out fold.

    Only categories present in those examples get their own code. If there are no examples, the
    returned model has no trees.
    """
    if not training.size(held_out):
        return TreeModel({})
    if needs_booster(training.size(held_out)):
        return fit_trees_jointly(training, [(settings, held_out)], concurrent_fits)[0]
    spark = training.rows.sparkSession
    encoding = FeatureEncoding(training, held_out)
    # Pre-bin numeric features so they keep 32 bins when a high-cardinality feature raises maxBins.
    binned_df = training.prepared(
        "binned",
        lambda df: bin_examples(
            df, training.layout, training.edges, encoding.categories
        ),
        held_out,
        concurrent_fits,
    )
    classifier = GBTClassifier(
        maxIter=settings.max_iter,
        maxDepth=settings.max_depth,
        stepSize=settings.step_size,
        maxBins=encoding.max_bins,
        cacheNodeIds=training.resources.cache_node_ids,
        checkpointInterval=CHECKPOINT_INTERVAL,
        seed=SEED,
    )
    gbt_model = classifier.fit(binned_df.select("label", encoding.vector()))
    nodes_by_tree = read_mllib_nodes(spark, gbt_model)
    weights = enumerate(gbt_model.treeWeights)
    return TreeModel(
        {i + 1: encoding.lift(nodes_by_tree[i], weight) for i, weight in weights}
    )


def fit_trees_jointly(
    training: TrainingSet,
    fit_specs: Sequence[tuple[BoostingParams, int | None]],
    concurrent_fits: int = 1,
) -> list[TreeModel]:
    """Fit one model per (parameters, held-out fold) pair, sharing the passes over the data.

    Each model matches the result of ``fit_trees``. The parameters may differ only in ``step_size``,
    and every held-out fold must leave at least one training example.
    """
    settings = [params.checked() for params, _ in fit_specs]
    ((n_trees, max_depth),) = {
        (params.max_iter, params.max_depth) for params in settings
    }
    model_specs = [
        ModelSpec(fold, FeatureEncoding(training, fold).categories)
        for _, fold in fit_specs
    ]
    models = [{} for _ in fit_specs]
    with Booster(
        training.blocks(concurrent_fits), model_specs, CHECKPOINT_INTERVAL
    ) as booster:
        for tree_no in range(1, n_trees + 1):
            weights = [params.residual_weight(tree_no == 1) for params in settings]
            for trees, tree in zip(models, booster.grow(max_depth, weights)):
                trees[tree_no] = tree
    return [TreeModel(trees) for trees in models]


def needs_booster(n_rows: int) -> bool:
    """Return whether to train with ``Booster`` instead of MLlib. Both follow the same rules."""
    return n_rows >= MIN_BOOSTER_ROWS


class FeatureEncoding:
    """Encodes training examples as bins and category codes for MLlib, and decodes fitted trees.

    The encoding is based on the examples outside the held-out fold. ``categories`` lists each
    categorical feature's values in code order.
    """

    def __init__(self, training: TrainingSet, held_out: int | None) -> None:
        self._layout = training.layout
        self._edges = training.edges
        n_rows = training.size(held_out)
        self._held_out = held_out
        category_counts = {
            name: training.categories(name, held_out) for name in self._layout.text
        }
        self.categories = {
            name: list(counts) for name, counts in category_counts.items()
        }
        # Count the null/unseen code only if a row uses it: MLlib rejects more codes than rows.
        self._n_codes = {
            name: len(counts) + (sum(counts.values()) < n_rows)
            for name, counts in category_counts.items()
        }
        self.max_bins = max([N_BINS, *self._n_codes.values()])

    def booster(self, blocks: BlockStore) -> Booster:
        """Create a single-model ``Booster`` that uses this encoding and tracks losses."""
        return Booster(
            blocks,
            [ModelSpec(self._held_out, self.categories)],
            CHECKPOINT_INTERVAL,
            True,
        )

    def vector(self) -> Column:
        """Assemble ``bin_examples`` columns into a ``features`` vector with category metadata."""
        slots = F.array(*map(self._layout.field, self._layout.names)).cast(
            "array<double>"
        )
        metadata = self._layout.slot_metadata(self._n_codes)
        return array_to_vector(slots).alias("features", metadata=metadata)

    def lift(self, mllib_nodes: dict[int, Row], weight: float) -> dict[int, TreeNode]:
        """Convert a tree fitted on bins and codes back to the original feature values."""

        def decode_threshold(feature: str, cut: float) -> float:
            return self._edges[feature][math.floor(cut)]

        return convert_mllib_tree(
            mllib_nodes, weight, self._layout.names, self.categories, decode_threshold
        )

    def goes_left_sql(self, node: TreeNode) -> str:
        """Return a decoded node's left-branch SQL predicate over the ``bin_examples`` columns."""
        field = self._layout.field(node.feature)
        if node.feature not in self.categories:
            return f"{field} <= {self._edges[node.feature].index(node.threshold)}"
        left_values = set(node.left_values)
        values = self.categories[node.feature]
        codes = [str(code) for code, value in enumerate(values) if value in left_values]
        return f"{field} IN ({', '.join(codes)})"


def convert_mllib_tree(
    mllib_nodes: dict[int, Row],
    weight: float,
    feature_names: Sequence[str],
    categories: Mapping[str, Sequence[str]],
    decode_threshold: Callable[[str, float], float],
) -> dict[int, TreeNode]:
    """Convert an MLlib tree to nodes that use feature names, thresholds and category values."""
    tree = {}

    def visit(node: Row, node_no: int) -> None:
        feature = threshold = left_values = None
        if node.leftChild >= 0:
            left = mllib_nodes[node.leftChild]
            right = mllib_nodes[node.rightChild]
            feature = feature_names[node.split.featureIndex]
            split_values = node.split.leftCategoriesOrThreshold
            if feature in categories:
                values, left_codes = categories[feature], {
                    int(code) for code in split_values
                }
                # Stored models route nulls and unseen categories right, so swap sides if needed.
                if len(values) in left_codes:
                    left, right = right, left
                    left_codes = set(range(len(values))) - left_codes
                left_values = sorted(values[code] for code in left_codes)
            else:
                threshold = decode_threshold(feature, split_values[0])
            visit(left, 2 * node_no)
            visit(right, 2 * node_no + 1)
        value = weight * node.prediction
        tree[node_no] = TreeNode(feature, threshold, left_values, value, node.rawCount)

    visit(mllib_nodes[0], 1)
    return tree


def read_mllib_nodes(
    spark: SparkSession, gbt_model: GBTClassificationModel
) -> dict[int, dict[int, Row]]:
    """Save an MLlib model to a temporary path and read back its nodes by tree ID and node ID."""
    trees = defaultdict(dict)
    with scratch_folder(spark, "fit") as path:
        gbt_model.write().session(spark).save(path)
        for node in (
            spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
        ):
            trees[node.treeID][node.id] = node
    return trees
