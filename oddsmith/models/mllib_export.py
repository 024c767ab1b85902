"""Export a tree model as a pipeline of built-in MLlib stages that scores inside the JVM.

A saved pipeline loads with ``PipelineModel.load`` in Java, Scala, R or Python without this library.
MLlib traverses the trees as data, so unlike ``tree_sql``, the query plan does not grow with the
model.

MLlib has no API for building a model from nodes, but it can load one from a node table. The trees
are therefore written in MLlib's persistence format and loaded back.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import create_local_dataframe
from oddsmith.functions.columns import (
    finite_or_null_sql,
    unique_column_name,
    quote_identifier,
)
from oddsmith.models.scoring import unpivot_margins
from oddsmith.models.trees import TreeNode, TreeModel
from oddsmith.operators.features import FeatureLayout
from oddsmith.storage import scratch_folder, write_text

OUTPUT_COLUMNS = ("rawPrediction", "probability", "prediction")

# Class names and table schemas used by MLlib to persist a gradient-boosted tree model.
_ENSEMBLE_CLASS = "org.apache.spark.ml.classification.GBTClassificationModel"
_TREE_CLASS = "org.apache.spark.ml.regression.DecisionTreeRegressionModel"
_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)


class _Split(NamedTuple):
    """A split on a threshold or on left category codes out of ``n_codes``. Defaults mark a leaf."""

    slot: int = -1
    cut: Sequence[float] = ()
    n_codes: int = -1


def to_pipeline(
    spark: SparkSession, model: TreeModel, layout: FeatureLayout
) -> PipelineModel:
    """Build an MLlib pipeline that appends ``OUTPUT_COLUMNS`` to a batch or streaming DataFrame.

    For margin F, ``rawPrediction`` is the vector (-F, F). All input rows and columns are preserved,
    and the outputs are null where a numeric feature is null, NaN or infinite. Only categories used
    in a split are indexed. Stored trees have no gains, so MLlib reports no feature importances.
    """
    if any("${" in name or "__THIS__" in name for name in layout.names):
        raise ValueError("A stage cannot name a feature that holds '${' or '__THIS__'.")
    category_codes = _build_category_codes(model, layout)
    vector_col = unique_column_name("vector")
    value_cols = {name: unique_column_name("value") for name in layout.names}
    code_cols = {
        name: unique_column_name("code") for name in layout.text if category_codes[name]
    }
    unmasked_cols = {name: unique_column_name(name) for name in OUTPUT_COLUMNS}

    def build_value_sql(name: str) -> str:
        if name in layout.text:
            return (
                f"CAST({quote_identifier(name)} AS STRING)"
                if name in code_cols
                else "0D"
            )
        return f"coalesce({finite_or_null_sql(name)}, double('NaN'))"

    casts_sql = ", ".join(
        f"{build_value_sql(name)} AS {col}" for name, col in value_cols.items()
    )
    has_missing_sql = (
        " OR ".join(f"isnan({value_cols[name]})" for name in layout.numeric) or "false"
    )
    temp_cols_sql = ", ".join(
        [*value_cols.values(), *code_cols.values(), vector_col, *unmasked_cols.values()]
    )
    outputs_sql = ", ".join(
        f"IF({has_missing_sql}, NULL, {col}) AS {name}"
        for name, col in unmasked_cols.items()
    )
    classifier = _build_classifier(spark, model, layout, category_codes).setFeaturesCol(
        vector_col
    )
    for name, col in unmasked_cols.items():
        classifier.set(classifier.getParam(f"{name}Col"), col)
    indexers = [
        StringIndexerModel.from_labels(
            list(category_codes[name]), value_cols[name], code_col, "keep"
        )
        for name, code_col in code_cols.items()
    ]
    feature_cols = list((value_cols | code_cols).values())
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {casts_sql} FROM __THIS__"),
            *indexers,
            VectorAssembler(
                inputCols=feature_cols, outputCol=vector_col, handleInvalid="keep"
            ),
            classifier,
            SQLTransformer(
                statement=f"SELECT * EXCEPT ({temp_cols_sql}), {outputs_sql} FROM __THIS__"
            ),
        ]
    )


def with_margin(
    df: DataFrame, pipeline: Transformer, margin_col: str = "margin"
) -> DataFrame:
    """Append only an exported pipeline's margin, preserving input columns named like its outputs."""
    output_cols = [unique_column_name(name) for name in OUTPUT_COLUMNS]
    scored_df = pipeline.transform(df).toDF(*df.columns, *output_cols)
    raw_prediction = F.col(output_cols[0])
    return scored_df.withColumn(
        margin_col,
        F.when(raw_prediction.isNotNull(), vector_to_array(raw_prediction)[1]),
    ).drop(*output_cols)


def score_with_pipelines(
    df: DataFrame, pipelines: Mapping[str, Transformer], keep: Sequence[str]
) -> DataFrame:
    """Return ``model_name``, the ``keep`` columns and ``margin`` per row and model, in one scan."""
    margin_cols = {name: unique_column_name("margin") for name in pipelines}
    for name, pipeline in pipelines.items():
        df = with_margin(df, pipeline, margin_cols[name])
    return unpivot_margins(
        df, {name: F.col(col) for name, col in margin_cols.items()}, keep
    )


def _build_category_codes(
    model: TreeModel, layout: FeatureLayout
) -> dict[str, dict[str, int]]:
    """Assign an integer code to each category used in the splits of each text feature."""
    categories = {name: set() for name in layout.text}
    for node in (node for tree in model.trees.values() for node in tree.values()):
        if node.feature in categories:
            categories[node.feature].update(node.left_values or [])
        elif node.feature is not None and node.feature not in layout.names:
            raise ValueError(
                f"The model splits on {node.feature!r}, which the table lacks."
            )
    return {
        name: dict(zip(sorted(values - {None}), count()))
        for name, values in categories.items()
    }


def _build_classifier(
    spark: SparkSession,
    model: TreeModel,
    layout: FeatureLayout,
    category_codes: dict[str, dict[str, int]],
) -> GBTClassificationModel:
    def build_metadata(java_class: str, **extra_metadata: int) -> str:
        uid = unique_column_name("trees")
        params = {"impurity": "variance"}
        header = {
            "class": java_class,
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": uid,
        }
        return json.dumps(
            {**header, "paramMap": params, "defaultParamMap": {}, **extra_metadata}
        )

    # MLlib requires at least one tree. An empty tree becomes a single leaf with value 0.
    trees = list(enumerate(model.trees.values())) or [(0, {})]
    node_rows = [
        (tree_id, row)
        for tree_id, tree in trees
        for row in _build_node_rows(tree, layout, category_codes)
    ]
    tree_rows = [(tree_id, build_metadata(_TREE_CLASS), 1.0) for tree_id, _ in trees]
    ensemble_metadata = build_metadata(
        _ENSEMBLE_CLASS, numFeatures=len(layout.names), numTrees=len(trees)
    )
    with scratch_folder(spark, "mllib-trees") as temp_dir:
        write_text(spark, f"{temp_dir}/metadata/part-00000", ensemble_metadata)
        tables = {
            "data": (node_rows, _NODES_SCHEMA),
            "treesMetadata": (tree_rows, _TREES_SCHEMA),
        }
        for name, (rows, schema) in tables.items():
            create_local_dataframe(spark, rows, schema).coalesce(1).write.parquet(
                f"{temp_dir}/{name}"
            )
        return GBTClassificationModel.read().session(spark).load(temp_dir)


def _build_node_rows(
    tree: Mapping[int, TreeNode],
    layout: FeatureLayout,
    category_codes: dict[str, dict[str, int]],
) -> list[tuple]:
    """Convert a tree to MLlib node rows, with preorder IDs and zero or two children per node.

    A missing child becomes a leaf with its parent's value. A split that sends no rows left is
    replaced by its right child.
    """
    rows, mllib_ids = [], count()

    def build_split(node: TreeNode) -> _Split:
        feature_idx = layout.names.index(node.feature)
        if (codes := category_codes.get(node.feature)) is not None:
            left_codes = {
                float(codes[value])
                for value in node.left_values or []
                if value is not None
            }
            return _Split(feature_idx, sorted(left_codes), len(codes) + 1)
        is_unset = node.threshold is None or math.isnan(node.threshold)
        return _Split(feature_idx, [] if is_unset else [node.threshold])

    def visit(node_id: int, parent_value: float) -> int:
        node = tree.get(node_id, TreeNode(None, None, None, parent_value))
        split = _Split() if node.feature is None else build_split(node)
        if node.feature is not None and not split.cut:
            return visit(2 * node_id + 1, node.value)
        mllib_id = next(mllib_ids)
        n_rows = node.n_rows or 0
        children = (-1, -1)
        if split.cut:
            children = visit(2 * node_id, node.value), visit(
                2 * node_id + 1, node.value
            )
        impurity_stats = [
            float(n_rows),
            n_rows * node.value,
            n_rows * node.value * node.value,
        ]
        rows.append(
            (
                mllib_id,
                node.value,
                0.0,
                impurity_stats,
                n_rows,
                0.0,
                *children,
                tuple(split),
            )
        )
        return mllib_id

    visit(1, 0.0)
    return rows
