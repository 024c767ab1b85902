"""Import gradient-boosted trees fitted with MLlib, without refitting them.

MLlib splits refer to vector indices and category codes, which are only meaningful together with the
stages that produced them. This module reads those stages once and rewrites the splits in terms of
column names and string values. The result can be scored, explained, published as SQL and extended
like any other model.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.tuning import CrossValidatorModel, TrainValidationSplitModel
from pyspark.sql import Row, SparkSession

from oddsmith.models.boosting import FittedModel, convert_mllib_tree, read_mllib_nodes
from oddsmith.models.trees import TreeModel
from oddsmith.operators.features import FeatureLayout
from oddsmith.operators.labels import Classes

_TUNING_MODEL_TYPES = (CrossValidatorModel, TrainValidationSplitModel)
_SUPPORTED_STAGE_TYPES = (
    PipelineModel,
    *_TUNING_MODEL_TYPES,
    StringIndexerModel,
    VectorAssembler,
    GBTClassificationModel,
)


class _Source(NamedTuple):
    """A source table column, with its values ordered by category code if it was indexed."""

    name: str
    values: list[str] | None = None


def load_stage(spark: SparkSession, path: str) -> Transformer:
    """Load a saved pipeline, tuning model or single stage, detecting its type from the metadata."""
    saved_class = json.loads(spark.read.text(f"{path}/metadata").first().value)["class"]
    for stage_type in _SUPPORTED_STAGE_TYPES:
        if saved_class.endswith(f".{stage_type.__name__}"):
            return stage_type.load(path)
    raise ValueError(f"{path} holds a {saved_class}, which cannot be adopted.")


def import_mllib_model(spark: SparkSession, *stages: Transformer) -> FittedModel:
    """Convert fitted MLlib stages, given in the order they are applied, into a single model.

    The stages must be string indexers and vector assemblers followed by a
    ``GBTClassificationModel``; later stages are ignored. Pipelines are flattened, and tuning models
    are replaced by their best model. Any other stage before the classifier is rejected, since
    skipping it would change the predictions.

    Margins match MLlib's on all rows with finite numeric features, and are null for other rows.
    Null or unseen categories are scored as with ``handleInvalid="keep"``. The classification
    threshold is a probability of 0.5.
    """
    lineage: dict[str, list[_Source]] = {}

    def resolve_sources(name: str) -> list[_Source]:
        return lineage.get(name, [_Source(_unquote_identifier(name))])

    for stage in _flatten_stages(stages):
        if isinstance(stage, GBTClassificationModel):
            features = resolve_sources(stage.getFeaturesCol())
            label = resolve_sources(stage.getLabelCol())[0]
            return _convert_classifier(spark, stage, features, label)
        if isinstance(stage, VectorAssembler):
            features = [
                source
                for name in stage.getInputCols()
                for source in resolve_sources(name)
            ]
            lineage[stage.getOutputCol()] = features
        elif isinstance(stage, StringIndexerModel):
            for input_col, output_col, values in _get_indexed_columns(stage):
                if input_col in lineage:
                    raise ValueError(
                        f"The indexed column {input_col!r} is made by an earlier stage."
                    )
                lineage[output_col] = [
                    _Source(_unquote_identifier(input_col), list(values))
                ]
        else:
            raise ValueError(
                f"A {type(stage).__name__} before the trees cannot be adopted."
            )
    raise ValueError("The stages hold no GBTClassificationModel.")


def _flatten_stages(stages: Sequence[Transformer]) -> Iterator[Transformer]:
    for stage in stages:
        if isinstance(stage, PipelineModel):
            yield from _flatten_stages(stage.stages)
        elif isinstance(stage, _TUNING_MODEL_TYPES):
            yield from _flatten_stages([stage.bestModel])
        else:
            yield stage


def _get_indexed_columns(
    indexer: StringIndexerModel,
) -> Iterator[tuple[str, str, Sequence[str]]]:
    if indexer.isSet("inputCols"):
        return zip(indexer.getInputCols(), indexer.getOutputCols(), indexer.labelsArray)
    return zip([indexer.getInputCol()], [indexer.getOutputCol()], indexer.labelsArray)


def _unquote_identifier(name: str) -> str:
    is_quoted = len(name) > 1 and name[0] == name[-1] == "`"
    return name[1:-1].replace("``", "`") if is_quoted else name


def _convert_classifier(
    spark: SparkSession,
    classifier: GBTClassificationModel,
    features: list[_Source],
    label: _Source,
) -> FittedModel:
    names = tuple(feature.name for feature in features)
    if not len(names) == len(set(names)) == classifier.numFeatures:
        raise ValueError(
            f"Each of the {classifier.numFeatures} slots needs a column of its own."
        )
    categories = {
        feature.name: feature.values
        for feature in features
        if feature.values is not None
    }
    nodes_by_tree = read_mllib_nodes(spark, classifier)
    trees = {}
    for tree_id, weight in enumerate(classifier.treeWeights):
        nodes = {
            node_id: _with_left_codes(node, features)
            for node_id, node in nodes_by_tree[tree_id].items()
        }
        trees[tree_id + 1] = convert_mllib_tree(
            nodes, weight, names, categories, lambda _, threshold: threshold
        )
    class_values = (
        [0.0, 1.0] if label.values is None else [*label.values, None, None][:2]
    )
    layout = FeatureLayout(names, tuple(categories))
    classes = Classes(label.name, *class_values)
    return FittedModel(
        TreeModel(trees), layout, classes, categories, trees[1][1].n_rows
    )


def _with_left_codes(node: Row, features: list[_Source]) -> Row:
    """Rewrite a threshold split on an indexed column as the category codes that go left.

    MLlib treats category codes as continuous values when the column metadata is missing.
    """
    if node.leftChild < 0:
        return node
    split = node.split
    source = features[node.split.featureIndex]
    if split.numCategories >= 0 and source.values is None:
        raise ValueError(
            f"The trees take {source.name!r} for codes, but no indexer made them."
        )
    if split.numCategories >= 0 or source.values is None:
        return node
    left_codes = range(math.floor(split.leftCategoriesOrThreshold[0]) + 1)
    categorical_split = Row(
        featureIndex=split.featureIndex, leftCategoriesOrThreshold=left_codes
    )
    return Row(**node.asDict() | {"split": categorical_split})
