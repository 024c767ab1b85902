"""Encode packed features for training: binned or raw numeric values, and category indices."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer, StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.operators.features import FeatureLayout


def bin_examples(
    examples: DataFrame,
    layout: FeatureLayout,
    edges: Mapping[str, Sequence[float]],
    categories: Mapping[str, Sequence[str]],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``label``, ``passthrough_cols`` and a bin index per feature, named after its field.

    A numeric value maps to the index of the first edge greater than or equal to it. A string maps
    to its index in ``categories``. Any other value maps to one past the last index.
    """
    binned = examples.select("label", *passthrough_cols, "features.*")
    if layout.numeric:
        fields = [layout.field(name) for name in layout.numeric]
        bucketizer = Bucketizer(
            splitsArray=[
                _compute_bucket_bounds(edges[name]) for name in layout.numeric
            ],
            inputCols=fields,
            outputCols=[f"{field}_bin" for field in fields],
        )
        binned = bucketizer.transform(binned)
    fields = map(layout.field, layout.names)
    encoded = _encode_categories(binned, layout, categories)
    return encoded.selectExpr(
        "label",
        *passthrough_cols,
        *[f"int({field}_bin) AS {field}" for field in fields],
    )


def vectorize_examples(
    examples: DataFrame, layout: FeatureLayout, categories: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``label`` and a ``features`` vector whose metadata marks the categorical slots.

    Numeric features are unchanged, and string features are indexed as in ``bin_examples``.
    """
    feature_cols = [
        layout.field(name) + "_bin" * (name in layout.text) for name in layout.names
    ]
    metadata = layout.slot_metadata(
        {name: len(categories[name]) + 1 for name in layout.text}
    )
    encoded = _encode_categories(
        examples.select("label", "features.*"), layout, categories
    )
    vector = array_to_vector(F.array(*feature_cols))
    return encoded.select("label", vector.alias("features", metadata=metadata))


def _encode_categories(
    df: DataFrame, layout: FeatureLayout, categories: Mapping[str, Sequence[str]]
) -> DataFrame:
    for name in layout.text:
        field = layout.field(name)
        indexer = StringIndexerModel.from_labels(
            list(categories[name]),
            inputCol=field,
            outputCol=f"{field}_bin",
            handleInvalid="keep",
        )
        df = indexer.transform(df)
    return df


def _compute_bucket_bounds(edges: Sequence[float]) -> list[float]:
    """Shift each edge up to the next double, because Bucketizer's upper bounds are exclusive."""
    return sorted(
        {-math.inf, *(math.nextafter(edge, math.inf) for edge in edges), math.inf}
    )
