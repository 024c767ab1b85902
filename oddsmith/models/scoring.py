"""Score rows with tree models. Scoring maps over Arrow batches and requires no shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.execution import create_local_dataframe
from oddsmith.functions.columns import column
from oddsmith.functions.scores import margin_to_prediction, margin_to_probability
from oddsmith.models.leaf_tables import build_leaf_tables
from oddsmith.models.trees import TreeModel
from oddsmith.operators.features import FeatureLayout


def margin(
    model: TreeModel, layout: FeatureLayout, features: Column | None = None
) -> Column:
    """Return the model's margin, or null if a numeric feature is null, NaN or infinite.

    Features are resolved by name unless a packed ``features`` column is given. Multiple margins in
    one ``select`` share a single round trip to the Python worker. Supports streaming DataFrames.
    """
    tables = build_leaf_tables(model, layout)

    @F.arrow_udf("double")
    def tree_margin(batch: pa.Array) -> pa.Array:
        return pa.array(
            tables.margins(tables.encode(batch)), mask=~tables.is_complete(batch)
        )

    return tree_margin(layout.pack() if features is None else features)


def margin_where(condition: Column, model: TreeModel, layout: FeatureLayout) -> Column:
    """Return the ``margin`` of the packed ``features`` where ``condition`` is true, else null.

    Non-matching rows are never scored, whereas a UDF wrapped in ``when`` would run on every row.
    """
    tables = build_leaf_tables(model, layout)

    @F.arrow_udf("double")
    def tree_margin(batch: pa.Array, is_selected: pa.Array) -> pa.Array:
        rows = batch.filter(is_selected)
        margins = pa.array(
            tables.margins(tables.encode(rows)), mask=~tables.is_complete(rows)
        )
        return pc.replace_with_mask(
            pa.nulls(len(batch), pa.float64()), is_selected, margins
        )

    return tree_margin(F.col("features"), condition)


def probability(model: TreeModel, layout: FeatureLayout) -> Column:
    """Return the positive-class probability; null if a numeric feature is null, NaN or infinite."""
    return margin_to_probability(margin(model, layout))


def with_predictions(df: DataFrame) -> DataFrame:
    """Add ``probability`` and ``prediction`` columns derived from the ``margin`` column."""
    value = F.col("margin")
    return df.withColumns(
        {
            "probability": margin_to_probability(value),
            "prediction": margin_to_prediction(value),
        }
    )


def score_with_models(
    df: DataFrame,
    models: Mapping[str, TreeModel],
    layout: FeatureLayout,
    keep: Sequence[str],
    features: Column | None = None,
) -> DataFrame:
    """Return ``model_name``, ``keep`` and ``margin`` per input row and model, in a single scan."""
    margins = {name: margin(model, layout, features) for name, model in models.items()}
    return unpivot_margins(df, margins, keep)


def unpivot_margins(
    df: DataFrame, margins: Mapping[str, Column], keep: Sequence[str]
) -> DataFrame:
    """Unpivot per-model margin columns into rows of ``model_name``, ``keep`` and ``margin``."""
    id_cols = [column(name) for name in keep]
    if not margins:
        null_col = F.lit(None)
        return df.limit(0).select(
            null_col.cast("string").alias("model_name"),
            *id_cols,
            null_col.cast("double").alias("margin"),
        )
    scored = df.select(
        *id_cols, *[col.alias(f"_{i}") for i, col in enumerate(margins.values())]
    )
    structs = [
        F.struct(F.lit(name).alias("model_name"), F.col(f"_{i}").alias("margin"))
        for i, name in enumerate(margins)
    ]
    return scored.select(*id_cols, F.inline(F.array(*structs))).select(
        "model_name", *id_cols, "margin"
    )


def compute_staged_losses(
    examples: DataFrame, models: Mapping[str, TreeModel], layout: FeatureLayout
) -> DataFrame:
    """Compute ``n_rows``, ``log_loss`` and ``n_wrong`` for each model after each boosting stage.

    ``examples`` must have a ``label`` and packed, complete ``features``. Each task pre-aggregates
    its partition, so only one row per task and tree is shuffled.
    """
    compiled = [
        (name, list(model.trees), build_leaf_tables(model, layout))
        for name, model in models.items()
    ]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_rows = 0
        losses = [np.zeros(len(tree_numbers)) for _, tree_numbers, _ in compiled]
        errors = [
            np.zeros(len(tree_numbers), dtype=np.int64)
            for _, tree_numbers, _ in compiled
        ]
        for batch in batches:
            n_rows += batch.num_rows
            is_positive = batch["label"].to_numpy()[:, None] == 1
            for (_, _, tables), loss, n_wrong in zip(compiled, losses, errors):
                for rows, margins in tables.staged_margins(
                    tables.encode(batch["features"])
                ):
                    n_wrong += ((margins > 0) != is_positive[rows]).sum(axis=0)
                    exponent = np.where(is_positive[rows], -2.0, 2.0) * margins
                    loss += (
                        exponent.clip(0) + np.log1p(np.exp(-np.abs(exponent)))
                    ).sum(axis=0)
        for (name, tree_numbers, _), loss, n_wrong in zip(compiled, losses, errors):
            yield pa.record_batch(
                {
                    "model_name": pa.array([name] * len(loss), pa.string()),
                    "tree_no": pa.array(tree_numbers, pa.int32()),
                    "n_rows": np.full(len(loss), n_rows),
                    "loss": loss,
                    "n_wrong": n_wrong,
                }
            )

    schema = (
        "model_name string, tree_no int, n_rows bigint, loss double, n_wrong bigint"
    )
    # Add a row of zeros per tree so that every tree is reported even if the input is empty.
    zero_rows = [
        (name, tree_no, 0, 0.0, 0)
        for name, numbers, _ in compiled
        for tree_no in numbers
    ]
    return (
        examples.select("label", "features")
        .mapInArrow(aggregate_partition, schema)
        .unionByName(
            create_local_dataframe(examples.sparkSession, zero_rows, schema).coalesce(1)
        )
        .groupBy("model_name", "tree_no")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.try_divide(F.sum("loss"), F.sum("n_rows")).alias("log_loss"),
            F.sum("n_wrong").alias("n_wrong"),
        )
    )
