"""Publish tree models as SQL scripts, so that SQL users can score without this library.

Each script defines three temporary functions. For a model named ``live``::

    spark-sql -i published/live.sql
    SELECT id, positive_probability(class_probabilities(live_margin(age, sex, ...))) FROM cases

An ``index.json`` file in the same directory maps each model to its script and function call.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.columns import column, unique_column_name, quote_identifier
from oddsmith.models.tree_sql import margin_sql, sql_type, cast_features_sql
from oddsmith.models.trees import TreeModel
from oddsmith.operators.features import FeatureLayout
from oddsmith.storage import exists, read_text, write_text

CLASS_PROBABILITIES_DDL = """\
CREATE OR REPLACE TEMPORARY FUNCTION class_probabilities(margin DOUBLE) RETURNS ARRAY<DOUBLE>
COMMENT 'The probabilities of the negative and the positive class'
RETURN IF(margin IS NULL, NULL, array(1 / (1 + exp(2 * margin)), 1 / (1 + exp(-2 * margin))))"""

POSITIVE_PROBABILITY_DDL = """\
CREATE OR REPLACE TEMPORARY FUNCTION positive_probability(probability ARRAY<DOUBLE>) RETURNS DOUBLE
COMMENT 'The second of two class probabilities, or null if there is none'
RETURN get(probability, 1)"""

INDEX_FILE = "index.json"

_STATEMENT_TERMINATOR = ";\n\n"


def publish_models(
    spark: SparkSession,
    models: Mapping[str, TreeModel],
    layout: FeatureLayout,
    path: str,
) -> None:
    """Write one script per model to a new directory, then the index as a completion marker."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already.")
    index = {}
    for name, model in models.items():
        identifier = _to_safe_identifier(name)
        write_text(
            spark,
            f"{path}/{identifier}.sql",
            build_model_script(model, layout, f"{identifier}_margin"),
        )
        margin_call = f"{identifier}_margin({', '.join(cast_features_sql(layout))})"
        index[name] = {"script": f"{identifier}.sql", "margin": margin_call}
    write_text(spark, f"{path}/{INDEX_FILE}", json.dumps(index, indent=2))


def build_model_script(
    model: TreeModel, layout: FeatureLayout, function_name: str
) -> str:
    """Return the SQL script that defines a model's margin function and both probability functions."""
    if any("\n" in name or "${" in name for name in layout.names):
        raise ValueError(
            "A script cannot name a feature that holds a line break or '${'."
        )
    parameters = ",\n".join(
        f"    {quote_identifier(name)} {sql_type(name, layout)}"
        for name in layout.names
    )
    margin_ddl = (
        f"CREATE OR REPLACE TEMPORARY FUNCTION {function_name}(\n{parameters}\n) RETURNS DOUBLE\n"
        f"COMMENT 'The sum over {len(model.trees)} trees, or null if a number is not finite'\n"
        f"RETURN {margin_sql(model, layout, {name: quote_identifier(name) for name in layout.names})}"
    )
    return _STATEMENT_TERMINATOR.join(
        [CLASS_PROBABILITIES_DDL, POSITIVE_PROBABILITY_DDL, margin_ddl, ""]
    )


def install_models(spark: SparkSession, path: str) -> dict[str, str]:
    """Run the published scripts in a session and return the SQL call for each model's margin.

    The scripts can execute arbitrary SQL, so only install them from a trusted location.
    """
    index = json.loads(read_text(spark, f"{path}/{INDEX_FILE}"))
    scripts = [
        read_text(spark, f"{path}/{entry['script']}") for entry in index.values()
    ]
    statements = [
        stmt
        for script in scripts
        for stmt in script.split(_STATEMENT_TERMINATOR)
        if stmt
    ]
    for statement in dict.fromkeys(
        statements or [CLASS_PROBABILITIES_DDL, POSITIVE_PROBABILITY_DDL]
    ):
        spark.sql(statement)
    return {name: entry["margin"] for name, entry in index.items()}


def score_published(
    df: DataFrame,
    path: str,
    key_cols: Sequence[str],
    target_col: str,
    once_per_key: bool = False,
) -> DataFrame:
    """Score a DataFrame with every model published at ``path`` in one scan, using only the scripts.

    Returns ``model_name``, the ``key_cols``, ``margin``, the ``probability`` of both classes, and
    the positive class probability as ``target_col``. The last three are null where a numeric
    feature is missing. With ``once_per_key``, rows with the same key are assumed to be duplicates.
    They are deduplicated after scoring, so that only keys and margins are shuffled.
    """
    margin_calls = install_models(df.sparkSession, path)
    margins_col = unique_column_name("margins")
    margins_array = F.array(*map(F.expr, margin_calls.values())).cast("array<double>")
    scored_df = df.select(
        F.struct(*map(column, key_cols)).alias("key"), margins_array.alias(margins_col)
    )
    if once_per_key:
        scored_df = scored_df.distinct()
    # With a plain posexplode, Spark would evaluate all trees again to check for an empty array.
    exploded_df = scored_df.select(
        "key", F.posexplode_outer(margins_col).alias("model_no", "margin")
    )
    return exploded_df.where(F.lit(bool(margin_calls))).select(
        F.get(F.lit(list(margin_calls)).cast("array<string>"), F.col("model_no")).alias(
            "model_name"
        ),
        "key.*",
        "margin",
        F.expr("class_probabilities(margin)").alias("probability"),
        F.expr("positive_probability(class_probabilities(margin))").alias(target_col),
    )


def _to_safe_identifier(name: str) -> str:
    """Return the name if it is safe for files and SQL functions, or else a hash-based identifier."""
    is_safe = re.fullmatch("[a-z][a-z0-9_]{0,63}", name)
    return (
        name if is_safe else f"model_{hashlib.sha256(name.encode()).hexdigest()[:16]}"
    )
