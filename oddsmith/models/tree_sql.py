"""Compile tree models to Spark SQL expressions that score rows entirely in the JVM.

The generated SQL is lossless: doubles keep full precision, and strings that are not plain ASCII are
hex-encoded, so escaping rules, file encodings and ``${...}`` substitution cannot alter them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping
from itertools import batched

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsmith.functions.columns import quote_identifier
from oddsmith.models.trees import TreeNode, TreeModel
from oddsmith.operators.features import FeatureLayout

# Spark traverses expressions recursively, so long sums are grouped by this size to limit depth.
TERMS_PER_SUM = 32

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _.,:/()+-]*")


def margin_expression(model: TreeModel, layout: FeatureLayout) -> Column:
    """Return the margin as a native expression; null if a numeric feature is null, NaN or infinite.

    Equivalent to ``scoring.margin``, but needs no Python on the executors. Supports streaming
    DataFrames. It is slower for all but small models, since Spark must plan and compile every node.
    """
    return F.expr(
        margin_sql(model, layout, dict(zip(layout.names, cast_features_sql(layout))))
    )


def cast_features_sql(layout: FeatureLayout) -> list[str]:
    """Return SQL expressions that cast each feature column to a double or a string."""
    return [
        f"CAST({quote_identifier(name)} AS {sql_type(name, layout)})"
        for name in layout.names
    ]


def sql_type(name: str, layout: FeatureLayout) -> str:
    """Return the SQL type used for a feature in split conditions."""
    return "STRING" if name in layout.text else "DOUBLE"


def margin_sql(
    model: TreeModel, layout: FeatureLayout, feature_exprs: Mapping[str, str]
) -> str:
    """Build the margin SQL, one tree per line, from each feature's double or string expression."""

    def build_split_condition(node: TreeNode) -> str:
        if node.feature not in feature_exprs:
            raise ValueError(
                f"The model splits on {node.feature!r}, which the table lacks."
            )
        if node.feature in layout.text:
            literals = [
                text_literal(text)
                for text in node.left_values or []
                if text is not None
            ]
            return (
                f"{feature_exprs[node.feature]} IN ({', '.join(literals)})"
                if literals
                else "FALSE"
            )
        if node.threshold is None or math.isnan(node.threshold):
            return "FALSE"
        return f"{feature_exprs[node.feature]} <= {double_literal(node.threshold)}"

    terms = [
        tree_sql(tree, build_split_condition) for tree in model.trees.values()
    ] or [double_literal(0.0)]
    while len(terms) > TERMS_PER_SUM:
        terms = [
            "(" + "\n  + ".join(group) + ")" for group in batched(terms, TERMS_PER_SUM)
        ]
    numeric_sql = ", ".join(
        feature_exprs[name] for name in layout.numeric
    ) or double_literal(0.0)
    # The lambda makes Spark compile the trees into many small methods instead of one oversized one.
    is_complete = (
        f"forall(array({numeric_sql}), x -> abs(x) < {double_literal(math.inf)})"
    )
    return f"CASE WHEN {is_complete} THEN\n    " + "\n  + ".join(terms) + "\nEND"


def tree_sql(
    tree: Mapping[int, TreeNode], split_condition: Callable[[TreeNode], str]
) -> str:
    """Build the SQL for one tree's output. A true condition routes left; false or null, right."""

    def build_subtree(node_no: int, parent_value: float) -> str:
        node = tree.get(node_no)
        if node is None or node.feature is None:
            return double_literal(parent_value if node is None else node.value)
        left, right = (
            build_subtree(child, node.value) for child in (2 * node_no, 2 * node_no + 1)
        )
        return f"CASE WHEN {split_condition(node)} THEN {left} ELSE {right} END"

    return build_subtree(1, 0.0)


def double_literal(value: float) -> str:
    """Format a double as a SQL literal that round-trips exactly."""
    return (
        f"{float(value)!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def text_literal(text: str) -> str:
    """Format a string as a SQL literal that round-trips exactly under any parser settings."""
    is_plain = _PLAIN_TEXT.fullmatch(text)
    return f"'{text}'" if is_plain else f"CAST(X'{text.encode().hex()}' AS STRING)"
