"""Boost decision stumps into a scorecard, using every observed value as a candidate threshold.

MLlib only evaluates binned thresholds. For a stump, one aggregation yields the exact best split:
the row count and target sum for each (feature, value) pair, called a cell. Each stump takes one
pass over the examples, which also computes the loss after the previous stump.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.execution import create_local_dataframe, choose_task_count
from oddsmith.functions.scores import log_loss
from oddsmith.models.binning import bin_examples
from oddsmith.operators.features import FeatureLayout
from oddsmith.operators.joins import join_lookup, estimate_text_entry_bytes
from oddsmith.operators.ordering import with_running_totals
from oddsmith.storage import MaterializeFn, StagedTable, materialize, scratch_tables

SCORECARD_SCHEMA = (
    "round_no int, feature string, threshold double, n_left bigint, left_value double, "
    "right_value double, log_loss double"
)
LEFT_VALUES_SCHEMA = "round_no int, value string"

# Cell tables up to this size are collected and searched on the driver; larger ones stay in Spark.
LOCAL_CELL_BYTES = 2 * 2**20

# Gains within this tolerance are tied, since floating-point sums depend on summation order.
TIE_TOLERANCE = 1e-11

# For the same reason, categories are sorted by their mean target rounded to the nearest
# 1 / MEAN_QUANTIZATION_STEPS, and then by value, nulls last.
MEAN_QUANTIZATION_STEPS = 2.0**40

_SIGN = "(2 * label - 1)"
_GRADIENT = f"4 * {_SIGN} / (1 + exp(2 * {_SIGN} * margin))"


@dataclass(frozen=True)
class Scorecard:
    """Fitted ``stumps``, one row each, and ``left_values``, one row per category routed left."""

    stumps: DataFrame
    left_values: DataFrame


def boost_stumps(
    examples: DataFrame,
    layout: FeatureLayout,
    n_stumps: int = 50,
    step_size: float = 0.1,
) -> Scorecard:
    """Fit least-squares stumps under the logistic loss.

    Numeric features split at ``threshold``. Text features split into the left values, which may
    include null, and all others. Leaf values are unweighted, and ``log_loss`` is measured after
    adding that row's stump. Ties are broken by feature order, then by the smaller left child.
    Boosting stops early only if no feature has two distinct values. The driver-side and distributed
    split searches give the same result.
    """
    spark, stumps = examples.sparkSession, []
    with ExitStack() as exit_stack:
        keep = exit_stack.enter_context(scratch_tables(spark, "stumps"))
        df = keep(examples.select("label", "features"))
        cells = keep(
            df.select(_explode_cell_keys(layout))
            .groupBy("slot", "number", "text")
            .count()
        )
        cell_bytes, n_entries = cells.agg(
            F.sum(estimate_text_entry_bytes("text")), F.sum("count")
        ).first()
        if not n_entries:
            schemas = (SCORECARD_SCHEMA, LEFT_VALUES_SCHEMA)
            return Scorecard(
                *[create_local_dataframe(spark, [], schema) for schema in schemas]
            )
        n_partitions = choose_task_count(spark, n_entries // len(layout.names))
        if cell_bytes <= LOCAL_CELL_BYTES:
            booster = _LowCardinalityCells(df, layout, cells, n_partitions, exit_stack)
        else:
            booster = _HighCardinalityCells(df, layout, n_partitions, keep)

        _, split = booster.measure(target=_SIGN)
        while split and len(stumps) < n_stumps:
            round_no, name = len(stumps) + 1, layout.names[split.slot]
            booster.add(round_no, split, weight=step_size if stumps else 1.0)
            loss, next_split = booster.measure(target=_GRADIENT)
            threshold = None if name in layout.text else split.position
            leaf_stats = (split.n_left, split.left_value, split.right_value)
            stumps.append((round_no, name, threshold, *leaf_stats, loss))
            split = next_split
        return Scorecard(
            create_local_dataframe(spark, stumps, SCORECARD_SCHEMA),
            booster.left_values(),
        )


@dataclass(frozen=True)
class _Split:
    """A split of a feature's sorted cells at ``position``: a value or a quantized mean target."""

    slot: int
    position: float
    n_left: int
    left_value: float
    right_value: float


class _LowCardinalityCells:
    """Driver-side split search. Rows store cell indices, and the model is one score per cell.

    Scores are passed as fixed-shape array literals, so every pass reuses the same generated code.
    """

    def __init__(
        self,
        df: DataFrame,
        layout: FeatureLayout,
        cells: DataFrame,
        n_partitions: int,
        exit_stack: ExitStack,
    ) -> None:
        # Nulls sort last within a feature, matching the extra code that binning assigns to them.
        pdf = cells.toArrow().to_pandas()
        pdf = pdf.sort_values(["slot", "number", "text"], ignore_index=True)
        by_feature = {
            name: pdf[pdf["slot"] == slot] for slot, name in enumerate(layout.names)
        }
        edges = {name: by_feature[name]["number"].tolist() for name in layout.numeric}
        categories = {
            name: by_feature[name]["text"].dropna().tolist() for name in layout.text
        }
        binned = bin_examples(df, layout, edges, categories)
        self._spark = df.sparkSession
        self._layout = layout
        self._rows = exit_stack.enter_context(StagedTable(binned, n_partitions))
        self._cells = pdf
        self._scores = np.zeros(len(pdf))
        self._ranges = {
            layout.field(name): group.index for name, group in by_feature.items()
        }
        self._measured, self._left_values = None, []

    def measure(self, target: str) -> tuple[float, _Split | None]:
        """Return the current mean loss and the best split for the ``target`` expression."""
        ranges = self._ranges.items()
        scores = [
            f"get({_array_sql(self._scores[indices])}, {field})"
            for field, indices in ranges
        ]
        cell_ids = ", ".join(f"{field} + {indices[0]}" for field, indices in ranges)
        df = self._rows.withColumn("margin", F.expr(" + ".join(scores)))
        sums = _aggregate_cells(
            df, target, F.expr(f"explode(array({cell_ids})) AS cell")
        )
        pdf = self._cells.join(sums.toArrow().to_pandas().set_index("cell"))

        means = np.rint(pdf["total"] / pdf["n"] * MEAN_QUANTIZATION_STEPS)
        pdf["position"] = pdf["number"].fillna(means)
        pdf = self._measured = pdf.sort_values(["slot", "position"], kind="stable")
        by_feature = pdf.groupby("slot")
        pdf["n_left"], pdf["sum_left"] = (
            by_feature["n"].cumsum(),
            by_feature["total"].cumsum(),
        )
        pdf["n_all"], pdf["sum_all"] = (
            by_feature[c].transform("sum") for c in ("n", "total")
        )
        loss = float(pdf["loss"].sum() / pdf["n"].sum())
        return loss, _find_best_split(pdf[pdf["n_left"] < pdf["n_all"]])

    def add(self, round_no: int, split: _Split, weight: float) -> None:
        """Update the margins with the split from the most recent ``measure`` call."""
        cells = self._measured[self._measured["slot"] == split.slot]
        is_left = cells["n_left"] <= split.n_left
        self._scores[cells.index] += weight * np.where(
            is_left, split.left_value, split.right_value
        )
        if self._layout.names[split.slot] in self._layout.text:
            self._left_values += [(round_no, text) for text in cells["text"][is_left]]

    def left_values(self) -> DataFrame:
        """Return the categories routed left by each text split added so far."""
        return create_local_dataframe(
            self._spark, self._left_values, LEFT_VALUES_SCHEMA
        )


class _HighCardinalityCells:
    """Distributed split search. Rows store raw values and margins; cells stay in a DataFrame."""

    def __init__(
        self,
        df: DataFrame,
        layout: FeatureLayout,
        n_partitions: int,
        keep: MaterializeFn,
    ) -> None:
        self._layout, self._keep = layout, keep
        self._rows = keep(df.withColumn("margin", F.lit(0.0)).repartition(n_partitions))
        self._cells = self._first_cells = None
        self._left_values = [
            create_local_dataframe(df.sparkSession, [], LEFT_VALUES_SCHEMA)
        ]

    def measure(self, target: str) -> tuple[float, _Split | None]:
        """Return the current mean loss and the best split for the ``target`` expression.

        A split between categories with equal means has a lower gain than one of the surrounding
        splits, unless all gains are zero. In that case the smallest left child wins, so only each
        feature's first cell is evaluated separately; otherwise such categories are grouped.
        """
        sums = _aggregate_cells(self._rows, target, _explode_cell_keys(self._layout))
        position = F.coalesce(
            "number", F.rint(F.col("total") / F.col("n") * MEAN_QUANTIZATION_STEPS)
        )
        self._cells = self._keep(sums.withColumn("position", position))
        first_cell = F.min(
            F.struct("position", F.isnull("text"), "text", "n", "total")
        ).alias("first")
        totals = ("sum(n) AS n_all", "sum(total) AS sum_all", "sum(loss) AS loss")
        feature_stats = self._cells.groupBy("slot").agg(
            first_cell, *map(F.expr, totals)
        )
        first_cells = feature_stats.selectExpr(
            "*",
            "first.position",
            "first.text",
            "first.n AS n_left",
            "first.total AS sum_left",
        ).drop("first")
        first_cells = (
            first_cells.toArrow().to_pandas().sort_values("slot", ignore_index=True)
        )
        self._first_cells = first_cells
        loss = float(first_cells["loss"].sum() / first_cells["n_all"].sum())

        position_stats = self._cells.groupBy("slot", "position").agg(
            F.sum("n").alias("n"), F.sum("total").alias("sum")
        )
        splits = (
            with_running_totals(
                position_stats, ["slot"], "position", ["n", "sum"], keep=self._keep
            )
            .selectExpr(
                "slot",
                "position",
                "n_total - n_running + n AS n_left",
                "sum_total - sum_running + sum AS sum_left",
                "n_total AS n_all",
                "sum_total AS sum_all",
            )
            .where("n_left < n_all")
        )
        max_gain = splits.agg(F.max(_compute_gain(splits))).first()[0] or 0.0
        best = (
            splits.where(_compute_gain(splits) >= _min_tied_gain(max_gain))
            .orderBy("slot", "n_left")
            .limit(1)
        )
        candidates = [
            best.toArrow().to_pandas(),
            first_cells[first_cells["n_left"] < first_cells["n_all"]],
        ]
        return loss, _find_best_split(
            pd.concat([pdf[splits.columns] for pdf in candidates])
        )

    def add(self, round_no: int, split: _Split, weight: float) -> None:
        """Update the margins with the split from the most recent ``measure`` call."""
        name = self._layout.names[split.slot]
        value = F.col("features")[self._layout.field(name)]

        def apply_stump(df: DataFrame, is_left: Column) -> DataFrame:
            leaf_value = F.when(is_left, split.left_value).otherwise(split.right_value)
            margin = F.col("margin") + weight * leaf_value
            return df.select("label", "features", margin.alias("margin"))

        if name not in self._layout.text:
            self._rows = apply_stump(self._rows, value <= split.position)
            return
        first_cell = self._first_cells.loc[split.slot]
        is_left = F.col("position") <= split.position
        if split.n_left == first_cell["n_left"]:
            is_left = F.col("text").eqNullSafe(first_cell["text"])
        left_df = self._cells.where((F.col("slot") == split.slot) & is_left).select(
            "text"
        )
        self._left_values.append(left_df.select(F.lit(round_no), "text"))

        # Wrap the join key in a struct to make the join null-safe.
        lookup_df = left_df.select(
            F.struct("text").alias("key"), F.lit(True).alias("is_left")
        )
        n_bytes = left_df.agg(F.sum(estimate_text_entry_bytes("text"))).first()[0]
        keyed_df = self._rows.withColumn("key", F.struct(value.alias("text")))
        joined_df = join_lookup(keyed_df, lookup_df, "key", n_bytes)
        self._rows = self._keep(apply_stump(joined_df, F.col("is_left")))

    def left_values(self) -> DataFrame:
        """Return the categories routed left by each text split added so far."""
        return materialize(reduce(lambda acc, df: acc.union(df), self._left_values))


def _explode_cell_keys(layout: FeatureLayout) -> Column:
    """Explode each example into one row per feature, with ``slot`` and ``number`` or ``text``."""
    structs = []
    for slot, name in enumerate(layout.names):
        value = f"features.{layout.field(name)}"
        number, text = (
            ("double(NULL)", value) if name in layout.text else (value, "string(NULL)")
        )
        structs.append(f"struct({slot} AS slot, {number} AS number, {text} AS text)")
    return F.expr(f"inline(array({', '.join(structs)}))")


def _array_sql(values: np.ndarray) -> str:
    """Encode an array as one SQL string, which Spark parses much faster than a list of literals."""
    return (
        f"CAST(split('{','.join(map(repr, values.tolist()))}', ',') AS array<double>)"
    )


def _aggregate_cells(df: DataFrame, target: str, keys: Column) -> DataFrame:
    """Compute row count ``n``, target sum ``total`` and summed ``loss`` per cell in ``keys``."""
    loss = log_loss(F.col("margin"), F.col("label"))
    exploded = df.select("*", F.expr(f"{target} AS target"), loss.alias("loss")).select(
        "target", "loss", keys
    )
    agg_exprs = ("count(*) AS n", "sum(target) AS total", "sum(loss) AS loss")
    return exploded.groupBy(exploded.columns[2:]).agg(*map(F.expr, agg_exprs))


def _compute_gain(candidates: DataFrame | pd.DataFrame) -> Column | pd.Series:
    """Return the reduction in squared error for each candidate split."""
    n_left = candidates["n_left"]
    n_right = candidates["n_all"] - candidates["n_left"]
    sum_left = candidates["sum_left"]
    sum_right = candidates["sum_all"] - candidates["sum_left"]
    mean_diff = sum_left / n_left - sum_right / n_right
    return mean_diff * mean_diff * n_left * n_right / candidates["n_all"]


def _min_tied_gain(max_gain: float) -> float:
    return max_gain - TIE_TOLERANCE * max(max_gain, TIE_TOLERANCE)


def _find_best_split(candidates: pd.DataFrame) -> _Split | None:
    if candidates.empty:
        return None
    gains = _compute_gain(candidates)
    best = (
        candidates[gains >= _min_tied_gain(gains.max())]
        .sort_values(["slot", "n_left"])
        .iloc[0]
    )
    n_left = int(best["n_left"])
    n_right = int(best["n_all"] - best["n_left"])
    return _Split(
        slot=int(best["slot"]),
        position=float(best["position"]),
        n_left=n_left,
        left_value=float(best["sum_left"]) / n_left,
        right_value=float(best["sum_all"] - best["sum_left"]) / n_right,
    )
