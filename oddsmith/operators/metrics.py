"""ROC and precision-recall curves and related binary classification metrics.

Inputs have the grouping ``keys``, a finite ``score`` and a 0/1 ``label``. Rows are pre-aggregated
per distinct score, so ties add no cost and large groups are never sorted in a single task. AUC uses
the trapezoidal rule over the distinct scores. It is 0 for a group with no positives, and otherwise
1 for a group with no negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from oddsmith.execution import limit_sketch_partitions
from oddsmith.functions.columns import finite_or_null
from oddsmith.operators.joins import join_lookup
from oddsmith.operators.labels import Classes
from oddsmith.operators.ordering import with_running_totals
from oddsmith.operators.reshape import cells, add_missing_keys
from oddsmith.storage import MaterializeFn, materialize, scratch_tables

# Maps each supported tuning metric to its output column in ``compute_auc``.
METRICS = {"areaUnderROC": "roc_area", "areaUnderPR": "pr_area"}

# The 97.5th percentile of the standard normal distribution.
Z_95 = 1.959963984540054


def compute_curve_points(
    scored_df: DataFrame,
    keys: Sequence[str],
    bounded: bool = False,
    keep: MaterializeFn = materialize,
) -> DataFrame:
    """Compute class counts and their running totals per group and distinct score.

    ``positives`` and ``negatives`` count the rows at the score, ``tp`` and ``fp`` those at or
    above it, and ``n_positive`` and ``n_negative`` those of the whole group. Set ``bounded`` only
    if every group has at most a few thousand distinct scores.
    """
    counts = scored_df.groupBy(*keys, "score").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    totals = with_running_totals(
        counts, keys, "score", ["positives", "negatives"], bounded, keep
    )
    return totals.withColumnsRenamed(
        {
            "positives_running": "tp",
            "negatives_running": "fp",
            "positives_total": "n_positive",
            "negatives_total": "n_negative",
        }
    )


def compute_auc(
    scored_df: DataFrame,
    keys: Sequence[str],
    bounded: bool = False,
    also: Sequence[Column] = (),
    keep: MaterializeFn = materialize,
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``roc_area`` and ``pr_area`` per group.

    ``also`` lists extra aggregates over the ``compute_curve_points`` output, computed in the same
    pass.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    tp_above = F.col("tp") - positives
    # The first point has no predecessor, so the PR curve starts at that point's precision.
    prev_precision = F.coalesce(
        F.try_divide(tp_above, tp_above + F.col("fp") - negatives), precision
    )
    sums = (
        compute_curve_points(scored_df, keys, bounded, keep)
        .groupBy(*keys)
        .agg(
            F.sum(positives).alias("n_positive"),
            F.sum(negatives).alias("n_negative"),
            F.sum(negatives * (tp_above + positives / 2)).alias("pairs_in_order"),
            F.sum(positives * (prev_precision + precision) / 2).alias("precision_sum"),
            *also,
        )
    )
    n_positive = F.col("n_positive")
    n_negative = F.col("n_negative")
    single_class_auc = F.when(n_positive == 0, 0.0).when(n_negative == 0, 1.0)
    n_pairs = n_positive.cast("double") * n_negative
    return sums.select(
        "*",
        single_class_auc.otherwise(F.col("pairs_in_order") / n_pairs).alias("roc_area"),
        single_class_auc.otherwise(F.col("precision_sum") / n_positive).alias(
            "pr_area"
        ),
    ).drop("pairs_in_order", "precision_sum")


def fetch_areas(scored_df: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Collect ``compute_auc`` results for a small number of groups and clean up scratch tables."""
    with scratch_tables(scored_df.sparkSession, "points") as materialize_fn:
        return compute_auc(scored_df, keys, keep=materialize_fn).collect()


def compute_single_feature_auc(
    df: DataFrame, columns: Sequence[str], classes: Classes
) -> DataFrame:
    """Compute the ROC AUC of each numeric ``feature``, using its finite values as the score."""
    finite_cols = [finite_or_null(name).alias(name) for name in columns]
    labelled_df = df.where(classes.is_class()).select(
        *finite_cols, classes.label().alias("_label")
    )
    scored_df = cells(
        labelled_df, columns, "feature", "score", [F.col("_label").alias("label")]
    )
    auc_df = compute_auc(scored_df.where(F.col("score").isNotNull()), ["feature"]).drop(
        "pr_area"
    )
    return add_missing_keys(auc_df, "feature", columns).fillna(0)


def compute_curves(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ROC and PR curves, with one row per group and distinct score (``threshold``)."""
    return compute_curve_points(scored_df, keys).select(
        *keys,
        F.col("score").alias("threshold"),
        "tp",
        "fp",
        F.try_divide("tp", "n_positive").alias("tp_rate"),
        F.try_divide("fp", "n_negative").alias("fp_rate"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("ppv"),
    )


def find_best_f1_threshold(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the threshold that maximises F1 per group, breaking ties by the highest threshold."""
    best = compute_curve_points(scored_df, keys).groupBy(*keys).agg(_best_f1_point())
    return best.select(
        *keys, "best.threshold", "best.tp", "best.fp", "best.fn", "best.f1"
    )


def summarize_metrics(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute both AUCs, ``accuracy`` at 0.5 and the best F1 per group from the same curve points."""
    n_correct = F.when(F.col("score") > 0.5, F.col("positives")).otherwise(
        F.col("negatives")
    )
    metrics_df = compute_auc(
        scored_df, keys, also=[F.sum(n_correct).alias("n_right"), _best_f1_point()]
    )
    accuracy = F.col("n_right") / (F.col("n_positive") + F.col("n_negative"))
    best_f1_cols = {
        "best_threshold": F.col("best.threshold"),
        "best_f1": F.col("best.f1"),
    }
    return metrics_df.withColumns({"accuracy": accuracy, **best_f1_cols}).drop(
        "n_right", "best"
    )


def _best_f1_point() -> Column:
    tp = F.col("tp")
    fp = F.col("fp")
    fn = F.col("n_positive") - F.col("tp")
    candidate = F.struct(
        (2 * tp / (2 * tp + fp + fn)).alias("f1"),
        F.col("score").alias("threshold"),
        tp,
        fp,
        fn.alias("fn"),
    )
    return F.max(candidate).alias("best")


def compute_roc_auc_interval(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ROC AUC and its 95% confidence interval for groups that contain both classes.

    The interval approximates the central 95% of the bootstrap distribution without resampling.
    The AUC is the mean, over either class, of the placement values: the fraction of the other
    class that a row is correctly ranked against. Their variance gives the variance of the AUC
    (DeLong, DeLong and Clarke-Pearson, 1988), and their third moment corrects both bounds for
    skewness (the Cornish-Fisher expansion), which matters for AUCs near 0 and 1.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    n_positive = F.col("n_positive")
    n_negative = F.col("n_negative")
    points = compute_curve_points(scored_df, keys)
    placements = {
        "positive": (positives, 1 - (F.col("fp") - negatives / 2) / n_negative),
        "negative": (negatives, (F.col("tp") - positives / 2) / n_positive),
    }
    moments = (
        points.where((n_positive > 0) & (n_negative > 0))
        .groupBy(*keys)
        .agg(
            F.sum(positives).alias("n_positive"),
            F.sum(negatives).alias("n_negative"),
            *[
                (F.sum(weight * F.pow(placement, power)) / F.sum(weight)).alias(
                    f"{class_name}_{power}"
                )
                for class_name, (weight, placement) in placements.items()
                for power in (1, 2, 3)
            ],
        )
    )

    auc = F.col("negative_1")
    variance, third_moment = F.lit(0.0), F.lit(0.0)
    for class_name in placements:
        n = F.col(f"n_{class_name}")
        m2 = F.col(f"{class_name}_2")
        m3 = F.col(f"{class_name}_3")
        variance += F.greatest(m2 - auc * auc, F.lit(0.0)) / n
        third_moment += (m3 - 3 * auc * m2 + 2 * F.pow(auc, 3)) / F.pow(n, 2)
    interval_stats = moments.select(
        *keys,
        (n_positive + n_negative).alias("n_rows"),
        auc.alias("roc_area"),
        (Z_95 * F.sqrt(variance)).alias("half_width"),
        (F.try_divide(third_moment, variance) * (Z_95**2 - 1) / 6).alias("skew"),
    )
    auc = F.col("roc_area")
    half_width = F.col("half_width")
    centre = auc + _clamp(F.coalesce("skew", F.lit(0.0)), -half_width, half_width)
    return interval_stats.select(
        *keys,
        "n_rows",
        "roc_area",
        _clamp(centre - half_width, F.lit(0.0), F.lit(1.0)).alias("roc_low"),
        _clamp(centre + half_width, F.lit(0.0), F.lit(1.0)).alias("roc_high"),
    )


def compute_binned_auc(scored_df: DataFrame, key: str, n_bins: int = 1000) -> DataFrame:
    """Approximate both AUCs from about ``n_bins`` bins per group, without shuffling input rows.

    Each class's quantiles supply half of the bin edges, so no bin holds a large fraction of either
    class, even with class imbalance or tightly clustered scores. A high-frequency score becomes an
    edge and gets its own curve point.
    """
    edges = materialize(
        sketch_class_quantiles(
            limit_sketch_partitions(scored_df), [key], n_bins // 2
        ).select(
            key,
            F.array_sort(F.array_union("positive_points", "negative_points")).alias(
                "edges"
            ),
        ),
        "score-edges",
    )
    with_edges = join_lookup(
        scored_df, edges, key, lookup_bytes=edges.count() * n_bins * 8
    )
    # Binary search for the number of edges below the score, using one projection per step.
    n_below = F.col("below")
    with_edges = with_edges.withColumn("below", F.lit(0))
    for step in (1 << power for power in reversed(range(n_bins.bit_length()))):
        is_above = F.get("edges", n_below + (step - 1)) < F.col("score")
        with_edges = with_edges.withColumn(
            "below", n_below + F.when(is_above, step).otherwise(0)
        )
    bin_index = 2 * n_below + F.get("edges", n_below).eqNullSafe(F.col("score")).cast(
        "int"
    )
    binned = with_edges.select(key, bin_index.cast("double").alias("score"), "label")
    return compute_auc(binned, [key], bounded=True)


def sketch_class_quantiles(
    scored_df: DataFrame, keys: Sequence[str], n_quantiles: int
) -> DataFrame:
    """Approximate ``n_quantiles`` evenly spaced score quantiles per group and class.

    The sketches are mergeable and bounded in size, so this works on streaming DataFrames. A missing
    class yields an empty array.
    """
    probabilities = ", ".join(f"{(i + 0.5) / n_quantiles}D" for i in range(n_quantiles))
    agg_exprs = []
    for class_name, label in (("positive", 1), ("negative", 0)):
        sketch = f"percentile_approx(IF(label = {label}, score, NULL), array({probabilities}), 10000)"
        agg_exprs += [
            F.count_if(F.col("label") == label).alias(f"n_{class_name}"),
            F.expr(f"coalesce({sketch}, array())").alias(f"{class_name}_points"),
        ]
    return scored_df.groupBy(*keys).agg(*agg_exprs)


def estimate_roc_auc_from_quantiles(
    sketches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Estimate the ROC AUC from ``sketch_class_quantiles``, to within about ``1 / n_quantiles``."""
    points = F.expr(
        """concat(transform(positive_points, score -> struct(score, 1 AS label)),
            transform(negative_points, score -> struct(score, 0 AS label)))"""
    )
    class_counts = F.struct("n_positive", "n_negative").alias("sizes")
    sample = sketches.select(
        *keys, class_counts, F.inline(points).alias("score", "label")
    )
    return compute_auc(sample, [*keys, "sizes"], bounded=True).select(
        *keys, "sizes.*", "roc_area"
    )


def compute_confusion_metrics(
    scored_df: DataFrame, keys: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Compute confusion matrix metrics for ``score > threshold``. Undefined ratios are null."""
    predicted = F.col("score") > threshold
    actual = F.col("label") == 1
    tp, fp, tn, fn = (F.col(name) for name in ("tp", "fp", "tn", "fn"))
    counts = scored_df.groupBy(*keys).agg(
        F.count_if(predicted & actual).alias("tp"),
        F.count_if(predicted & ~actual).alias("fp"),
        F.count_if(~predicted & ~actual).alias("tn"),
        F.count_if(~predicted & actual).alias("fn"),
    )
    return counts.withColumns(
        {
            "accuracy": (tp + tn) / (tp + fp + tn + fn),
            "ppv": F.try_divide(tp, tp + fp),
            "recall": F.try_divide(tp, tp + fn),
            "f1": F.try_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def calibration(
    scored_df: DataFrame, keys: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compare predicted probabilities with the observed positive rate in equal-width bins."""
    bin_index = F.least(F.floor(F.col("score") * n_bins), F.lit(n_bins - 1)).cast("int")
    return scored_df.groupBy(*keys, bin_index.alias("band")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("positive_share"),
        F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("brier"),
    )


def _clamp(value: Column, low: Column, high: Column) -> Column:
    return F.least(F.greatest(value, low), high)
