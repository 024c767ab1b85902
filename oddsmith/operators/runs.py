"""Validate, compare and blend the results of scoring runs.

``run_scores`` has one row per scored case: ``run_id``, ``id``, ``site_id``, the class
probabilities ``probability`` (an array or an MLlib vector) and the true class ``outcome``.
``runs`` has the columns ``run_id`` and ``started_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.functions.scores import is_valid_score, positive_probability
from oddsmith.operators.ordering import with_percentile_rank


def with_score(run_scores: DataFrame) -> DataFrame:
    """Add a ``score`` column with the positive-class probability, without validating it."""
    probabilities = F.col("probability")
    if isinstance(run_scores.schema["probability"].dataType, VectorUDT):
        probabilities = F.when(
            probabilities.isNotNull(), vector_to_array(probabilities)
        )
    return run_scores.withColumn("score", positive_probability(probabilities))


def format_result(
    run_scores: DataFrame, target: str, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Select the key columns and the positive-class probability, aliased to ``target``."""
    return with_score(run_scores).select(*keys, F.col("score").alias(target))


def filter_evaluable_rows(run_scores: DataFrame) -> DataFrame:
    """Return the rows used for metrics: those with a valid ``score`` and a ``label`` of 0 or 1."""
    is_evaluable = is_valid_score(F.col("score")) & F.col("outcome").isin(0, 1)
    return (
        with_score(run_scores).where(is_evaluable).withColumnRenamed("outcome", "label")
    )


def get_max_scores(
    run_scores: DataFrame, keys: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Deduplicate cases within each group, keeping the highest valid ``score``."""
    valid_df = with_score(run_scores).where(is_valid_score(F.col("score")))
    return valid_df.groupBy(*keys, "id").agg(F.max("score").alias("score"))


def validate_runs(run_scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Check that each run has exactly one valid probability for every case it scored."""
    score = F.col("score")
    is_score_missing = score.isNull() | F.isnan(score)
    case_counts_df = (
        with_score(run_scores)
        .groupBy("run_id", "id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_score_missing).alias("n_no_score"),
            F.count_if(~is_score_missing & ~is_valid_score(score)).alias(
                "n_out_of_range"
            ),
        )
    )
    run_counts_df = case_counts_df.groupBy("run_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_ids"),
        F.count_if(F.col("n_rows") > 1).alias("n_repeated_ids"),
        F.sum("n_no_score").alias("n_no_score"),
        F.sum("n_out_of_range").alias("n_out_of_range"),
    )
    count_cols = run_counts_df.columns[1:]
    n_distinct_ids = run_scores.agg(F.count_distinct("id")).scalar()
    n_violations = (
        F.col("n_repeated_ids") + F.col("n_no_score") + F.col("n_out_of_range")
    )
    return (
        run_counts_df.join(
            runs.select("run_id", F.lit(True).alias("listed")), "run_id", "full"
        )
        .fillna(0, count_cols)
        .select(
            "run_id",
            F.col("listed").isNotNull().alias("is_listed"),
            *count_cols,
            (n_distinct_ids - F.col("n_ids")).alias("n_absent_ids"),
            ((F.col("n_rows") > 0) & (n_violations == 0)).alias("is_sound"),
        )
    )


def compare_runs(run_scores: DataFrame) -> DataFrame:
    """Compare each pair of runs on the cases that both scored.

    Scores are deduplicated per run and case before the self-join, so a case contributes at most
    one row to each run pair. Those rows are partially aggregated before the next shuffle.
    """
    scores_df = get_max_scores(run_scores)
    left_df = scores_df.select(
        F.col("run_id").alias("run_a"), "id", F.col("score").alias("a")
    )
    right_df = scores_df.select(
        F.col("run_id").alias("run_b"), "id", F.col("score").alias("b")
    )
    a, b = F.col("a"), F.col("b")
    both_have_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    correlation = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return (
        left_df.join(right_df, "id")
        .where(F.col("run_a") < F.col("run_b"))
        .groupBy("run_a", "run_b")
        .agg(
            F.count("*").alias("n_shared"),
            F.avg(F.abs(a - b)).alias("mean_abs_diff"),
            F.max(F.abs(a - b)).alias("max_abs_diff"),
            F.count_if((a > 0.5) != (b > 0.5)).alias("n_flipped"),
            F.when(both_have_variance, correlation).alias("correlation"),
        )
    )


def blend_runs(run_scores: DataFrame) -> DataFrame:
    """Average each case's score and percentile rank across the runs that scored it."""
    ranked_df = with_percentile_rank(
        get_max_scores(run_scores), ["run_id"], "score", identity="id"
    )
    return ranked_df.groupBy("id").agg(
        F.count("*").alias("n_runs"),
        F.avg("score").alias("mean_score"),
        F.avg("rank_share").alias("mean_rank"),
    )


def get_top_cases(
    run_scores: DataFrame, keys: Sequence[str], n_cases: int
) -> DataFrame:
    """Return the top cases by score per group, ranked in ``place``. Ties go to the lower id.

    Spark pushes the row-number filter down as a per-task limit before the shuffle, so only the
    top rows of a large group are shuffled.
    """
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    ranked_df = get_max_scores(run_scores, keys).withColumn(
        "place", F.row_number().over(rank_window)
    )
    return ranked_df.where(F.col("place") <= n_cases)
