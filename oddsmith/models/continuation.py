"""Incremental boosting from stored margins, to support warm starts and early stopping.

MLlib's boosting cannot start from an existing model or be stopped externally. Here the examples are
kept as a table of bins and margins in shared storage. MLlib fits one regression tree to the
residuals, and a single shuffle-free pass adds its predictions to the margins. The cost per tree is
therefore constant, lineage never grows, and recovering from executor loss only takes a reread. With
a journal, an application failure loses at most one tree.

For large datasets, ``Booster`` fits the same trees from cached margins, without a table per tree.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from itertools import count

from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import choose_wave_aligned_task_count
from oddsmith.functions.scores import log_loss, pseudo_residual
from oddsmith.models.binning import bin_examples
from oddsmith.models.boosting import (
    SEED,
    FeatureEncoding,
    BoostingParams,
    needs_booster,
)
from oddsmith.models.scoring import margin
from oddsmith.models.training_set import (
    TrainingResources,
    TrainingSet,
    staged,
    select_usable_examples,
)
from oddsmith.models.tree_sql import tree_sql
from oddsmith.models.trees import TreeNode, TreeModel, load_model
from oddsmith.operators.features import FeatureLayout
from oddsmith.operators.labels import Classes
from oddsmith.storage import (
    StagedTable,
    list_committed_folders,
    new_version_path,
    scratch_folder,
    store,
)


@dataclass(frozen=True)
class BoostingStep:
    """A new tree and the mean log losses after adding it.

    ``held_out_loss`` is ``None`` if there are no held-out rows.
    """

    tree_no: int
    tree: dict[int, TreeNode]
    train_loss: float
    held_out_loss: float | None


def extend(
    model: TreeModel,
    df: DataFrame,
    classes: Classes,
    settings: BoostingParams = BoostingParams(),
    exclude: Collection[str] = ("id",),
    resources: TrainingResources = TrainingResources(),
    journal_path: str | None = None,
) -> TreeModel:
    """Add ``settings.max_iter`` trees fitted on ``df`` to a model of ``classes.positive``.

    Existing trees are evaluated once and left unchanged. New trees continue their numbering and may
    split on any column except the target and ``exclude``. Rows with an unrecognized label or a
    missing numeric feature are skipped; if no rows remain, no trees are added.
    """
    layout = FeatureLayout.of(df.schema, {classes.target, *exclude})
    with (
        staged(
            select_usable_examples(df, layout, classes), layout, resources
        ) as training,
        boosting_steps(training, settings, None, model, journal_path) as steps,
    ):
        return TreeModel(model.trees | {step.tree_no: step.tree for step in steps})


@contextmanager
def boosting_steps(
    training: TrainingSet,
    settings: BoostingParams,
    held_out: int | None = None,
    start: TreeModel = TreeModel({}),
    journal_path: str | None = None,
) -> Iterator[Iterator[BoostingStep]]:
    """Provide a lazy iterator over at most ``settings.max_iter`` boosting steps.

    Trees are fitted on the examples outside the held-out fold, continuing from ``start``. As in
    ``fit_trees``, a model's first tree is fitted directly to the labels and has full weight. At
    most two margin tables exist at a time, and all are deleted when the context exits.

    If ``journal_path`` is set, each step is written there before it is yielded. A later call with
    the same examples, initial model, depth and step size loads those steps instead of refitting.
    """
    spark = training.rows.sparkSession

    def resume_from_journal(exit_stack: ExitStack) -> Iterator[BoostingStep]:
        run_key = (
            training.fingerprint,
            held_out,
            start,
            settings.max_depth,
            settings.step_size,
        )
        run_dir = (
            f"{journal_path}/{hashlib.sha256(repr(run_key).encode()).hexdigest()[:32]}"
        )
        completed = _load_completed_steps(spark, run_dir)[: settings.max_iter]
        yield from completed
        resumed_model = TreeModel(
            start.trees | {step.tree_no: step.tree for step in completed}
        )
        remaining_settings = replace(
            settings, max_iter=settings.max_iter - len(completed)
        )
        for step in _run_boosting_steps(
            training, remaining_settings, held_out, resumed_model, exit_stack
        ):
            _record(spark, step, run_dir)
            yield step

    with ExitStack() as stack:
        yield (
            resume_from_journal(stack)
            if journal_path
            else _run_boosting_steps(training, settings, held_out, start, stack)
        )


def _run_boosting_steps(
    training: TrainingSet,
    settings: BoostingParams,
    held_out: int | None,
    start: TreeModel,
    exit_stack: ExitStack,
) -> Iterator[BoostingStep]:
    if not training.size(held_out) or settings.max_iter < 1:
        return
    spark = training.rows.sparkSession
    encoding = FeatureEncoding(training, held_out)
    first_tree_no = max(start.trees, default=0) + 1
    tree_numbers = range(first_tree_no, first_tree_no + settings.max_iter)
    if needs_booster(training.size(held_out)):
        max_depth = settings.checked().max_depth
        blocks = exit_stack.enter_context(training.blocks_after(start))
        booster = exit_stack.enter_context(encoding.booster(blocks))
        for tree_no in tree_numbers:
            weight = settings.residual_weight(
                tree_no == first_tree_no and not start.trees
            )
            (tree,), (losses,) = booster.grow(max_depth, [weight]), booster.losses()
            yield BoostingStep(tree_no, tree, *losses)
        return

    n_partitions = training.resources.n_partitions or choose_wave_aligned_task_count(
        spark, training.size()
    )
    df = exit_stack.enter_context(
        StagedTable(_compute_initial_margins(training, encoding, start), n_partitions)
    )
    is_held_out = F.col("fold").eqNullSafe(held_out)
    regressor = DecisionTreeRegressor(
        maxDepth=settings.max_depth,
        maxBins=encoding.max_bins,
        cacheNodeIds=training.resources.cache_node_ids,
        seed=SEED,
    )
    label = F.col("label")
    margin_col = F.col("margin")
    losses = [
        F.avg(F.when(cond, log_loss(margin_col, label)))
        for cond in (~is_held_out, is_held_out)
    ]

    for tree_no in tree_numbers:
        is_first = tree_no == first_tree_no and not start.trees
        target = 2 * label - 1 if is_first else pseudo_residual(margin_col, label)
        train_df = df.where(~is_held_out).select(
            target.alias("label"), encoding.vector()
        )
        mllib_tree = regressor.fit(train_df)
        tree = encoding.lift(
            _extract_nodes(spark, mllib_tree), 1.0 if is_first else settings.step_size
        )
        df = _replace(
            exit_stack,
            df.withColumn(
                "margin", margin_col + _build_tree_expression(tree, encoding)
            ),
        )
        yield BoostingStep(tree_no, tree, *df.agg(*losses).first())


def _compute_initial_margins(
    training: TrainingSet, encoding: FeatureEncoding, start: TreeModel
) -> DataFrame:
    layout = training.layout
    initial_margin = (
        margin(start, layout, F.col("features")) if start.trees else F.lit(0.0)
    )
    examples_df = training.rows.withColumn("margin", initial_margin)
    return bin_examples(
        examples_df, layout, training.edges, encoding.categories, ["fold", "margin"]
    )


def _build_tree_expression(
    tree: dict[int, TreeNode], encoding: FeatureEncoding
) -> Column:
    """Return a tree's margin contribution for binned rows, matching the stored tree's routing."""
    return F.expr(tree_sql(tree, encoding.goes_left_sql))


def _replace(exit_stack: ExitStack, df: DataFrame) -> DataFrame:
    """Materialize ``df`` before releasing the table it was computed from."""
    with ExitStack() as new_stack:
        stored_df = store(
            df, new_stack.enter_context(scratch_folder(df.sparkSession, "margins"))
        )
        exit_stack.close()
        exit_stack.enter_context(new_stack.pop_all())
    return stored_df


def _record(spark: SparkSession, step: BoostingStep, run_dir: str) -> None:
    losses = F.lit([step.train_loss, step.held_out_loss])
    nodes_df = (
        TreeModel({step.tree_no: step.tree})
        .to_frame(spark)
        .withColumn("losses", losses)
    )
    nodes_df.coalesce(1).write.parquet(new_version_path(run_dir, step.tree_no))


def _load_completed_steps(spark: SparkSession, run_dir: str) -> list[BoostingStep]:
    """Load the committed steps from the journal, in tree order."""
    if not (paths := list_committed_folders(spark, f"{run_dir}/*")):
        return []
    nodes_df = spark.read.parquet(*paths).withColumn("model_name", F.lit("journal"))
    losses = dict(
        nodes_df.where(F.col("node_no") == 1).select("tree_no", "losses").collect()
    )
    trees = load_model(nodes_df, "journal").trees
    return [
        BoostingStep(tree_no, tree, *losses[tree_no]) for tree_no, tree in trees.items()
    ]


def _extract_nodes(
    spark: SparkSession, mllib_tree: DecisionTreeRegressionModel
) -> dict[int, Row]:
    """Return a tree's nodes by ID in MLlib's saved format.

    Reading the nodes from the JVM is much faster than saving each tree.
    """
    nodes = {}
    node_ids = count()
    array_to_string = spark._jvm.java.util.Arrays.toString

    def visit(node) -> int:
        node_id = next(node_ids)
        split = None
        children = (-1, -1)
        if node.numDescendants():
            java_split = node.split()
            is_numeric = java_split.getClass().getSimpleName() == "ContinuousSplit"
            split_values = (
                [java_split.threshold()]
                if is_numeric
                else json.loads(array_to_string(java_split.leftCategories()))
            )
            split = Row(
                featureIndex=java_split.featureIndex(),
                leftCategoriesOrThreshold=split_values,
            )
            children = visit(node.leftChild()), visit(node.rightChild())
        nodes[node_id] = Row(
            prediction=node.prediction(),
            rawCount=node.impurityStats().rawCount(),
            leftChild=children[0],
            rightChild=children[1],
            split=split,
        )
        return node_id

    visit(mllib_tree._java_obj.rootNode())
    return nodes
