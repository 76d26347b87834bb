"""Random forest hyperparameter grid search with stratified cross-validation.

The forests for all candidates and folds are trained together, with one pass over the data per depth level.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from txrisk.checks import require_both_labels
from txrisk.operators import forest_growth
from txrisk.operators.columns import drop_missing
from txrisk.operators.models import ForestSettings
from txrisk.operators.shared_trees import SharedTree
from txrisk.operators.splits import stratified_folds
from txrisk.schema import LABEL, MODEL_FEATURES
from txrisk.sources.storage import scratch_scope
from txrisk.sources.tables import create_small_table

# Each task shuffles histograms for every tree of every fold, so smaller tasks are not worth the overhead.
_MIN_ROWS_PER_TASK = 4_000


@dataclass(frozen=True)
class ForestGrid:
    """Hyperparameter grid to search. All other settings come from ``base``."""

    max_depths: Sequence[int] = (3, 5, 7)
    min_leaves: Sequence[int] = (1, 2, 5)
    folds: int = 5
    base: ForestSettings = ForestSettings()


@dataclass(frozen=True)
class ForestSearchResult:
    """Mean cross-validation accuracy of each candidate on ``train_count`` rows."""

    accuracies: dict[ForestSettings, float]
    train_count: int

    @property
    def best(self) -> ForestSettings:
        """The most accurate candidate, with ties broken by smallest ``max_depth``, then smallest ``min_leaf``."""
        return min(
            self.accuracies,
            key=lambda s: (-self.accuracies[s], s.max_depth, s.min_leaf),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per candidate."""
        rows = [
            (
                settings.max_depth,
                settings.min_leaf,
                self.train_count,
                accuracy,
                settings == self.best,
            )
            for settings, accuracy in self.accuracies.items()
        ]
        schema = "max_depth int, min_leaf int, train_count bigint, mean_accuracy double, is_best boolean"
        return create_small_table(spark, rows, schema)


@scratch_scope()
def search_forests(
    train: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    grid: ForestGrid = ForestGrid(),
) -> ForestSearchResult:
    """Cross-validate every candidate on the same stratified folds, dropping rows with a missing feature or label."""
    valid_df = drop_missing(train, [*features, LABEL]).select(*features, LABEL)
    row_count, event_count = valid_df.agg(count("*"), F.sum(LABEL)).first()
    require_both_labels(row_count, event_count)
    depths = sorted(set(grid.max_depths))
    leaf_sizes = sorted(set(grid.min_leaves))
    if (
        min(depths) < 0
        or min(*leaf_sizes, grid.base.trees, grid.base.split_features) < 1
    ):
        raise ValueError(
            "No depth may be negative, and trees, candidate features and leaf sizes must be at least 1"
        )

    examples_df = forest_growth.to_training_examples(
        stratified_folds(valid_df, LABEL, folds=grid.folds), features, grid.base.seed
    )
    folds = sorted(
        row.fold_no for row in examples_df.select("fold_no").distinct().collect()
    )

    edges = forest_growth.compute_bin_edges(examples_df, folds)
    num_features = len(features)
    blocks = forest_growth.build_binned_blocks(
        examples_df, edges, row_count, _MIN_ROWS_PER_TASK
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        trees = {
            (fold_no, tree_no): SharedTree.root(
                grid.base.seed,
                tree_no,
                num_features,
                grid.base.split_features,
                leaf_sizes,
            )
            for fold_no, tree_no in product(folds, range(grid.base.trees))
        }
        for _ in range(max(*depths, 1)):
            trees = forest_growth.grow_next_level(blocks, trees)
        cv_scores = _mean_cv_accuracies(blocks, trees, depths)
    finally:
        blocks.unpersist()

    accuracies = {
        replace(grid.base, max_depth=depth, min_leaf=leaf_size): float(
            cv_scores[depths.index(depth), leaf_sizes.index(leaf_size)]
        )
        for depth, leaf_size in product(grid.max_depths, grid.min_leaves)
    }
    return ForestSearchResult(accuracies, row_count)


def _mean_cv_accuracies(
    blocks: RDD, trees: dict[tuple[int, int], SharedTree], depths: list[int]
) -> np.ndarray:
    """Return the held-out accuracy averaged over folds, indexed by depth and minimum leaf size."""
    trees_bc = blocks.context.broadcast(trees)

    def evaluate_block(block: Row) -> tuple[int, np.ndarray]:
        bins, labels, _, bitsets = forest_growth.unpack_block(block)
        forest = list(forest_growth.get_fold_trees(trees_bc, block.fold_no).values())
        votes = np.zeros((len(depths), len(forest[0].min_leaves), len(labels)))
        for tree in forest:
            tree.vote(bins, depths, votes, bitsets)
        correct = ((votes / len(forest) > 0.5) == labels).sum(axis=2)
        return block.fold_no, np.array([correct, np.full_like(correct, len(labels))])

    fold_counts = (
        blocks.filter(lambda block: block.held_out)
        .map(evaluate_block)
        .reduceByKey(np.add, 1)
        .collectAsMap()
    )
    trees_bc.destroy()
    return np.mean(
        [
            correct / total
            for correct, total in map(fold_counts.get, sorted(fold_counts))
        ],
        axis=0,
    )
