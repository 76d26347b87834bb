import uuid

import numpy as np
import pytest

from txrisk.operators import forest_search
from txrisk.operators.forest_search import ForestGrid, search_forests
from txrisk.operators.models import ForestSettings
from txrisk.operators.shared_trees import BINS, SharedTree

FEATURES = ["a", "b", "c", "d"]
BASE_SETTINGS = ForestSettings(trees=12)


@pytest.fixture(scope="module")
def rows(spark):
    exprs = [
        f"pmod(xxhash64(id, '{name}'), 1000) / 1000 AS {name}"
        for name in [*FEATURES, "noise"]
    ]
    return (
        spark.range(3000)
        .selectExpr(*exprs)
        .selectExpr(*FEATURES, "int(a + b * c + noise / 4 > 0.9) AS vd")
    )


def reference_leaf_probabilities(
    tree, bins, labels, weights, node_mask, node_seed, depth, min_leaf
):
    """Return each row's leaf probability from a reference tree grown recursively by exhaustive split search."""

    def impurity(mask):
        positive_rate = np.average(labels[mask], weights=weights[mask])
        return weights[mask].sum() * positive_rate * (1 - positive_rate)

    best_split, min_impurity = None, impurity(node_mask) - 1e-9
    for feature in np.argsort(node_seed * tree.multipliers[3:])[
        : tree.split_features if depth else 0
    ]:
        for split_bin in range(BINS):
            masks = [
                node_mask & (bins[feature] <= split_bin),
                node_mask & (bins[feature] > split_bin),
            ]
            if (
                min(weights[mask].sum() for mask in masks) >= min_leaf
                and sum(map(impurity, masks)) < min_impurity
            ):
                best_split, min_impurity = masks, sum(map(impurity, masks)) - 1e-9
    if best_split is None:
        return node_mask * np.average(labels[node_mask], weights=weights[node_mask])
    child_seeds = (node_seed ^ node_seed >> np.uint64(32)) * tree.multipliers[1:3]
    return sum(
        reference_leaf_probabilities(
            tree, bins, labels, weights, *child, depth - 1, min_leaf
        )
        for child in zip(best_split, child_seeds)
    )


@pytest.mark.parametrize("tree_no", range(4))
def test_shared_trees_match_independently_grown_trees(tree_no):
    rng = np.random.default_rng(tree_no)
    bins = rng.integers(BINS, size=(5, 1500), dtype=np.uint8)
    row_seeds = rng.integers(2**64, size=1500, dtype="u8")
    labels = (rng.random(1500) < (bins[0] + bins[1] + 10) / 85).astype(np.uint8)
    depths, min_leaf_sizes = [0, 2, 4], [1, 20, 200]
    tree = root = SharedTree.root(42, tree_no, 5, 2, min_leaf_sizes)
    for _ in range(4):
        tree = tree.grown(tree.count(bins, labels, row_seeds))
    votes = np.zeros((3, 3, 1500))
    tree.vote(bins, depths, votes)
    args = (
        root,
        bins,
        labels,
        root.bootstrap(row_seeds).astype(int),
        np.ones(1500, bool),
        root.draws[0],
    )
    np.testing.assert_allclose(
        votes,
        [
            [
                reference_leaf_probabilities(*args, depth, min_leaf)
                for min_leaf in min_leaf_sizes
            ]
            for depth in depths
        ],
    )


def test_larger_grid_adds_no_passes_and_preserves_accuracies(spark, rows, monkeypatch):
    def search_and_count_jobs(grid):
        sc = spark.sparkContext
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            result = search_forests(rows, FEATURES, grid)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return result.accuracies, len(sc.statusTracker().getJobIdsForGroup(job_group))

    baseline_accuracies, baseline_jobs = search_and_count_jobs(
        ForestGrid([3], [40], 2, BASE_SETTINGS)
    )
    monkeypatch.setattr(forest_search, "_MIN_ROWS_PER_TASK", 1000, raising=False)
    grid_accuracies, grid_jobs = search_and_count_jobs(
        ForestGrid([3, 1, 2], [40, 1, 300], 2, BASE_SETTINGS)
    )
    assert (
        baseline_accuracies.items() < grid_accuracies.items()
        and len(set(grid_accuracies.values())) > 3
    )
    assert grid_jobs <= baseline_jobs + 3
