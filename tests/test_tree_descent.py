from unittest.mock import patch

import numpy as np
import pytest

from txrisk.operators import shared_trees
from txrisk.operators.shared_trees import BINS, SharedTree


def fit_and_predict_tree(row_count, depths, leaf_sizes):
    rng = np.random.default_rng(row_count)
    bins = rng.integers(BINS, size=(5, row_count), dtype=np.uint8)
    labels = (rng.random(row_count) < (bins[0] + bins[1] + 10) / 85).astype(np.uint8)
    draws = rng.integers(2**64, size=row_count, dtype="u8")
    tree = SharedTree.root(42, 0, 5, 2, leaf_sizes)
    for _ in range(max(depths)):
        tree = tree.grown(tree.count(bins, labels, draws))
    votes = np.zeros((len(depths), len(leaf_sizes), row_count))
    tree.vote(bins, depths, votes)
    return tree, bins, votes


def test_tree_traversal_avoids_per_row_steps():
    with patch.object(shared_trees, "_step", wraps=shared_trees._step) as step_spy:
        _, _, votes = fit_and_predict_tree(3000, [3, 5, 7], [1])
    assert step_spy.call_count == 0 and len(np.unique(votes)) > 30


@pytest.mark.parametrize("row_count", [0, 1, 64, 1001])
def test_predictions_match_leaf_probabilities_at_any_depth(row_count):
    depths, leaf_sizes = [10, 0, 3, 8, 9], [1, 15]
    tree, bins, votes = fit_and_predict_tree(row_count, depths, leaf_sizes)

    def predict_row(row, depth, size_idx):
        node = 0
        for feature, last_bin, left in tree.splits[:depth]:
            node = left[size_idx, node] + (
                row[feature[size_idx, node]] > last_bin[size_idx, node]
            )
        return tree.shares[depth][node]

    assert votes.tolist() == [
        [[predict_row(row, depth, i) for row in bins.T] for i in range(2)]
        for depth in depths
    ]
