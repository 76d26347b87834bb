"""Executor-side routines that grow a random forest tree level by level for several minimum leaf sizes at once.

A row's bootstrap weight and a node's candidate features depend only on the seed and the tree index. A shallower
tree is therefore a truncation of the deeper one, and trees with different minimum leaf sizes share nodes until that
constraint makes their splits diverge. Shared nodes are counted once, and each tree is the same as if trained alone.

Every pass routes all rows through all trees, using bitsets (64 rows per word) that are shared across trees.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

# Bins per feature, matching Spark ML's default maxBins.
BINS = 32

# Inverse CDF of Poisson(1): maps 16 random bits to the number of times the bootstrap samples a row.
_BOOTSTRAP_WEIGHTS = np.cumsum(
    [1 / math.e / math.factorial(k) for k in range(12)]
).searchsorted(np.arange(0.5, 2**16) / 2**16)
_BOOTSTRAP_WEIGHTS = _BOOTSTRAP_WEIGHTS.astype(np.uint8)

# The number of bitsets doubles with each level. Paths fill a byte at this depth; beyond it, rows are routed individually.
_BIT_SET_LEVELS = 8


class Splits(NamedTuple):
    """Splits by leaf size and node: rows with ``feature`` bin <= ``last_bin`` go to ``left``, others to ``left + 1``."""

    feature: np.ndarray
    last_bin: np.ndarray
    left: np.ndarray


def cut_points(values: np.ndarray) -> np.ndarray:
    """Return split thresholds: midpoints between distinct values, or only those near quantiles if there are too many."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= BINS:
        return midpoints
    midranks = np.cumsum(counts) - counts / 2
    quantile_indices = (
        midranks.searchsorted(np.arange(1, BINS) * len(values) / BINS) - 1
    )
    return midpoints[np.unique(quantile_indices.clip(0, len(midpoints) - 1))]


def bitsets_above_bins(bins: np.ndarray) -> np.ndarray:
    """Return a bitset of the rows in higher bins for each (feature, bin) pair, in feature-major order."""
    padded = np.pad(bins, ((0, 0), (0, -bins.shape[1] % 64)))
    bitsets = np.stack(
        [np.packbits(padded > last_bin, axis=1) for last_bin in range(BINS)], axis=1
    )
    return bitsets.reshape(len(bins) * BINS, bitsets.shape[2]).view(np.uint64)


@dataclass(frozen=True)
class SharedTree:
    """A tree's ``splits``, node ``sizes`` and positive rates (``shares``) per depth, plus its deepest nodes' state.

    For the deepest nodes, ``draws`` holds their random hashes, ``used`` marks which leaf sizes use them, and
    ``growing`` marks those that may still split. A leaf is carried to the next level as its own only child. Input
    data is passed as ``bins``, a (feature, row) matrix. Callers with many trees should also pass the result of
    ``bitsets_above_bins`` so that it is computed only once.
    """

    min_leaves: np.ndarray
    split_features: int
    multipliers: np.ndarray
    draws: np.ndarray
    used: np.ndarray
    growing: np.ndarray
    splits: tuple[Splits, ...] = ()
    shares: tuple[np.ndarray, ...] = ()
    sizes: tuple[np.ndarray, ...] = ()

    @classmethod
    def root(
        cls,
        seed: int,
        tree_no: int,
        width: int,
        split_features: int,
        min_leaf_sizes: list[int],
    ) -> "SharedTree":
        """Create a single-node tree with odd hash multipliers: one for rows, one per child side and one per feature."""
        odd_randoms = np.random.SeedSequence([seed % 2**64, tree_no]).generate_state(
            4 + width, np.uint64
        ) | np.uint64(1)
        used = np.ones((len(min_leaf_sizes), 1), bool)
        return cls(
            np.array(min_leaf_sizes),
            split_features,
            odd_randoms[1:],
            odd_randoms[:1],
            used,
            np.ones(1, bool),
        )

    def bootstrap(self, row_hashes: np.ndarray) -> np.ndarray:
        """Return the number of times each row appears in this tree's bootstrap sample."""
        return _BOOTSTRAP_WEIGHTS.take(
            (row_hashes * self.multipliers[0] >> np.uint64(48)).view(np.int64)
        )

    def candidates(self) -> np.ndarray:
        """Return the candidate split features for each node at the deepest level."""
        return np.argsort(np.outer(self.draws, self.multipliers[3:]))[
            :, : self.split_features
        ]

    def count(
        self,
        bins: np.ndarray,
        labels: np.ndarray,
        row_hashes: np.ndarray,
        bitsets: np.ndarray | None = None,
    ) -> np.ndarray:
        """Count the bootstrap sample's rows by growing node, candidate feature, label and bin."""
        bitsets = bitsets_above_bins(bins) if bitsets is None else bitsets
        weights = self.bootstrap(row_hashes)
        feature_offsets = self.candidates().T * bins.shape[1]
        sampled_rows = np.flatnonzero(weights > 0)
        counts = np.zeros((len(self.draws), len(feature_offsets), 2 * BINS), np.int64)
        for size_no, used in enumerate(self.used):
            if size_no == 0:
                rows, is_new = sampled_rows, used
                nodes = row_nodes = next(
                    self._nodes_at([len(self.splits)], size_no, bins, bitsets, rows)
                )
            elif (is_new := used & ~self.used[size_no - 1]).any():
                rerouted = np.flatnonzero((~used).take(row_nodes))
                rows = sampled_rows[rerouted]
                nodes = row_nodes[rerouted] = self._descend(size_no, bins, rows)
            else:
                continue
            counts[is_new] = _histograms(
                bins, labels, weights, rows, nodes, feature_offsets
            )[is_new]
        return counts[self.growing].reshape(-1, len(feature_offsets), 2, BINS)

    def grown(self, counts: np.ndarray) -> "SharedTree":
        """Return the tree grown by one level, using counts over all rows to pick the splits that minimise Gini impurity."""
        candidates = self.candidates()
        nodes = np.arange(len(self.draws))
        cumulative = np.zeros((*candidates.shape, 2, BINS))
        cumulative[self.growing] = counts.cumsum(axis=3, dtype=float)
        left_counts = cumulative.sum(axis=2).reshape(len(nodes), -1)
        left_events = cumulative[:, :, 1].reshape(len(nodes), -1)
        right_counts = left_counts[:, -1:] - left_counts
        right_events = left_events[:, -1:] - left_events
        left_rates = left_events / np.maximum(left_counts, 1)
        right_rates = right_events / np.maximum(right_counts, 1)
        is_valid = (
            np.minimum(left_counts, right_counts) >= self.min_leaves[:, None, None]
        )
        gains = left_counts * right_counts * (left_rates - right_rates) ** 2 * is_valid

        # The last split sends all rows left, making a leaf. Leaf sizes that pick the same split share its children.
        num_splits = left_counts.shape[1]
        best_splits = np.where(
            gains.max(axis=2) > 0, gains.argmax(axis=2), num_splits - 1
        )
        split_keys = nodes * num_splits + best_splits
        unique_keys = np.unique(split_keys[self.used])
        child_keys = np.sort(
            np.append(
                2 * unique_keys,
                2 * unique_keys[unique_keys % num_splits < num_splits - 1] + 1,
            )
        )
        parent_keys, sides = np.divmod(child_keys, 2)
        parents = parent_keys // num_splits
        growing = parent_keys % num_splits < num_splits - 1
        parent_hashes = self.draws[parents]
        rates = self.shares or (left_rates[:, -1].copy(),)
        child_rates = np.where(
            growing,
            np.where(
                sides, right_rates.take(parent_keys), left_rates.take(parent_keys)
            ),
            rates[-1][parents],
        )
        sizes = self.sizes or (left_counts[:, -1].copy(),)
        splits = (
            candidates[nodes, best_splits // BINS],
            best_splits % BINS,
            child_keys.searchsorted(2 * split_keys),
        )
        return replace(
            self,
            draws=(parent_hashes ^ parent_hashes >> np.uint64(32))
            * self.multipliers[1 + sides],
            used=(self.used * (split_keys + 1))[:, parents] == parent_keys + 1,
            growing=growing,
            splits=(
                *self.splits,
                Splits(*(field.astype(np.int32) for field in splits)),
            ),
            shares=(*rates, child_rates),
            sizes=(
                *sizes,
                np.where(
                    sides, right_counts.take(parent_keys), left_counts.take(parent_keys)
                ),
            ),
        )

    def vote(
        self,
        bins: np.ndarray,
        depths: list[int],
        votes: np.ndarray,
        bitsets: np.ndarray | None = None,
    ) -> None:
        """Add the positive rate of each row's leaf to ``votes`` in place, indexed by depth, leaf size and row."""
        bitsets = bitsets_above_bins(bins) if bitsets is None else bitsets
        rows = np.arange(bins.shape[1])
        sorted_depths = sorted(set(depths))
        for size_no in range(len(self.min_leaves)):
            for depth, nodes in zip(
                sorted_depths,
                self._nodes_at(sorted_depths, size_no, bins, bitsets, rows),
            ):
                votes[depths.index(depth), size_no] += self.shares[depth].take(nodes)

    def _nodes_at(
        self,
        depths: list[int],
        size_no: int,
        bins: np.ndarray,
        bitsets: np.ndarray,
        rows: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the nodes of ``rows`` at each of the ascending ``depths``. Paths use one bit per level, 1 for right."""
        paths, path_nodes = np.zeros(bins.shape[1], np.uint8), np.zeros(1, np.int64)
        path_bitsets = np.empty(
            (2 ** min(depths[-1], _BIT_SET_LEVELS), bitsets.shape[1]), np.uint64
        )
        path_bitsets[0] = ~np.uint64(0)
        for depth in range(depths[-1] + 1):
            if 0 < depth <= _BIT_SET_LEVELS:
                feature, last_bin, left = (
                    field[size_no].take(path_nodes) for field in self.splits[depth - 1]
                )
                go_left = path_bitsets[: len(path_nodes)]
                go_right = path_bitsets[len(path_nodes) : 2 * len(path_nodes)]
                bitsets.take(
                    feature * BINS + last_bin, axis=0, out=go_right, mode="clip"
                )
                go_right &= go_left
                go_left ^= go_right
                right_bits = np.unpackbits(
                    np.bitwise_or.reduce(go_right).view(np.uint8), count=len(paths)
                )
                paths += right_bits * np.uint8(len(path_nodes))
                path_nodes = np.concatenate(
                    [left, left + (last_bin < BINS - 1)], dtype=np.int64
                )
            if depth == _BIT_SET_LEVELS or (
                depth < _BIT_SET_LEVELS and depth in depths
            ):
                nodes = path_nodes.take(
                    paths if len(rows) == len(paths) else paths.take(rows)
                )
            elif depth > _BIT_SET_LEVELS:
                nodes = _step(self.splits[depth - 1], size_no, bins, rows, nodes)
            if depth in depths:
                yield nodes

    def _descend(self, size_no: int, bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(rows), np.int64)
        for splits in self.splits:
            nodes = _step(splits, size_no, bins, rows, nodes)
        return nodes


def _histograms(
    bins: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    rows: np.ndarray,
    nodes: np.ndarray,
    feature_offsets: np.ndarray,
) -> np.ndarray:
    """Sum row weights by node, candidate feature and (label, bin). ``feature_offsets`` index the flattened ``bins``."""
    num_cells = feature_offsets.shape[1] * 2 * BINS
    cell_offsets = nodes.astype(np.min_scalar_type(num_cells))
    cell_offsets *= 2 * BINS
    packed_label_weights = (weights + labels * np.uint8(BINS)).take(rows)
    cell_offsets += packed_label_weights & np.uint8(BINS)
    row_weights = (packed_label_weights & np.uint8(BINS - 1)).astype(float)
    indices = np.empty_like(rows)
    histograms = []
    for offsets in feature_offsets:
        offsets.take(nodes, out=indices, mode="wrap")
        indices += rows
        np.add(cell_offsets, bins.take(indices, mode="wrap"), out=indices)
        histograms.append(
            np.bincount(indices, row_weights, num_cells).reshape(-1, 2 * BINS)
        )
    return np.stack(histograms, axis=1)


def _step(
    splits: Splits, size_no: int, bins: np.ndarray, rows: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    feature, last_bin, left = (field[size_no].astype(np.int64) for field in splits)
    child_lookup = left[:, None] + (np.arange(BINS) > last_bin[:, None])
    flat_indices = (feature * bins.shape[1]).take(nodes)
    flat_indices += rows
    lookup_indices = nodes * BINS
    lookup_indices += bins.take(flat_indices)
    return child_lookup.take(lookup_indices)
