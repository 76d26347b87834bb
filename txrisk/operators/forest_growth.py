"""Level-wise training of many trees at once, with one pass over the data per depth level.

Each task computes per-node histograms, a shuffle sums them by tree and selects the splits, and only the trees are
collected. Training follows Spark ML's random forest: Poisson bootstrap, 32 bins per feature and Gini impurity.
Counts are integers and random draws are derived from row content, so results do not depend on partitioning.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, raise_error, when

from txrisk.operators.shared_trees import SharedTree, cut_points, bitsets_above_bins
from txrisk.operators.splits import with_own_draws
from txrisk.schema import LABEL
from txrisk.shipping import ship_package

# Approximate limit on the rows a task holds in memory. Each row takes one byte per feature per fold.
_MAX_ROWS_PER_TASK = 250_000

# As in Spark ML, a forest's bin edges come from a sample of about this many rows. Training then uses all rows.
_BIN_EDGE_SAMPLE_SIZE = 10_000


def to_training_examples(
    df: DataFrame, features: Sequence[str], seed: int
) -> DataFrame:
    """Select each row's ``fold_no``, random draw, label and features. A fold's forests train on the other folds."""
    feature_columns = [
        col(name).cast("double").alias(f"value_{index}")
        for index, name in enumerate(features)
    ]
    label = when(col(LABEL).isin(0, 1), col(LABEL)).otherwise(
        raise_error(f"{LABEL} must be 0 or 1")
    )
    return with_own_draws(df, seed).select(
        "fold_no", "_draw", label.alias("label"), *feature_columns
    )


def compute_bin_edges(
    examples_df: DataFrame, folds: Sequence[int]
) -> dict[int, list[np.ndarray]]:
    """Compute the candidate split thresholds of each feature, per fold."""
    sample = (
        examples_df.orderBy("_draw")
        .limit(_BIN_EDGE_SAMPLE_SIZE * len(folds) // max(len(folds) - 1, 1))
        .toArrow()
    )
    sample_folds, _, _, *sample_features = (
        column.to_numpy() for column in sample.columns
    )
    return {
        fold_no: [
            cut_points(values[sample_folds != fold_no]) for values in sample_features
        ]
        for fold_no in folds
    }


def build_binned_blocks(
    examples_df: DataFrame,
    edges: dict[int, list[np.ndarray]],
    row_count: int,
    min_rows_per_task: int = 1,
) -> RDD:
    """Bin each partition with every fold's edges, producing a training block and a ``held_out`` block per fold."""
    ship_package(examples_df.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        fold_nos, draws, labels, *features = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        for fold_no, held_out in product(edges, (False, True)):
            mask = (fold_nos == fold_no) == held_out
            bins = np.array(
                [
                    cuts.searchsorted(values[mask])
                    for cuts, values in zip(edges[fold_no], features)
                ],
                np.uint8,
            )
            arrays = {
                "bins": bins,
                "labels": labels[mask].astype(np.uint8),
                "draws": draws[mask],
            }
            packed = {name: [array.tobytes()] for name, array in arrays.items()}
            yield pa.record_batch(
                {"fold_no": [fold_no], "held_out": [held_out], "width": [len(features)]}
                | packed
            )

    cores = examples_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        math.ceil(row_count / min_rows_per_task),
        cores * math.ceil(row_count / _MAX_ROWS_PER_TASK / cores),
    )
    schema = "fold_no bigint, held_out boolean, width bigint, bins binary, labels binary, draws binary"
    return (
        examples_df.repartition(num_partitions, "_draw")
        .mapInArrow(pack_partition, schema)
        .rdd
    )


def unpack_block(block: Row) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Deserialise a block into the arguments of ``SharedTree.count``."""
    bins = np.frombuffer(block.bins, np.uint8).reshape(block.width, -1)
    return (
        bins,
        np.frombuffer(block.labels, np.uint8),
        np.frombuffer(block.draws, np.uint64),
        bitsets_above_bins(bins),
    )


def get_fold_trees(
    trees_bc: Broadcast, fold_no: int
) -> dict[tuple[int, int], SharedTree]:
    """Return one fold's trees from the broadcast variable, ordered by tree number."""
    return {
        key: trees_bc.value[key] for key in sorted(trees_bc.value) if key[0] == fold_no
    }


def grow_next_level(
    blocks: RDD, trees: dict[tuple[int, int], SharedTree]
) -> dict[tuple[int, int], SharedTree]:
    """Split the deepest nodes of all trees in one pass. Trees are keyed by (fold number, tree number)."""
    trees_bc = blocks.context.broadcast(trees)

    def compute_histograms(block: Row) -> Iterator[tuple]:
        arrays = unpack_block(block)
        for key, tree in get_fold_trees(trees_bc, block.fold_no).items():
            counts = tree.count(*arrays)
            yield key, (
                counts.astype(np.uint16) if counts.max(initial=0) < 2**16 else counts
            )

    histograms = (
        blocks.filter(lambda block: not block.held_out)
        .flatMap(compute_histograms)
        .reduceByKey(partial(np.add, dtype=np.int64))
    )
    grown_trees = histograms.map(
        lambda kv: (kv[0], trees_bc.value[kv[0]].grown(kv[1]))
    ).collectAsMap()
    histograms.cleanShuffleDependencies()
    trees_bc.destroy()
    return grown_trees
