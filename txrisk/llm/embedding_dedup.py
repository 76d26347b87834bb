"""Exact near-duplicate search over embeddings, using tiled comparisons with PCA-ordered dimensions.

Unit vectors are rotated so that the leading dimensions carry most of their norm. Each tile computes the partial dot
product over those first. The remaining dimensions contribute at most the product of the two suffix norms, so a pair
is pruned as soon as its upper bound falls below the threshold. Vectors too far apart on the first principal
component never share a tile.

The search finds every match, so it is quadratic when the vectors have no dominant direction. To bound disk usage,
tiles are compared in passes, each of which shuffles a few replicas of every vector and materialises its matches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    broadcast,
    coalesce,
    col,
    exists,
    explode,
    expr,
    floor,
    forall,
    greatest,
    least,
    lit,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from txrisk.functions.values import double_array_literal
from txrisk.llm.components import (
    connected_components,
    find_component_roots,
    with_components,
)
from txrisk.llm.runtime import multi_step, ship_package, materialize_sequentially
from txrisk.llm.words import sizes_to_offsets
from txrisk.operators.joins import lookup_join
from txrisk.sources.storage import materialise
from txrisk.sources.tables import create_small_table

# Number of histogram buckets over the first principal component, which ranges from -1 to 1.
_AXIS_BUCKETS = 1024

# Vectors per side of a subtile, sized to fit in the CPU caches.
_SUBTILE_SIZE = 512

# The upper bound is checked after these fractions of the dimensions.
_PRUNING_STAGE_FRACTIONS = (0.25, 0.5, 0.75)

# Rounding error allowed per dimension, since bounds are computed in single precision.
_TOLERANCE = 1e-6

_MATCH_SCHEMA = "vec_id bigint, digest bigint, n_links bigint, linked_id bigint"


@dataclass(frozen=True)
class CosineSettings:
    """Settings for embedding deduplication. Vectors match if their cosine similarity is at least ``threshold``.

    A tile holds two blocks of about ``block_vectors`` vectors, which bounds memory. Each pass replicates a vector
    to at most ``tiles_per_pass`` tiles, which bounds disk usage and recomputation after an executor is lost.
    Neither affects the result.
    """

    threshold: float = 0.9
    block_vectors: int = 8192
    tiles_per_pass: int = 2

    def __post_init__(self) -> None:
        if not -1 <= self.threshold <= 1:
            raise ValueError("The threshold of a cosine lies between -1 and 1")
        if min(self.block_vectors, self.tiles_per_pass) < 1:
            raise ValueError("Blocks and passes can't be empty")


@multi_step
def embedding_groups(
    vectors: DataFrame, settings: CosineSettings = CosineSettings()
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.
    ``n_links`` counts the other rows whose double-precision cosine similarity meets the threshold. ``component_id``
    is the smallest id in the component, and the vector with that id is kept.

    Vectors that are null, empty or zero, or contain a null or non-finite value, match nothing. Vectors of different
    lengths never match. A row with a null id matches nothing and is kept. Duplicate rows match each other, and rows
    that share an id share a component.
    """
    ship_package(vectors.sparkSession)
    hashed = vectors.select(
        col("vec_id").cast("bigint"), "embedding", xxhash64("embedding").alias("digest")
    )
    is_valid = col("vec_id").isNotNull() & _is_finite_nonzero(col("embedding"))
    by_vector = hashed.filter(is_valid).groupBy("embedding", "digest")
    distinct = materialise(
        by_vector.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("row_count"))
    )

    length_counts = (
        distinct.groupBy(size("embedding").alias("length"))
        .count()
        .filter("count > 1")
        .collect()
    )
    near_matches = [
        _find_similar_vectors(
            distinct.filter(size("embedding") == length), length, settings
        )
        for length, _ in length_counts
    ]
    exact_matches = distinct.selectExpr(
        "vec_id", "digest", "row_count - 1 AS n_links", "vec_id AS linked_id"
    )
    matches = materialise(reduce(DataFrame.union, near_matches, exact_matches))

    # Use two hashes instead of the full vector as the join key when joining results back to duplicate rows.
    checksum = F.hash("embedding").alias("check")
    link_counts = matches.groupBy("vec_id", "digest").agg(
        F.sum("n_links").alias("n_links")
    )
    representatives = link_counts.join(
        distinct.select("vec_id", "digest", checksum, "row_count"), ["vec_id", "digest"]
    )
    representatives = materialise(
        representatives.withColumnRenamed("vec_id", "first_id")
    )
    keyed = hashed.select(
        "vec_id", "digest", when(is_valid, F.hash("embedding")).alias("check")
    )
    with_counts = materialise(
        lookup_join(
            materialise(keyed),
            representatives.drop("row_count"),
            ["digest", "check"],
            "left",
        )
    )

    edges = matches.select("vec_id", "linked_id").union(
        with_counts.select("vec_id", "first_id")
    )
    return with_components(
        with_counts, connected_components(edges), "vec_id"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "component_id",
        "vec_id <=> component_id AS kept",
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _find_similar_vectors(
    vectors: DataFrame, length: int, settings: CosineSettings
) -> DataFrame:
    """Return, per tile, each matched vector's number of matching rows and the id of its component root in that tile."""
    axes = _compute_principal_axes(vectors, length)
    broadcast_axes = vectors.sparkSession.sparkContext.broadcast(axes)

    def compare(key: tuple, tile: pa.Table) -> pa.Table:
        return _compare_tile(
            tile,
            key[0].as_py() == key[1].as_py(),
            broadcast_axes.value,
            settings.threshold,
        )

    passes = _generate_tile_passes(vectors, axes[:, 0], settings)
    matches_per_pass = (
        tiles.groupBy("low", "high").applyInArrow(compare, _MATCH_SCHEMA)
        for tiles in passes
    )
    return materialize_sequentially(
        vectors.sparkSession, matches_per_pass, _MATCH_SCHEMA
    )


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two to avoid overflow or underflow when squared."""
    values = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _second_moments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    normalized_batches = (
        _l2_normalize(_to_scaled_matrix(batch["embedding"]))
        for batch in batches
        if batch.num_rows
    )
    moments = sum(
        (matrix.T @ matrix for matrix in normalized_batches), np.zeros((length, length))
    )
    if moments.any():
        tril_indices = np.flatnonzero(np.tri(length))
        yield pa.record_batch(
            [tril_indices, moments.ravel()[tril_indices]], ["entry", "moment"]
        )


def _compute_principal_axes(vectors: DataFrame, length: int) -> np.ndarray:
    """Return the unit vectors' principal axes as columns. The data isn't centred, so rotation preserves cosines."""
    partial_moments = vectors.select("embedding").mapInArrow(
        partial(_second_moments, length), "entry bigint, moment double"
    )
    totals = (
        partial_moments.groupBy("entry").agg(F.sum("moment").alias("moment")).toArrow()
    )
    moments = np.zeros(length * length)
    moments[totals["entry"].to_numpy()] = totals["moment"].to_numpy()
    return np.ascontiguousarray(
        np.linalg.eigh(moments.reshape(length, length))[1][:, ::-1]
    )


def _axis_bucket(axis: np.ndarray) -> Column:
    def sum_array(terms: Column) -> Column:
        return aggregate(terms, lit(0.0), lambda acc, x: acc + x)

    dot_product = sum_array(
        zip_with(
            "scaled", double_array_literal(axis), lambda value, weight: value * weight
        )
    )
    projection = dot_product / sqrt(
        sum_array(transform("scaled", lambda value: value * value))
    )
    return least(
        greatest(floor((projection + 1) * _AXIS_BUCKETS / 2), lit(0)),
        lit(_AXIS_BUCKETS - 1),
    )


def _generate_tile_passes(
    vectors: DataFrame, axis: np.ndarray, settings: CosineSettings
) -> Iterator[DataFrame]:
    """Partition vectors into blocks along an axis, and replicate each vector to one tile per block it could match.

    Buckets larger than a block are split by hash. The bucket table stays small regardless of the input size.
    Block pairs are scheduled round-robin: their pass is the sum of their block numbers modulo the number of passes.
    """
    max_abs = greatest(array_max("embedding"), -array_min("embedding")).cast("double")
    scaled = zip_with(
        "embedding",
        array_repeat(max_abs, len(axis)),
        lambda value, scale: value / scale,
    )
    bucketed = (
        vectors.withColumn("scaled", scaled)
        .withColumn("cell", _axis_bucket(axis))
        .drop("scaled")
    )
    counts = np.zeros(_AXIS_BUCKETS, np.int64)
    for bucket, count in bucketed.groupBy("cell").count().collect():
        counts[bucket] = count

    offsets = sizes_to_offsets(counts).tolist()
    block_size = settings.block_vectors
    radius = math.ceil(math.sqrt(2 - 2 * settings.threshold) * _AXIS_BUCKETS / 2) + 1
    ranges = [
        (
            bucket,
            offsets[bucket],
            offsets[bucket + 1],
            offsets[max(bucket - radius, 0)],
            offsets[min(bucket + radius + 1, _AXIS_BUCKETS)],
        )
        for bucket in np.flatnonzero(counts).tolist()
    ]
    bucket_lookup = create_small_table(
        vectors.sparkSession,
        ranges,
        "cell long, start long, end long, near_start long, near_end long",
    )
    with_blocks = bucketed.join(broadcast(bucket_lookup), "cell").selectExpr(
        *vectors.columns,
        f"(start + pmod(digest, end - start)) DIV {block_size} AS block",
        f"near_start DIV {block_size} AS lowest",
        f"(near_end - 1) DIV {block_size} AS last",
    )
    max_candidate_blocks = max(
        (near_end - 1) // block_size - near_start // block_size + 1
        for *_, near_start, near_end in ranges
    )
    num_passes = math.ceil(max_candidate_blocks / settings.tiles_per_pass)
    tile_exprs = [
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "block <= other AS is_low",
    ]
    for pass_no in range(num_passes):
        scheduled = with_blocks.withColumn(
            "first", expr(f"lowest + pmod({pass_no} - block - lowest, {num_passes})")
        )
        replicated = scheduled.filter("first <= last").withColumn(
            "other", explode(sequence("first", "last", lit(num_passes)))
        )
        yield replicated.selectExpr(*vectors.columns, *tile_exprs)


def build_pruning_stages(rotated: np.ndarray) -> list[np.ndarray]:
    """Build one matrix per pruning stage: its dimensions, its suffix norm and the previous stage's suffix norm."""
    boundaries = [
        0,
        *sorted(
            {
                math.ceil(fraction * rotated.shape[1])
                for fraction in _PRUNING_STAGE_FRACTIONS
            }
        ),
    ]
    suffix_norms = {
        boundary: np.linalg.norm(rotated[:, boundary:], axis=1) * (boundary > 0)
        for boundary in boundaries
    }
    stage_columns = (
        [rotated[:, start:end], suffix_norms[end], suffix_norms[start]]
        for start, end in pairwise(boundaries)
    )
    return [np.column_stack(columns).astype(np.float32) for columns in stage_columns]


def find_candidate_rows(
    left: list[np.ndarray], right: list[np.ndarray], min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices on each side that belong to a pair whose cosine may still reach ``min_similarity``.

    ``left`` and ``right`` are outputs of ``build_pruning_stages``.
    """
    rows = np.arange(len(left[0]))
    columns = np.arange(len(right[0]))
    upper_bounds = 0
    for left_stage, right_stage in zip(left, right):
        # A single matrix product adds this stage's dot product and suffix bound, and subtracts the previous bound.
        right_stage = right_stage[columns]
        right_stage[:, -1] *= -1
        upper_bounds = left_stage[rows] @ right_stage.T + upper_bounds
        row_mask = upper_bounds.max(axis=1) >= min_similarity
        column_mask = (upper_bounds[row_mask] >= min_similarity).any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        if not len(rows):
            break
        upper_bounds = upper_bounds[row_mask].compress(column_mask, axis=1)
    return rows, columns


def _find_similar_pairs(
    matrix: np.ndarray,
    low_indices: np.ndarray,
    high_indices: np.ndarray,
    axes: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching pairs of a row in ``low_indices`` and a later row in ``high_indices``, one subtile at a time."""
    stages = build_pruning_stages(_l2_normalize(matrix) @ axes)
    squared_norms = (matrix * matrix).sum(axis=1)

    def split_into_chunks(indices: np.ndarray) -> list:
        chunks = (
            indices[start : start + _SUBTILE_SIZE]
            for start in range(0, len(indices), _SUBTILE_SIZE)
        )
        return [(chunk, [stage[chunk] for stage in stages]) for chunk in chunks]

    high_chunks = split_into_chunks(high_indices)
    for left, left_stages in split_into_chunks(low_indices):
        for right, right_stages in high_chunks:
            if right[-1] > left[0]:
                rows, columns = find_candidate_rows(
                    left_stages, right_stages, threshold - _TOLERANCE * (len(axes) + 8)
                )
                rows, columns = left[rows], right[columns]
                cosines = (
                    matrix[rows]
                    @ matrix[columns].T
                    / np.sqrt(np.outer(squared_norms[rows], squared_norms[columns]))
                )
                matched_rows, matched_columns = np.nonzero(
                    (cosines >= threshold) & (rows[:, None] < columns)
                )
                if len(matched_rows):
                    yield rows[matched_rows], columns[matched_columns]


def _compare_tile(
    tile: pa.Table, is_diagonal: bool, axes: np.ndarray, threshold: float
) -> pa.Table:
    tile = tile.sort_by([("is_low", "descending")])
    is_low = tile["is_low"].to_numpy()
    row_counts = tile["row_count"].to_numpy()
    low_indices = np.flatnonzero(is_low)
    high_indices = np.flatnonzero(is_low if is_diagonal else ~is_low)
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in _find_similar_pairs(
        _to_scaled_matrix(tile["embedding"].combine_chunks()),
        low_indices,
        high_indices,
        axes,
        threshold,
    ):
        np.add.at(link_counts, left, row_counts[right])
        np.add.at(link_counts, right, row_counts[left])
        roots_differ = roots[left] != roots[right]
        old_roots, new_roots = find_component_roots(
            roots[left[roots_differ]], roots[right[roots_differ]]
        )
        root_mapping = np.arange(len(tile))
        root_mapping[old_roots] = new_roots
        roots = root_mapping[roots]
    matches = tile.select(["vec_id", "digest"]).append_column(
        "n_links", pa.array(link_counts)
    )
    return matches.append_column("linked_id", tile["vec_id"].take(roots)).filter(
        link_counts > 0
    )
