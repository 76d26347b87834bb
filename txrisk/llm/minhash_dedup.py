"""Near-duplicate detection using circulant MinHash (Li and Li, 2021), LSH banding and exact Jaccard similarity.

Documents with identical shingle sets are deduplicated first. Candidates are then verified in tiles of bounded size,
which emit only enough edges to connect their documents, so the cost of a near-duplicate cluster is linear rather
than quadratic in its size. Buckets are not capped: any two documents in a bucket are either connected or compared.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from txrisk.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_component_roots,
    with_components,
)
from txrisk.llm.frames import (
    shuffle_hash_join,
    unpack_columns,
    pack_columns,
    salted_join,
    with_struct_fields,
    with_group_aggregates,
)
from txrisk.llm.runtime import multi_step, text_udf, worker_cache
from txrisk.llm.words import Words, splitmix64_mix, sizes_to_offsets
from txrisk.operators.joins import lookup_join
from txrisk.sources.storage import materialise

# Size of the hash space that shingles are mapped to and that both permutations operate on.
_DIMENSIONS = 2**22
_SHINGLE_BATCH_SIZE = 512

# Approximate cap on documents per block, enforced by giving short documents a minimum weight.
_DOCUMENTS_PER_BLOCK = 1024


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for MinHash deduplication.

    Documents match if the Jaccard similarity of their word shingle sets is at least ``threshold``. The number of
    bands is chosen so that a pair exactly at the threshold shares no band with probability at most ``miss_rate``.
    ``block_shingles`` is the size of the blocks in which candidates are compared; it affects only memory usage.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_size: int = 6
    miss_rate: float = 1e-6
    block_shingles: int = 2**19
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.band_size) < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and shingles and bands can't be empty"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to meet ``miss_rate``."""
        band_miss_probability = 1 - self.threshold**self.band_size
        return (
            math.ceil(math.log(self.miss_rate, band_miss_probability))
            if band_miss_probability
            else 1
        )


@multi_step
def near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each (``doc_id``, ``text``) row.
    ``component_id`` is the smallest id in the component, and the document with that id is kept.

    Text is split on ASCII whitespace, with A-Z lowercased; a text shorter than a shingle becomes a single shingle.
    Full shingle sets are compared as 64-bit hashes. Null or blank text matches nothing. A row with a null id matches
    nothing and is kept. Rows that share an id count as one document with the matches of all their texts.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    signature_udf = text_udf(
        spark,
        partial(_compute_signatures, settings),
        "n_shingles bigint, fingerprint binary, buckets array<bigint>",
    )
    signatures = materialise(
        with_struct_fields(texts, signature_udf("text")).drop("text")
    )
    representatives, duplicate_edges = _deduplicate_shingle_sets(
        signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    )

    members = _find_candidate_buckets(representatives, settings)
    candidates = _assign_initial_tiles(members, settings)
    shingle_udf = text_udf(
        spark, partial(_build_shingle_array, settings), "array<bigint>"
    )
    shingle_sets = materialise(
        shuffle_hash_join(texts, candidates).select(
            "doc_id", "tiles", shingle_udf("text").alias("shingles")
        )
    )

    initial_tiles = shingle_sets.select(
        explode("tiles").alias("tile"), col("doc_id").alias("component_id"), "shingles"
    )
    edges = connected_components(_verify_candidates(initial_tiles, settings))
    unresolved = _find_unresolved_members(
        members, with_components(candidates, edges, "doc_id")
    )
    if not unresolved.isEmpty():
        remaining_tiles = _assign_remaining_tiles(unresolved, settings).join(
            shingle_sets.drop("tiles"), "doc_id"
        )
        edges = edges.union(_verify_candidates(remaining_tiles, settings))

    grouped = with_components(
        signatures, connected_components(edges.union(duplicate_edges)), "doc_id"
    )
    return grouped.select(
        "doc_id", "n_shingles", "component_id", expr("doc_id <=> component_id AS kept")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows of ``docs`` kept by ``near_duplicate_groups``, deduplicated on non-null id and text."""
    groups = near_duplicate_groups(docs, settings).filter("doc_id IS NOT NULL")
    duplicates = materialise(
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    packed_docs = pack_columns(docs, "doc_id")
    deduplicated = shuffle_hash_join(packed_docs, duplicates, "left_anti")
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_docs = shuffle_hash_join(
            packed_docs, repeated_ids, "left_semi"
        ).withColumn("text", col("_row.text"))
        deduplicated = deduplicated.unionByName(
            repeated_docs.dropDuplicates(["doc_id", "text"]).drop("text")
        )
    return unpack_columns(deduplicated)


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    hashes, offsets = Words.of(texts).shingles(shingle_words)
    sorted_hashes = map(np.sort, np.split(hashes, offsets[1:-1]))
    return [
        np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
        for values in sorted_hashes
    ]


@worker_cache
def permutations(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the two C-MinHash permutations: one shuffles positions, the other is circularly shifted to rank them."""
    rng = np.random.default_rng(seed)
    positions = np.arange(_DIMENSIONS, dtype=np.int32)
    return rng.permutation(positions), rng.permutation(positions)


@worker_cache
def _shifted_ranks(seed: int, shifts: int) -> np.ndarray:
    """Return a sliding-window view (not a copy) whose row ``i`` is the rank of position ``i`` under every shift."""
    ranks = permutations(seed)[1]
    return sliding_window_view(np.concatenate([ranks, ranks[: shifts - 1]]), shifts)


def circulant_signature(shingles: np.ndarray, num_hashes: int, seed: int) -> np.ndarray:
    """Compute the C-MinHash signature: element ``k`` is the minimum rank of the permuted shingles under shift ``k``."""
    positions = permutations(seed)[0][shingles % _DIMENSIONS]
    ranks = _shifted_ranks(seed, num_hashes)
    signature = np.full(num_hashes, _DIMENSIONS, np.int32)
    for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
        np.minimum(
            signature,
            ranks[positions[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
            out=signature,
        )
    return signature


def _compute_signatures(settings: MinHashSettings, texts: pa.Array) -> dict:
    shingle_sets = compute_shingle_sets(texts, settings.shingle_words)
    num_bands = settings.bands
    signatures = [
        circulant_signature(shingles, num_bands * settings.band_size, settings.seed)
        for shingles in shingle_sets
    ]
    buckets = np.tile(
        splitmix64_mix(np.arange(1, num_bands + 1, dtype=np.uint64)), len(shingle_sets)
    )
    for band_row in np.array(signatures, np.uint64).reshape(-1, settings.band_size).T:
        buckets = splitmix64_mix(buckets + band_row)
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "buckets": pa.FixedSizeListArray.from_arrays(buckets.view(np.int64), num_bands),
    }


def _build_shingle_array(settings: MinHashSettings, texts: pa.Array) -> pa.Array:
    shingle_sets = compute_shingle_sets(texts, settings.shingle_words)
    return pa.LargeListArray.from_arrays(
        sizes_to_offsets(list(map(len, shingle_sets))),
        np.concatenate(shingle_sets).view(np.int64),
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document for each shingle set, and edges linking its duplicates to it."""
    signature_aggs = [any_value(name).alias(name) for name in ("n_shingles", "buckets")]
    representatives = materialise(
        signatures.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("row_count"),
            *signature_aggs
        )
    )
    duplicated_sets = representatives.filter("row_count > 1")
    representative_ids = duplicated_sets.select(
        "fingerprint", col("doc_id").alias("first_id")
    )
    duplicates = lookup_join(
        signatures.select("doc_id", "fingerprint"),
        representative_ids,
        ["fingerprint"],
        key_counts=duplicated_sets,
    )
    return representatives, duplicates.select("doc_id", "first_id")


def _find_candidate_buckets(
    representatives: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the members of multi-document LSH buckets, each with its ``weight`` and the bucket's smallest id."""
    weight = greatest(
        "n_shingles", lit(settings.block_shingles // _DOCUMENTS_PER_BLOCK)
    )
    members = representatives.select(
        "doc_id", weight.alias("weight"), explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("lead"), count("*").alias("row_count")
    )
    candidate_buckets = materialise(buckets.filter("row_count > 1"))
    return materialise(
        lookup_join(
            members, candidate_buckets, ["bucket"], key_counts=candidate_buckets
        )
    )


def _assign_block(salt: int, settings: MinHashSettings) -> Column:
    """Hash each document to a block of its ``pool``. The number of blocks is proportional to the pool's weight."""
    num_blocks = ceil(col("pool_weight") / settings.block_shingles)
    return xxhash64(
        "pool",
        when(
            num_blocks > 1,
            salt * num_blocks + pmod(xxhash64("doc_id", lit(salt)), num_blocks),
        ),
    )


def _assign_initial_tiles(members: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Assign first-pass ``tiles``, pooling candidates by the smallest document id across their buckets.

    A pool too large for one tile is split by two independent hashes, so that its tiles overlap and can be connected.
    """
    pooled = members.groupBy("doc_id").agg(
        F.min("lead").alias("pool"), F.max("weight").alias("weight")
    )
    with_pool_weight = with_group_aggregates(
        pooled, "pool", "doc_id", pool_weight=(F.sum, "weight")
    )
    tiles = array_distinct(
        array(_assign_block(0, settings), _assign_block(1, settings))
    )
    return materialise(with_pool_weight.select("doc_id", tiles.alias("tiles")))


def _find_unresolved_members(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the members of buckets that span both multiple components and multiple tiles.

    ``stray`` flags members outside the component of a pseudo-randomly sampled member, which is most likely the
    bucket's largest component.
    """
    assigned = members.join(
        candidates.select("doc_id", "component_id", col("tiles")[0].alias("tile")),
        "doc_id",
    )
    with_bucket_stats = with_group_aggregates(
        assigned,
        "bucket",
        "doc_id",
        low_component=(F.min, "component_id"),
        high_component=(F.max, "component_id"),
        low_tile=(F.min, "tile"),
        high_tile=(F.max, "tile"),
        drawn=(F.min, struct(xxhash64("doc_id"), "component_id")),
    )
    unresolved = with_bucket_stats.filter(
        "low_component != high_component AND low_tile != high_tile"
    )
    outside_sampled_component = expr("component_id != drawn.component_id AS stray")
    return materialise(
        unresolved.select(
            "doc_id",
            "component_id",
            "weight",
            "bucket",
            "row_count",
            outside_sampled_component,
        )
    )


def _assign_remaining_tiles(
    unresolved: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Build two-block tiles that pair each ``stray`` document with every member of its buckets, once across all bands.

    Similar documents share buckets in many bands. They are pooled by the largest bucket of any document they share
    a bucket with, so that they fill a few blocks instead of leaving a partially filled block for every band.
    """
    size_key = struct("row_count", "bucket")
    with_largest = unresolved.withColumn(
        "largest", F.max(size_key).over(Window.partitionBy("doc_id"))
    )
    with_hubs = with_group_aggregates(
        with_largest, "bucket", "doc_id", hub=(F.max, "largest")
    )
    pool = xxhash64(F.max("hub"), max_by("stray", size_key)).alias("pool")
    pooled = materialise(
        with_hubs.groupBy("doc_id", "component_id").agg(
            pool, F.max("weight").alias("weight")
        )
    )
    with_pool_weight = with_group_aggregates(
        pooled, "pool", "doc_id", pool_weight=(F.sum, "weight")
    )
    blocks = materialise(
        with_pool_weight.select(
            "doc_id", "component_id", _assign_block(0, settings).alias("block")
        )
    )

    bucket_blocks = (
        unresolved.join(blocks, "doc_id")
        .groupBy("bucket", "block")
        .agg(F.max("stray").alias("stray"))
    )
    block_pairs = bucket_blocks.filter("stray").join(
        bucket_blocks.select("bucket", col("block").alias("other")), "bucket"
    )
    ordered_pairs = block_pairs.select(
        least("block", "other").alias("low"), greatest("block", "other").alias("high")
    )
    tile_blocks = ordered_pairs.distinct().select(
        xxhash64("low", "high").alias("tile"),
        explode(array_distinct(array("low", "high"))).alias("block"),
    )
    return salted_join(tile_blocks, blocks, "block", "tile")


def _verify_candidates(tiles: DataFrame, settings: MinHashSettings) -> DataFrame:
    threshold = Fraction(settings.threshold).limit_denominator()
    by_tile = tiles.select("tile", "component_id", "shingles").groupBy("tile")
    return by_tile.applyInArrow(
        lambda tile: _find_edges_in_tile(tile, threshold), EDGE_SCHEMA
    )


def _find_edges_in_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return edges between components with matching documents, skipping pairs that are already connected."""
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    bitsets = _build_shared_shingle_bitsets(shingle_sets.flatten(), sizes)
    component_ids = tile["component_id"].to_numpy()
    merged_ids = component_ids.copy()
    for row in range(len(sizes) - 1):
        candidates = row + 1 + np.flatnonzero(merged_ids[row + 1 :] != merged_ids[row])
        intersections = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            intersections * threshold.denominator
            >= (sizes[row] + sizes[candidates] - intersections) * threshold.numerator
        ]
        if len(matches):
            merged_ids[np.isin(merged_ids, merged_ids[matches])] = merged_ids[row]
    return pa.table(
        list(find_component_roots(component_ids, merged_ids)), ["node", "component"]
    )


def _build_shared_shingle_bitsets(shingles: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Build one bitset per shingle set, with a bit for each shingle that occurs in more than one set."""
    codes = shingles.dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    rows = np.repeat(np.arange(len(sizes)), sizes)[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    width = int(is_shared.sum()) // 64 + 1
    bitsets = np.zeros(len(sizes) * width, np.uint64)
    np.add.at(
        bitsets,
        rows * width + columns // 64,
        np.uint64(1) << (columns % 64).astype(np.uint64),
    )
    return bitsets.reshape(-1, width)
