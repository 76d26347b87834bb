"""Bin-pack tokenised documents into training sequences, without splitting documents that fit in one sequence.

Chunks are sorted by length and distributed round-robin into partitions of bounded size, which are packed in parallel
with best-fit decreasing. Each partition's sequence count is checked against a lower bound. Partitions that exceed it
combine the chunks of their underfilled sequences, repack them, and redistribute the result if it uses fewer sequences.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from txrisk.llm.bin_packing import pack_best_fit, lower_bound
from txrisk.llm.frames import unpack_columns, pack_columns, with_row_numbers
from txrisk.llm.runtime import multi_step, ship_package, stored, text_udf
from txrisk.llm.tokens import broadcast_tokenizer, task_encoder
from txrisk.llm.words import sizes_to_offsets, concat_ranges
from txrisk.sources.storage import materialise
from txrisk.sources.tables import create_small_table

SEQUENCE_TOKENS = 4096

_ID_BYTES = 4
_PLACEMENT_SCHEMA = "key bigint, row_no bigint, length bigint, part bigint, sequence_id bigint, offset bigint, gap bigint"


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence packing.

    Each partition starts with up to ``partition_pieces`` chunks. In each of up to ``rounds`` repacking rounds,
    partitions are combined into new groups of size ``partners``.
    """

    capacity: int = SEQUENCE_TOKENS
    partition_pieces: int = 50_000
    partners: int = 8
    rounds: int = 2


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and return one row per chunk of at most ``capacity`` tokens.

    Replaces ``text`` with ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). Null or empty text yields one chunk containing only
    ``end_id``. Every input row is treated as a separate document, including duplicates.
    """
    spark = docs.sparkSession
    chunk_udf = text_udf(
        spark,
        partial(
            _encode_chunks, broadcast_tokenizer(spark, tokenizer_path), end_id, capacity
        ),
        "array<binary>",
    )
    encoded = docs.withColumn("text", chunk_udf("text"))
    nested = pack_columns(encoded, "text").withColumn(
        "_row", col("_row").withField("text", lit(0))
    )
    chunks = unpack_columns(
        nested.select("_row", posexplode("text").alias("piece", "ids")),
        "piece",
        start=col("piece").cast("bigint") * capacity,
        length=(F.length("ids") / _ID_BYTES).cast("bigint"),
        ids=col("ids"),
    )
    return chunks.drop("text")


def pack_sequences(
    chunks: DataFrame,
    settings: PackingSettings = PackingSettings(),
    order_by: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and a contiguous, zero-based ``offset`` within the sequence.

    Ties in length are broken by the ``order_by`` columns, so the result doesn't depend on the cluster.
    Rows whose length is null, negative or above the capacity can't be packed and get nulls. Only lengths and keys
    are shuffled during packing; the other columns are shuffled once, at the end.
    """
    tiebreaker = struct(*order_by).alias("ties")
    key = monotonically_increasing_id().alias("key")
    keyed = stored(pack_columns(chunks, col("length").cast("bigint"), tiebreaker, key))
    placements = _assign_sequences(
        keyed.drop("_row").where(col("length").between(0, settings.capacity)), settings
    )
    return unpack_columns(
        keyed.join(placements, "key", "left"), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, with its token ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = (
        packed.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def summarize_packing(packed: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Return one row with ``n_tokens``, ``n_sequences`` and a ``lower_bound`` on the sequences any packing needs."""
    assigned = packed.where("sequence_id IS NOT NULL")
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in assigned.groupBy("length").count().collect():
        length_counts[length] = count
    sequence_count = assigned.select("sequence_id").distinct().count()
    metrics = (
        int(length_counts @ np.arange(capacity + 1)),
        sequence_count,
        lower_bound(length_counts),
    )
    return create_small_table(
        packed.sparkSession,
        [metrics],
        "n_tokens bigint, n_sequences bigint, lower_bound bigint",
    )


def _encode_chunks(
    tokenizer: Broadcast, end_id: int, capacity: int, texts: pa.Array
) -> pa.Array:
    ids, offsets = task_encoder(tokenizer).encode(texts).ids()
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    chunk_counts = -(-np.diff(offsets) // capacity)
    starts = np.repeat(offsets[:-1], chunk_counts) + capacity * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    buffers = [
        None,
        pa.py_buffer(np.append(starts, len(ids)) * _ID_BYTES),
        pa.py_buffer(ids),
    ]
    chunks = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return pa.LargeListArray.from_arrays(sizes_to_offsets(chunk_counts), chunks)


@multi_step
def _assign_sequences(lengths: DataFrame, settings: PackingSettings) -> DataFrame:
    """Assign a sequence and offset to each ``key``. A sequence's id is the row number of its longest chunk."""
    ship_package(lengths.sparkSession)
    num_partitions = max(math.ceil(lengths.count() / settings.partition_pieces), 1)
    numbered = with_row_numbers(lengths, [desc("length"), "ties", "key"])
    partitioned = numbered.select(
        "key", "row_no", "length", (col("row_no") % num_partitions).alias("part")
    )
    placements = partitioned.groupBy("part").applyInPandas(
        lambda pdf: _pack_partition(pdf, settings.capacity), _PLACEMENT_SCHEMA
    )

    for round_no in range(settings.rounds):
        stride = settings.partners**round_no
        if stride >= num_partitions:
            break
        placements = materialise(placements)
        above_bound = placements.where("gap > 0")
        if above_bound.isEmpty():
            break
        # Group partitions whose ids differ in a single base-`partners` digit, using a higher digit each round.
        groups = above_bound.groupBy(
            expr(
                f"part - part DIV {stride} % {settings.partners} * {stride} AS partners"
            )
        )
        repacked = groups.applyInPandas(
            lambda pdf: _repack_underfilled_sequences(pdf, settings.capacity),
            _PLACEMENT_SCHEMA,
        )
        placements = placements.where("gap = 0").unionByName(repacked)
    return placements.select("key", "sequence_id", "offset")


def _best_fit_decreasing(chunks: pd.DataFrame, capacity: int) -> pd.DataFrame:
    sorted_chunks = chunks.sort_values("row_no")
    first_chunk_indices, offsets = pack_best_fit(
        sorted_chunks["length"].to_numpy(), capacity
    )
    return sorted_chunks.assign(
        sequence_id=sorted_chunks["row_no"].to_numpy()[first_chunk_indices],
        offset=offsets,
    )


def _with_optimality_gap(placements: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Add ``gap``, the number of sequences by which each partition exceeds its lower bound."""
    gaps = {
        partition_id: rows["sequence_id"].nunique()
        - lower_bound(np.bincount(rows["length"], minlength=capacity + 1))
        for partition_id, rows in placements.groupby("part")
    }
    return placements.assign(gap=placements["part"].map(gaps))


def _pack_partition(chunks: pd.DataFrame, capacity: int) -> pd.DataFrame:
    return _with_optimality_gap(_best_fit_decreasing(chunks, capacity), capacity)


def _repack_underfilled_sequences(
    placements: pd.DataFrame, capacity: int
) -> pd.DataFrame:
    """Repack and redistribute a partition group's underfilled sequences if that reduces the sequence count."""
    is_underfilled = (
        placements.groupby("sequence_id")["length"].transform("sum") < capacity
    )
    repacked = _best_fit_decreasing(placements[is_underfilled], capacity)
    if (
        repacked["sequence_id"].nunique()
        >= placements.loc[is_underfilled, "sequence_id"].nunique()
    ):
        return placements
    partition_ids = np.unique(placements["part"])
    repacked["part"] = partition_ids[
        pd.factorize(repacked["sequence_id"])[0] % len(partition_ids)
    ]
    return _with_optimality_gap(
        pd.concat([placements[~is_underfilled], repacked]), capacity
    )
