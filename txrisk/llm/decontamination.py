"""Detect and remove benchmark text in training documents.

Benchmark items are indexed in a suffix automaton, and each document's words are streamed through it. Documents are
never shuffled. A benchmark too large for one automaton is sharded, with one pass over the documents per shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from txrisk.llm.frames import unpack_columns, pack_columns
from txrisk.llm.runtime import text_udf
from txrisk.llm.suffix_automaton import SuffixAutomaton
from txrisk.llm.words import ALPHANUMERIC, Words, merged_spans, find_true_runs
from txrisk.sources.storage import materialise

_OVERLAP_TYPE = """struct<
    n_words: bigint, n_hit: bigint, longest_match: bigint,
    spans: array<struct<start: int, end: int>>, item_ids: array<string>, rest: string
>"""


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for n-gram overlap detection. A hit is a match of ``window`` words, or of an entire shorter item.

    A document with hits is contaminated if they cover at least ``percent`` percent of its words.
    Each automaton is built from at most ``shard_bytes`` of items, and is about eight times that size.
    """

    window: int = 13
    percent: float = 5
    shard_bytes: int = 2**23


@dataclass(frozen=True)
class _BenchmarkShard:
    item_ids: list[str | None]
    vocabulary: pd.Index
    shortest_window: int
    automaton: SuffixAutomaton


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Find overlaps between each document's ``text`` and a benchmark of (``item_id``, ``text``) rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Adds ``n_words``,
    ``n_hit`` (words covered by hits), ``longest_match`` (word count of the longest single-item match ending in a hit),
    ``spans`` (half-open word ranges [``start``, ``end``) of the hits), ``item_ids`` (distinct IDs of the matched
    items, as sorted strings), ``contaminated``, and ``clean_text`` (the text with the spans removed).

    Null text has no words and stays null. Items without words match nothing, duplicate items count once, and items
    with a null ID can match but are omitted from ``item_ids``. An empty benchmark produces no hits.
    """
    spark = docs.sparkSession
    text = col("_row.text")
    overlaps_df = pack_columns(docs, lit(None).cast(_OVERLAP_TYPE).alias("found"))
    for shard_idx, items in enumerate(
        _shard_benchmark(benchmark, settings.shard_bytes)
    ):
        shard = spark.sparkContext.broadcast(_build_shard_index(items, settings.window))
        scan_udf = text_udf(spark, partial(_scan_shard, shard), _OVERLAP_TYPE)
        overlaps_df = (
            materialise(overlaps_df) if shard_idx else overlaps_df
        ).withColumn("found", scan_udf(text, "found"))

    hit_word_count = col("n_hit")
    return unpack_columns(
        overlaps_df.select("_row", "found.*"),
        *("n_words", "n_hit", "longest_match", "spans", "item_ids"),
        contaminated=(hit_word_count > 0)
        & (100 * hit_word_count >= settings.percent * col("n_words")),
        clean_text=coalesce("rest", text),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Drop documents that ``find_overlaps`` flags as contaminated and remove matched spans from the rest."""
    overlaps_df = find_overlaps(pack_columns(docs, "text"), benchmark, settings)
    return unpack_columns(overlaps_df.where("NOT contaminated"), text=col("clean_text"))


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate and hash-partition items into shards of at most ``shard_bytes``, not counting each one's longest."""
    items_df = (
        benchmark.select(col("item_id").cast("string"), "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    item_bytes = octet_length("text")
    num_shards = 1
    while True:
        shard_key = pmod(xxhash64("item_id", "text"), lit(num_shards))
        sizes_df = items_df.groupBy(shard_key).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        largest_shard_bytes = sizes_df.agg(F.max("size")).first()[0] or 0
        if largest_shard_bytes <= shard_bytes:
            return (
                items_df.where(shard_key == shard_idx).toArrow()
                for shard_idx in range(num_shards)
            )
        num_shards = math.ceil(num_shards * largest_shard_bytes / shard_bytes)


def _build_shard_index(items: pa.Table, window: int) -> _BenchmarkShard:
    words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC)
    word_ids, vocabulary = pd.factorize(words.hashes())
    sequences = [item.tolist() for item in np.split(word_ids, words.firsts[1:-1])]
    min_window = min([window, *(len(item) for item in sequences if item)])
    return _BenchmarkShard(
        items["item_id"].to_pylist(),
        pd.Index(vocabulary),
        min_window,
        SuffixAutomaton(sequences, window),
    )


def _find_matches(
    shard: _BenchmarkShard, words: Words
) -> Iterator[tuple[int, int, int, list[tuple[int, int]]]]:
    """Yield (document index, exclusive end word offset, match length, windows) wherever matching windows end.

    An out-of-vocabulary word resets the automaton, so runs of known words too short for a window are skipped.
    """
    word_ids = np.insert(
        shard.vocabulary.get_indexer(words.hashes()), words.firsts[1:], -1
    )
    doc_offsets = words.firsts + np.arange(len(words.firsts))
    runs = find_true_runs(word_ids >= 0)
    runs = runs[runs[:, 1] - runs[:, 0] >= shard.shortest_window]
    for doc_idx, (start, end) in zip(
        (np.searchsorted(doc_offsets, runs[:, 0], "right") - 1).tolist(), runs.tolist()
    ):
        matches = shard.automaton.stream(word_ids[start:end].tolist())
        for match_end, (state, length) in enumerate(
            matches, start - int(doc_offsets[doc_idx]) + 1
        ):
            if length >= shard.shortest_window and (
                windows := list(shard.automaton.windows_ending(state, length))
            ):
                yield doc_idx, match_end, length, windows


def _scan_shard(shard: Broadcast, texts: pa.Array, earlier: pa.StructArray) -> dict:
    """Match texts against one shard and merge the hits with the results from earlier shards."""
    words = Words.of(texts, ALPHANUMERIC)
    previous_results = [
        result or {"longest_match": 0, "spans": (), "item_ids": ()}
        for result in earlier.to_pylist()
    ]
    longest_matches = [result["longest_match"] for result in previous_results]
    spans = [
        [(span["start"], span["end"]) for span in result["spans"]]
        for result in previous_results
    ]
    item_ids = [set(result["item_ids"]) for result in previous_results]
    for doc_idx, match_end, length, windows in _find_matches(shard.value, words):
        longest_matches[doc_idx] = max(longest_matches[doc_idx], length)
        spans[doc_idx].append((match_end - max(windows)[0], match_end))
        item_ids[doc_idx].update(
            shard.value.item_ids[item_idx] for _, item_idx in windows
        )

    spans = list(map(merged_spans, spans))
    return {
        "n_words": words.counts,
        "n_hit": [sum(end - start for start, end in doc_spans) for doc_spans in spans],
        "longest_match": longest_matches,
        "spans": spans,
        "item_ids": [sorted(ids - {None}) for ids in item_ids],
        "rest": [
            words.without(doc_idx, doc_spans) if doc_spans else None
            for doc_idx, doc_spans in enumerate(spans)
        ],
    }
