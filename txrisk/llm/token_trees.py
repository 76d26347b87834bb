"""Incremental token counting for edited documents, without re-encoding the full text.

Each document stores a segment tree whose leaves are runs of pre-tokens. Every node holds the character and token
counts of its subtree, and the character counts locate the leaves affected by an edit. Only those leaves are
re-encoded, plus any containing a character adjacent to the edit, which determines if the old boundaries are valid.

A tree is stored as two arrays, ``chars`` and ``tokens``: the root is at index 1, the children of ``i`` are ``2i``
and ``2i + 1``, and the second half holds the leaves.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    struct,
    transform,
    xxhash64,
)

from txrisk.llm.frames import (
    unpack_columns,
    pack_columns,
    salted_join,
    with_struct_fields,
)
from txrisk.llm.runtime import text_udf
from txrisk.llm.tokens import broadcast_tokenizer, task_encoder
from txrisk.llm.words import sizes_to_offsets, concat_ranges
from txrisk.operators.joins import lookup_join
from txrisk.sources.storage import materialise

EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"
_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"

_SEGMENTS_PER_LEAF = 16

# Rebuild the tree when edits would grow a leaf beyond this multiple of its normal size.
_MAX_GROWTH_FACTOR = 4


def build_token_trees(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_tree`` and ``n_tokens`` for ``text``, excluding special tokens. Null and empty texts count as 0."""
    spark = docs.sparkSession
    build_udf = text_udf(
        spark,
        partial(_build_trees, broadcast_tokenizer(spark, tokenizer_path)),
        _TREE_TYPE,
    )
    return docs.withColumn("token_tree", build_udf("text")).withColumn(
        "n_tokens", _token_count()
    )


def apply_edits(docs: DataFrame, edits: Column | str, tokenizer_path: str) -> DataFrame:
    """Apply edits to each ``text`` and update its ``token_tree`` and ``n_tokens``, without a shuffle.

    ``edits`` is an array of (``start``, ``end``, ``replacement``). Each edit replaces the code points in
    ``[start, end)`` of the input text. Also adds ``reencoded_chars``, the number of characters re-encoded.

    Positions are clamped to the text bounds. Edits are applied in order of start, end and replacement; an edit that
    overlaps an earlier one deletes only the remaining characters. Duplicate edits are applied once and edits with a
    null start are ignored. A null end deletes nothing and a null replacement inserts nothing. A null text is
    treated as empty and stays null unless edited.
    """
    spark = docs.sparkSession
    result_type = f"edited string, token_tree {_TREE_TYPE}, reencoded_chars bigint"
    update_udf = text_udf(
        spark,
        partial(_update_trees, broadcast_tokenizer(spark, tokenizer_path)),
        result_type,
    )
    typed_edits = transform(
        edits, lambda edit: struct(edit.start, edit.end, edit.replacement)
    ).cast(EDITS_TYPE)
    updated_df = with_struct_fields(
        pack_columns(docs, typed_edits.alias("edits")),
        update_udf("_row.text", "_row.token_tree", "edits"),
    )
    text = coalesce("edited", "_row.text")
    return unpack_columns(
        updated_df, "token_tree", "reencoded_chars", text=text, n_tokens=_token_count()
    )


def with_edits(docs: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Collect (``doc_id``, ``start``, ``end``, ``replacement``) rows into an ``edits`` column on ``docs``.

    ``docs`` must be materialised and have token trees. Edits are deduplicated by start position, keeping the
    greatest (end, replacement), so document length bounds the array size. Edits for unknown documents are ignored.
    """
    doc_sizes = docs.groupBy("doc_id").agg(
        F.max(col("token_tree.chars")[1]).alias("size")
    )
    valid_edits = edits_df.select("doc_id", "start", "end", "replacement").filter(
        "start IS NOT NULL"
    )
    edits_with_size = salted_join(
        valid_edits.distinct().withColumn("spread", xxhash64(*valid_edits.columns)),
        doc_sizes,
        "doc_id",
        "spread",
    )
    edits_by_start = edits_with_size.groupBy(
        "doc_id", greatest(least("start", "size"), lit(0)).alias("start")
    )
    deduplicated_edits = edits_by_start.agg(
        F.max(struct("end", "replacement")).alias("edit")
    )
    edit = struct("start", "edit.end", "edit.replacement")
    edits_by_doc = materialise(
        deduplicated_edits.groupBy("doc_id").agg(collect_list(edit).alias("edits"))
    )
    return unpack_columns(
        lookup_join(pack_columns(docs, "doc_id"), edits_by_doc, ["doc_id"], "left"),
        "edits",
    )


def _token_count() -> Column:
    return col("token_tree.tokens")[1].cast("bigint")


@dataclass
class _EditRegion:
    """An inclusive range of leaves, ``first`` to ``last``, and its text after editing."""

    first: int
    last: int
    text: str


def _build_sum_tree(leaves: Sequence[int]) -> list[int]:
    level = [
        *leaves,
        *[0] * ((1 << max(len(leaves) - 1, 0).bit_length()) - len(leaves)),
    ]
    tree = level
    while len(level) > 1:
        level = list(map(add, level[0::2], level[1::2]))
        tree = level + tree
    return [0, *tree]


def _find_leaf(chars: Sequence[int], position: int) -> tuple[int, int]:
    """Return the index and start offset of the leaf containing ``position``, or the nearest leaf if out of range."""
    node, start, first_leaf = 1, 0, len(chars) // 2
    while node < first_leaf:
        node *= 2
        if position >= start + chars[node] and chars[node + 1]:
            start += chars[node]
            node += 1
    return node, start


def _set_leaf(tree: list[int], node: int, value: int) -> None:
    delta = value - tree[node]
    while node and delta:
        tree[node] += delta
        node //= 2


def _compute_leaf_counts(
    tokenizer: Broadcast, texts: pa.Array
) -> Iterator[tuple[list[int], list[int]]]:
    """Compute the per-leaf character and token counts for each text."""
    encoded = task_encoder(tokenizer).encode(texts)
    num_leaves = -(-np.diff(encoded.firsts) // _SEGMENTS_PER_LEAF)
    starts = np.repeat(
        encoded.firsts[:-1], num_leaves
    ) + _SEGMENTS_PER_LEAF * concat_ranges(np.zeros_like(num_leaves), num_leaves)
    chars = np.add.reduceat(
        pc.utf8_length(encoded.segments).to_numpy(), starts
    ).tolist()
    tokens = np.add.reduceat(encoded.sizes, starts).tolist()
    return (
        (chars[start:end], tokens[start:end])
        for start, end in pairwise(sizes_to_offsets(num_leaves).tolist())
    )


def _build_trees(tokenizer: Broadcast, texts: pa.Array) -> list:
    return [
        (_build_sum_tree(chars), _build_sum_tree(tokens))
        for chars, tokens in _compute_leaf_counts(tokenizer, texts)
    ]


def _normalize_edits(
    edits: Sequence[dict | None] | None, text_length: int
) -> Iterator[tuple[int, int, str]]:
    """Yield deduplicated edits as sorted, non-overlapping ranges clamped to the text bounds."""
    valid_edits = (edit for edit in edits or () if edit and edit["start"] is not None)
    distinct_edits = {
        (e["start"], max(e["start"], e["end"] or 0), e["replacement"] or "")
        for e in valid_edits
    }
    cursor = 0
    for start, end, replacement in sorted(distinct_edits):
        start = min(max(start, cursor), text_length)
        cursor = min(max(end, cursor), text_length)
        yield start, cursor, replacement


def _apply_text_edits(
    text: str, chars: Sequence[int], edits: Sequence[dict] | None
) -> tuple[str | None, list[_EditRegion]]:
    """Return the edited text (None if there are no edits) and the regions to re-encode."""
    pieces, region_bounds = [], []
    cursor = shift = 0
    for start, end, replacement in _normalize_edits(edits, len(text)):
        (first, region_start), (last, last_start) = _find_leaf(
            chars, start - 1
        ), _find_leaf(chars, end)
        region_start += shift
        if region_bounds and first <= region_bounds[-1][1]:
            first, _, region_start, _ = region_bounds.pop()
        pieces += [text[cursor:start], replacement]
        cursor = end
        shift = shift + len(replacement) - (end - start)
        region_bounds.append(
            (first, last, region_start, last_start + chars[last] + shift)
        )
    edited_text = "".join([*pieces, text[cursor:]]) if pieces else None
    return edited_text, [
        _EditRegion(first, last, edited_text[start:end])
        for first, last, start, end in region_bounds
    ]


def _replace_leaves(
    tree: list[int], regions: Sequence[_EditRegion], leaves: Sequence[list[int]]
) -> list[int]:
    """Distribute each region's new leaves over its slots and update ancestor sums, or rebuild if they don't fit."""
    updates = [
        (region.first, region.last + 1 - region.first, new_leaves)
        for region, new_leaves in zip(regions, leaves)
    ]
    if any(
        len(new_leaves) > _MAX_GROWTH_FACTOR * num_slots
        for _, num_slots, new_leaves in updates
    ):
        first_leaf = len(tree) // 2
        for first, num_slots, new_leaves in reversed(updates):
            tree[first : first + num_slots] = new_leaves
        return _build_sum_tree(tree[first_leaf:])
    for first, num_slots, new_leaves in updates:
        leaves_per_slot = -(-len(new_leaves) // num_slots)
        for slot in range(num_slots):
            _set_leaf(
                tree,
                first + slot,
                sum(new_leaves[slot * leaves_per_slot : (slot + 1) * leaves_per_slot]),
            )
    return tree


def _drop_empty_leaves(
    chars: list[int], tokens: list[int]
) -> tuple[list[int], list[int]]:
    """Rebuild both tree arrays without the empty leaves."""
    non_empty_leaves = [
        node for node in range(len(chars) // 2, len(chars)) if chars[node]
    ]
    return _build_sum_tree([chars[node] for node in non_empty_leaves]), _build_sum_tree(
        [tokens[node] for node in non_empty_leaves]
    )


def _as_lists(arrays: pa.ListArray) -> list[list[int]]:
    return [values.tolist() for values in arrays.to_numpy(zero_copy_only=False)]


def _update_trees(
    tokenizer: Broadcast, texts: pa.Array, trees: pa.StructArray, edits: pa.Array
) -> dict:
    existing_trees = zip(*map(_as_lists, trees.drop_null().flatten()))
    rebuilt_trees = iter(
        _build_trees(tokenizer, texts.filter(trees.is_null()))
        if trees.null_count
        else ()
    )
    old_trees = [
        next(existing_trees if has_tree else rebuilt_trees)
        for has_tree in trees.is_valid().to_pylist()
    ]
    rows = zip(texts.to_pylist(), old_trees, edits.to_pylist())
    edit_results = [
        _apply_text_edits(text or "", chars, row_edits)
        for text, (chars, _), row_edits in rows
    ]
    leaf_counts = _compute_leaf_counts(
        tokenizer,
        pa.array(
            [r.text for _, regions in edit_results for r in regions], pa.large_string()
        ),
    )

    new_trees = []
    for tree, (_, regions) in zip(old_trees, edit_results):
        old_size, region_counts = len(tree[0]), [next(leaf_counts) for _ in regions]
        tree = tuple(
            _replace_leaves(
                tree[field], regions, [counts[field] for counts in region_counts]
            )
            for field in (0, 1)
        )
        new_trees.append(
            tree if len(tree[0]) == old_size else _drop_empty_leaves(*tree)
        )
    return {
        "edited": [text for text, _ in edit_results],
        "token_tree": new_trees,
        "reencoded_chars": [
            sum(len(region.text) for region in regions) for _, regions in edit_results
        ],
    }
