import random
from collections import defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import made_up_text as made_up
from tests.support import assert_same_rows, collect_rows
from txrisk.llm.bin_packing import pack_best_fit, lower_bound
from txrisk.llm.packing import (
    PackingSettings,
    assemble_sequences,
    pack_sequences,
    summarize_packing,
    tokenize_and_chunk,
)
from txrisk.llm.tokens import SegmentEncoder, get_tokenizer_path
from txrisk.sources.tables import create_small_table

# Synthetic text fragments that exercise tokenizer edge cases.
FRAGMENTS = [
    *"aZ7é.,!'  \n\t\r\x0b\x1c\x85\xa0 　́Σİ😀\0",
    "'s",
    "word",
    "<|endoftext|>",
]


def create_lengths_df(spark, lengths):
    rows = [(n, 0, length) for n, length in enumerate(lengths)]
    return create_small_table(spark, rows, "doc_id long, piece int, length long")


def group_by_sequence(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["offset"], row["length"])):
        assert row["offset"] == sum(
            chunk["length"] for chunk in sequences[row["sequence_id"]]
        )
        assert row["offset"] + row["length"] <= capacity
        sequences[row["sequence_id"]].append(row)
    return sequences


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_segment_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(3)
    encoder = SegmentEncoder(tokenizer, remembered_ids=20_000)
    for max_fragments in [0, *[30] * 10]:
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))
            for _ in range(300)
        ] + [None]
        token_ids, offsets = encoder.encode(pa.array(texts)).ids()
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 11), max_size=6), st.integers(11, 12))
def test_lower_bound_never_exceeds_optimal_bin_count(lengths, capacity):
    min_bins = min(
        len(set(pack_best_fit(np.array(order), capacity)[0]))
        for order in set(permutations(lengths))
    )
    counts = np.bincount(np.array(lengths, int), minlength=capacity + 1)
    assert -(-sum(lengths) // capacity) <= lower_bound(counts) <= min_bins


@pytest.mark.parametrize(
    "lengths, bins", [([51] * 10, 10), ([34] * 10, 5), ([70] * 4 + [40] * 4, 6)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert lower_bound(np.bincount(lengths, minlength=101)) == bins


def test_packed_sequences_preserve_all_document_tokens(spark):
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    texts = [made_up.text(n, n * 3) for n in range(40)] + [
        None,
        "a " * 63,
        "a " * 64,
        made_up.text(0, 9000),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    chunks_df = tokenize_and_chunk(
        made_up.with_conflicting_columns(made_up.create_documents_df(spark, rows)),
        tokenizer_path,
        end_id=1,
        capacity=64,
    )
    packed_df = pack_sequences(chunks_df, PackingSettings(capacity=64))
    actual = collect_rows(packed_df)

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected += [
            (str(doc_id), start // 64, start, token_ids[start : start + 64].tobytes())
            for start in range(0, len(token_ids), 64)
        ]
    assert sorted(
        (str(row["doc_id"]), row["piece"], row["start"], row["ids"]) for row in actual
    ) == sorted(expected)
    assert made_up.preserves_conflicting_columns(actual)

    expected_sequences = {
        key: b"".join(row["ids"] for row in rows)
        for key, rows in group_by_sequence(actual, 64).items()
    }
    assert {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(packed_df))
    } == expected_sequences
    summary = summarize_packing(packed_df, 64).first()
    assert (
        summary.lower_bound
        <= summary.n_sequences
        == len(expected_sequences)
        <= summary.lower_bound + 1
    )


def test_repacking_across_partitions_reduces_sequence_count(spark):
    rng = random.Random(4)
    chunks_df = create_lengths_df(spark, [rng.randint(20, 48) for _ in range(2000)])
    baseline, repacked = (
        collect_rows(
            pack_sequences(chunks_df, PackingSettings(100, 100, partners=5, rounds=n))
        )
        for n in (0, 2)
    )
    assert len(group_by_sequence(repacked, 100)) < len(group_by_sequence(baseline, 100))
    assert sorted(row["doc_id"] for row in repacked) == list(range(2000))
    assert_same_rows(
        pack_sequences(chunks_df.repartition(3), PackingSettings(100, 100, partners=5)),
        repacked,
    )


def test_handles_invalid_chunk_lengths_and_empty_input(spark):
    actual = collect_rows(
        pack_sequences(
            create_lengths_df(spark, [None, -1, 11, 10, 0]),
            PackingSettings(capacity=10),
        )
    )
    assert {row["length"] for row in actual if row["sequence_id"] is None} == {
        None,
        -1,
        11,
    }
    assert (
        pack_sequences(
            tokenize_and_chunk(
                made_up.create_documents_df(spark, []),
                get_tokenizer_path("word_bpe_49k.json"),
                1,
            )
        ).count()
        == 0
    )
