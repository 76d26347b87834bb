import random

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm import made_up_text as made_up
from tests.llm.test_packing import FRAGMENTS
from tests.support import collect_by_key, collect_rows
from txrisk.llm.token_trees import (
    EDITS_TYPE,
    apply_edits,
    build_token_trees,
    with_edits,
)
from txrisk.llm.tokens import get_tokenizer_path
from txrisk.sources.storage import materialise
from txrisk.sources.tables import create_small_table


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("byte_bpe_50k.json")


def random_edits(rng, text):
    offsets = sorted(
        rng.sample(range(len(text) + 1), min(2 * rng.randint(0, 5), len(text) // 2 * 2))
    )
    sizes = rng.choices([0, 1, 3, 400], k=len(offsets))
    spans = [
        (start, rng.choice([start, start + 1, end]))
        for start, end in zip(offsets[::2], offsets[1::2])
    ]
    edits = [
        (*span, "".join(rng.choices(FRAGMENTS, k=size)))
        for span, size in zip(spans, sizes)
    ]
    for start, end, replacement in reversed(edits):
        text = text[:start] + replacement + text[end:]
    return rng.sample(edits, len(edits)), text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_incremental_token_counts_match_full_retokenization(spark, name):
    rng = random.Random(5)
    rows = []
    path = get_tokenizer_path(name)
    for _ in range(200):
        text = original_text = "".join(
            rng.choices(FRAGMENTS, k=rng.choice([2, 30, 600]))
        )
        rounds = []
        for _ in range(3):
            edits, text = random_edits(rng, text)
            rounds.append(edits)
        rows.append((original_text, rounds, text))
    docs_df = create_small_table(
        spark, rows, f"text string, rounds array<{EDITS_TYPE}>, final string"
    )
    docs_df = build_token_trees(docs_df.coalesce(1), path)
    for round_no in range(3):
        docs_df = apply_edits(docs_df, col("rounds")[round_no], path)

    tokenizer = Tokenizer.from_file(path)
    for row in collect_rows(docs_df):
        assert row["text"] == row["final"] and row["token_tree"]["chars"][1] == len(
            row["final"]
        )
        assert row["n_tokens"] == len(
            tokenizer.encode(row["final"], add_special_tokens=False)
        )
        for sums in row["token_tree"].values():
            assert all(
                sums[node] == sums[2 * node] + sums[2 * node + 1]
                for node in range(1, len(sums) // 2)
            )


def test_apply_edits_handles_edge_cases(spark, path):
    long_text = made_up.text(1, 100_000)
    cases = [
        (None, None, None),
        (None, [(0, 5, "new")], "new"),
        ("", [], ""),
        ("all gone", [(-3, 99, None)], ""),
        (
            "abcdef",
            [(1, 4, "X"), (2, 5, "Y"), (1, 4, "X"), (None, 2, "Z"), None],
            "aXYf",
        ),
        ("ab", [(1, None, "y"), (1, 0, "x"), (7, 7, "!")], "axyb!"),
        (
            long_text,
            [(1000, 1003, " edit ")],
            f"{long_text[:1000]} edit {long_text[1003:]}",
        ),
    ]
    schema = f"text string, edits {EDITS_TYPE}, final string"
    docs_df = made_up.with_conflicting_columns(
        create_small_table(spark, cases * 2, schema)
    )
    actual = collect_rows(apply_edits(build_token_trees(docs_df, path), "edits", path))
    tokenizer = Tokenizer.from_file(path)
    for row in actual:
        assert row["text"] == row["final"] and row["reencoded_chars"] < 400
        assert row["n_tokens"] == len(
            tokenizer.encode(row["final"] or "", add_special_tokens=False)
        )
    assert len(actual) == 2 * len(cases) and made_up.preserves_conflicting_columns(
        actual
    )


def test_with_edits_keeps_one_edit_per_position(spark, path):
    docs_df = materialise(
        build_token_trees(
            made_up.create_documents_df(spark, [(1, "one two"), (2, "same")]), path
        )
    )
    rows = [(1, 0, 3, "1"), (1, 0, 3, "2"), (9, 0, 0, "lost"), (None, 0, 0, "lost")]
    rows += [(1, n, n, "!") for n in range(7, 99)]
    edits_df = create_small_table(
        spark, rows, "doc_id bigint, start int, end int, replacement string"
    )
    actual = collect_by_key(
        apply_edits(with_edits(docs_df, edits_df), "edits", path), "doc_id"
    )
    assert [
        (actual[doc_id]["text"], actual[doc_id]["n_tokens"]) for doc_id in (1, 2)
    ] == [("2 two!", 3), ("same", 1)]


def test_empty_input_returns_no_rows(spark, path):
    docs_df = create_small_table(spark, [], f"text string, edits {EDITS_TYPE}")
    assert (
        collect_rows(apply_edits(build_token_trees(docs_df, path), "edits", path)) == []
    )


def test_rejects_context_dependent_tokenizer(spark, path, tmp_path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="depend on text"):
        build_token_trees(
            made_up.create_documents_df(spark, []), str(tmp_path / "prefixing.json")
        )
