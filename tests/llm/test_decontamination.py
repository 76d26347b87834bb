import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import made_up_text as made_up
from tests.support import assert_same_rows, collect_by_key, collect_rows, query_duckdb
from txrisk.llm import queries, queries_sql
from txrisk.llm.decontamination import OverlapSettings, decontaminate, find_overlaps
from txrisk.llm.suffix_automaton import SuffixAutomaton
from txrisk.sources.tables import create_small_table

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEQUENCES = st.lists(st.integers(0, 2), max_size=12)


def create_benchmark_df(spark, items):
    return create_small_table(spark, items, "item_id bigint, text string")


def ngrams(words, width):
    return [words[start : start + width] for start in range(len(words) - width + 1)]


def brute_force_overlap(text, items, window):
    words = made_up.split_words(text, WORD_PATTERN)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = made_up.split_words(item_text, WORD_PATTERN)
        width = min(window, len(item_words))
        for start, ngram in enumerate(ngrams(words, width)):
            if width and ngram in ngrams(item_words, width):
                matched_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, item_ids - {None})),
        20 * len(matched_positions) >= max(len(words), 1),
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(SEQUENCES, max_size=4), SEQUENCES, st.integers(1, 5))
def test_suffix_automaton_tracks_longest_matches_and_windows(items, words, window):
    automaton = SuffixAutomaton(items, window)
    for end, (state, length) in enumerate(automaton.stream(words), start=1):
        suffixes = [words[start:end] for start in range(end)]
        matches = {
            (len(suffix), i)
            for i, item in enumerate(items)
            for suffix in suffixes
            if suffix in ngrams(item, len(suffix))
        }
        assert length == max((width for width, _ in matches), default=0)
        windows = {
            (width, i) for width, i in matches if width == min(window, len(items[i]))
        }
        assert set(automaton.windows_ending(state, length)) == windows


def test_benchmark_overlaps_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.benchmark_overlaps(spark, data_dir),
        query_duckdb(data_dir, queries_sql.BENCHMARK_OVERLAPS),
    )


@pytest.mark.parametrize("shard_bytes", [10_000, 60])
def test_overlaps_match_brute_force_regardless_of_shard_size(spark, shard_bytes):
    rng = random.Random(2)

    def random_text(count):
        return "".join(
            rng.choice("aAbcé7") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(count)
        )

    items = [(n, random_text(rng.randint(2, 9))) for n in range(5, 17)] + [
        (20, None),
        (21, "?!"),
        (None, "c c c"),
    ]
    items += [items[0], (5, "7 7 7")]
    texts = [random_text(rng.randint(0, 60)) for _ in range(60)] + [
        None,
        "",
        items[1][1],
        items[1][1],
    ]
    docs = made_up.with_conflicting_columns(
        made_up.create_documents_df(spark, [(None, text) for text in texts])
    )
    rows = collect_rows(
        find_overlaps(
            docs,
            create_benchmark_df(spark, items),
            OverlapSettings(window=4, shard_bytes=shard_bytes),
        )
    )
    for row in rows:
        actual = row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"]
        assert actual == brute_force_overlap(row["text"], items, 4)
    assert len(rows) == len(texts) and made_up.preserves_conflicting_columns(rows)


def test_drops_contaminated_documents_and_removes_overlap_from_others(spark):
    item_text = made_up.text("item", 13)
    partial_text = made_up.text("item", 12)
    texts = [
        f"{made_up.text(1, 247)} {item_text}",
        f"{item_text}. {made_up.text(1, 248)}",
        partial_text,
        None,
    ]
    texts += ["word " * 600_000 + item_text]
    cleaned = collect_by_key(
        decontaminate(
            made_up.create_documents_df(spark, enumerate(texts)),
            create_benchmark_df(spark, [(1, item_text)]),
        ),
        "doc_id",
    )
    expected = {
        1: made_up.text(1, 248),
        2: partial_text,
        3: None,
        4: ("word " * 600_000).strip(),
    }
    assert {doc_id: row["text"] for doc_id, row in cleaned.items()} == expected


def test_handles_empty_tables(spark):
    assert (
        find_overlaps(
            made_up.create_documents_df(spark, []),
            create_benchmark_df(spark, [(1, "a")]),
        ).count()
        == 0
    )
    [row] = collect_rows(
        find_overlaps(
            made_up.create_documents_df(spark, [(1, "a b")]),
            create_benchmark_df(spark, []),
        )
    )
    assert (row["n_words"], row["n_hit"], row["contaminated"], row["clean_text"]) == (
        2,
        0,
        False,
        "a b",
    )
