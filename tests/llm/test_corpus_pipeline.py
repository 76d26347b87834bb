import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import made_up_text as made_up
from tests.support import collect_by_key, collect_rows, read_table_rows
from txrisk.llm.queries import END_OF_DOCUMENT_ID, PACKING_TOKENIZER
from txrisk.llm.tokens import get_tokenizer_path
from txrisk.sources.storage import materialise
from txrisk.sources.tables import create_small_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def compute_stage_results(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialise(stage(spark, docs, data_dir))
    return results


@pytest.fixture(scope="module")
def results(spark, data_dir):
    words = made_up.random_words(1, 300)
    benchmark_text = max(
        (row["text"] for row in read_table_rows(data_dir, "benchmark")), key=len
    )
    texts = {
        1: " ".join(words),
        # Synthetic toxic example.
        2: f"{made_up.text(2, 30)} you stupid worthless idiot {made_up.text(3, 30)}",
        3: made_up.mutate_words(words, 1, 2),
        4: f"{made_up.text(4, 100)} {' '.join(words[100:160])}",
        5: " ".join(words[:60]),
        6: f"{made_up.text(5, 50)} {benchmark_text}",
        7: f"{made_up.text(6, 5000)} {benchmark_text}",
        8: None,
        9: "",
    }
    rows = [
        (doc_id, text, None, "made up", None if text is None else len(text))
        for doc_id, text in texts.items()
    ]
    docs = made_up.with_conflicting_columns(
        create_small_table(spark, rows + rows[:1], SCHEMA)
    )
    return docs, compute_stage_results(
        spark,
        docs.selectExpr("*", "-1 AS n_removed", "-1 AS n_hit", "-1 AS score"),
        data_dir,
    )


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("toxicity", [1, 1, 3, 4, 5, 6, 7, 8, 9]),
        ("near_duplicates", [1, 4, 5, 6, 7, 8, 9]),
        ("repeated_passages", [1, 4, 6, 7, 8, 9]),
        ("decontamination", [1, 4, 7, 8, 9]),
    ],
)
def test_each_filter_drops_expected_documents_and_preserves_columns(
    results, stage, kept
):
    docs = results[0]
    rows = collect_rows(results[1][stage])
    assert sorted(row["doc_id"] for row in rows) == kept
    assert results[1][stage].dtypes[
        :-3
    ] == docs.dtypes and made_up.preserves_conflicting_columns(rows)
    assert {(row["n_removed"], row["n_hit"], row["score"]) for row in rows} == {
        (-1, -1, -1)
    }


def test_text_removals_propagate_to_packing(results):
    cleaned = collect_by_key(results[1]["decontamination"], "doc_id")
    for doc_id, expected_text in (
        (4, made_up.text(4, 100)),
        (7, made_up.text(6, 5000)),
    ):
        assert (cleaned[doc_id]["text"], cleaned[doc_id]["n_chars"]) == (
            expected_text,
            len(expected_text),
        )
    chunks = collect_by_key(results[1]["packing"], "doc_id", "piece")
    assert {doc_id for doc_id, _ in chunks} == cleaned.keys() and chunks[8, 0][
        "length"
    ] == 1


def test_write_sequences_includes_all_cleaned_documents_and_is_idempotent(
    spark, small_dir, tmp_path, capsys
):
    corpus_pipeline.main(["--data-dir", small_dir, "--output", str(tmp_path)])
    stage_paths = dict(
        line.split(" ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        corpus_pipeline.write_sequences(spark, small_dir, str(tmp_path)) == stage_paths
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    expected = []
    actual = []
    for doc in collect_rows(spark.read.parquet(stage_paths["decontamination"])):
        token_ids = [
            *tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids,
            END_OF_DOCUMENT_ID,
        ]
        expected += [
            (doc["doc_id"], token_ids[start : start + 4096])
            for start in range(0, len(token_ids), 4096)
        ]
    for sequence in collect_rows(spark.read.parquet(stage_paths["sequences"])):
        token_ids = np.frombuffer(sequence["ids"], "<u4")
        assert len(token_ids) <= 4096
        actual += zip(
            sequence["doc_ids"],
            (chunk.tolist() for chunk in np.split(token_ids, sequence["offsets"][1:])),
        )
    assert expected and sorted(actual) == sorted(expected)


def test_empty_corpus_returns_empty_packing_plan(spark, tmp_path):
    schemas = {
        "documents": SCHEMA,
        "labels": "doc_id bigint, toxic int",
        "benchmark": "item_id bigint, text string",
    }
    for name, schema in schemas.items():
        create_small_table(spark, [], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
