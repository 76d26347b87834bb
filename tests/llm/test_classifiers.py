"""Tests for the quality and toxicity classifiers. All low-quality text and insults are synthetic."""

import pyarrow as pa
import pytest

from tests.llm import made_up_text as made_up
from tests.support import collect_by_key, collect_rows, read_table_rows
from txrisk.llm import queries
from txrisk.llm.labelled import sample_training_data
from txrisk.llm.quality_rules import (
    RuleEnsemble,
    fit_quality_rules,
    score_quality,
    parse_tree_paths,
)
from txrisk.llm.text_statistics import text_statistics
from txrisk.llm.toxic_features import (
    FEATURES,
    INSULTS,
    text_terms,
    extract_toxicity_features,
)
from txrisk.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from txrisk.sources.tables import create_small_table

EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (None, " \n"),
    (3, "x" * 3_000_000),
    (4, made_up.text(0, 200_000)),
    (2, ""),
]


def labels(spark, rows):
    return create_small_table(spark, rows, "doc_id bigint, label int")


def assert_scores_edge_case_texts(spark, score_fn, model):
    docs = made_up.with_conflicting_columns(
        made_up.create_documents_df(spark, EDGE_CASE_TEXTS)
    ).selectExpr("*", "'old' AS score")
    actual = collect_rows(score_fn(docs, model))
    assert len(actual) == len(EDGE_CASE_TEXTS) and all(
        0 <= row["score"] <= 1 for row in actual
    )
    assert len(
        {row["score"] for row in actual if not row["text"]}
    ) == 1 and made_up.preserves_conflicting_columns(actual)
    assert score_fn(made_up.create_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "query, label, rare, least_f1",
    [
        (queries.quality_scores, "quality", 0, 0.97),
        (queries.toxicity_scores, "toxic", 1, 0.9),
    ],
    ids=["quality", "toxicity"],
)
def test_held_out_f1_meets_threshold(spark, large_dir, query, label, rare, least_f1):
    scored_docs = collect_by_key(query(spark, large_dir), "doc_id")
    held_out = [
        row
        for row in read_table_rows(large_dir, "labels")
        if scored_docs[row["doc_id"]]["held_out"]
    ]
    actual = {row["doc_id"] for row in held_out if row[label] == rare}
    predicted = {
        row["doc_id"]
        for row in held_out
        if scored_docs[row["doc_id"]]["predicted"] == rare
    }
    assert 2 * len(actual & predicted) / (len(actual) + len(predicted)) >= least_f1


def test_training_sample_respects_max_rows_and_has_one_label_per_text(spark):
    docs = made_up.create_documents_df(
        spark,
        [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "b"), (5, "c"), (None, "d")],
    )
    labels_df = labels(
        spark, [(1, 0), (2, 1), (3, 0), (3, 0), (4, None), (5, 7), (6, 1), (None, 1)]
    )
    assert sorted(map(tuple, sample_training_data(docs, labels_df).collect())) == [
        ("", 0),
        ("a", 1),
    ]
    assert sample_training_data(docs, labels_df, max_rows=1).count() == 1


def test_text_statistics_match_hand_computed_values():
    actual = {
        name: values.tolist()
        for name, values in text_statistics(
            pa.array(["Go go GO | 42.\nend", None])
        ).items()
    }
    expected = {
        "word_count": 6,
        "top_word_share": 3 / 6,
        "stutter_share": 2 / 6,
        "symbol_word_share": 1 / 6,
    }
    expected |= {
        "capital_share": 3 / 9,
        "digit_share": 2 / 13,
        "finished_line_share": 1 / 2,
        "words_per_line": 3,
    }
    assert {name: actual[name][0] for name in expected} == expected
    assert {values[1] for values in actual.values()} == {0}


def test_parse_tree_paths_yields_one_rule_per_node_with_tightest_bounds():
    debug_string = (
        "  If (feature 0 <= 5.0)\n   If (feature 0 <= 1.0E-4)\n    Predict: 0.0\n"
    )
    debug_string += "   Else (feature 0 > 1.0E-4)\n    Predict: 1.0\n  Else (feature 0 > 5.0)\n   Predict: 1.0\n"
    rules = list(parse_tree_paths(debug_string, ["x"]))
    assert rules == [
        "x <= 5.0D",
        "x <= 0.0001D",
        "x <= 5.0D AND x > 0.0001D",
        "x > 5.0D",
    ]


def test_sparse_rule_ensemble_detects_low_quality_text_and_round_trips(spark):
    def make_text(n):
        words = made_up.random_words(n, 30 + n % 50)
        return [" | ".join(words), " ".join(words[:1] * 40), *[" ".join(words)] * 3][
            n % 5
        ]

    docs = made_up.create_documents_df(spark, [(n, make_text(n)) for n in range(400)])
    rules = fit_quality_rules(
        docs, labels(spark, [(n, int(n % 5 > 1)) for n in range(300)])
    )
    assert (
        0 < len(rules.weights) < 10
        and RuleEnsemble.from_table(rules.to_table(spark)) == rules
    )
    assert (
        sum(
            (row["score"] > 0.7) != (row["doc_id"] % 5 > 1)
            for row in collect_rows(score_quality(docs, rules))
        )
        <= 2
    )
    assert_scores_edge_case_texts(spark, score_quality, rules)


def test_toxicity_features_detect_obfuscation_and_measure_proximity():
    texts = pa.array(
        ["Well, you're an 1d10t!!", "IDIOTS, s o r r y", "you", "“grobnik” grob", None]
    )
    rows = extract_toxicity_features(texts, INSULTS, ["grob*"])
    second_person_row, all_caps_row, _, learned_row, null_row = (
        dict(zip(FEATURES, row)) for row in rows
    )
    assert (
        second_person_row["hit_count"],
        second_person_row["obfuscated_hit_rate"],
    ) == (1, 0.2)
    assert (
        second_person_row["second_person_proximity"],
        all_caps_row["second_person_proximity"],
    ) == (1 / 3, 0)
    assert (all_caps_row["shouted_word_rate"], all_caps_row["spaced_letter_rate"]) == (
        1 / 6,
        0.5,
    )
    assert (
        learned_row["learned_density"],
        learned_row["listed_density"],
        set(null_row.values()),
    ) == (0.5, 0, {0})


def test_text_terms_excludes_low_frequency_terms_unless_in_lexicon():
    filler = " ka" * 300
    texts = pa.array([f"grob idiot{filler}", f"groba grobe{filler}", "grob", None])
    actual = [set(terms) for terms in text_terms(texts, ["idiot"]).to_pylist()]
    assert actual == [{"idiot", "ka"}, {"gro*", "grob*", "ka"}, {"grob", "gro*"}, set()]


def test_toxicity_model_learns_new_terms_from_labels_and_round_trips(spark, tmp_path):
    def make_text(n):
        return f"{made_up.text(n, 40)} {f'grob{made_up.text(-n, 1)}' if n % 4 == 0 else 'kalo'}"

    docs = made_up.create_documents_df(spark, [(n, make_text(n)) for n in range(500)])
    model = fit_toxicity(
        docs,
        labels(spark, [(n, int(n % 4 == 0)) for n in range(400)]),
        ToxicitySettings((), trees=5),
    )
    assert list(model.learned_terms) == ["grob*"]
    model.save(spark, str(tmp_path))
    non_toxic_df = drop_toxic(docs, ToxicityModel.load(spark, str(tmp_path)))
    assert collect_by_key(non_toxic_df, "doc_id").keys() == {
        n for n in range(500) if n % 4
    }
    assert_scores_edge_case_texts(spark, score_toxicity, model)


@pytest.mark.parametrize(
    "given, quality, toxicity", [([], 0.5, 0), ([(1, 1), (2, 1)], 0.75, 1)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, given, quality, toxicity
):
    docs = made_up.create_documents_df(spark, [(1, "a"), (2, "b")])
    assert score_quality(
        docs, fit_quality_rules(docs, labels(spark, given))
    ).first().score == pytest.approx(quality)
    assert (
        score_toxicity(docs, fit_toxicity(docs, labels(spark, given))).first().score
        == toxicity
    )
