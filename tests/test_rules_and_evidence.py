import math

import pytest

from tests.support import collect_by_key, physical_plan, collect_rows, read_table_rows
from txrisk.operators import woe
from txrisk.operators.bin_rules import (
    BinRule,
    merge_rules,
    rules_from_table,
    rules_to_table,
    with_bins,
    with_woe,
)
from txrisk.operators.selection import distinct_value_counts, screen_features
from txrisk.plans.feature_selection import screen_variables, select_informative_features
from txrisk.queries.inputs import history_path, outcomes_path
from txrisk.sources.tables import create_small_table

RULES = [
    BinRule("kind", "category", groups=(("a", "b,c"), ("A",))),
    BinRule("x", "numeric", cuts=(0.0, 10.0)),
]
BINS_DDL = "feature string, bin_no int, row_count bigint, event_count bigint"


@pytest.fixture(scope="module")
def rows(spark):
    values = [("a", -1.0), ("b,c", 0.0), ("A", 10.0), ("a ", math.nan), (None, None)]
    return create_small_table(spark, values, "kind string, x double")


def test_assigns_bins_to_listed_unlisted_and_missing_values(rows):
    binned_rows = with_bins(rows, RULES).collect()
    assert [(row.kind_bin, row.x_bin) for row in binned_rows] == [
        (0, 0),
        (0, 1),
        (1, 2),
        (-2, -1),
        (-1, -1),
    ]


def test_describe_bins_returns_readable_labels():
    assert RULES[0].describe_bins() == {
        -2: "unlisted",
        -1: "missing",
        0: "a%,%b,c",
        1: "A",
    }
    assert list(RULES[1].describe_bins().values())[2:] == [
        "[-inf, 0.0)",
        "[0.0, 10.0)",
        "[10.0, inf)",
    ]


def test_woe_encoding_defaults_to_zero_and_avoids_shuffle(rows):
    encoded_df = with_woe(rows, RULES, {"kind": {-1: 0.5, 0: -0.25}})
    assert [row.kind_woe for row in encoded_df.collect()] == [-0.25, -0.25, 0, 0, 0.5]
    assert [row.x_woe for row in encoded_df.collect()] == [0] * 5
    assert "Exchange" not in physical_plan(encoded_df)


def test_rules_round_trip_when_level_contains_separator(spark):
    rule_with_separator = BinRule(
        "clash", "category", groups=(("50%,%60", ""), ("x%", ",%y"))
    )
    rules = [rule_with_separator, BinRule("empty", "category"), *RULES]
    rules_df = rules_to_table(spark, rules)
    assert rules_from_table(rules_df) == rules
    assert collect_by_key(rules_df, "feature")["kind"]["level_groups"] == [
        "a%,%b,c",
        "A",
    ]


def test_merge_rules_upserts_by_feature_and_is_idempotent(spark):
    revised_rules = [BinRule("x", "numeric", cuts=(5.0,)), BinRule("y", "numeric")]
    revision_df = rules_to_table(spark, revised_rules, "revised")
    merged_df = merge_rules(rules_to_table(spark, RULES), revision_df)
    assert (
        rules_from_table(merged_df)
        == rules_from_table(merge_rules(merged_df, revision_df))
        == [RULES[0], *revised_rules]
    )


def test_rejects_invalid_rules(spark):
    with pytest.raises(ValueError, match="ascending"):
        BinRule("x", "numeric", cuts=(1.0, 1.0))
    with pytest.raises(ValueError, match="unknown kind"):
        BinRule("x", "ordinal")
    with pytest.raises(ValueError, match="no bin rule for: y"):
        rules_from_table(rules_to_table(spark, RULES), ["x", "y"])
    with pytest.raises(ValueError, match="more than one"):
        rules_from_table(rules_to_table(spark, RULES * 2))


def test_woe_and_iv_match_worked_example(spark):
    bins_df = create_small_table(
        spark, [("x", 0, 40, 0), ("x", 1, 35, 5), ("x", 2, 25, 15)], BINS_DDL
    )
    woe_rows, flipped_rows = (
        woe.woe_table(bins_df, positive=label).orderBy("bin_no").collect()
        for label in (0, 1)
    )
    assert [row.woe for row in woe_rows] == pytest.approx(
        [2.451962, 0.449482, -1.747743], abs=1e-6
    )
    assert [row.bin_iv for row in woe_rows] == pytest.approx(
        [1.120394, 0.061024, 1.035893], abs=1e-6
    )
    assert [-row.woe for row in flipped_rows] == pytest.approx(
        [row.woe for row in woe_rows]
    )
    iv_totals = [
        woe_rows[0].total_iv,
        flipped_rows[0].total_iv,
        woe.information_values(bins_df).first().info_value,
    ]
    assert iv_totals == pytest.approx([2.217311] * 3, abs=1e-6)


def test_trends_ignore_missing_and_unlisted_bins(spark):
    event_counts = {
        "increasing": [9, 1, 1, 2],
        "decreasing": [0, 5, 4, 4],
        "mixed": [0, 1, 3, 2],
        "flat": [9, 3, 3, 3],
    }
    bins = [
        (name, bin_no, 10, count)
        for name, counts in event_counts.items()
        for bin_no, count in enumerate(counts, -1)
    ]
    assert all(
        row.trend == row.feature
        for row in woe.bin_report(create_small_table(spark, bins, BINS_DDL)).collect()
    )


def test_iv_grades_include_lower_bound_and_ranks_break_ties_by_name(spark):
    info_values = [
        ("f", 0.0199),
        ("e", 0.02),
        ("d", 0.1),
        ("c", 0.3),
        ("b", 0.5 + 1e-12),
        ("a", 0.5),
    ]
    ranked_rows = (
        woe.rank_and_grade_by_iv(
            create_small_table(spark, info_values, "feature string, info_value double")
        )
        .orderBy("iv_rank")
        .collect()
    )
    assert "".join(row.feature for row in ranked_rows) == "abcdef"
    assert [row.strength for row in ranked_rows] == [
        "very strong",
        "very strong",
        "strong",
        "medium",
        "weak",
        "not useful",
    ]


def test_screening_drops_uninformative_sparse_and_near_constant_features(spark):
    df = spark.range(1000).selectExpr(
        "int(id < 40) AS y",
        "9007199254740992 + int(id < 500) AS useful",
        "id % 2 AS useless",
        "if(id < 40, 1D, double('nan')) AS sparse",
        "if(id < 40, 'rare', 'usual') AS constant",
    )
    report = collect_by_key(
        screen_features(distinct_value_counts(df, "y", df.columns[1:])), "feature"
    )
    assert {name for name, row in report.items() if row["kept"]} == {"useful"}
    assert (report["sparse"]["missing_rate"], report["constant"]["top_share"]) == (
        0.96,
        0.96,
    )


def test_selection_jobs_write_only_selected_columns(spark, small_dir, tmp_path):
    selection = select_informative_features(
        spark, f"{small_dir}/model_rows.parquet", str(tmp_path)
    )
    for split_name in ("train", "test"):
        split_df = spark.read.parquet(
            str(tmp_path / "selected.parquet" / f"split_name={split_name}")
        )
        assert split_df.columns == ["row_id", *selection.features, "vd"]

    report_df = screen_variables(
        spark, history_path(small_dir), outcomes_path(small_dir), str(tmp_path)
    )
    retained_features = {
        row["feature"] for row in collect_rows(report_df) if row["kept"]
    }
    assert retained_features and set(read_table_rows(tmp_path, "screened_rows")[0]) == {
        *retained_features,
        "defaulted",
    }
