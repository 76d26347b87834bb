import shutil
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.support import collect_by_key, collect_rows, read_table_rows
from txrisk.operators.bin_rules import NUMERIC, BinRule, rules_to_table, with_bins
from txrisk.operators.label_counts import value_counts
from txrisk.plans.maintenance import revise_bin_rules
from txrisk.plans.scorecard_upkeep import fit_bins, refit_scorecard
from txrisk.queries.inputs import (
    read_history,
    history_path,
    read_history_with_outcome,
    outcomes_path,
)
from txrisk.schema import MEASURES, MODEL_FEATURES
from txrisk.sources.model_store import (
    load_rank_scale,
    load_rules,
    load_scorecard,
    load_woe,
)
from txrisk.sources.tables import create_small_table, table_path, write_small_table


def test_rules_remain_valid_after_two_revisions(spark, small_dir, tmp_path):
    revised_df = revise_bin_rules(
        spark, table_path(small_dir, "bin_rules"), str(tmp_path / "once")
    )
    second_revision_df = rules_to_table(
        spark, [BinRule("frequency", NUMERIC, (7.0,))], "later"
    )
    write_small_table(
        revised_df.unionByName(second_revision_df, allowMissingColumns=True),
        str(tmp_path / "both"),
        "bin_rules",
    )
    revise_bin_rules(
        spark, table_path(str(tmp_path / "both"), "bin_rules"), str(tmp_path), "later"
    )

    rules = {rule.feature: rule for rule in load_rules(spark, str(tmp_path))}
    revised_rules = {
        row["feature"]: row
        for row in read_table_rows(small_dir, "bin_rules")
        if row["rule_set"] == "revised"
    }
    assert len(rules) == 13 and all(
        list(rules[name].cuts) == row["cuts"] for name, row in revised_rules.items()
    )
    df = create_small_table(
        spark, [(revised_rules["amount"]["cuts"][1], 7)], "amount double, frequency int"
    )
    assert with_bins(df, [rules["amount"], rules["frequency"]]).first()[2:] == (2, 1)

    for name in ("saved_woe", "saved_weights", "saved_knots"):
        shutil.copyfile(
            Path(small_dir) / f"{name}.parquet", tmp_path / f"{name}.parquet"
        )
    with pytest.raises(
        ValueError, match="revised bins of amount, frequency, provider_id, recency"
    ):
        load_scorecard(spark, str(tmp_path))


def test_fitted_bins_match_brute_force_and_round_trip(spark, data_dir, tmp_path):
    bins = collect_by_key(
        fit_bins(spark, history_path(data_dir), str(tmp_path)), "feature", "bin_no"
    )
    rows = brute_force.label_rows(read_table_rows(data_dir, "txn_history"))
    rules = load_rules(spark, str(tmp_path))
    stored_woe = load_woe(spark, str(tmp_path))
    assert len(rules) == 12 and load_rank_scale(
        spark, str(tmp_path)
    ).knots.keys() == set(MEASURES)
    for feature in (rule.feature for rule in rules):
        encode_woe, _ = brute_force.fit_woe_encoding(
            rows,
            feature,
            "risk_label",
            brute_force.fit_binning(rows, feature, "risk_label"),
        )
        feature_bins = [row for row in bins.values() if row["feature"] == feature]
        assert sum(row["count_0"] + row["count_1"] for row in feature_bins) == len(rows)
        assert {row["bin_no"]: row["woe"] for row in feature_bins} == stored_woe[
            feature
        ]
        for row in feature_bins:
            if row["level_group"] or row["bin_no"]:
                sample_value = (
                    row["level_group"].split("%,%")[0]
                    if row["level_group"]
                    else row["lower_cut"]
                )
                assert row["woe"] == pytest.approx(encode_woe(sample_value))


def test_refitted_scorecard_uses_revised_bins_and_minimises_l1_objective(
    spark, data_dir, tmp_path
):
    path = refit_scorecard(
        spark, history_path(data_dir), outcomes_path(data_dir), data_dir, str(tmp_path)
    )
    scorecard = load_scorecard(spark, path)
    revised_rules = {
        row["feature"]: row
        for row in read_table_rows(data_dir, "bin_rules")
        if row["rule_set"] == "revised"
    }
    customers_df = scorecard.describe_customers(read_history(spark, data_dir))
    rows = collect_rows(
        scorecard.score(read_history_with_outcome(spark, data_dir), customers_df)
    )

    def get_amount_bin(amount):
        return (
            None
            if amount is None
            else sum(cut <= amount for cut in revised_rules["amount"]["cuts"])
        )

    encode_woe, _ = brute_force.fit_woe_encoding(
        rows, "amount", "defaulted", get_amount_bin
    )
    valid_rows = [row for row in rows if row["error"] is None]
    assert [row["amount_woe"] for row in valid_rows] == pytest.approx(
        [encode_woe(row["amount"]) for row in valid_rows]
    )
    x = np.array([[row[name] for name in MODEL_FEATURES] for row in valid_rows])
    y = np.array([row["defaulted"] for row in valid_rows])
    weights = np.array(
        [scorecard.weights[term] for term in ("intercept", *MODEL_FEATURES)]
    )
    assert brute_force.l1_objective(
        x, y, weights
    ) <= 1.001 * brute_force.minimize_l1_objective(x, y)
