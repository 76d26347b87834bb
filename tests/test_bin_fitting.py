import random

import pyarrow as pa
import pytest
from hypothesis import strategies as st

from tests import brute_force
from tests.support import assert_same_rows, read_table_rows
from txrisk.checks import OneClassError
from txrisk.operators.label_counts import check_both_labels, value_counts
from txrisk.queries import binning
from txrisk.schema import CATEGORICALS, MEASURES
from txrisk.sources.tables import create_small_table

NUMERIC_FEATURES = ("amount", *MEASURES, "risk_score")
COUNTS_DDL = (
    "feature string, number double, level string, row_count bigint, event_count bigint"
)

count_pair_strategy = st.sampled_from([3, 40, 400]).flatmap(
    lambda max_rows: st.integers(1, max_rows)
)
count_pair_strategy = count_pair_strategy.flatmap(
    lambda n_rows: st.tuples(st.just(n_rows), st.integers(0, n_rows))
)


def get_train_counts(data_dir, feature):
    train_rows = [
        row
        for row in read_table_rows(data_dir, "model_rows")
        if row["split_name"] == "train"
    ]
    return brute_force.count_by_value(train_rows, feature, "vd")


def test_increasing_monotonic_bins_match_brute_force(spark, folder):
    expected = [
        {
            "feature": feature,
            "bin_no": bin_no,
            "lower_value": value + 0.0,
            "row_count": n,
            "event_count": e,
        }
        for feature in NUMERIC_FEATURES
        for bin_no, (value, n, e) in enumerate(
            brute_force.fit_monotonic_bins(get_train_counts(folder, feature))
        )
    ]
    assert_same_rows(binning.monotonic_bins(spark, folder), expected)


def test_auto_direction_monotonic_bins_match_brute_force(spark, folder):
    expected = []
    for feature in NUMERIC_FEATURES:
        direction, bins, info_value = brute_force.fit_best_monotonic_bins(
            get_train_counts(folder, feature)
        )
        expected += [
            {
                "feature": feature,
                "bin_no": bin_no,
                "direction": direction,
                "lower_value": value + 0.0,
            }
            | {"row_count": n, "event_count": e, "info_value": info_value}
            for bin_no, (value, n, e) in enumerate(bins)
        ]
    assert_same_rows(binning.monotonic_bins_auto(spark, folder), expected)


def test_categorical_bins_match_brute_force(spark, folder):
    outcomes = {
        row["customer_id"]: row["defaulted"]
        for row in read_table_rows(folder, "customer_outcomes")
    }
    rows = [
        brute_force.recode_pricing_strategy(row)
        | {"defaulted": outcomes[row["customer_id"]]}
        for row in read_table_rows(folder, "txn_history")
        if outcomes.get(row["customer_id"]) is not None
    ]
    expected = []
    for feature in CATEGORICALS:
        counts = brute_force.count_by_value(rows, feature, "defaulted")
        expected += [
            {"feature": feature, "level_name": level, "bin_no": bin_no}
            | {"row_count": counts[level][0], "event_count": counts[level][1]}
            for level, bin_no in brute_force.level_groups(counts).items()
        ]
    assert_same_rows(binning.categorical_bins(spark, folder), expected)


@pytest.mark.parametrize(
    "rows", [[], [("x", 1.0, None, 5, 0)], [("x", 1.0, None, 5, 5)]]
)
def test_rejects_counts_without_both_classes(spark, rows):
    with pytest.raises(OneClassError):
        check_both_labels(create_small_table(spark, rows, COUNTS_DDL))
