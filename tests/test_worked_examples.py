"""Test queries against hand-computed results on small tables."""

import math

import pytest

from tests.support import FEED_DDL, assert_same_rows, create_transactions_df, utc
from tests.test_rfms import WORKED_EXAMPLE
from txrisk.operators.bin_rules import CATEGORY, NUMERIC, BinRule, rules_to_table
from txrisk.queries import (
    binning,
    customers,
    evaluation,
    features,
    feed,
    models,
    profile,
)
from txrisk.schema import CATEGORICALS, TRANSACTION_NUMBERS
from txrisk.sources.tables import create_small_table, write_small_table

# Channels for transactions T1 to T9. Customers C3 (T6) and C4 (T7) are high risk.
CHANNELS = ["web", "web", "app", "web", None, "web", "shop", "app", "app"]
CHANNEL_GROUPS = (("app", "phone"), ("web",))
OUTCOMES = [("C1", 0), ("C2", 1), ("C3", 1), ("C4", None), ("C5", 0)]
SCORES = [(0.9, 1, "a"), (0.8, 0, "a"), (0.6, 1, "b"), (0.5, 1, "a"), (0.2, 0, "b")]


def divergence(p_counts, q_counts):
    proportions = [
        (p_count / sum(p_counts), q_count / sum(q_counts))
        for p_count, q_count in zip(p_counts, q_counts)
    ]
    return sum((p - q) * math.log(p / q) for p, q in proportions)


# (query, filter condition, expected rows). Expected rows omit the model_name and split_name columns.
CASES = [
    (
        customers.rfms_grid,
        "true",
        [
            (0, 5, 0, 1, 0),
            (0, 9, 0, 1, 2163.330765),
            (7, 0, 0, 1, 0),
            (7, 5, 9, 1, 33941.125497),
            (9, 0, 0, 1, 0),
        ],
    ),
    (
        profile.category_counts,
        "column_name = 'channel_id'",
        [
            ("channel_id", "app", 3, 2),
            ("channel_id", "shop", 1, 3),
            ("channel_id", "web", 4, 1),
        ],
    ),
    (
        profile.calendar_activity,
        "unit_value IN (1, 2018)",
        [
            ("day", 1, 2, 3000, 0),
            ("hour", 1, 2, 5000, 0),
            ("month", 1, 8, 58800, 1),
            ("year", 2018, 1, -50, 0),
        ],
    ),
    (
        binning.category_rule_coverage,
        "true",
        [
            ("channel_id", *row)
            for row in [("app", 0, 3), ("phone", 0, 0), ("shop", -2, 1), ("web", 1, 4)]
        ],
    ),
    (
        customers.risk_by_level,
        "true",
        [
            ("channel_id", "app", 3, 0, 0),
            ("channel_id", "shop", 1, 1, 1),
            ("channel_id", "web", 4, 1, 0.25),
        ],
    ),
    (
        customers.proxy_label_vs_outcome,
        "true",
        [(0, 0, 2, 2 / 3), (0, 1, 1, 1 / 3), (1, 0, 0, 0), (1, 1, 1, 1)],
    ),
    (
        customers.risk_labels_quartile,
        "true",
        [
            ("C1", 6.5, 8, 0),
            ("C2", 11.5, 8, 1),
            ("C3", 15.5, 8, 1),
            ("C4", 18.5, 8, 1),
            ("C5", 8, 8, 0),
        ],
    ),
    (
        features.transaction_feature_table,
        "transaction_id = 'T3'",
        [("T3", "C1", 1, 10, 1, 2019, 4200 / 50200, 4800, 1600, 3, 2163.330765)],
    ),
    (evaluation.confusion_matrix, "true", [(0, 0, 1), (0, 1, 1), (1, 0, 1), (1, 1, 2)]),
    (
        evaluation.ks_roc_curve,
        "threshold IN (0.2, 0.5, 0.8)",
        [
            (0.2, 3, 2, 1, 1, 0),
            (0.5, 3, 1, 1, 0.5, 0.5),
            (0.8, 1, 1, 1 / 3, 0.5, 1 / 6),
        ],
    ),
    (
        evaluation.metrics_by_segment,
        "true",
        [("a", 3, 2, 1 / 3, 0.5, 0.5, 0.5), ("b", 2, 1, 1, 1, 1, 1)],
    ),
    (
        evaluation.score_bands,
        "band_no < 5",
        [
            (0, 0.9, 1, 1, 1 / 3, 0),
            (2, 0.8, 1, 0, 1 / 3, 0.5),
            (4, 0.6, 1, 1, 2 / 3, 0.5),
        ],
    ),
    (
        feed.risk_label_changes,
        "true",
        [("C4", "gone", 18.5, None, 1, None), ("C6", "new", None, 18.5, None, 1)],
    ),
    (
        binning.proxy_label_woe_table,
        "feature = 'recency' AND bin_no = 0",
        [
            (
                *("recency", 0, 5, 0, math.log(5 / 7 / (0.9 / 2.9))),
                (5 / 7 - 0.9 / 2.9) * math.log(5 / 7 / (0.9 / 2.9)),
                divergence([5, 2], [0.9, 2]),
            )
        ],
    ),
    (
        binning.population_stability,
        "stability_index > 0",
        [("channel_id", 4, divergence([3, 4, 1, 1], [0.9, 0.9, 0.9, 1]))],
    ),
    (models.saved_model_evaluation, "true", [(4, 2, 1, 1, 1, 1, 0.5, 0.5, 0.75, 0.5)]),
]


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    rows = [
        row | {"channel_id": channel} for row, channel in zip(WORKED_EXAMPLE, CHANNELS)
    ]
    rows = [row | {"fraud_result": int(row["transaction_id"] == "T9")} for row in rows]
    correction = (
        1,
        utc("2019-02-01T00:00:00"),
        *(rows[6] | {"customer_id": "C6"}).values(),
    )
    rules = [
        BinRule(name, CATEGORY, groups=CHANNEL_GROUPS if name == "channel_id" else ())
        for name in CATEGORICALS
    ]
    rules += [
        BinRule("recency", NUMERIC, (5.0,)),
        *[BinRule(name, NUMERIC) for name in TRANSACTION_NUMBERS],
    ]
    scores_df = create_small_table(
        spark, SCORES, "probability double, vd int, product_category string"
    )
    prepared_df = create_small_table(
        spark, [(3.0, 1), (2.0, 0), (1.0, 1), (0.0, 0)], "amount double, vd int"
    )
    tables = {
        "txn_history": create_transactions_df(spark, rows),
        "txn_feed": create_small_table(spark, [correction], FEED_DDL),
        "customer_outcomes": create_small_table(
            spark, OUTCOMES, "customer_id string, defaulted int"
        ),
        "bin_rules": rules_to_table(spark, rules),
        "eval_scores": scores_df.selectExpr(
            "*", "'m' AS model_name", "'test' AS split_name"
        ),
        "model_rows": prepared_df.selectExpr("*", "'test' AS split_name"),
        "saved_weights": create_small_table(
            spark, [("intercept", -1.0), ("amount", 1.0)], "term string, weight double"
        ),
    }
    data_dir = str(tmp_path_factory.mktemp("worked"))
    for name, df in tables.items():
        write_small_table(df, data_dir, name)
    return data_dir


@pytest.mark.parametrize(
    "query, condition, expected", CASES, ids=[case[0].__name__ for case in CASES]
)
def test_query_matches_hand_computed_rows(
    spark, worked_dir, query, condition, expected
):
    actual_df = (
        query(spark, worked_dir).filter(condition).drop("model_name", "split_name")
    )
    assert_same_rows(
        actual_df, [dict(zip(actual_df.columns, row, strict=True)) for row in expected]
    )
