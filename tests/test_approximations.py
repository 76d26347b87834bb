"""Test that approximate queries stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from statistics import median

import pytest

from tests import brute_force
from tests.support import collect_by_key, collect_rows, query_duckdb, read_table_rows
from txrisk.operators.distributions import approx_box_stats
from txrisk.operators.metrics import approx_ranking_metrics
from txrisk.queries import customers, customers_sql, evaluation, evaluation_sql, profile
from txrisk.schema import MEASURES
from txrisk.sources.tables import create_small_table


@pytest.fixture(params=["small_dir", "large_dir", "awkward_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(sorted_values, estimate, quantile, relative_error):
    assert (
        bisect_left(sorted_values, estimate)
        <= (quantile + relative_error) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, estimate)
        >= (quantile - relative_error) * len(sorted_values) - 1
    )


def test_box_stats(spark, tables):
    history = read_table_rows(tables, "txn_history")
    for column, stats in collect_by_key(
        profile.approx_box_stats(spark, tables), "column_name"
    ).items():
        values = sorted(row[column] for row in history if row[column] is not None)
        assert (stats["value_count"], stats["min_value"], stats["max_value"]) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            assert_near_quantile(values, stats[name], quantile, 0.001)
        fence_offset = 1.5 * (stats["q3"] - stats["q1"])
        assert (stats["lower_fence"], stats["upper_fence"]) == (
            stats["q1"] - fence_offset,
            stats["q3"] + fence_offset,
        )
        assert stats["outlier_count"] == sum(
            not stats["lower_fence"] <= v <= stats["upper_fence"] for v in values
        )


def test_box_stats_with_only_missing_values(spark):
    [stats] = collect_rows(
        approx_box_stats(
            create_small_table(spark, [(None,), (float("nan"),)], "x double"), ["x"]
        )
    )
    assert {key: value for key, value in stats.items() if value is not None} == {
        "column_name": "x",
        "value_count": 0,
        "outlier_count": 0,
    }


def test_rank_knots(spark, tables):
    exact = query_duckdb(tables, customers_sql.CUSTOMER_RFMS)
    knots = collect_by_key(
        customers.approx_rank_knots(spark, tables), "metric", "knot_no"
    )
    assert len(knots) == 404
    for measure in MEASURES:
        values = sorted(row[measure] for row in exact if row[measure] is not None)
        measure_knots = [knots[measure, knot_no] for knot_no in range(101)]
        knot_values = [knot["knot_value"] for knot in measure_knots]
        assert knot_values == sorted(knot_values) and set(knot_values) <= set(values)
        assert (knot_values[0], knot_values[-1]) == (values[0], values[-1])
        assert len(
            {(knot["knot_value"], knot["knot_rank"]) for knot in measure_knots}
        ) == len(set(knot_values))
        for knot in measure_knots:
            assert knot["customer_count"] == len(values)
            assert_near_quantile(
                values, knot["knot_value"], knot["knot_no"] / 100, 0.002
            )
            rank = (
                bisect_left(values, knot["knot_value"])
                + bisect_right(values, knot["knot_value"])
                + 1
            ) / 2
            rank = rank if measure == "recency" else len(values) + 1 - rank
            assert abs(knot["knot_rank"] - rank) <= 0.0015 * len(values) + 1


def test_risk_labels(spark, tables):
    exact = {
        row["customer_id"]: row
        for row in query_duckdb(tables, customers_sql.CUSTOMER_RISK_LABELS)
    }
    actual = collect_by_key(customers.approx_risk_labels(spark, tables), "customer_id")
    assert actual.keys() == exact.keys()
    median_score = median(
        row["risk_score"] for row in exact.values() if row["risk_score"] is not None
    )
    scores_by_label = {0: [], 1: []}
    for customer_id, row in actual.items():
        exact_score = exact[customer_id]["risk_score"]
        assert [row[measure] for measure in MEASURES] == pytest.approx(
            [exact[customer_id][m] for m in MEASURES]
        )
        if exact_score is None:
            assert (row["risk_score"], row["risk_label"]) == (None, 0)
            continue
        assert abs(row["risk_score"] - exact_score) <= 0.006 * len(exact) + 4
        assert (
            abs(exact_score - median_score) <= 0.03 * len(exact) + 8
            or row["risk_label"] == exact[customer_id]["risk_label"]
        )
        scores_by_label[row["risk_label"]].append(row["risk_score"])
    assert max(scores_by_label[0]) < min(scores_by_label[1])


def test_auc_and_ks(spark, tables):
    actual = collect_by_key(
        evaluation.approx_auc_ks(spark, tables), "model_name", "split_name"
    )
    exact = query_duckdb(
        tables,
        f"FROM ({evaluation_sql.ROC_AUC}) NATURAL JOIN ({evaluation_sql.KS_STATISTIC})",
    )
    assert len(actual) == len(exact)
    for row in exact:
        estimate = actual[row["model_name"], row["split_name"]]
        assert estimate == pytest.approx(
            {column: row[column] for column in estimate}, abs=0.004
        )


def test_auc_and_ks_of_tightly_clustered_scores(spark):
    rng = random.Random(3)
    labels = [int(rng.random() < 0.02) for _ in range(60_000)]
    scores = [0.3 + 1e-12 * rng.gauss(label, 1) for label in labels]
    df = create_small_table(
        spark, zip(labels, scores), "vd int, probability double"
    ).selectExpr("*", "'m' AS model")
    [actual] = collect_rows(approx_ranking_metrics(df.repartition(23), ["model"]))
    assert actual["auc"] == pytest.approx(brute_force.auc(labels, scores), abs=0.004)
    assert actual["ks"] == pytest.approx(brute_force.ks(labels, scores), abs=0.004)
