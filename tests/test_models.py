import re
from datetime import datetime
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit

from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    read_table_rows,
)
from txrisk.checks import MissingColumnError, NotConvergedError, OneClassError
from txrisk.operators import models
from txrisk.operators.forest_search import ForestSearchResult, search_forests
from txrisk.operators.lasso import fit_lasso
from txrisk.operators.models import ForestSettings
from txrisk.queries import models as queries
from txrisk.queries.inputs import model_rows, read_train_rows
from txrisk.schema import MODEL_FEATURES
from txrisk.session import session_settings
from txrisk.sources.model_store import load_model, save_model, list_saved_models

SMALL_FOREST_SETTINGS = ForestSettings(trees=10)


def read_complete_rows(input_dir, split_name):
    rows = [
        row
        for row in read_table_rows(input_dir, "model_rows")
        if row["split_name"] == split_name
    ]
    return [
        row for row in rows if all(row[name] is not None for name in MODEL_FEATURES)
    ]


def to_features_and_labels(rows):
    return np.array([[row[name] for name in MODEL_FEATURES] for row in rows]), np.array(
        [row["vd"] for row in rows]
    )


def assert_metrics(metrics, labels, scores):
    predicted = np.array(scores) > 0.5
    confusion_counts = [
        int(((labels == label) & (predicted == prediction)).sum())
        for label, prediction in ((1, 1), (0, 1), (0, 0), (1, 0))
    ]
    assert [metrics[name] for name in ("tp", "fp", "tn", "fn")] == confusion_counts
    assert (metrics["row_count"], metrics["positives"]) == (len(labels), labels.sum())
    assert metrics["auc"] == pytest.approx(brute_force.auc(labels, scores))
    assert metrics["ks"] == pytest.approx(brute_force.ks(labels, scores))


@pytest.mark.parametrize("tables", ["small_dir", "data_dir"])
def test_logistic_weights_minimise_l1_objective(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    coefficients = dict(queries.logistic_coefficients(spark, input_dir).collect())
    x, y = to_features_and_labels(read_complete_rows(input_dir, "train"))
    weights = np.array([coefficients[term] for term in ("intercept", *MODEL_FEATURES)])
    assert brute_force.l1_objective(x, y, weights) == pytest.approx(
        brute_force.minimize_l1_objective(x, y), rel=1e-4
    )


def test_logistic_log_odds_are_linear_in_features(spark, small_dir):
    predictions = collect_by_key(
        queries.logistic_predictions(spark, small_dir), "row_id"
    )
    rows = read_complete_rows(small_dir, "train") + read_complete_rows(
        small_dir, "test"
    )
    assert predictions.keys() == {row["row_id"] for row in rows}
    probabilities = np.array(
        [predictions[row["row_id"]]["probability"] for row in rows]
    )
    design_matrix = np.c_[np.ones(len(rows)), to_features_and_labels(rows)[0]]
    log_odds = np.log(probabilities / (1 - probabilities))
    np.testing.assert_allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, log_odds)[0], log_odds, atol=1e-6
    )
    assert all(
        row["prediction"] == (row["probability"] > 0.5) for row in predictions.values()
    )


def test_forest_is_calibrated_and_outperforms_risk_score(spark, large_dir):
    predictions = collect_by_key(queries.forest_predictions(spark, large_dir), "row_id")
    train = read_complete_rows(large_dir, "train")
    test = read_complete_rows(large_dir, "test")
    assert len(predictions) == len(train) + len(test)
    mean_probability = fmean(predictions[row["row_id"]]["probability"] for row in train)
    assert mean_probability == pytest.approx(
        fmean(row["vd"] for row in train), abs=0.02
    )
    labels = [row["vd"] for row in test]
    forest_auc = brute_force.auc(
        labels, [predictions[row["row_id"]]["probability"] for row in test]
    )
    assert forest_auc > brute_force.auc(labels, [row["risk_score"] for row in test])


def test_importances_ignore_constant_features_and_row_order(spark, small_dir):
    train_df = read_train_rows(spark, small_dir).withColumn("amount_woe", lit(1.0))
    importances_df, reordered_importances_df = (
        models.forest_importances(
            spark, models.fit_forest(df, settings=SMALL_FOREST_SETTINGS)
        )
        for df in (train_df, train_df.orderBy(desc("row_id")).repartition(3))
    )
    assert_same_rows(importances_df, reordered_importances_df)
    importances = [
        row.importance for row in importances_df.orderBy("importance_rank").collect()
    ]
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)
    assert collect_by_key(importances_df, "feature")["amount_woe"]["importance"] == 0


def test_forest_is_independent_of_shuffle_partition_count(spark, large_dir):
    def compute_importances(num_partitions):
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return (
                models.fit_forest(
                    read_train_rows(spark, large_dir), settings=SMALL_FOREST_SETTINGS
                )
                .stages[-1]
                .featureImportances
            )

    assert compute_importances(4) == compute_importances(8) == compute_importances(13)


def test_lasso_raises_when_not_converged(spark):
    train_df = spark.range(100).selectExpr(
        "array(double(id)) AS features", "int(id > 60) AS label"
    )
    with pytest.raises(NotConvergedError):
        fit_lasso(train_df, 1, 1.0, max_passes=2)


def test_forest_search_prefers_simpler_candidate_on_tie():
    candidates = [
        ForestSettings(max_depth=depth, min_leaf=leaf_size)
        for depth, leaf_size in ((7, 1), (5, 5), (5, 2), (3, 1))
    ]
    assert (
        ForestSearchResult(dict(zip(candidates, [0.9, 0.9, 0.9, 0.8])), 100).best
        == candidates[2]
    )


def test_outcome_model_generalises_to_holdout_customers(spark, large_dir):
    predictions = collect_rows(queries.outcome_model_holdout(spark, large_dir))
    customers = brute_force.label_customers(read_table_rows(large_dir, "txn_history"))
    ids_with_outcome = {
        row["customer_id"]
        for row in read_table_rows(large_dir, "customer_outcomes")
        if row["defaulted"] is not None
    }
    assert sorted(row["customer_id"] for row in predictions) == sorted(
        ids_with_outcome & customers.keys()
    )

    train = [row for row in predictions if row["split_name"] == "train"]
    assert abs(fmean(row["probability"] - row["defaulted"] for row in train)) < 0.01
    test = [
        row | customers[row["customer_id"]]
        for row in predictions
        if row["split_name"] == "test"
    ]
    test = [row for row in test if row["recency"] is not None]
    model_auc, recency_auc = (
        brute_force.auc(
            [row["defaulted"] for row in test], [row[score_column] for row in test]
        )
        for score_column in ("probability", "recency")
    )
    assert model_auc >= recency_auc - 0.03


@pytest.mark.parametrize(
    "fit", [models.fit_logistic, models.fit_forest, search_forests]
)
def test_fit_raises_on_single_class(spark, small_dir, fit):
    with pytest.raises(OneClassError, match="only one label occurs: 1"):
        fit(read_train_rows(spark, small_dir).filter("vd = 1"))


def test_predictions_raise_on_missing_feature_column(spark):
    with pytest.raises(MissingColumnError, match="age"):
        models.with_predictions(
            spark.range(1), {"intercept": 0.0, "id": 1.0, "age": 1.0}
        )


def test_save_model_does_not_overwrite_on_timestamp_collision(
    spark, small_dir, tmp_path
):
    model = models.fit_logistic(read_train_rows(spark, small_dir), ["recency"])
    paths = [
        save_model(
            spark, model, str(tmp_path / "new"), "m", datetime(2024, 12, 31, 23, 59, 59)
        )
        for _ in range(2)
    ]
    assert [path.rpartition("/")[2] for path in paths] == [
        "m-31-12-2024-23-59-59-00",
        "m-01-01-2025-00-00-00-00",
    ]
    assert list_saved_models(spark, str(tmp_path / "new"), "m") == paths
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path / "absent"))
