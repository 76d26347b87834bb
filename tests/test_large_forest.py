from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors

from txrisk.operators import models
from txrisk.operators.forest_export import as_spark_forest
from txrisk.operators.models import ForestSettings
from txrisk.operators.shared_trees import SharedTree
from txrisk.sources.model_store import load_model, save_model

FEATURES = ["a", "b", "c", "constant"]
SETTINGS = ForestSettings(trees=40, max_depth=3)


def predict_probabilities(model, df):
    return np.array(
        [row.probability for row in sorted(models.predict(model, df).collect())]
    )


def test_large_table_uses_histogram_fit_and_approximates_spark_ml(
    spark, tmp_path, monkeypatch
):
    exprs = [
        f"pmod(xxhash64(id, '{name}'), 1000) / 1000 AS {name}"
        for name in ["a", "b", "c", "noise"]
    ]
    features_df = spark.range(3000, numPartitions=2).selectExpr(
        "id", *exprs, "1D AS constant"
    )
    train_df = features_df.selectExpr(
        "id", *FEATURES, "int(a + b * c + noise / 4 > 0.9) AS vd"
    )
    baseline_model = models.fit_forest(train_df, FEATURES, SETTINGS)
    monkeypatch.setattr(models, "_MAX_ROWS_FITTED_ONE_BY_ONE", 2999, raising=False)
    with patch.object(
        RandomForestClassifier, "fit", side_effect=AssertionError("fitted row by row")
    ):
        histogram_model = models.fit_forest(train_df, FEATURES, SETTINGS)

    forest = histogram_model.stages[-1]
    probabilities = predict_probabilities(histogram_model, train_df)
    assert (
        forest.getNumTrees,
        forest.getMaxDepth(),
        forest.getMinInstancesPerNode(),
    ) == (40, 3, 5)
    assert (
        np.abs(probabilities - predict_probabilities(baseline_model, train_df)).mean()
        < 0.03
    )
    importances = forest.featureImportances.toArray()
    assert (
        importances
        == pytest.approx(
            baseline_model.stages[-1].featureImportances.toArray(), abs=0.03
        )
        and importances[-1] == 0
    )
    reloaded_model = load_model(
        spark, save_model(spark, histogram_model, str(tmp_path), "forest")
    )
    assert (
        predict_probabilities(reloaded_model, train_df).tolist()
        == probabilities.tolist()
    )


def test_exported_tree_preserves_thresholds_probabilities_and_gains(spark):
    bins = np.array([[0, 0, 1, 1], [0, 1, 0, 1]], np.uint8).repeat(10, axis=1)
    labels = (np.tile(np.arange(10), 4) < np.repeat([1, 3, 4, 10], 10)).astype(np.uint8)
    tree = SharedTree.root(42, 0, 2, 2, [1])
    with patch.object(SharedTree, "bootstrap", return_value=np.ones(40, np.uint8)):
        for _ in range(3):
            tree = tree.grown(tree.count(bins, labels, np.zeros(40, np.uint64)))
    forest = as_spark_forest(
        spark,
        [tree],
        [np.array([5.0]), np.array([-1.0])],
        ForestSettings(trees=1).estimator(),
    )

    points = [(5, -1), (5, 0), (5.1, -1), (5.1, -0.9)]
    assert [forest.predictProbability(Vectors.dense(point))[1] for point in points] == [
        0.2,
        0.2,
        0.4,
        1,
    ]
    assert forest.featureImportances.toArray() == pytest.approx([5 / 8.6, 3.6 / 8.6])
