"""Training and prediction queries for the credit default models."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import models
from txrisk.operators.forest_search import search_forests
from txrisk.operators.metrics import evaluate, cumulative_score_counts
from txrisk.plans.model_training import train_forest, train_logistic
from txrisk.plans.outcome_model import train_outcome_model
from txrisk.plans.scorecard_upkeep import refit_scorecard
from txrisk.queries.inputs import (
    history_path,
    model_rows,
    outcomes_path,
    read_train_rows,
)
from txrisk.schema import LABEL, WOE_SUFFIX
from txrisk.sources.model_store import load_weights, read_scorecard_table
from txrisk.sources.storage import scratch_folder
from txrisk.sources.tables import table_path

_PREDICTION_COLUMNS = ("row_id", "split_name", LABEL, "probability", "prediction")
_METRICS = (
    "row_count",
    "positives",
    "tp",
    "fp",
    "tn",
    "fn",
    "accuracy",
    "hard_auc",
    "auc",
    "ks",
)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an L1 logistic regression on the train split and return its intercept and coefficients."""
    return models.weights_table(
        spark, models.fit_logistic(read_train_rows(spark, data_dir)).weights
    )


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict default probability and class for each complete train and test row with L1 logistic regression."""
    model = models.fit_logistic(read_train_rows(spark, data_dir))
    return models.predict(model, model_rows(spark, data_dir)).select(
        *_PREDICTION_COLUMNS
    )


def logistic_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the logistic regression model, and return its metrics per split."""
    training_result = train_logistic(
        spark, table_path(data_dir, "model_rows"), scratch_folder(spark)
    )
    return training_result.metrics.select("split_name", *_METRICS, "log_loss")


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict default probability and class for each complete train and test row with the baseline random forest."""
    model = models.fit_forest(read_train_rows(spark, data_dir))
    return models.predict(model, model_rows(spark, data_dir)).select(
        *_PREDICTION_COLUMNS
    )


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of the baseline random forest."""
    return models.forest_importances(
        spark, models.fit_forest(read_train_rows(spark, data_dir))
    )


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-fold cross-validation accuracy for nine random forest configurations, flagging the best."""
    return search_forests(read_train_rows(spark, data_dir)).to_table(spark)


def forest_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the tuned random forest, and return its hyperparameters and metrics per split."""
    training_result = train_forest(
        spark, table_path(data_dir, "model_rows"), scratch_folder(spark)
    )
    return training_result.metrics.select(
        "split_name", "max_depth", "min_leaf", *_METRICS
    )


def saved_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved logistic model's probability and class for each prepared row; null if a feature is missing."""
    scored_df = models.with_predictions(
        model_rows(spark, data_dir), load_weights(spark, data_dir)
    )
    return scored_df.select("row_id", "probability", "prediction")


def saved_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's metrics per split, for comparison with a newly trained model."""
    scored_df = models.with_predictions(
        model_rows(spark, data_dir), load_weights(spark, data_dir)
    )
    return evaluate(
        cumulative_score_counts(scored_df, ["split_name"]), ["split_name"]
    ).select("split_name", *_METRICS)


def outcome_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the observed outcomes of 70% of customers and predict each customer's default probability."""
    return train_outcome_model(
        spark, history_path(data_dir), outcomes_path(data_dir), scratch_folder(spark)
    )


def scorecard_refit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the scorecard with the revised bin rules and return its saved terms, WoE values and weights."""
    path = refit_scorecard(
        spark,
        history_path(data_dir),
        outcomes_path(data_dir),
        data_dir,
        scratch_folder(spark),
    )
    woe_df = read_scorecard_table(spark, path, "saved_woe").selectExpr(
        f"feature || '{WOE_SUFFIX}' AS term", "bin_no", "woe"
    )
    return woe_df.join(
        read_scorecard_table(spark, path, "saved_weights"), "term", "right"
    )
