"""Train/test splits and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import splits
from txrisk.plans.outcome_model import split_by_customer
from txrisk.queries.inputs import (
    read_history,
    history_path,
    read_history_with_outcome,
    outcomes_path,
    read_train_rows,
)
from txrisk.schema import LABEL
from txrisk.sources.storage import scratch_folder


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split transactions with a known outcome, assigning exactly 70% of each class to train."""
    transactions_df = read_history_with_outcome(spark, data_dir).select(
        "transaction_id", "customer_id", "defaulted"
    )
    return splits.stratified_split(transactions_df, "defaulted")


def customer_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customers with a known outcome, assigning exactly 70% of each class to train.

    The result includes each customer's row count.
    """
    return split_by_customer(
        spark, history_path(data_dir), outcomes_path(data_dir), scratch_folder(spark)
    )


def stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split transactions roughly 70/30 by ID alone, so that assignments don't change as the table grows."""
    transactions_df = read_history(spark, data_dir).select(
        "transaction_id", "customer_id"
    )
    return splits.stable_split(transactions_df, ["transaction_id"])


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to five folds, stratified by label."""
    train_df = read_train_rows(spark, data_dir).select("row_id", LABEL)
    return splits.stratified_folds(train_df, LABEL, ["row_id"], unique=True)
