"""Input paths and readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators.outcomes import transactions_with_outcome
from txrisk.sources.tables import read_table, table_path


def history_path(data_dir: str) -> str:
    """Return the path to the exported transaction history."""
    return table_path(data_dir, "txn_history")


def feed_path(data_dir: str) -> str:
    """Return the path to the feed of deliveries received since the history export."""
    return table_path(data_dir, "txn_feed")


def uploads_path(data_dir: str) -> str:
    """Return the path to the CSV files uploaded for scoring."""
    return table_path(data_dir, "csv_uploads")


def outcomes_path(data_dir: str) -> str:
    """Return the path to the observed loan outcomes."""
    return table_path(data_dir, "customer_outcomes")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported transaction history."""
    return read_table(spark, data_dir, "txn_history")


def read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observed loan outcomes."""
    return read_table(spark, data_dir, "customer_outcomes")


def read_history_with_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions of customers with a known outcome, adding the ``defaulted`` column."""
    return transactions_with_outcome(
        read_history(spark, data_dir), read_outcomes(spark, data_dir)
    )


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prepared train and test splits."""
    return read_table(spark, data_dir, "model_rows")


def read_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prepared train split."""
    return model_rows(spark, data_dir).filter("split_name = 'train'")
