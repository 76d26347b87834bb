"""Queries that export the transaction history and update it and its derived tables from the feed."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators.deliveries import apply_deliveries
from txrisk.operators.rfms import label_changes
from txrisk.plans.maintenance import export_history, refresh_customers, upsert_history
from txrisk.queries.inputs import feed_path, read_history, history_path
from txrisk.schema import TIME_COLUMN
from txrisk.sources.storage import scratch_folder
from txrisk.sources.tables import read_parquet
from txrisk.streaming.feed_monitors import track_bins, track_customers, track_days
from txrisk.streaming.history_upsert import track_history


def history_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the transactions to CSV and read them back as a downstream job would."""
    return export_history(spark, history_path(data_dir), scratch_folder(spark))


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored history and return the result; upserted rows carry their ``delivery_id``."""
    merged_df = upsert_history(
        spark, history_path(data_dir), feed_path(data_dir), scratch_folder(spark)
    )
    return merged_df.drop("received_at")


def rfms_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored customer aggregates from the feed and return the RFMS measures."""
    measures_df = refresh_customers(
        spark, history_path(data_dir), feed_path(data_dir), scratch_folder(spark)
    )
    return measures_df.drop("last_time")


def risk_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose proxy label is changed, added or removed by upserting the feed."""
    history_df = read_history(spark, data_dir).select(
        "transaction_id", "customer_id", "amount", TIME_COLUMN
    )
    return label_changes(
        history_df,
        apply_deliveries(history_df, read_parquet(spark, feed_path(data_dir))),
    )


def stream_customer_rfms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire feed and return each customer's final RFMS measures."""
    return track_customers(spark, feed_path(data_dir), scratch_folder(spark))


def stream_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire feed and return daily statistics on volume, missing values, amounts and fraud."""
    return track_days(spark, feed_path(data_dir), scratch_folder(spark))


def stream_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire feed and return the distribution of deliveries across the saved bins."""
    return track_bins(spark, feed_path(data_dir), data_dir, scratch_folder(spark))


def stream_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the entire feed as a stream and return the merged history with each customer's RFMS measures."""
    return track_history(
        spark, history_path(data_dir), feed_path(data_dir), scratch_folder(spark)
    ).drop("received_at")
