"""Data profiling queries for the transaction table."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import distributions, profile
from txrisk.operators.distributions import Distributions
from txrisk.plans.profile_report import publish_profile
from txrisk.queries.inputs import read_history, history_path
from txrisk.sources.storage import scratch_folder


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction table's row and column counts, and each column's position and data type."""
    return profile.column_overview(read_history(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values per column and across the whole table."""
    return profile.missing_cells(read_history(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of five transactions, independent of the table's storage layout."""
    return profile.preview(read_history(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact central tendency, dispersion, min/max, skewness and kurtosis for both monetary columns."""
    return Distributions.of(read_history(spark, data_dir)).summary()


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edges and counts of ten equal-width histogram bins for each monetary column."""
    return distributions.histograms(read_history(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for each monetary column."""
    return Distributions.of(read_history(spark, data_dir)).box_stats()


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and IQR fences per monetary column, with exact counts outside the fences."""
    return distributions.approx_box_stats(read_history(spark, data_dir))


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monetary values outside the IQR fences, each with its transaction and side (low or high)."""
    history_df = read_history(spark, data_dir)
    return Distributions.of(history_df).outliers(
        history_df, ["transaction_id", "customer_id"]
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per level of the six categorical columns and rank the levels by frequency."""
    return profile.levels_by_frequency(read_history(spark, data_dir))


def calendar_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count, total amount and fraud count by UTC hour, day of month, month and year."""
    return profile.calendar_activity(read_history(spark, data_dir))


def profile_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the profile report, with one statistic per section, column and item."""
    return publish_profile(spark, history_path(data_dir), scratch_folder(spark))
