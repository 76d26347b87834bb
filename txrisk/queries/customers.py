"""Queries for customer RFMS measures, risk scores and proxy default labels."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import rank_scale, rfms
from txrisk.operators.label_counts import value_counts
from txrisk.operators.outcomes import label_agreement
from txrisk.operators.profile import label_balance
from txrisk.queries.inputs import read_history, read_outcomes
from txrisk.schema import CATEGORICALS, MEASURES
from txrisk.sources.model_store import load_rank_scale, save_rank_scale
from txrisk.sources.storage import scratch_folder


def customer_rfms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's latest transaction time, recency, frequency, monetary value and stability."""
    return rfms.customer_measures(read_history(spark, data_dir))


def rfms_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's exact RFMS ranks, averaging ties, and sum them into a risk score."""
    scored_df = rfms.with_risk_score(customer_rfms(spark, data_dir).drop("last_time"))
    return scored_df.drop(*MEASURES)


def rfms_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin customers into a grid by recency, frequency and monetary value, with mean stability per cell."""
    return rfms.measure_grid(customer_rfms(spark, data_dir))


def customer_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFMS measures, risk score and label (1, high risk, if above the median score)."""
    return rfms.label_customers(read_history(spark, data_dir))


def risk_labels_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label customers using the first quartile of the risk score as a stricter threshold."""
    return rfms.with_risk_label(
        rfms_ranks(spark, data_dir).select("customer_id", "risk_score"), share=0.25
    )


def labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customer measures, risk scores and proxy labels to transactions, dropping those without a customer."""
    history_df = read_history(spark, data_dir)
    return rfms.label_transactions(history_df, rfms.label_customers(history_df))


def target_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proxy label's class balance over transactions, weighting customers by frequency to avoid a join."""
    return label_balance(
        customer_risk_labels(spark, data_dir), "risk_label", weight="frequency"
    )


def risk_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-risk transaction rate for each level of the five categorical features."""
    history_df = read_history(spark, data_dir)
    labelled_df = rfms.join_customer_columns(
        history_df, rfms.label_customers(history_df)
    )
    counts_df = value_counts(
        labelled_df, "risk_label", categorical=CATEGORICALS
    ).filter("level IS NOT NULL")
    return counts_df.selectExpr(
        "feature",
        "level AS level_name",
        "row_count",
        "event_count AS high_risk_count",
        "event_count / row_count AS high_risk_rate",
    )


def proxy_label_vs_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate customers by proxy label and observed default to validate the proxy."""
    return label_agreement(
        customer_risk_labels(spark, data_dir), read_outcomes(spark, data_dir)
    )


def monthly_risk_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time measures, scores and labels at each month end, excluding later transactions."""
    return rfms.label_measures(
        rfms.month_end_measures(read_history(spark, data_dir)), by=["month_start"]
    )


def saved_knot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk scores for current customers using the rank scale saved at training time."""
    return load_rank_scale(spark, data_dir).with_risk_score(
        customer_rfms(spark, data_dir).drop("last_time")
    )


def approx_rank_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each measure's ranks with 101 knots and save the distinct knots as a rank scale."""
    customers_df = customer_rfms(spark, data_dir).select(*MEASURES)
    knots_df = rank_scale.rank_knots(customers_df, rfms.RISK_RISES_WITH)
    save_rank_scale(spark, rank_scale.build_rank_scale(knots_df), scratch_folder(spark))
    return knots_df


def approx_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores and labels from approximate ranks. Labels differ from the exact ones only near the threshold."""
    customers_df = customer_rfms(spark, data_dir).drop("last_time")
    return rank_scale.approx_label_measures(customers_df, rfms.RISK_RISES_WITH)
