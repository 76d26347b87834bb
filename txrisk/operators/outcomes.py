"""Observed loan outcomes (the ground-truth label) and their agreement with the proxy label."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct, try_divide

from txrisk.checks import require_columns
from txrisk.operators.joins import lookup_join


def _known_outcomes(outcomes: DataFrame) -> DataFrame:
    require_columns(outcomes, ["customer_id", "defaulted"])
    return outcomes.filter("defaulted IS NOT NULL").select("customer_id", "defaulted")


def transactions_with_outcome(
    transactions: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return the transactions of customers with a known outcome, adding ``defaulted``."""
    return lookup_join(
        transactions.filter("customer_id IS NOT NULL"),
        _known_outcomes(outcomes),
        ["customer_id"],
    )


def customers_with_outcome(customers: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return customers with a known outcome, adding ``defaulted``. The join is one-to-one, so it has no skew."""
    return customers.join(_known_outcomes(outcomes), "customer_id")


def label_agreement(labelled_customers: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count customers per proxy label and outcome, including empty cells, with each cell's share of its label."""
    cells = [
        struct(
            lit(label).alias("risk_label"),
            lit(outcome).alias("defaulted"),
            expr(f"count_if(risk_label = {label} AND defaulted = {outcome})").alias(
                "customer_count"
            ),
            expr(f"count_if(risk_label = {label})").alias("label_count"),
        )
        for label in (0, 1)
        for outcome in (0, 1)
    ]
    confusion_matrix = customers_with_outcome(labelled_customers, outcomes).agg(
        array(*cells).alias("cells")
    )
    return (
        confusion_matrix.select(inline("cells"))
        .withColumn("label_share", try_divide("customer_count", "label_count"))
        .drop("label_count")
    )
