"""Jobs that use observed loan outcomes instead of the proxy label, with a customer-level holdout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from txrisk.operators.bin_fitting import fit_rules
from txrisk.operators.bin_rules import with_woe
from txrisk.operators.joins import lookup_join
from txrisk.operators.label_counts import (
    check_both_labels,
    value_counts_to_bin_counts,
    value_counts,
)
from txrisk.operators.models import fit_logistic, weights_table, with_predictions
from txrisk.operators.outcomes import customers_with_outcome
from txrisk.operators.rfms import customer_measures
from txrisk.operators.splits import stratified_split
from txrisk.operators.woe import woe_values
from txrisk.plans.training_set import store_fit
from txrisk.schema import LABEL, MEASURES, WOE_SUFFIX
from txrisk.sources.storage import materialise, require_no_path_overlap, scratch_scope
from txrisk.sources.tables import (
    read_parquet,
    read_transactions,
    table_path,
    write_small_table,
    write_table,
)


def _split_customers(customers_df: DataFrame, outcomes: DataFrame) -> DataFrame:
    labelled_df = materialise(customers_with_outcome(customers_df, outcomes))
    return stratified_split(labelled_df, "defaulted", ["customer_id"], unique=True)


@scratch_scope()
def split_by_customer(
    spark: SparkSession, transactions: str, outcomes: str, output: str
) -> DataFrame:
    """Split the transactions with a known outcome 70/30 by customer, so that no customer is in both splits.

    Overwrites two tables in ``output``: ``transactions``, partitioned by ``split_name``, and
    ``customers`` (returned), with each customer's outcome, row count and split.
    """
    require_no_path_overlap(spark, table_path(output, "transactions"), transactions)
    txn_df = read_transactions(spark, transactions).filter("customer_id IS NOT NULL")
    counts_df = materialise(
        txn_df.groupBy("customer_id").agg(count("*").alias("row_count"))
    )
    customers_df = _split_customers(counts_df, read_parquet(spark, outcomes))
    assignments_df = write_table(
        customers_df.select("customer_id", "defaulted", "row_count", "split_name"),
        output,
        "customers",
    )

    split_df = lookup_join(
        txn_df, assignments_df.drop("row_count"), ["customer_id"], key_counts=counts_df
    )
    write_table(split_df, output, "transactions", partition_by=["split_name"])
    return assignments_df


@scratch_scope()
def train_outcome_model(
    spark: SparkSession, transactions: str, outcomes: str, output: str
) -> DataFrame:
    """Train a model of observed defaults on binned customer measures, and score train and holdout customers.

    Bins, WoE values and the L1 logistic regression are fitted on the train split only. Overwrites
    the tables ``bin_rules``, ``woe_table``, ``coefficients`` and ``predictions`` (returned) in ``output``.
    """
    measures_df = customer_measures(read_transactions(spark, transactions)).drop(
        "last_time"
    )
    customers_df = _split_customers(
        measures_df, read_parquet(spark, outcomes)
    ).withColumn(LABEL, col("defaulted"))
    is_train = col("split_name") == "train"

    counts_df = check_both_labels(
        materialise(value_counts(customers_df.filter(is_train), LABEL, MEASURES))
    )
    rules = fit_rules(counts_df, MEASURES, (), direction="auto")
    woe_df = store_fit(rules, value_counts_to_bin_counts(counts_df, rules), output)

    encoded_df = with_woe(customers_df, rules, woe_values(woe_df))
    weights = fit_logistic(
        encoded_df.filter(is_train), [name + WOE_SUFFIX for name in MEASURES]
    ).weights
    write_small_table(weights_table(spark, weights), output, "coefficients")

    scored_df = with_predictions(encoded_df, weights)
    predictions_df = scored_df.select(
        "customer_id", "defaulted", "split_name", "probability", "prediction"
    )
    return write_table(predictions_df, output, "predictions")
