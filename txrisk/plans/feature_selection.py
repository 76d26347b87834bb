"""Feature selection jobs based on information value and data quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators.columns import select_features
from txrisk.operators.outcomes import transactions_with_outcome
from txrisk.operators.selection import (
    distinct_value_counts,
    informative_features,
    screen_features,
)
from txrisk.operators.woe import information_values
from txrisk.plans.training_set import TrainingSet
from txrisk.schema import CATEGORICALS, LABEL, MODEL_FEATURES, MONEY_COLUMNS
from txrisk.sources.storage import scratch_scope
from txrisk.sources.tables import read_parquet, read_transactions, write_table

SCREENED_COLUMNS = (
    "currency_code",
    "country_code",
    *CATEGORICALS,
    *MONEY_COLUMNS,
    "fraud_result",
)


def select_informative_features(
    spark: SparkSession,
    prepared: str,
    output: str,
    candidates: Sequence[str] = MODEL_FEATURES,
) -> TrainingSet:
    """Select the features that meet the IV threshold on a prepared table's train split, and keep them in both splits.

    Overwrites the table ``selected`` in ``output``, partitioned by ``split_name`` with the label as the last column.
    """
    prepared_df = read_parquet(spark, prepared)
    counts_df = distinct_value_counts(
        prepared_df.filter("split_name = 'train'"), LABEL, candidates
    )
    selected_features = informative_features(information_values(counts_df), candidates)
    selected_df = select_features(
        prepared_df,
        selected_features,
        keys=prepared_df.drop(*candidates, LABEL).columns,
    )
    return TrainingSet(
        write_table(selected_df, output, "selected", partition_by=["split_name"]),
        selected_features,
    )


@scratch_scope()
def screen_variables(
    spark: SparkSession,
    transactions: str,
    outcomes: str,
    output: str,
    candidates: Sequence[str] = SCREENED_COLUMNS,
) -> DataFrame:
    """Drop raw columns that are not predictive of observed defaults, are mostly missing or are nearly constant.

    Overwrites two tables in ``output``: ``screening`` (returned) and ``screened_rows``, which holds the selected
    columns and ``defaulted`` for transactions with a known outcome.
    """
    labelled_df = transactions_with_outcome(
        read_transactions(spark, transactions), read_parquet(spark, outcomes)
    )
    screening_df = write_table(
        screen_features(distinct_value_counts(labelled_df, "defaulted", candidates)),
        output,
        "screening",
    )
    selected_features = informative_features(screening_df.filter("kept"), candidates)
    write_table(
        labelled_df.select(*selected_features, "defaulted"), output, "screened_rows"
    )
    return screening_df
