"""Transform raw transactions into prepared CSV exports for analysts and external tools."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators.columns import drop_columns, empty_strings_to_null
from txrisk.operators.features import customer_aggregates, with_calendar_features
from txrisk.operators.one_hot import OneHotVocabulary
from txrisk.session import run_concurrently
from txrisk.sources.csv_files import write_csv
from txrisk.sources.storage import join_path
from txrisk.sources.tables import read_transactions, write_table

# Identifiers, constants and the redundant absolute amount, none of which add predictive value.
UNUSED_COLUMNS = (
    "transaction_id",
    "batch_id",
    "account_id",
    "subscription_id",
    "currency_code",
    "country_code",
    "txn_value",
)


@dataclass(frozen=True)
class PreparedFeatures:
    """The stored outputs of ``prepare_features``; ``vocabulary`` names the indicator columns of ``encoded``."""

    customers: DataFrame
    plain: DataFrame
    encoded: DataFrame
    vocabulary: OneHotVocabulary


def _prepare_rows(txn_df: DataFrame) -> DataFrame:
    return with_calendar_features(drop_columns(txn_df, UNUSED_COLUMNS))


def export_plain(spark: SparkSession, transactions: str, output: str) -> DataFrame:
    """Drop unused transaction columns, add calendar features and overwrite ``plain.csv`` in ``output``."""
    prepared_df = _prepare_rows(read_transactions(spark, transactions))
    return write_csv(empty_strings_to_null(prepared_df), join_path(output, "plain.csv"))


def prepare_features(
    spark: SparkSession, transactions: str, output: str
) -> PreparedFeatures:
    """Export customer aggregates and the transactions with calendar features, both unencoded and one-hot encoded.

    Overwrites ``plain.csv``, ``encoded.csv`` and the table ``customer_aggregates`` in ``output``.
    """
    txn_df = read_transactions(spark, transactions)
    plain_df, customers_df, vocabulary = run_concurrently(
        spark,
        lambda: export_plain(spark, transactions, output),
        lambda: write_table(customer_aggregates(txn_df), output, "customer_aggregates"),
        lambda: OneHotVocabulary.fit(txn_df),
    )
    encoded_df = empty_strings_to_null(vocabulary.encode(_prepare_rows(txn_df)))
    indicator_headers = vocabulary.indicators
    headers = [indicator_headers.get(column, column) for column in encoded_df.columns]
    return PreparedFeatures(
        customers_df,
        plain_df,
        write_csv(encoded_df, join_path(output, "encoded.csv"), headers),
        vocabulary,
    )
