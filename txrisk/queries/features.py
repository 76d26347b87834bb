"""Feature engineering on the transaction table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, concat_ws, expr, when

from txrisk.operators import features
from txrisk.operators.deliveries import distinct_deliveries
from txrisk.operators.one_hot import OneHotVocabulary, build_vocabulary
from txrisk.plans.prepared_features import export_plain, prepare_features
from txrisk.queries.inputs import read_history, history_path
from txrisk.schema import CATEGORICALS, MONEY_COLUMNS
from txrisk.sources.storage import scratch_folder
from txrisk.sources.tables import read_table


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's transaction count and the sum, mean and standard deviation of their amounts."""
    return features.customer_aggregates(read_history(spark, data_dir))


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale both monetary columns to the range [0, 1]."""
    return features.min_max_scale(
        read_history(spark, data_dir).select("transaction_id", *MONEY_COLUMNS)
    )


def standardize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize both monetary columns to mean 0 and standard deviation 1."""
    return features.standardize(
        read_history(spark, data_dir).select("transaction_id", *MONEY_COLUMNS)
    )


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the one-hot vocabulary: each categorical feature's sorted levels and their indicator names."""
    return build_vocabulary(read_history(spark, data_dir))


def one_hot_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each delivery with the vocabulary fitted on the history, and count its unseen levels."""
    vocabulary = OneHotVocabulary.fit(read_history(spark, data_dir))
    deliveries_df = distinct_deliveries(
        read_table(spark, data_dir, "txn_feed"), "transaction_id", *CATEGORICALS
    )
    encoded_df = vocabulary.encode(
        deliveries_df.withColumn("unseen_count", vocabulary.unseen_count())
    )
    indicators = array(*vocabulary.indicators).cast("array<int>").alias("indicators")
    return encoded_df.select(
        "delivery_id", "transaction_id", indicators, "unseen_count"
    )


def transaction_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build calendar features, the scaled amount and customer aggregates for each transaction with a customer."""
    history_df = read_history(spark, data_dir)
    enriched_df = features.with_calendar_features(
        features.with_customer_aggregates(history_df)
    )
    return features.min_max_scale(enriched_df, ["amount"], fitted_on=history_df).select(
        "transaction_id",
        "customer_id",
        *features.CALENDAR_FEATURES,
        "amount_scaled",
        *features.AGGREGATE_FEATURES,
    )


def prepared_plain_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the unencoded prepared features and read them back."""
    return export_plain(spark, history_path(data_dir), scratch_folder(spark))


def prepared_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the one-hot encoded features and read them back; ``ones`` lists each row's indicators set to 1."""
    prepared = prepare_features(spark, history_path(data_dir), scratch_folder(spark))
    indicator_names = prepared.vocabulary.indicators
    active_indicators = concat_ws(
        "|",
        *[
            when(expr(f"{column} = 1"), name)
            for column, name in indicator_names.items()
        ],
    )
    return prepared.encoded.withColumn("ones", active_indicators).drop(*indicator_names)
