"""Streaming aggregates over the transaction delivery feed.

Each job counts a delivery exactly once, however often or late it arrives. That rules out a watermark, so
all seen IDs stay in the state store, partitioned by ID. The jobs use Spark's built-in streaming
aggregation, and each micro-batch upserts only the rows that changed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from txrisk.checks import require_columns
from txrisk.functions.money import money_sum
from txrisk.functions.times import utc_date
from txrisk.operators.bin_rules import with_bins
from txrisk.operators.columns import format_pricing_strategies
from txrisk.operators.customer_totals import customer_totals
from txrisk.operators.rfms import measures_from_totals
from txrisk.schema import TIME_COLUMN, TRANSACTION_FEATURES
from txrisk.sources.keyed_table import KeyedTable
from txrisk.sources.model_store import load_rules
from txrisk.sources.storage import join_path
from txrisk.sources.tables import create_small_table
from txrisk.streaming.runner import Pace, run_stream, stream_parquet


def track_customers(
    spark: SparkSession, feed: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update each customer's recency, frequency, monetary value and stability.

    Maintains ``customer_totals`` under ``output``, and returns the measures derived from it.
    """
    totals = customer_totals(
        _stream_deduplicated_deliveries(
            spark, feed, ["customer_id", "amount", TIME_COLUMN], pace
        )
    )
    return measures_from_totals(
        _upsert_streaming_aggregate(
            totals, ["customer_id"], output, "customer_totals", pace
        )
    )


def track_days(
    spark: SparkSession, feed: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Profile incoming transactions per UTC day: volume, missing values, amounts and fraud.

    Maintains ``daily_profile`` under ``output``, and returns it. Late data updates the row for its event date.
    """
    deliveries = _stream_deduplicated_deliveries(
        spark, feed, ["customer_id", "amount", "fraud_result", TIME_COLUMN], pace
    )
    daily_profile = (
        deliveries.filter(col(TIME_COLUMN).isNotNull())
        .groupBy(utc_date(TIME_COLUMN).alias("transaction_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("amount")).alias("missing_amounts"),
            count_if(isnull("customer_id")).alias("missing_customers"),
            count_if(col("fraud_result") == 1).alias("fraud_count"),
            F.round(money_sum(col("amount")), 2).alias("total_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
    )
    return _upsert_streaming_aggregate(
        daily_profile, ["transaction_date"], output, "daily_profile", pace
    )


def track_bins(
    spark: SparkSession, feed: str, model: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Count incoming transactions per bin of a saved model, including missing values and unseen categories.

    Maintains ``bin_counts`` under ``output``, and returns it with each bin's share of the deliveries.
    """
    rules = load_rules(spark, model, TRANSACTION_FEATURES)
    binned = with_bins(
        format_pricing_strategies(
            _stream_deduplicated_deliveries(spark, feed, TRANSACTION_FEATURES, pace)
        ),
        rules,
    )
    bin_columns = [
        col(f"{feature}_bin").alias(feature) for feature in TRANSACTION_FEATURES
    ]
    grouped = binned.unpivot([], bin_columns, "feature", "bin_no").groupBy(
        "feature", "bin_no"
    )

    bin_counts = _upsert_streaming_aggregate(
        grouped.agg(count("*").alias("row_count")),
        ["feature", "bin_no"],
        output,
        "bin_counts",
        pace,
    )
    return bin_counts.withColumn(
        "row_share",
        col("row_count") / F.sum("row_count").over(Window.partitionBy("feature")),
    )


def _stream_deduplicated_deliveries(
    spark: SparkSession, feed: str, columns: Sequence[str], trigger: Pace
) -> DataFrame:
    delivery_stream = stream_parquet(spark, feed, trigger)
    require_columns(delivery_stream, ["delivery_id", *columns])
    projected = delivery_stream.select("delivery_id", *columns)

    # Streaming deduplication has no map-side step, so all duplicates of a hot key would be shuffled to one task.
    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["delivery_id"], return_index=True)
            yield batch.take(first_indices)

    return projected.mapInArrow(
        deduplicate_within_batches, projected.schema
    ).dropDuplicates(["delivery_id"])


def _upsert_streaming_aggregate(
    aggregate: DataFrame,
    keys: Sequence[str],
    output: str,
    table_name: str,
    trigger: Pace,
) -> DataFrame:
    spark = aggregate.sparkSession
    table = KeyedTable(spark, join_path(output, table_name), keys)
    run_stream(aggregate, table.upsert, output, table_name, trigger)
    return (
        table.read()
        if table.exists()
        else create_small_table(spark, [], aggregate.schema)
    )
