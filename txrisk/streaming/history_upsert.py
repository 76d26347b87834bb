"""Upsert incoming deliveries into the transaction history and update the customer totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txrisk.operators.customer_totals import customer_totals
from txrisk.operators.deliveries import STAMP, changed_totals, winning_deliveries
from txrisk.operators.joins import lookup_join
from txrisk.operators.rfms import measures_from_totals
from txrisk.plans.maintenance import customer_table
from txrisk.schema import MEASURES
from txrisk.sources.storage import materialise
from txrisk.sources.tables import history_table, read_transactions
from txrisk.streaming.runner import Pace, run_stream, stream_parquet


def track_history(
    spark: SparkSession, history: str, feed: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Apply new, late and corrected deliveries to the history and to the customer measures as they arrive.

    Maintains ``txn_history.batches`` and ``customer_totals`` under ``output``, and returns each stored transaction
    with its customer's measures. The stream is stateless: each stored row includes its delivery's ``STAMP`` columns,
    which are used to discard duplicates and stale corrections.
    """
    transactions_table = history_table(spark, output)
    totals_table = customer_table(spark, output)
    delivery_stream = stream_parquet(spark, feed, pace)
    if not totals_table.exists():
        transactions = read_transactions(spark, history)
        null_stamp_columns = {
            name: lit(None).cast(dict(delivery_stream.dtypes)[name])
            for name in STAMP
            if name not in transactions.columns
        }
        transactions_table.upsert(transactions.withColumns(null_stamp_columns), 0)
        totals_table.upsert(customer_totals(transactions), 0)

    def upsert_batch(deliveries: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        existing = transactions_table.read(before=version)
        updates = materialise(
            winning_deliveries(existing, deliveries.select(*existing.columns))
        )
        totals_table.upsert(
            changed_totals(totals_table.read(before=version), existing, updates),
            version,
        )
        transactions_table.upsert(updates, version)

    run_stream(delivery_stream, upsert_batch, output, "txn_history", pace)
    transactions, totals = transactions_table.read(keys_first=True), totals_table.read()
    key_counts = totals.withColumnRenamed("frequency", "row_count")

    # Use a shuffled hash join to avoid sorting and spilling the much wider transaction rows.
    measures = materialise(
        measures_from_totals(totals).select("customer_id", *MEASURES)
    )
    enriched = lookup_join(
        transactions, measures, ["customer_id"], "left", key_counts, hashed=True
    )
    return enriched.select(*transactions.columns, *MEASURES)
