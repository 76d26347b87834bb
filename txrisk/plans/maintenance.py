"""Maintenance jobs for the stored transaction history, customer measures and bin rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.bin_rules import apply_revision
from txrisk.operators.customer_totals import customer_totals
from txrisk.operators.deliveries import (
    STAMP,
    apply_deliveries,
    changed_totals,
    winning_deliveries,
)
from txrisk.operators.rfms import measures_from_totals
from txrisk.schema import TIME_COLUMN, TRANSACTION_FIELDS
from txrisk.sources.csv_files import read_csv, write_transactions_csv
from txrisk.sources.keyed_table import KeyedTable
from txrisk.sources.storage import (
    join_path,
    is_complete,
    materialise,
    require_no_path_overlap,
    scratch_scope,
)
from txrisk.sources.tables import (
    history_table,
    read_parquet,
    read_transactions,
    table_path,
    write_table,
)


def export_history(spark: SparkSession, history: str, output: str) -> DataFrame:
    """Export the transaction history as CSV with a header row.

    Overwrites ``transactions.csv`` in ``output`` and returns it read back, with columns matched by header name.
    """
    csv_path = join_path(output, "transactions.csv")
    require_no_path_overlap(spark, csv_path, history)
    write_transactions_csv(read_transactions(spark, history), csv_path)
    return read_csv(spark, csv_path, TRANSACTION_FIELDS)


@scratch_scope()
def upsert_history(
    spark: SparkSession, history: str, feed: str, output: str
) -> DataFrame:
    """Upsert new, late-arriving and corrected deliveries into the history.

    Maintains and returns ``txn_history.batches`` in ``output``, which every job accepts as a history input. The
    first run writes ``history`` merged with the feed; later runs write only the rows that their feed changes.
    Inputs are never modified, reruns are idempotent, and an interrupted run leaves the table unchanged.
    """
    table = history_table(spark, output)
    feed_df = read_parquet(spark, feed)
    require_no_path_overlap(spark, table.location, history, feed)
    if table.exists():
        existing_df = table.read()
        table.upsert(
            winning_deliveries(existing_df, feed_df.select(*existing_df.columns)),
            table.next_batch_no(),
        )
    else:
        table.upsert(apply_deliveries(read_transactions(spark, history), feed_df), 0)
    return table.read()


@scratch_scope()
def refresh_customers(
    spark: SparkSession, history: str, feed: str, output: str, refresh_no: int = 1
) -> DataFrame:
    """Incrementally update customer totals from a feed, and return the same measures as a full rebuild.

    The first run writes the totals of ``history`` to ``customer_totals`` under ``output``. Each refresh then
    writes only the customers affected by the feed. Rerunning with the same feed overwrites that refresh's result.
    A different feed is rejected: it needs the next ``refresh_no`` and the history produced by ``upsert_history``.
    """
    txn_df = read_transactions(spark, history)
    table = customer_table(spark, output)
    if not table.exists():
        table.upsert(customer_totals(txn_df), refresh_no - 1)

    totals_df = table.read(before=refresh_no)
    if (totals_df.agg(F.sum("frequency")).first()[0] or 0) != txn_df.count():
        raise ValueError(
            f"The totals stored before refresh {refresh_no} don't describe the history {history}"
        )
    feed_df = read_parquet(spark, feed).select(
        "transaction_id", "customer_id", "amount", TIME_COLUMN, *STAMP
    )
    _claim_refresh(feed_df, output, refresh_no)
    table.upsert(
        changed_totals(
            totals_df, txn_df, materialise(winning_deliveries(txn_df, feed_df))
        ),
        refresh_no,
    )
    return measures_from_totals(table.read(before=refresh_no + 1))


def _claim_refresh(feed_df: DataFrame, output: str, refresh_no: int) -> None:
    """Save a fingerprint of the refresh's delivery IDs, or check that it matches the one already saved."""
    spark = feed_df.sparkSession
    path = join_path(output, "applied_feeds", f"refresh_no={refresh_no}")
    delivery_ids_df = feed_df.select("delivery_id").distinct()
    fingerprint_df = delivery_ids_df.selectExpr(
        "count(*) AS deliveries", "bit_xor(xxhash64(delivery_id)) AS digest"
    )
    if not is_complete(spark, path):
        fingerprint_df.write.parquet(path, mode="overwrite")
    elif spark.read.parquet(path).first() != fingerprint_df.first():
        raise ValueError(
            f"Refresh {refresh_no} has applied another feed; give this one the next refresh_no"
        )


def customer_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the customer totals table of a refresh or stream, excluding customers with no remaining transactions."""
    return KeyedTable(
        spark,
        join_path(base_dir, "customer_totals"),
        ["customer_id"],
        live="frequency > 0",
    )


def revise_bin_rules(
    spark: SparkSession, rules: str, output: str, revision: str = "revised"
) -> DataFrame:
    """Upsert the rule set ``revision`` from a bin rules table into the active rules.

    Overwrites the table ``bin_rules`` in ``output`` and returns it. All its rules are active, both for loading and
    for later revisions; ``rule_set`` only records each rule's origin.
    """
    require_no_path_overlap(spark, table_path(output, "bin_rules"), rules)
    return write_table(
        apply_revision(read_parquet(spark, rules), revision), output, "bin_rules"
    )
