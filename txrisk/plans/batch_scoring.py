"""Score batches of transactions using a saved scorecard and each customer's transaction history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from txrisk.operators.deliveries import distinct_deliveries
from txrisk.operators.past_measures import with_point_in_time_measures
from txrisk.operators.scorecard import OUTCOME_COLUMNS
from txrisk.schema import MEASURES, TIME_COLUMN
from txrisk.sources.model_store import load_scorecard
from txrisk.sources.storage import join_path, exists, is_file, scratch_scope
from txrisk.sources.tables import (
    read_parquet,
    read_transactions,
    write_json_lines,
    write_table,
)
from txrisk.sources.uploads import RECORD_KEY, ParsedUploads, read_uploads


@scratch_scope()
def score_batch(
    spark: SparkSession, feed: str, history: str, model: str, output: str
) -> DataFrame:
    """Score every delivery in a feed using customer measures from the history, without refitting.

    Overwrites the JSON Lines in ``predictions`` under ``output`` and returns them: one row per delivery, with its
    probability and prediction, or the error that prevented scoring.
    """
    scorecard = load_scorecard(spark, model)
    scored_df = scorecard.score(
        read_parquet(spark, feed),
        scorecard.describe_customers(read_transactions(spark, history)),
    )
    predictions_df = distinct_deliveries(
        scored_df, "transaction_id", "customer_id", *OUTCOME_COLUMNS
    )
    return write_json_lines(predictions_df, join_path(output, "predictions"))


@scratch_scope()
def score_csv_batch(
    spark: SparkSession, files: str, history: str, model: str, output: str
) -> DataFrame:
    """Score raw transaction CSV files using customer measures from the history, without refitting.

    ``files`` is a CSV file, a directory or glob of CSV files, or an uploads table named ``*.parquet``. Overwrites the
    JSON Lines in ``predictions`` under ``output`` and returns them: one row per record, with its prediction or error.
    A file that is empty or missing columns yields one error row with ``record_no`` 0; other files are still scored.
    """
    scorecard = load_scorecard(spark, model)
    is_directory = exists(spark, files) and not is_file(spark, files)
    if is_directory and not str(files).rstrip("/").endswith(".parquet"):
        files = join_path(files, "*.csv")
    parsed = ParsedUploads.parse(
        read_uploads(spark, files), ["transaction_id", *scorecard.input_columns]
    )

    scored_df = scorecard.score(
        parsed.records(),
        scorecard.describe_customers(read_transactions(spark, history)),
    )
    predictions_df = scored_df.select(
        *RECORD_KEY, "transaction_id", "customer_id", *OUTCOME_COLUMNS
    )
    rejected_df = parsed.unreadable_files().selectExpr(
        "upload_id", "0 AS record_no", "status AS error"
    )
    return write_json_lines(
        predictions_df.unionByName(rejected_df, allowMissingColumns=True),
        join_path(output, "predictions"),
    )


@scratch_scope()
def backfill_scores(
    spark: SparkSession, history: str, model: str, output: str
) -> DataFrame:
    """Backfill a point-in-time score for each transaction, using only its customer's earlier transactions.

    Overwrites the table ``backfilled_scores`` in ``output`` and returns it. A transaction with no prior history gets
    the error ``no_history``.
    """
    scorecard = load_scorecard(spark, model)
    txn_df = read_transactions(spark, history).select(
        "transaction_id", TIME_COLUMN, *{"amount", *scorecard.input_columns}
    )
    features_df = scorecard.rank_scale.with_risk_score(
        with_point_in_time_measures(txn_df)
    )
    scored_df = scorecard.score_described(
        features_df.withColumn("error", when(isnull("frequency"), "no_history"))
    )
    columns = [
        "transaction_id",
        "customer_id",
        TIME_COLUMN,
        *MEASURES,
        "risk_score",
        *OUTCOME_COLUMNS,
    ]
    return write_table(scored_df.select(*columns), output, "backfilled_scores")
