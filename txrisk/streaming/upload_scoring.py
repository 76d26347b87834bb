"""Score uploaded CSV files as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators.scorecard import OUTCOME_COLUMNS
from txrisk.sources.model_store import load_scorecard
from txrisk.sources.storage import join_path, exists, scratch_scope
from txrisk.sources.tables import (
    is_csv,
    read_transactions,
    create_small_table,
    write_json_lines,
)
from txrisk.sources.uploads import RECORD_KEY, ParsedUploads, find_zero_byte_uploads
from txrisk.streaming.runner import Pace, run_stream, stream_uploads

_PREDICTION_SCHEMA = "record_no int, transaction_id string, probability double, prediction int, error string"


@scratch_scope()
def score_arriving_uploads(
    spark: SparkSession,
    uploads: str,
    history: str,
    model: str,
    output: str,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score the records of incoming files with a saved scorecard and customer measures from the history.

    The model and the measures are loaded once per run. A malformed record or an unknown customer gets an
    error instead of a prediction. Each micro-batch writes a JSON Lines partition to ``predictions`` and to
    ``rejected`` (files with no records or missing columns) under ``output``. Returns all predictions so far.
    """
    scorecard = load_scorecard(spark, model)
    customer_features = scorecard.describe_customers(read_transactions(spark, history))
    predictions_path = join_path(output, "predictions")
    rejected_path = join_path(output, "rejected")

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        if is_csv(uploads):
            batch = batch.unionByName(
                _exclude_previously_rejected(
                    find_zero_byte_uploads(spark, uploads), rejected_path, batch_id
                )
            )
        parsed = ParsedUploads.parse(
            batch, ["transaction_id", *scorecard.input_columns]
        )
        predictions = scorecard.score(parsed.records(), customer_features).select(
            *RECORD_KEY, "transaction_id", *OUTCOME_COLUMNS
        )
        write_json_lines(
            parsed.unreadable_files(), join_path(rejected_path, f"batch_no={batch_id}")
        )
        write_json_lines(
            predictions, join_path(predictions_path, f"batch_no={batch_id}")
        )

    upload_stream = stream_uploads(spark, uploads, pace)
    run_stream(upload_stream, score_batch, output, "predictions", pace)

    schema = (
        f"upload_id {dict(upload_stream.dtypes)['upload_id']}, {_PREDICTION_SCHEMA}"
    )
    if not exists(spark, predictions_path):
        return create_small_table(spark, [], schema)
    return (
        spark.read.schema(schema)
        .json(predictions_path, mode="FAILFAST")
        .drop("batch_no")
    )


def _exclude_previously_rejected(
    uploads: DataFrame, rejected_path: str, batch_id: int
) -> DataFrame:
    """Filter out uploads rejected by earlier batches. A replayed batch reports its own rejections again."""
    spark = uploads.sparkSession
    if not exists(spark, rejected_path):
        return uploads
    previously_rejected = (
        spark.read.schema("upload_id string, batch_no bigint")
        .json(rejected_path)
        .filter(f"batch_no < {batch_id}")
    )
    return uploads.join(previously_rejected, "upload_id", "left_anti")
