"""Jobs that ingest uploaded CSV files or score each file independently, with or without refitting.

The input is a Parquet table of uploads, or CSV files given by a path or glob that ends in ``.csv``.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    floor,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from txrisk.operators.refit import score_with_refit
from txrisk.operators.scorecard import OUTCOME_COLUMNS, input_columns
from txrisk.schema import TIME_COLUMN
from txrisk.sources.model_store import load_scorecard, load_weights
from txrisk.sources.storage import join_path, scratch_scope
from txrisk.sources.tables import write_json_lines, write_table
from txrisk.sources.uploads import OK, RECORD_KEY, ParsedUploads, read_uploads

_ENTRIES_PER_CHUNK = 10_000


@scratch_scope()
def ingest_uploads(spark: SparkSession, uploads: str, output: str) -> DataFrame:
    """Parse uploaded files into the typed schema by header name, and quarantine malformed records.

    Overwrites the tables ``transactions`` and ``bad_records`` (with raw text and rejection reason) in ``output``, and
    returns their union.
    """
    parsed = ParsedUploads.parse(read_uploads(spark, uploads))
    valid_df = write_table(parsed.sound_records(), output, "transactions")
    invalid_df = write_table(parsed.bad_records(), output, "bad_records")
    return valid_df.unionByName(
        invalid_df.drop("record_text"), allowMissingColumns=True
    )


@scratch_scope()
def score_uploads(
    spark: SparkSession, uploads: str, model: str, output: str
) -> DataFrame:
    """Score each valid file with the saved scorecard, computing customer measures from that file only.

    Supports new applicants and single-customer files. Overwrites the JSON Lines in ``rejected`` (one row per invalid
    file) and ``predictions`` (one row per record; returned) under ``output``.
    """
    scorecard = load_scorecard(spark, model)
    parsed = _parse_for_scoring(read_uploads(spark, uploads), scorecard.weights)
    write_json_lines(
        parsed.verdicts().filter(col("status") != OK), join_path(output, "rejected")
    )

    records_df = parsed.accepted_records()
    by = ["upload_id"]
    scored_df = scorecard.score(
        records_df, scorecard.describe_customers(records_df, by, "transaction_id"), by
    )
    predictions_df = scored_df.select(*RECORD_KEY, "transaction_id", *OUTCOME_COLUMNS)
    return write_json_lines(predictions_df, join_path(output, "predictions"))


@scratch_scope()
def score_uploads_with_refit(
    spark: SparkSession, uploads: str, model: str, output: str
) -> DataFrame:
    """Score each file with the saved logistic weights, refitting labels, bins and WoE on that file only.

    Overwrites the JSON Lines in ``answers`` under ``output``, one row per upload, and returns them. ``response``
    lists the predictions for records that have a customer, in file order. An invalid file, or one whose
    customers all get the same label (``one_class``), has a ``status`` but no response.
    """
    weights = load_weights(spark, model)
    parsed = _parse_for_scoring(read_uploads(spark, uploads), weights)
    responses_df = _build_responses(
        score_with_refit(parsed.accepted_records(), weights, ["upload_id"])
    )

    is_single_class = (col("status") == OK) & isnull("response")
    results_df = (
        parsed.verdicts()
        .select("upload_id", "status")
        .join(
            responses_df.withColumn("status", lit(OK)), ["upload_id", "status"], "left"
        )
        .withColumn(
            "status", when(is_single_class, "one_class").otherwise(col("status"))
        )
        .fillna({"scored_count": 0, "high_risk_count": 0})
    )
    return write_json_lines(results_df, join_path(output, "answers"))


def _parse_for_scoring(uploads: DataFrame, terms: Iterable[str]) -> ParsedUploads:
    return ParsedUploads.parse(
        uploads,
        sorted({"transaction_id", "amount", TIME_COLUMN, *input_columns(terms)}),
    )


def _build_responses(scored_df: DataFrame) -> DataFrame:
    """Build the JSON response for each upload that has both labels, assembling large ones in parallel chunks."""

    def concat_entries(df: DataFrame, *group_keys) -> DataFrame:
        sorted_entries = sort_array(collect_list(struct("record_no", "text")))
        return df.groupBy("upload_id", *group_keys).agg(
            F.min("record_no").alias("record_no"),
            array_join(sorted_entries["text"], ",").alias("text"),
            F.sum("scored_count").alias("scored_count"),
            F.sum("high_risk_count").alias("high_risk_count"),
            F.max("risk_label").alias("risk_label"),
        )

    entries_df = scored_df.selectExpr(
        *RECORD_KEY,
        "coalesce(string(prediction), 'null') AS text",
        "int(prediction IS NOT NULL) AS scored_count",
        "coalesce(prediction, 0) AS high_risk_count",
        "risk_label",
    )
    per_upload_df = concat_entries(
        concat_entries(entries_df, floor(col("record_no") / _ENTRIES_PER_CHUNK))
    )
    response = concat(lit('{"predictions":['), "text", lit("]}")).alias("response")
    return per_upload_df.filter("risk_label = 1").select(
        "upload_id", response, "scored_count", "high_risk_count"
    )
