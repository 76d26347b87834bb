"""Clean raw documents and pack them into training sequences.

``run`` returns the packing plan, and ``write_sequences`` writes the sequences.

Each stage takes ``(spark, docs, data_dir)``, where ``data_dir`` contains the documents, labels and benchmark tables.
Every stage except the last preserves its input columns and updates ``n_chars`` when it removes text. Null and empty
texts pass through every filter that accepts an empty text, and an empty input produces an empty output.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit, when

from txrisk.llm.decontamination import find_overlaps
from txrisk.llm.frames import unpack_columns, pack_columns
from txrisk.llm.minhash_dedup import drop_near_duplicates
from txrisk.llm.packing import assemble_sequences, pack_sequences
from txrisk.llm.queries import chunk_documents, build_packing_plan, train_toxicity_model
from txrisk.llm.resumable import get_run_folder, run_stages
from txrisk.llm.runtime import multi_step
from txrisk.llm.substring_dedup import remove_repeated_passages
from txrisk.llm.toxicity import drop_toxic
from txrisk.session import build_session
from txrisk.sources.tables import read_table, table_path

INPUT_TABLES = ("documents", "labels", "benchmark")


def filter_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data. Duplicate rows get the same prediction."""
    return drop_toxic(docs, train_toxicity_model(spark, data_dir))


def dedup_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (0.8 similarity on five-word shingles), keeping each group's lowest id."""
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and drop documents this leaves empty."""
    deduped_df = remove_repeated_passages(_pack_metadata(docs))
    return _restore_with_updated_text(
        deduped_df.filter("n_removed = 0 OR text != ''"),
        "text",
        changed="n_removed > 0",
    )


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, and remove the overlapping text from the rest."""
    overlaps_df = find_overlaps(
        _pack_metadata(docs), read_table(spark, data_dir, "benchmark")
    )
    return _restore_with_updated_text(
        overlaps_df.filter("NOT contaminated"), "clean_text", changed="n_hit > 0"
    )


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per tokenized chunk, with its sequence and offset. An empty text yields only the end token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", dedup_documents),
    ("repeated_passages", dedup_passages),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stages on the documents, passing each stage's materialised output to the next."""
    return _chain_stages(read_table(spark, data_dir, "documents"), STAGES, data_dir)


def write_sequences(spark: SparkSession, data_dir: str, output: str) -> dict[str, str]:
    """Clean the documents, write the training sequences with their token ids, and return each stage's output path.

    Every stage's table is retained under ``output``. A rerun with unchanged inputs resumes after the last
    completed stage. Use a different ``output`` after changing the code or the tokenizer.
    """
    filters = [
        (name, partial(stage, spark, data_dir=data_dir)) for name, stage in STAGES[:-1]
    ]
    stages = [
        *filters,
        ("packing", lambda docs: pack_sequences(chunk_documents(docs))),
        ("sequences", assemble_sequences),
    ]
    run_folder = get_run_folder(
        spark, output, [table_path(data_dir, name) for name in INPUT_TABLES]
    )
    return run_stages(read_table(spark, data_dir, "documents"), stages, run_folder)


def main(argv: Sequence[str] | None = None) -> None:
    """Run ``write_sequences`` from the command line and print each stage's output path."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help=f"the folder with the tables {', '.join(INPUT_TABLES)}",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="where the stages are kept; a rerun continues there",
    )
    options = vars(parser.parse_args(argv))
    for name, path in write_sequences(
        SparkSession.getActiveSession() or build_session(), **options
    ).items():
        print(name, path)


@multi_step
def _chain_stages(docs: DataFrame, stages: list, data_dir: str) -> DataFrame:
    """Apply the stages recursively, so each intermediate result is deleted as soon as the next is materialised."""
    *upstream_stages, (_, stage) = stages
    return stage(
        docs.sparkSession,
        _chain_stages(docs, upstream_stages, data_dir) if upstream_stages else docs,
        data_dir,
    )


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Keep ``doc_id`` and ``text``, and pack the other columns into a struct so operators cannot overwrite them."""
    return pack_columns(docs, "doc_id", "text").withColumn(
        "_row", col("_row").withField("text", lit(""))
    )


def _restore_with_updated_text(
    packed_df: DataFrame, text_col: str, changed: str
) -> DataFrame:
    output_cols = {"text": col(text_col)}
    if "n_chars" in packed_df.schema["_row"].dataType.names:
        output_cols["n_chars"] = when(expr(changed), length(text_col)).otherwise(
            col("_row.n_chars")
        )
    return unpack_columns(packed_df, **output_cols)


if __name__ == "__main__":
    main()
