"""Size-limited samples of labelled text for training the classifiers."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, lit, xxhash64

MAX_TRAINING_ROWS = 20_000


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Sample up to ``max_rows`` distinct (``text``, ``label``) rows, given labels as (``doc_id``, ``label``).

    Documents are sampled by a hash of their id, so the result doesn't depend on how the tables are stored. Labels
    other than 0 and 1, and labels of unknown documents, are ignored. If a document or its duplicates have
    conflicting labels, 1 takes precedence. Null text is treated as an empty string.
    """
    valid_labels = (
        labels.select("doc_id", "label")
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label"))
    )
    matched_labels = valid_labels.toDF("doc_id", "label").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    labelled = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return deduplicated.groupBy("text").agg(F.max("label").cast("int").alias("label"))


@contextmanager
def held_for_fitting(examples: DataFrame) -> Iterator[DataFrame]:
    """Cache the features of a size-limited sample in a single sorted partition, so that training is reproducible."""
    cached = examples.repartition(1).sortWithinPartitions(*examples.columns).persist()
    try:
        yield cached
    finally:
        cached.unpersist()


def count_labels(examples: DataFrame) -> tuple[int, int]:
    """Return the number of examples with label 0 and with label 1."""
    return tuple(
        examples.agg(count_if(col("label") == 0), count_if(col("label") == 1)).first()
    )
