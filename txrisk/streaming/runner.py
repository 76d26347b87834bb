"""Shared streaming utilities: file sources and a checkpointed query runner."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txrisk.session import session_settings
from txrisk.sources.storage import join_path, is_file, scratch_scope
from txrisk.sources.tables import is_csv, normalise_columns
from txrisk.sources.uploads import read_files_as_uploads

# Keep state on disk rather than on the heap, and checkpoint only each micro-batch's changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming query.

    With an ``interval``, such as ``"30 seconds"``, the query runs until stopped; without one, it processes the
    available data and terminates. Each micro-batch reads at most ``max_files`` files.
    """

    interval: str | None = None
    max_files: int = 1_000


def _to_stream_source_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to an exact-match glob, since a file source requires a directory or glob."""
    directory, separator, filename = str(path).rpartition("/")
    return (
        f"{directory}{separator}{{{filename}}}" if is_file(spark, path) else str(path)
    )


def stream_parquet(spark: SparkSession, path: str, trigger: Pace) -> DataFrame:
    """Read a Parquet table as a stream. At least one file must already exist for schema inference."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    return normalise_columns(
        reader.option("maxFilesPerTrigger", trigger.max_files).parquet(
            _to_stream_source_path(spark, path)
        )
    )


def stream_uploads(spark: SparkSession, path: str, trigger: Pace) -> DataFrame:
    """Stream uploads from a Parquet table, or from CSV files if ``path`` is a glob ending in ``.csv``."""
    if is_csv(path):
        return read_files_as_uploads(
            spark.readStream.option("maxFilesPerTrigger", trigger.max_files), path
        )
    return stream_parquet(spark, path, trigger)


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    checkpoint_name: str,
    trigger: Pace,
) -> None:
    """Call ``write_batch`` on each micro-batch of new or changed rows, resuming from the checkpoint under ``output``.

    On restart, Spark replays the unfinished batch with the same ID and rows, so ``write_batch`` must be
    idempotent and overwrite its previous output for that batch ID.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode("update").foreachBatch(
        scratch_scope()(write_batch)
    )
    writer = writer.option(
        "checkpointLocation", join_path(output, "checkpoints", checkpoint_name)
    )
    writer = (
        writer.trigger(processingTime=trigger.interval)
        if trigger.interval
        else writer.trigger(availableNow=True)
    )
    missing_settings = {
        key: value
        for key, value in _STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, missing_settings):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
