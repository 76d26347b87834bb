"""Checkpoint pipeline stages so that long runs can resume after an interruption. Output is never overwritten."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, coalesce, format_string, lit, xxhash64

from txrisk.llm.runtime import STEP_SPARK_CONF
from txrisk.session import session_settings
from txrisk.sources.storage import (
    join_path,
    is_complete,
    list_names,
    require_no_path_overlap,
    scratch_scope,
)

Stage = tuple[str, Callable[[DataFrame], DataFrame]]


def get_run_folder(
    spark: SparkSession, output_dir: str, input_paths: Sequence[str]
) -> str:
    """Return the run directory under ``output_dir`` for the current state of the inputs.

    Its name is a hash of the file paths, sizes and modification times, so changed inputs never reuse stale results.
    """
    require_no_path_overlap(spark, output_dir, *input_paths)
    files = spark.read.load(list(input_paths), "binaryFile", recursiveFileLookup=True)
    digest = coalesce(bit_xor(xxhash64("path", "length", "modificationTime")), lit(0))
    return join_path(
        output_dir, files.agg(format_string("run-%016x", digest)).first()[0]
    )


def run_stages(df: DataFrame, stages: Sequence[Stage], run_dir: str) -> dict[str, str]:
    """Run each stage on the previous stage's saved output, and return the output paths by stage name.

    Stages already completed in ``run_dir`` are skipped. An interrupted stage is rerun in a new attempt directory,
    leaving its partial output in place. Empty results are saved too.
    """
    spark, output_paths = df.sparkSession, {}
    for stage_no, (name, stage) in enumerate(stages, start=1):
        stage_dir = join_path(run_dir, f"{stage_no}-{name}")
        attempts = [
            join_path(stage_dir, attempt) for attempt in list_names(spark, stage_dir)
        ]
        output_path = next(
            (attempt for attempt in attempts if is_complete(spark, attempt)), None
        )
        if output_path is None:
            output_path = join_path(stage_dir, f"attempt-{len(attempts) + 1}")
            with scratch_scope(), session_settings(spark, STEP_SPARK_CONF):
                stage(df).write.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
                ).parquet(output_path)
        df, output_paths[name] = spark.read.parquet(output_path), output_path
    return output_paths
