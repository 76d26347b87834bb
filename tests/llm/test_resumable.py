from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from txrisk.llm.resumable import get_run_folder, run_stages


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    started_stages = []

    def make_stage(name, condition):
        return name, lambda df: started_stages.append(name) or df.filter(condition)

    even_stage = make_stage("even", "id % 2 = 0")
    with pytest.raises(Exception, match="made-up failure"):
        failing_condition = when(
            col("id") > 4, raise_error("made-up failure")
        ).otherwise(True)
        run_stages(
            spark.range(10),
            [even_stage, make_stage("large", failing_condition)],
            str(tmp_path),
        )
    stage_paths = run_stages(
        spark.range(10),
        [even_stage, make_stage("large", "id > 4"), make_stage("none", "false")],
        str(tmp_path),
    )

    assert started_stages == ["even", "large", "large", "none"]
    ids_by_stage = {
        name: sorted(row.id for row in spark.read.parquet(path).collect())
        for name, path in stage_paths.items()
    }
    assert ids_by_stage == {"even": [0, 2, 4, 6, 8], "large": [6, 8], "none": []}


def test_partial_stage_output_is_not_read_or_deleted(spark, tmp_path):
    partial_file = tmp_path / "1-all" / "attempt-1" / "part-0.parquet"
    partial_file.parent.mkdir(parents=True)
    # Simulate a truncated Parquet file left by a failed writer.
    partial_file.write_bytes(b"PAR1")
    [stage_path] = run_stages(
        spark.range(3), [("all", lambda df: df)], str(tmp_path)
    ).values()
    assert (
        Path(stage_path).name == "attempt-2"
        and spark.read.parquet(stage_path).count() == 3
        and partial_file.exists()
    )


def test_changed_inputs_start_a_new_run(spark, tmp_path):
    input_path = str(tmp_path / "table")
    output_path = str(tmp_path / "output")
    spark.range(3).write.parquet(input_path)
    first_run_folder = get_run_folder(spark, output_path, [input_path])
    assert get_run_folder(spark, output_path, [input_path]) == first_run_folder
    spark.range(1).write.mode("append").parquet(input_path)
    assert get_run_folder(spark, output_path, [input_path]) != first_run_folder
    with pytest.raises(ValueError, match="overlaps"):
        get_run_folder(spark, f"{input_path}/output", [input_path])
