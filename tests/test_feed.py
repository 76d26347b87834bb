"""Test that feed upserts and streaming jobs are unaffected by batching, ordering, duplicate deliveries and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    FEED_DDL,
    UPLOAD_DDL,
    assert_same_rows,
    collect_rows,
    query_duckdb,
    read_table_rows,
    write_rows,
)
from txrisk.plans.maintenance import refresh_customers, upsert_history
from txrisk.queries import feed_sql, scoring_sql
from txrisk.queries.inputs import feed_path, read_history, history_path
from txrisk.sources.keyed_table import KeyedTable
from txrisk.sources.tables import MAINTAINED_HISTORY
from txrisk.streaming.feed_monitors import track_bins, track_customers, track_days
from txrisk.streaming.history_upsert import track_history
from txrisk.streaming.runner import Pace
from txrisk.streaming.upload_scoring import score_arriving_uploads

ONE_FILE_PER_BATCH = Pace(max_files=1)


def shuffle_into_chunks(folder, table_name, num_chunks):
    rows = read_table_rows(folder, table_name)
    random.Random(6).shuffle(rows)
    return [rows[start::num_chunks] for start in range(num_chunks)]


def test_history_and_measures_are_independent_of_feed_batching_and_order(
    spark, awkward_dir, tmp_path
):
    chunks = shuffle_into_chunks(awkward_dir, "txn_feed", 2)
    table_path = history_path(awkward_dir)
    for refresh_no, chunk in enumerate([*chunks, chunks[0]], start=1):
        feed = write_rows(tmp_path / f"feed{refresh_no}.parquet", chunk, FEED_DDL)
        measures_df = refresh_customers(
            spark, table_path, feed, str(tmp_path / "customers"), refresh_no=refresh_no
        )
        merged_df = upsert_history(
            spark, history_path(awkward_dir), feed, str(tmp_path)
        )
        table_path = str(tmp_path / MAINTAINED_HISTORY)
    assert_same_rows(
        merged_df.drop("received_at"),
        query_duckdb(awkward_dir, feed_sql.HISTORY_UPSERT),
    )
    assert_same_rows(
        measures_df.drop("last_time"),
        query_duckdb(awkward_dir, feed_sql.REFRESHED_MEASURES),
    )

    second_count, replay_count = (
        spark.read.parquet(str(path)).count()
        for path in sorted(Path(table_path).glob("*-changes"))
    )
    assert 0 < second_count <= len(chunks[1]) and replay_count == 0


def test_rejects_refresh_number_reused_for_different_feed(spark, awkward_dir, tmp_path):
    chunks = enumerate(shuffle_into_chunks(awkward_dir, "txn_feed", 2))
    first_feed, second_feed = (
        write_rows(tmp_path / f"feed{i}.parquet", chunk, FEED_DDL)
        for i, chunk in chunks
    )
    refresh_customers(
        spark, history_path(awkward_dir), first_feed, str(tmp_path / "out")
    )
    with pytest.raises(ValueError, match="another feed"):
        refresh_customers(
            spark, history_path(awkward_dir), second_feed, str(tmp_path / "out")
        )


def test_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    paths = (history_path(awkward_dir), feed_path(awkward_dir), str(tmp_path))
    first_result = collect_rows(refresh_customers(spark, *paths))
    assert_same_rows(refresh_customers(spark, *paths), first_result)
    assert "Leaving" not in {row["customer_id"] for row in first_result}
    with pytest.raises(ValueError, match="don't describe the history"):
        refresh_customers(spark, *paths, refresh_no=2)


def test_upsert_rejects_overlapping_input_and_output_paths(spark, awkward_dir):
    with pytest.raises(ValueError, match="overlaps"):
        upsert_history(
            spark,
            f"{awkward_dir}/{MAINTAINED_HISTORY}",
            feed_path(awkward_dir),
            awkward_dir,
        )


def track_merged_history(spark, feed, folder, output, pace):
    return track_history(spark, history_path(folder), feed, output, pace).drop(
        "received_at"
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        (track_customers, feed_sql.DELIVERED_MEASURES),
        (track_days, feed_sql.DAILY_PROFILE),
        (track_bins, feed_sql.DELIVERED_BIN_COUNTS),
        (track_merged_history, feed_sql.MERGED_HISTORY_WITH_MEASURES),
    ],
    ids=["customers", "days", "bins", "history"],
)
def test_stream_recovers_from_crash_with_exactly_once_results(
    spark, awkward_dir, tmp_path, monkeypatch, job, sql
):
    extra_args = [awkward_dir] if job in (track_bins, track_merged_history) else []
    args = (
        spark,
        str(tmp_path / "feed"),
        *extra_args,
        str(tmp_path / "out"),
        ONE_FILE_PER_BATCH,
    )
    *early_chunks, late_chunk = shuffle_into_chunks(awkward_dir, "txn_feed", 3)
    for i, chunk in enumerate(early_chunks):
        write_rows(tmp_path / "feed" / f"{i}.parquet", chunk, FEED_DDL)

    def upsert_then_crash(table, df, batch_no, original_upsert=KeyedTable.upsert):
        original_upsert(table, df, batch_no)
        if batch_no == 1:
            raise OSError("made-up crash between storing a batch and committing it")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_crash)
        job(*args)

    write_rows(
        tmp_path / "feed" / "late.parquet", late_chunk + early_chunks[0], FEED_DDL
    )
    assert_same_rows(job(*args), query_duckdb(awkward_dir, sql))
    assert_same_rows(job(*args), query_duckdb(awkward_dir, sql))


def test_upload_scoring_resumes_and_records_rejected_files(
    spark, awkward_dir, tmp_path
):
    paths = (
        str(tmp_path / "in"),
        history_path(awkward_dir),
        awkward_dir,
        str(tmp_path / "out"),
    )
    for i, chunk in enumerate(shuffle_into_chunks(awkward_dir, "csv_uploads", 2)):
        write_rows(tmp_path / "in" / f"{i}.parquet", chunk, UPLOAD_DDL)
        scored_df = score_arriving_uploads(spark, *paths)
    assert_same_rows(
        scored_df, query_duckdb(awkward_dir, scoring_sql.UPLOADS_SCORED_WITH_HISTORY)
    )

    rejected_df = spark.read.json(str(tmp_path / "out" / "rejected")).select(
        "upload_id", "status"
    )
    statuses = query_duckdb(
        awkward_dir, f"SELECT upload_id, status FROM ({scoring_sql.UPLOAD_VALIDATION})"
    )
    assert_same_rows(
        rejected_df,
        [row for row in statuses if row["status"] not in ("ok", "bad_records")],
    )


def test_raw_csv_files_are_scored_on_arrival(spark, awkward_dir, tmp_path):
    (tmp_path / "in").mkdir()
    args = (
        spark,
        str(tmp_path / "in" / "*.csv"),
        history_path(awkward_dir),
        awkward_dir,
        str(tmp_path / "out"),
    )
    assert score_arriving_uploads(*args).count() == 0
    (tmp_path / "in" / "first.csv").write_text(
        read_table_rows(awkward_dir, "csv_uploads")[0]["csv_text"]
    )
    assert score_arriving_uploads(*args).count() == 12
