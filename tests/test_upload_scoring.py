import json
from collections import defaultdict

import pytest

from tests import brute_force
from tests.made_up_tables import csv_text
from tests.support import (
    collect_by_key,
    collect_rows,
    query_duckdb,
    read_table_rows,
    make_transaction,
)
from txrisk.plans.batch_scoring import score_csv_batch
from txrisk.plans.uploads import ingest_uploads, score_uploads, score_uploads_with_refit
from txrisk.queries import scoring_sql
from txrisk.queries.inputs import history_path
from txrisk.streaming.upload_scoring import score_arriving_uploads


def refit_predictions(records, weights) -> list | None:
    rows = brute_force.label_rows(records)
    if {row["risk_label"] for row in rows} != {0, 1}:
        return None
    for feature in (term[:-4] for term in weights if term.endswith("_woe")):
        woe, _ = brute_force.fit_woe_encoding(
            rows,
            feature,
            "risk_label",
            brute_force.fit_binning(rows, feature, "risk_label"),
        )
        for row in rows:
            row.update({f"{feature}_woe": woe(row[feature]), "intercept": 1})
    return [
        (
            None
            if None in (row["amount"], row["recency"])
            else int(sum(row[t] * w for t, w in weights.items()) > 0)
        )
        for row in rows
    ]


def expected_refit_results(data_dir) -> list[dict]:
    weights = {
        row["term"]: row["weight"] for row in read_table_rows(data_dir, "saved_weights")
    }
    records_by_upload = defaultdict(list)
    for record in query_duckdb(
        data_dir, f"{scoring_sql.CSV_INGEST} ORDER BY record_no"
    ):
        records_by_upload[record["upload_id"]].append(record)

    results = []
    for validation in query_duckdb(data_dir, scoring_sql.UPLOAD_VALIDATION):
        is_valid = validation["status"] == "ok"
        predictions = (
            refit_predictions(records_by_upload[validation["upload_id"]], weights)
            if is_valid
            else None
        )
        results.append(
            {
                "upload_id": validation["upload_id"],
                "status": (
                    "one_class"
                    if is_valid and not predictions
                    else validation["status"]
                ),
                "response": predictions
                and json.dumps({"predictions": predictions}, separators=(",", ":")),
                "scored_count": sum(
                    prediction is not None for prediction in predictions or ()
                ),
                "high_risk_count": sum(
                    prediction == 1 for prediction in predictions or ()
                ),
            }
        )
    return results


@pytest.fixture
def real_files(tmp_path):
    """Synthetic applicant CSV files: a valid one with a single customer, and one with a malformed amount."""
    text = csv_text(
        [
            make_transaction(f"T{n}", "applicant", 100.0 * n, f"2024-03-0{n}T09:00:00")
            for n in (1, 2)
        ]
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "sound.csv").write_text(text)
    (tmp_path / "in" / "faulty.csv").write_text(text.replace("200.00", "lots"))
    return str(tmp_path / "in" / "*.csv")


def test_scores_single_customer_file_and_rejects_invalid_file(
    spark, real_files, small_dir, tmp_path
):
    results = collect_by_key(
        score_uploads(spark, real_files, small_dir, str(tmp_path / "out")),
        "transaction_id",
    )
    assert {txn_id: result["error"] for txn_id, result in results.items()} == {
        "T1": None,
        "T2": None,
    }
    assert all(0 < result["probability"] < 1 for result in results.values())
    [rejected] = spark.read.json(str(tmp_path / "out" / "rejected")).collect()
    assert (rejected.status, rejected.bad_count) == (
        "bad_records",
        1,
    ) and rejected.upload_id.endswith("/in/faulty.csv")


def test_ingest_quarantines_bad_records_with_raw_text(spark, real_files, tmp_path):
    assert ingest_uploads(spark, real_files, str(tmp_path / "out")).count() == 4
    assert sorted(
        row["amount"] for row in read_table_rows(tmp_path / "out", "transactions")
    ) == [100, 100, 200]
    [bad_record] = read_table_rows(tmp_path / "out", "bad_records")
    assert (bad_record["record_no"], bad_record["error"]) == (
        2,
        "bad_number",
    ) and ",lots," in bad_record["record_text"]


def test_batch_scoring_reports_every_file_including_empty_files(
    spark, real_files, small_dir, tmp_path
):
    (tmp_path / "in" / "no bytes.csv").touch()
    (tmp_path / "in" / "100% wrong.csv").write_text("a,b\n1,2\n")
    result_df = score_csv_batch(
        spark,
        str(tmp_path / "in"),
        history_path(small_dir),
        small_dir,
        str(tmp_path / "out"),
    )
    assert sorted(
        (row.upload_id.rpartition("/")[2], row.record_no, row.error)
        for row in result_df.collect()
    ) == [
        ("100% wrong.csv", 0, "missing_columns"),
        ("faulty.csv", 1, "unknown_customer"),
        ("faulty.csv", 2, "bad_number"),
        ("no bytes.csv", 0, "empty"),
        ("sound.csv", 1, "unknown_customer"),
        ("sound.csv", 2, "unknown_customer"),
    ]


def test_high_cardinality_file_does_not_block_other_uploads(
    spark, real_files, small_dir, tmp_path
):
    rows = [
        make_transaction(
            f"T{n}",
            f"C{n % 90}",
            float(n % 90),
            "2024-03-01T09:00:00",
            product_id=f"P{n}",
        )
        for n in range(60_000)
    ]
    (tmp_path / "in" / "levels.csv").write_text(csv_text(rows))
    result_df = score_uploads_with_refit(
        spark, real_files, small_dir, str(tmp_path / "out")
    ).orderBy("upload_id")
    expected = [("bad_records", 0), ("ok", 60_000), ("one_class", 0)]
    assert [(row.status, row.scored_count) for row in result_df.collect()] == expected


def test_stream_rejects_each_empty_file_once(spark, small_dir, tmp_path):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "answers")
    inbox.mkdir()
    for name in ("first one.csv", "second.csv"):
        (inbox / name).touch()
        result_df = score_arriving_uploads(
            spark,
            f"{inbox}/*.csv",
            f"{small_dir}/txn_history.parquet",
            small_dir,
            output,
        )
    rejected = collect_rows(spark.read.json(f"{output}/rejected"))
    actual = sorted(
        (row["batch_no"], row["upload_id"].rpartition("/")[2], row["status"])
        for row in rejected
    )
    assert (
        actual == [(0, "first one.csv", "empty"), (1, "second.csv", "empty")]
        and result_df.isEmpty()
    )
