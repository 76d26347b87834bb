import math
from collections import Counter

import pytest

from tests.support import collect_by_key, collect_rows, read_table_rows
from txrisk.plans.outcome_model import split_by_customer
from txrisk.queries import splits
from txrisk.queries.inputs import history_path, outcomes_path


def read_rows_with_outcome(input_dir):
    outcomes = {
        row["customer_id"]: row["defaulted"]
        for row in read_table_rows(input_dir, "customer_outcomes")
    }
    history = [
        row | {"defaulted": outcomes.get(row["customer_id"])}
        for row in read_table_rows(input_dir, "txn_history")
    ]
    return [row for row in history if row["defaulted"] is not None]


def train_fraction(rows) -> float:
    return sum(row["split_name"] == "train" for row in rows) / len(rows)


def assert_stratified_split(rows, label_column):
    for label, class_size in Counter(row[label_column] for row in rows).items():
        assert (
            sum(
                row[label_column] == label and row["split_name"] == "train"
                for row in rows
            )
            == (7 * class_size + 5) // 10
        )


def test_transaction_split_is_exactly_stratified_and_preserves_rows(spark, folder):
    split_rows = collect_rows(splits.stratified_split(spark, folder))
    columns = ("transaction_id", "customer_id", "defaulted")
    assert Counter(tuple(map(row.get, columns)) for row in split_rows) == Counter(
        tuple(map(row.get, columns)) for row in read_rows_with_outcome(folder)
    )
    assert_stratified_split(split_rows, "defaulted")
    [(most_active_customer, _)] = Counter(
        row["customer_id"] for row in split_rows
    ).most_common(1)
    assert (
        0.62
        < train_fraction(
            [row for row in split_rows if row["customer_id"] == most_active_customer]
        )
        < 0.78
    )


def test_customer_split_is_exactly_stratified_and_keeps_customer_rows_together(
    spark, folder, tmp_path
):
    assignments = split_by_customer(
        spark, history_path(folder), outcomes_path(folder), str(tmp_path)
    )
    assignments = collect_by_key(assignments, "customer_id")
    assert_stratified_split(list(assignments.values()), "defaulted")
    row_counts = Counter(row["customer_id"] for row in read_rows_with_outcome(folder))
    assert {
        customer_id: row["row_count"] for customer_id, row in assignments.items()
    } == row_counts

    output_counts = Counter(
        (row["customer_id"], row["split_name"])
        for row in read_table_rows(tmp_path, "transactions")
    )
    assert output_counts == {
        (customer_id, row["split_name"]): row["row_count"]
        for customer_id, row in assignments.items()
    }


def test_customer_split_is_not_biased_by_id_or_row_count(spark, large_dir):
    assignments = collect_rows(splits.customer_holdout_split(spark, large_dir))
    for sort_key in (
        lambda row: row["customer_id"],
        lambda row: (row["row_count"], row["customer_id"]),
    ):
        assert (
            0.65
            < train_fraction(sorted(assignments, key=sort_key)[: len(assignments) // 2])
            < 0.75
        )


def test_folds_are_balanced_within_each_label(spark, folder):
    assignments = collect_by_key(splits.stratified_folds(spark, folder), "row_id")
    assert assignments.keys() == {
        row["row_id"]
        for row in read_table_rows(folder, "model_rows")
        if row["split_name"] == "train"
    }
    row_counts = Counter((row["vd"], row["fold_no"]) for row in assignments.values())
    for label in (0, 1):
        fold_sizes = [row_counts[label, fold_no] for fold_no in range(5)]
        assert max(fold_sizes) - min(fold_sizes) <= 1 and min(fold_sizes) > 0
