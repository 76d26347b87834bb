import csv
from collections import Counter
from pathlib import Path

import pytest

from tests import brute_force
from tests.support import (
    TRANSACTION_DDL,
    assert_same_rows,
    collect_rows,
    read_table_rows,
    write_rows,
)
from txrisk.queries import binning
from txrisk.schema import MEASURES, TRANSACTION_FEATURES

NUMERIC_FEATURES = ("amount", "fraud_result", *MEASURES, "risk_score")


@pytest.fixture(scope="module")
def traceable(folder, tmp_path_factory):
    """Transaction history with a unique ID per distinct row, so output rows can be traced back to their source."""
    ids = {}
    rows = [
        row | {"transaction_id": f"T{ids.setdefault(tuple(row.values()), len(ids))}"}
        for row in read_table_rows(folder, "txn_history")
    ]
    rows += [
        rows[0]
        | {"transaction_id": f"R{n}", "customer_id": "Busy", "product_id": f"Rare_{n}"}
        for n in range(20)
    ]
    data_dir = tmp_path_factory.mktemp("traceable")
    write_rows(data_dir / "txn_history.parquet", rows, TRANSACTION_DDL)
    return (
        data_dir,
        {row["transaction_id"]: row for row in brute_force.label_rows(rows)},
        rows,
    )


def read_csv_headers(folder: Path) -> set[tuple]:
    return {
        tuple(next(csv.reader(path.read_text().splitlines())))
        for path in folder.glob("part-*")
    }


def assert_stratified_split(label_split_pairs) -> None:
    counts = Counter(label_split_pairs)
    for label in (0, 1):
        assert (
            counts[label, "train"]
            == (7 * (counts[label, "train"] + counts[label, "test"]) + 5) // 10
        )


def test_holdout_rows_match_brute_force(spark, traceable):
    data_dir, source_by_id, history = traceable
    actual = collect_rows(binning.training_set_holdout_job(spark, str(data_dir)))
    customer_splits = {
        (row["customer_id"], row["vd"], row["split_name"]) for row in actual
    }
    assert len(customer_splits) == len({row["customer_id"] for row in history} - {None})
    assert len(actual) == sum(row["customer_id"] is not None for row in history)
    assert_stratified_split(assignment[1:] for assignment in customer_splits)

    train = [
        source_by_id[row["transaction_id"]]
        for row in actual
        if row["split_name"] == "train"
    ]
    encodings = {
        name: brute_force.fit_woe_encoding(
            train,
            name,
            "risk_label",
            brute_force.fit_binning(train, name, "risk_label", auto=True),
        )
        for name in sorted([*TRANSACTION_FEATURES, *MEASURES])
    }
    selected = {
        name: woe for name, (woe, info_value) in encodings.items() if info_value >= 0.02
    }
    expected = []
    for row in actual:
        source = source_by_id[row["transaction_id"]]
        woe_values = [woe(source[name]) for name, woe in selected.items()]
        expected.append(
            row
            | {
                "features": ",".join(selected),
                "woe_values": woe_values,
                "vd": source["risk_label"],
            }
        )
    assert_same_rows(actual, expected)
