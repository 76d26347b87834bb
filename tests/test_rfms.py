import math
import random
import statistics
from datetime import date
from fractions import Fraction

import pytest

from tests import brute_force
from tests.made_up_tables import random_transaction
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    make_transaction,
    create_transactions_df,
    utc,
)
from txrisk.operators import rfms
from txrisk.operators.customer_totals import customer_totals, merge_totals
from txrisk.operators.rank_scale import RankScale, approx_label_measures
from txrisk.schema import MEASURES
from txrisk.sources.tables import create_small_table

# Covers ties in every measure, a refund, a two-hour recency gap spanning midnight (C2), and a score equal to the median (C2).
WORKED_EXAMPLE = [
    make_transaction("T1", "C1", 1000.0, "2019-01-01T10:00:00"),
    make_transaction("T2", "C1", -200.0, "2019-01-05T12:00:00"),
    make_transaction("T3", "C1", 4000.0, "2019-01-10T01:00:00"),
    make_transaction("T4", "C2", 500.0, "2019-01-02T08:00:00"),
    make_transaction("T5", "C2", 500.0, "2019-01-09T23:00:00"),
    make_transaction("T6", "C3", 1000.0, "2019-01-03T01:00:00"),
    make_transaction("T7", "C4", -50.0, "2018-12-31T23:59:59"),
    make_transaction("T8", "C5", 2000.0, "2019-01-01T00:00:00"),
    make_transaction("T9", "C5", 50000.0, "2019-01-03T00:30:00"),
]


def test_labels_match_worked_example(spark):
    actual = (
        rfms.label_customers(create_transactions_df(spark, WORKED_EXAMPLE))
        .orderBy("customer_id")
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        ("C1", 0, 3, 4800, 2163.330765, 6.5, 0),
        ("C2", 0, 2, 1000, 0, 11.5, 0),
        ("C3", 7, 1, 1000, 0, 15.5, 1),
        ("C4", 9, 1, -50, 0, 18.5, 1),
        ("C5", 7, 2, 52000, 33941.125497, 8.0, 0),
    ]


def test_measures_handle_missing_values(spark):
    rows = [
        make_transaction("T1", None, 1.0, "2024-01-11T00:00:00"),
        make_transaction("T2", "no amounts", math.nan, "2024-01-01T00:00:00.000001"),
        make_transaction("T3", "no amounts", None),
        make_transaction("T4", "no times", 2.5),
    ]
    actual = collect_by_key(
        rfms.label_customers(create_transactions_df(spark, rows)), "customer_id"
    )
    assert list(actual["no amounts"].values()) == ["no amounts", 9, 2, 0, 0, 5.5, 0]
    assert list(actual["no times"].values()) == ["no times", None, 1, 2.5, 0, None, 0]
    assert len(actual) == 2


def test_recency_uses_as_of_timestamp(spark):
    measures_df = rfms.customer_measures(
        create_transactions_df(spark, WORKED_EXAMPLE), as_of=utc("2019-01-20T00:00:00")
    )
    assert [row.recency for row in measures_df.orderBy("customer_id").collect()] == [
        9,
        10,
        16,
        19,
        16,
    ]


def test_empty_input_or_null_timestamps_produce_no_scores(spark):
    assert collect_rows(rfms.label_customers(create_transactions_df(spark, []))) == []
    null_timestamp_df = create_transactions_df(
        spark, [make_transaction("T1", "C1", 1.0)]
    )
    assert collect_rows(rfms.month_end_measures(null_timestamp_df)) == []
    approx_labelled_df = approx_label_measures(
        rfms.customer_measures(null_timestamp_df), rfms.RISK_RISES_WITH
    )
    for labelled_df in (rfms.label_customers(null_timestamp_df), approx_labelled_df):
        assert [(row.risk_score, row.risk_label) for row in labelled_df.collect()] == [
            (None, 0)
        ]


def test_large_monetary_sums_are_exact_in_any_row_order(spark):
    amounts = [1e11 + 0.01, 0.1, -1e11, 0.07] * 200
    transactions_df = create_transactions_df(
        spark, [make_transaction("T", "C", amount) for amount in amounts]
    )
    for df in (
        transactions_df,
        transactions_df.orderBy("amount").coalesce(1),
        transactions_df.repartition(7),
    ):
        assert rfms.customer_measures(df).first().monetary == 36.0


def test_stability_of_large_amounts_is_exact_in_any_row_order(spark):
    rng = random.Random(7)
    cents = {f"C{n}": [rng.randrange(10**10) for _ in range(5)] for n in range(3000)}
    rows = [
        make_transaction("T", customer_id, value / 100, "2024-01-01T00:00:00")
        for customer_id in cents
        for value in cents[customer_id]
    ]
    baseline = collect_by_key(
        rfms.label_customers(create_transactions_df(spark, rows)), "customer_id"
    )
    assert (
        collect_by_key(
            rfms.label_customers(
                create_transactions_df(spark, rows[::-1]).repartition(7)
            ),
            "customer_id",
        )
        == baseline
    )
    for customer_id, values in cents.items():
        expected_stddev = statistics.stdev(Fraction(value, 100) for value in values)
        assert baseline[customer_id]["stability"] == pytest.approx(
            expected_stddev, abs=6e-7
        )


def test_measures_include_high_precision_and_very_large_amounts(spark):
    amounts = {"fine": [0.123456, 7.000004, -0.00005], "huge": [1e20, 3e20, 5.0]}
    rows = [
        make_transaction("T", customer_id, amount)
        for customer_id, values in amounts.items()
        for amount in values
    ]
    for customer_id, row in collect_by_key(
        rfms.customer_measures(create_transactions_df(spark, rows)), "customer_id"
    ).items():
        expected = sum(amounts[customer_id]), statistics.stdev(amounts[customer_id])
        assert (row["monetary"], row["stability"]) == pytest.approx(
            expected, rel=1e-12, abs=1e-6
        )


def test_merged_totals_match_full_aggregation(spark):
    rng = random.Random(4)
    rows = [random_transaction(rng) for _ in range(300)]
    rows += [make_transaction("T", "steady", 1e9 + cents / 100) for cents in range(6)]
    merged_df = merge_totals(
        *[
            customer_totals(create_transactions_df(spark, rows[start::3]))
            for start in range(3)
        ]
    )
    assert_same_rows(
        rfms.measures_from_totals(merged_df),
        rfms.customer_measures(create_transactions_df(spark, rows)),
    )


def test_snapshots_skip_empty_months_and_keep_inactive_customers(spark):
    rows = [
        make_transaction("T1", "early", 1.0, "2024-01-31T23:59:59"),
        make_transaction("T2", None, 1.0, "2024-02-01T00:00:00"),
        make_transaction("T3", "late", 1.0, "2024-05-10T00:00:00"),
    ]
    snapshots = collect_by_key(
        rfms.month_end_measures(create_transactions_df(spark, rows)),
        "month_start",
        "customer_id",
    )
    assert {key: row["recency"] for key, row in snapshots.items()} == {
        (date(2024, 1, 1), "early"): 0,
        (date(2024, 2, 1), "early"): 0,
        (date(2024, 5, 1), "early"): 99,
        (date(2024, 5, 1), "late"): 0,
    }


def test_labels_match_brute_force_after_repartition(spark):
    rng = random.Random(5)
    rows = [random_transaction(rng, customers=300) for _ in range(900)]
    rows = [row for row in rows if not math.isnan(row["amount"] or 0)]
    expected = [
        {"customer_id": customer_id} | row
        for customer_id, row in brute_force.label_customers(rows).items()
    ]
    assert_same_rows(
        rfms.label_customers(create_transactions_df(spark, rows).repartition(11)),
        expected,
    )


def test_rank_scale_interpolates_and_clamps_out_of_range_values(spark):
    scale = RankScale(
        {measure: [(0, 0)] for measure in MEASURES}
        | {"monetary": [(0, 100), (10, 50), (30, 10)]}
    )
    rows = [
        (1, 1, monetary, 1.0) for monetary in (-5.0, 0.0, 4.0, 10.0, 25.0, 99.0)
    ] + [(None, 1, 1.0, 1.0)]
    customers_df = create_small_table(
        spark,
        rows,
        "recency bigint, frequency bigint, monetary double, stability double",
    )
    assert [
        row.risk_score for row in scale.with_risk_score(customers_df).collect()
    ] == [100, 100, 80, 50, 20, 10, None]
    with pytest.raises(ValueError, match="stability"):
        RankScale({"recency": [(0, 0)]}).with_risk_score(customers_df)
