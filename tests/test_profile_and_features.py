import csv
import math

import pytest

from tests.support import (
    TRANSACTION_DDL,
    collect_by_key,
    collect_rows,
    read_table_rows,
    make_transaction,
    create_transactions_df,
    write_rows,
)
from txrisk.checks import MissingColumnError, TooLargeError
from txrisk.operators import columns, features
from txrisk.operators.distributions import Distributions, column_min_max, histograms
from txrisk.operators.one_hot import OneHotVocabulary
from txrisk.plans.prepared_features import export_plain, prepare_features
from txrisk.plans.profile_report import publish_profile
from txrisk.schema import MODEL_FEATURES
from txrisk.sources.tables import create_small_table

AMOUNTS = [1000.0, -200.0, 4000.0, 500.0, 500.0, 1000.0, -50.0, 2000.0, 50000.0]


@pytest.fixture(scope="module")
def numbers(spark):
    values_by_column = {
        "usual": AMOUNTS,
        "constant": [0.1] * 9,
        "none": [None, math.nan] + [None] * 7,
        "one": [5.0] + [None] * 8,
        "three": [1.0, 2.0, 6.0] + [math.nan] * 6,
    }
    return create_small_table(
        spark,
        zip(*values_by_column.values()),
        ", ".join(f"{name} double" for name in values_by_column),
    )


@pytest.fixture(scope="module")
def spread(numbers):
    return Distributions.of(numbers, numbers.columns)


def test_summary_statistics(spread):
    summary = collect_by_key(spread.summary(), "column_name")
    stat_names = (
        "mean_value",
        "median_value",
        "mode_value",
        "std_value",
        "iqr",
        "skewness",
        "kurtosis",
    )
    stats = {
        name: [row[stat_name] for stat_name in stat_names]
        for name, row in summary.items()
    }
    assert stats["usual"] == pytest.approx(
        [6527.777778, 1000, 500, 16351.741328, 1500, 2.965757, 8.843063]
    )
    assert stats["constant"] == pytest.approx([0.1, 0.1, 0.1, 0, 0, 0, 0])
    assert stats["one"] == [5, 5, 5, None, 0, None, None]
    assert stats["three"] == pytest.approx([3, 2, 1, math.sqrt(7), 2.5, 1.457863, None])
    assert stats["none"] == [None] * 7 and summary["none"]["value_count"] == 0


def test_box_plot_statistics_and_outliers(numbers, spread):
    box_stats = collect_by_key(spread.box_stats(), "column_name")
    assert list(box_stats["usual"].values()) == [
        "usual",
        500,
        1000,
        2000,
        -1750,
        4250,
        -200,
        4000,
        1,
    ]
    assert list(box_stats["none"].values()) == ["none", *[None] * 7, 0]
    assert [tuple(row) for row in spread.outliers(numbers, []).collect()] == [
        ("usual", 50000, "high")
    ]


def test_histograms_keep_empty_bins_and_widen_constant_column_range(numbers):
    bins = collect_by_key(
        histograms(numbers, ["usual", "constant", "none"]), "column_name", "bin_no"
    )
    assert len(bins) == 20
    assert [bins["usual", bin_no]["row_count"] for bin_no in range(10)] == [
        8,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        1,
    ]
    assert (
        bins["constant", 0]["lower_edge"],
        bins["constant", 9]["upper_edge"],
    ) == pytest.approx((-0.4, 0.6))
    assert bins["constant", 5]["row_count"] == 9
    assert tuple(column_min_max(numbers, ["usual"]).first()) == ("usual", -200, 50000)


@pytest.mark.parametrize(
    "scale, suffix", [(features.min_max_scale, "_scaled"), (features.standardize, "_z")]
)
def test_scaling_maps_constants_to_zero_and_preserves_missing_values(
    numbers, scale, suffix
):
    scaled_rows = collect_rows(scale(numbers, ["constant", "none", "one"]))
    assert {row["constant" + suffix] for row in scaled_rows} == {0.0}
    assert {row["none" + suffix] for row in scaled_rows} == {None}
    assert [row["one" + suffix] for row in scaled_rows] == [0.0] + [None] * 8


def test_min_max_scale_applies_fitted_range_to_new_rows(spark, numbers):
    new_df = create_small_table(spark, [(11.0,)], "three double")
    assert (
        features.min_max_scale(new_df, ["three"], fitted_on=numbers)
        .first()
        .three_scaled
        == 2
    )


def test_one_hot_sorts_numeric_levels_by_value_and_drops_first_level(spark):
    ddl = "kind string, code int"
    train_df = create_small_table(
        spark, [("b", 10), ("B", 2), ("a", 4), (None, 4)], ddl
    )
    vocabulary = OneHotVocabulary.fit(train_df, ["kind", "code"])
    assert list(vocabulary.indicators.values()) == [
        "kind_a",
        "kind_b",
        "code_4",
        "code_10",
    ]

    new_df = create_small_table(
        spark, [("b", 4), ("B", 2), (None, None), ("new", 3)], ddl
    )
    encoded_rows = vocabulary.encode(
        new_df.withColumn("unseen", vocabulary.unseen_count())
    ).collect()
    assert [tuple(row) for row in encoded_rows] == [
        (0, 0, 1, 1, 0),
        (0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0),
        (2, 0, 0, 0, 0),
    ]


def test_one_hot_limits_cardinality_only_when_max_levels_is_set(spark):
    assert len(OneHotVocabulary.fit(spark.range(10_001), ["id"]).indicators) == 10_000
    with pytest.raises(TooLargeError):
        OneHotVocabulary.fit(spark.range(10_001), ["id"], max_levels=10_000)


def test_dropping_and_filling_missing_values(numbers):
    assert columns.drop_missing(numbers, ["usual", "three"]).count() == 3
    assert {
        row.none for row in columns.fill_missing(numbers, {"none": 0.0}).collect()
    } == {0.0}


def test_pricing_strategy_formatting_preserves_unmapped_codes_and_is_idempotent(spark):
    df = create_small_table(
        spark, [(0,), (3,), (4,), (10,), (None,)], "pricing_strategy int"
    )
    formatted_df = columns.format_pricing_strategies(df)
    for result_df in (formatted_df, columns.format_pricing_strategies(formatted_df)):
        assert [row[0] for row in result_df.collect()] == [
            "strat0",
            "3",
            "strat4",
            "10",
            None,
        ]


def test_features_are_selected_by_name_with_label_last(spark):
    reordered_df = spark.range(1).selectExpr(
        "1 AS risk_label", *[f"0 AS {name}" for name in sorted(MODEL_FEATURES)], "id"
    )
    assert columns.select_features(reordered_df, label="risk_label").columns == [
        *MODEL_FEATURES,
        "vd",
    ]
    assert columns.select_features(reordered_df, keys=["id"]).columns == [
        "id",
        *MODEL_FEATURES,
    ]


@pytest.mark.parametrize(
    "job, column", [(publish_profile, "txn_value"), (export_plain, "batch_id")]
)
def test_jobs_raise_on_missing_column(spark, tmp_path, job, column):
    create_transactions_df(spark, [make_transaction("T1")]).drop(column).write.parquet(
        str(tmp_path / "in")
    )
    with pytest.raises(MissingColumnError, match=column):
        job(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_histograms_raise_on_missing_column(numbers):
    with pytest.raises(MissingColumnError, match="amount"):
        histograms(numbers)


def test_rerun_overwrites_profile(spark, small_dir, tmp_path):
    publish_profile(spark, f"{small_dir}/txn_history.parquet", str(tmp_path / "out"))
    single_row_path = write_rows(
        tmp_path / "one.parquet", [make_transaction("T1", amount=3.0)], TRANSACTION_DDL
    )
    report = collect_by_key(
        publish_profile(spark, single_row_path, str(tmp_path / "out")),
        "section",
        "column_name",
        "item",
    )
    assert report["overview", "amount", "rows"]["figure"] == 1
    assert report["summary", "txn_value", "mean"]["figure"] is None
    column_types = {
        row["column_name"]: row["data_type"]
        for row in read_table_rows(tmp_path / "out", "overview")
    }
    assert (column_types["amount"], column_types["transaction_start_time"]) == (
        "double",
        "timestamp",
    )
    assert {
        row["upper_whisker"] for row in read_table_rows(tmp_path / "out", "box_stats")
    } == {3.0, None}


def test_encoded_csv_header_uses_level_names(spark, tmp_path):
    levels = ["A", "Tv", "tv", 'tv, "plus" ']
    rows = [
        make_transaction(f"T{n}", "C", 1.0, product_category=level)
        for n, level in enumerate(levels)
    ]
    source_path = write_rows(tmp_path / "in.parquet", rows, TRANSACTION_DDL)
    for _ in range(2):
        prepare_features(spark, source_path, str(tmp_path / "out"))

    [part_file] = (tmp_path / "out" / "encoded.csv").glob("part-*")
    header, *records = csv.reader(part_file.read_text().splitlines())
    assert header[-3:] == [f"product_category_{level}" for level in levels[1:]]
    assert ["".join(record[-3:]) for record in records] == ["000", "100", "010", "001"]
    assert (
        read_table_rows(tmp_path / "out", "customer_aggregates")[0]["transaction_count"]
        == 4
    )
