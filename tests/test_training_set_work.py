from unittest.mock import patch

from tests.support import assert_same_rows
from txrisk.operators import label_counts
from txrisk.schema import CATEGORICALS, TRANSACTION_NUMBERS
from txrisk.sources.csv_files import write_csv


def test_categoricals_are_aggregated_before_unpivot_without_changing_counts(spark):
    categorical_exprs = [
        f"nullif(string(id % {2 + index % 2}), '1') AS {name}"
        for index, name in enumerate(CATEGORICALS)
    ]
    numeric_exprs = [
        f"id % 7 * 1D AS {name}" for name in (*TRANSACTION_NUMBERS, "recency")
    ]
    df = spark.range(600, numPartitions=2).selectExpr(
        *categorical_exprs, *numeric_exprs, "int(id % 5 = 0) AS vd"
    )
    with patch.object(
        label_counts, "weighted_value_counts", wraps=label_counts.weighted_value_counts
    ) as weighted_counts_spy:
        counts_df = label_counts.transaction_value_counts(df, "vd", ["recency"])
    assert_same_rows(
        counts_df,
        label_counts.value_counts(
            df, "vd", [*TRANSACTION_NUMBERS, "recency"], CATEGORICALS
        ),
    )
    assert [
        call.args[0].count()
        for call in weighted_counts_spy.call_args_list
        if call.kwargs.get("categorical")
    ] == [6]


def test_preformatting_frequent_values_writes_identical_csv(spark, tmp_path):
    values_sql = "array(1D / 3, -2e-9D, 0D, double('-0.0'), 7D, double('NaN'), NULL)"
    df = spark.range(7, numPartitions=1).selectExpr(
        f"{values_sql}[id] AS weight", "0D AS zero", "id"
    )
    baseline_df = write_csv(df, str(tmp_path / "plain"))
    preformatted_df = write_csv(
        df,
        str(tmp_path / "known"),
        frequent={"weight": [1 / 3, -2e-9, 1 / 3, 0.0], "zero": [0.0]},
    )
    baseline_csv, preformatted_csv = (
        [path.read_text() for path in (tmp_path / name).glob("*.csv")]
        for name in ("plain", "known")
    )
    assert (
        baseline_csv == preformatted_csv
        and "0.3333333333333333" in baseline_csv[0]
        and preformatted_df.schema == baseline_df.schema
    )
