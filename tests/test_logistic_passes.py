import pytest

from txrisk.operators.lasso import fit_lasso


def test_fit_evaluates_input_once_across_iterations(spark):
    df = spark.range(1000, numPartitions=2)
    train_df = df.selectExpr(
        "array(id % 2 * 1D) AS features", "int(id % 8 < 3) AS label"
    )
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    weights = fit_lasso(train_df.mapInArrow(count_rows, train_df.schema), 1, 1e-9)
    assert row_counter.value == 1000
    assert weights == pytest.approx([0, -1.0986], abs=1e-3)
