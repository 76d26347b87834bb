from pyspark.sql.functions import udf

from txrisk.operators.metrics import cumulative_score_counts


def test_evaluation_scores_each_row_once_and_skips_incomplete_rows(spark):
    call_count = spark.sparkContext.accumulator(0)

    @udf("double")
    def predict_probability(row_id):
        call_count.add(1)
        return [None, float("nan"), 0.2, 0.2, 0.5, 0.9][row_id]

    labelled_df = spark.range(6, numPartitions=1).selectExpr(
        "id", "array(1, 0, 0, NULL, NULL, 1)[id] AS vd"
    )
    score_counts_df = cumulative_score_counts(
        labelled_df.withColumn("probability", predict_probability("id"))
    )
    assert sorted(
        score_counts_df.select("score", "pos", "neg", "total_pos").collect()
    ) == [(0.2, 0, 1, 1), (0.9, 1, 0, 1)]
    assert call_count.value == 6
