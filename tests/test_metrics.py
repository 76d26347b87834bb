import math

import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.support import collect_by_key
from txrisk.operators import metrics
from txrisk.sources.tables import create_small_table

DDL = "vd int, probability double"


def test_metrics_match_hand_computed_values(spark):
    pairs = list(
        zip([1, 1, 0, 0, 1, 0, 0, 0], [0.9, 0.8, 0.8, 0.6, 0.5, 0.3, 0.2, 0.1])
    )
    df = create_small_table(spark, [*pairs, (None, 0.4), (1, None), (0, math.nan)], DDL)
    actual = metrics.evaluate(metrics.cumulative_score_counts(df)).first()
    assert (actual.tn, actual.fp, actual.fn, actual.tp) == (3, 2, 1, 2)
    assert (actual.auc, actual.gini, actual.ks, actual.ks_threshold) == pytest.approx(
        (5 / 6, 2 / 3, 0.6, 0.5)
    )
    assert actual.log_loss == pytest.approx(
        -sum(math.log(p if label else 1 - p) for label, p in pairs) / 8
    )


def test_classification_metrics_with_imbalanced_classes(spark):
    counts_df = create_small_table(
        spark,
        [(1, 1.0, 2262), (0, 0.0, 26351), (0, 1.0, 48), (1, 0.0, 37)],
        f"{DDL}, copies int",
    )
    confusion_df = metrics.confusion_counts(
        counts_df.withColumn("copy", explode(sequence(lit(1), "copies")))
    )
    actual = confusion_df.first()
    assert (actual.accuracy, actual.hard_auc) == pytest.approx(
        (0.9970381211234233, 0.9910438977078445), rel=1e-15
    )
    positive_class = collect_by_key(
        metrics.classification_report(confusion_df), "class_name"
    )["1"]
    class_metrics = (
        positive_class["precision_score"],
        positive_class["recall_score"],
        positive_class["f1_score"],
    )
    assert class_metrics == pytest.approx((0.979, 0.984, 0.982), abs=5e-4)


def test_ranking_metrics_are_null_for_single_class(spark):
    actual = metrics.evaluate(
        metrics.cumulative_score_counts(
            create_small_table(spark, [(0, 0.2), (0, 1.0)], DDL)
        )
    ).first()
    assert (actual.auc, actual.ks, actual.ks_threshold, actual.hard_auc) == (None,) * 4
    assert (actual.accuracy, actual.f1_score) == (0.5, 0) and math.isfinite(
        actual.log_loss
    )


def test_ks_ties_are_compared_with_exact_arithmetic(spark):
    labels = [1, 1, 1, 0, 1, 0, 0, 0] + [0, 1] * 6
    df = create_small_table(
        spark, [(label, 1 - rank / 100) for rank, label in enumerate(labels)], DDL
    )
    assert 4 / 10 - 1 / 10 > 3 / 10
    assert (
        metrics.evaluate(metrics.cumulative_score_counts(df)).first().ks_threshold
        == 0.98
    )


def test_large_counts_do_not_overflow(spark):
    n = 10**12
    count_fields = [
        f"{prefix}{label} bigint"
        for prefix in ("", "running_", "total_")
        for label in ("pos", "neg")
    ]
    ddl = ", ".join(["score double", *count_fields])
    score_counts = [
        (0.9, 3 * n, n, 3 * n, n, 4 * n, 4 * n),
        (0.1, n, 3 * n, 4 * n, 4 * n, 4 * n, 4 * n),
    ]
    actual = metrics.evaluate(create_small_table(spark, score_counts, ddl)).first()
    assert (actual.auc, actual.ks, actual.accuracy) == pytest.approx((0.75, 0.5, 0.75))
