"""Queries that evaluate external model scores by model and split. Rows without a label or score are skipped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import metrics
from txrisk.sources.tables import read_table

_GROUP_KEYS = ("model_name", "split_name")


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_scores")


def _evaluate_scores(
    scores_df: DataFrame, group_keys: Sequence[str], *metric_names: str
) -> DataFrame:
    return metrics.evaluate(
        metrics.cumulative_score_counts(scores_df, group_keys), group_keys
    ).select(*group_keys, *metric_names)


def ks_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full KS and ROC curves: counts, TPR, FPR and their gap at each distinct probability."""
    return metrics.roc_curve(
        metrics.cumulative_score_counts(_read_scores(spark, data_dir), _GROUP_KEYS),
        _GROUP_KEYS,
    )


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KS curve by score decile, with the true and false positive rates at each cut-off."""
    return metrics.score_bands(
        metrics.cumulative_score_counts(_read_scores(spark, data_dir), _GROUP_KEYS),
        _GROUP_KEYS,
    )


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov (KS) statistic and the highest threshold at which it occurs."""
    return _evaluate_scores(
        _read_scores(spark, data_dir), _GROUP_KEYS, "row_count", "ks", "ks_threshold"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and the Gini coefficient."""
    return _evaluate_scores(
        _read_scores(spark, data_dir),
        _GROUP_KEYS,
        "positives",
        "negatives",
        "auc",
        "gini",
    )


def approx_auc_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate AUC and KS to within 0.004 in a single scan that shuffles only sketches."""
    return metrics.approx_ranking_metrics(_read_scores(spark, data_dir), _GROUP_KEYS)


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test metrics by product category, including the null category."""
    test_df = _read_scores(spark, data_dir).filter("split_name = 'test'")
    group_keys = ("model_name", "product_category")
    return _evaluate_scores(
        test_df,
        group_keys,
        "row_count",
        "positives",
        "accuracy",
        "f1_score",
        "auc",
        "ks",
    )


def accuracy_and_hard_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and the AUC of the 0/1 predictions, which equals balanced accuracy."""
    return metrics.confusion_counts(_read_scores(spark, data_dir), _GROUP_KEYS).select(
        *_GROUP_KEYS, "row_count", "accuracy", "hard_auc"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per class, with macro and weighted averages."""
    return metrics.classification_report(
        metrics.confusion_counts(_read_scores(spark, data_dir), _GROUP_KEYS),
        _GROUP_KEYS,
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by true and predicted label, including combinations with a zero count."""
    return metrics.confusion_matrix(
        metrics.confusion_counts(_read_scores(spark, data_dir), _GROUP_KEYS),
        _GROUP_KEYS,
    )
