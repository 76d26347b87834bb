"""Evaluation of scored rows: confusion counts and what follows from them, ROC and KS.

Every operator takes a table with a 0/1 ``vd`` and a ``probability``, skips rows that lack either, and gives
figures per group of ``by``, in which null is a group like any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    stack,
    try_divide,
)

from txrisk.checks import require_columns
from txrisk.functions.logistic import DECISION_THRESHOLD
from txrisk.functions.values import (
    normalize_double,
    double_array_literal,
    ratio_or_zero,
)
from txrisk.operators.ordering import coalesce_for_sketch, running_totals
from txrisk.schema import LABEL
from txrisk.sources.storage import materialise

# Probabilities are kept this far from 0 and 1 in the log loss, so that one sure mistake isn't infinite.
_LOG_LOSS_EPSILON = 2.0**-52

_COMPLETE_ROW_FILTER = "score IS NOT NULL AND pos IS NOT NULL"


def _select_scores(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    require_columns(rows, [*by, LABEL, "probability"])
    label = col(LABEL).cast("int")
    return rows.select(
        *by,
        normalize_double("probability").alias("score"),
        label.alias("pos"),
        (1 - label).alias("neg"),
    )


def _select_complete_scores(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    return _select_scores(rows, by).filter(_COMPLETE_ROW_FILTER)


def _confusion_count_exprs() -> list[Column]:
    cells = {
        "tp": ("pos", ">"),
        "fp": ("neg", ">"),
        "tn": ("neg", "<="),
        "fn": ("pos", "<="),
    }
    return [
        expr(f"sum(if(score {side} {DECISION_THRESHOLD}D, {count}, 0)) AS {name}")
        for name, (count, side) in cells.items()
    ]


def _with_threshold_metrics(confusion: DataFrame) -> DataFrame:
    return confusion.selectExpr(
        "*",
        "tp + fp + tn + fn AS row_count",
        "tp + fn AS positives",
        "tn + fp AS negatives",
        "try_divide(tp + tn, tp + fp + tn + fn) AS accuracy",
        "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2 AS hard_auc",
        "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D) AS f1_score",
    )


def confusion_counts(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``tp``, ``fp``, ``tn`` and ``fn``, their totals, ``accuracy``, class 1's ``f1_score`` and ``hard_auc``.

    ``hard_auc`` is the AUC of the 0/1 predictions, which is balanced accuracy; null for a single label.
    """
    return _with_threshold_metrics(
        _select_complete_scores(rows, by).groupBy(*by).agg(*_confusion_count_exprs())
    )


def confusion_matrix(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """From confusion counts: four rows per group, one per true label and prediction, empty cells included."""
    cells = f"stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS ({LABEL}, prediction, row_count)"
    return confusion.select(*by, expr(cells))


def classification_report(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """From confusion counts: precision, recall, F1 and support per class, and their plain and weighted means."""
    tp, fp, tn, fn = map(col, ("tp", "fp", "tn", "fn"))

    def figures(right: Column, false_alarms: Column, missed: Column) -> list[Column]:
        predicted = right + false_alarms
        support = right + missed
        pairs = ((right, predicted), (right, support), (2 * right, predicted + support))
        return [ratio_or_zero(*pair) for pair in pairs]

    good = figures(tn, fn, fp)
    bad = figures(tp, fp, fn)
    negatives, positives, everyone = map(col, ("negatives", "positives", "row_count"))
    lines = {
        "0": [*good, negatives],
        "1": [*bad, positives],
        "macro": [*[(g + b) / 2 for g, b in zip(good, bad)], everyone],
        "weighted": [
            *[(g * negatives + b * positives) / everyone for g, b in zip(good, bad)],
            everyone,
        ],
    }
    stacked = stack(
        lit(len(lines)),
        *[cell for name, line in lines.items() for cell in (lit(name), *line)],
    )
    return confusion.select(
        *by,
        stacked.alias(
            "class_name", "precision_score", "recall_score", "f1_score", "support"
        ),
    )


def cumulative_score_counts(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per group and distinct ``score``: each label's count, running count from the top, and total."""
    counts = (
        _select_scores(rows, by)
        .groupBy(*by, "score")
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    )

    # Filtering before the counts are stored would have a model score every row a second time.
    return running_totals(
        materialise(counts).filter(_COMPLETE_ROW_FILTER),
        "score",
        ["pos", "neg"],
        by,
        descending=True,
    )


def roc_curve(steps: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """From ``score_steps``: the counts and rates at or above every threshold, and the KS ``gap``."""
    rates = steps.select(
        *by,
        col("score").alias("threshold"),
        col("running_pos").alias("tp"),
        col("running_neg").alias("fp"),
        try_divide("running_pos", "total_pos").alias("tpr"),
        try_divide("running_neg", "total_neg").alias("fpr"),
    )
    return rates.withColumn("gap", expr("abs(tpr - fpr)"))


def score_bands(steps: DataFrame, by: Sequence[str] = (), bands: int = 10) -> DataFrame:
    """From ``score_steps``: the KS curve by share of the population, in equal bands from the riskiest rows.

    Tied rows stay together, in the band where the first of them falls, so a band can be absent. ``tpr`` and
    ``fpr`` are the shares of bad and good rows that a cut-off at ``lowest_score`` would turn down.
    """
    band_no = expr(
        f"int((running_pos + running_neg - pos - neg) * {bands} div (total_pos + total_neg))"
    )
    return steps.groupBy(*by, band_no.alias("band_no")).agg(
        F.min("score").alias("lowest_score"),
        expr("sum(pos + neg) AS row_count"),
        expr("sum(pos) / sum(pos + neg) AS default_rate"),
        F.max(try_divide("running_pos", "total_pos")).alias("tpr"),
        F.max(try_divide("running_neg", "total_neg")).alias("fpr"),
    )


def calibration_bands(
    rows: DataFrame, by: Sequence[str] = (), bands: int = 10
) -> DataFrame:
    """Predicted against observed defaults in equally wide bands of probability; a band without rows is absent.

    ``z_score`` is the surplus of defaults over those predicted, in standard deviations of a model that is right;
    null where every probability is 0 or 1. Scores of one sign in all bands point to a drifted intercept.
    """
    if bands < 1:
        raise ValueError("There must be at least one band")
    band_no = expr(f"int(least(floor(score * {bands}), {bands - 1})) AS band_no")
    banded = _select_complete_scores(rows, by).groupBy(*by, band_no)
    return banded.agg(
        F.count("*").alias("row_count"),
        F.sum("pos").alias("default_count"),
        avg("score").alias("predicted_rate"),
        avg("pos").alias("default_rate"),
        expr("try_divide(sum(pos - score), sqrt(sum(score * (1 - score)))) AS z_score"),
    )


def _ranking_metric_exprs() -> list[Column]:
    """Aggregates over score steps. Products of counts outgrow 64 bits, so they are doubles or decimals."""
    pairs = "CAST(max(total_pos) AS DOUBLE) * max(total_neg)"
    gap = (
        "abs(CAST(running_pos AS DECIMAL(18, 0)) * CAST(total_neg AS DECIMAL(18, 0))"
        " - CAST(running_neg AS DECIMAL(18, 0)) * CAST(total_pos AS DECIMAL(18, 0)))"
    )
    widest = f"max(named_struct('gap', {gap}, 'score', score))"
    return [
        expr(f"try_divide(sum(neg * (running_pos - pos / 2)), {pairs}) AS auc"),
        expr(f"try_divide(CAST({widest}.gap AS DOUBLE), {pairs}) AS ks"),
        expr(f"if({pairs} > 0, {widest}.score, NULL) AS ks_threshold"),
    ]


def evaluate(steps: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """From ``score_steps``: all of ``confusion_counts``, ``log_loss``, and the exact ranking figures.

    These are ``auc`` (ties count half), ``gini``, ``ks`` and the highest ``ks_threshold`` that attains it;
    they are null for a group with a single label. Figures that are not selected cost nothing.
    """
    chance = (
        f"least(greatest(score, {_LOG_LOSS_EPSILON!r}D), {1 - _LOG_LOSS_EPSILON!r}D)"
    )
    log_loss = expr(
        f"-sum(pos * ln({chance}) + neg * ln(1 - {chance})) / sum(pos + neg) AS log_loss"
    )
    figures = steps.groupBy(*by).agg(
        *_confusion_count_exprs(), *_ranking_metric_exprs(), log_loss
    )
    return _with_threshold_metrics(figures).withColumn("gini", 2 * col("auc") - 1)


def approx_ranking_metrics(
    rows: DataFrame, by: Sequence[str] = (), max_error: float = 0.004
) -> DataFrame:
    """Exact ``positives`` and ``negatives``, and ``auc`` and ``ks`` within ``max_error``, in one scan.

    Each label's scores are replaced by evenly spaced quantiles from a sketch, and only sketches are
    shuffled. Spacing and sketch each move a label's distribution function by a quarter of ``max_error`` at
    most, however the scores cluster; AUC and KS move by no more than the sum over both labels.
    """
    points = round(2 / max_error)
    shares = double_array_literal((point + 0.5) / points for point in range(points))
    labels = coalesce_for_sketch(_select_complete_scores(rows, by)).groupBy(
        *by, "pos", "neg"
    )
    sketches = labels.agg(
        F.count("*").alias("row_count"),
        percentile_approx("score", shares, round(4 / max_error)).alias("scores"),
    )
    counts = (
        sketches.withColumn("score", explode("scores"))
        .groupBy(*by, "score")
        .agg(
            F.max(col("pos") * col("row_count")).alias("positives"),
            F.max(col("neg") * col("row_count")).alias("negatives"),
            F.sum("pos").alias("pos"),
            F.sum("neg").alias("neg"),
        )
    )
    group = Window.partitionBy(*by)
    steps = counts.withColumns(
        {
            f"running_{side}": F.sum(side).over(group.orderBy(desc("score")))
            for side in ("pos", "neg")
        }
        | {f"total_{side}": F.sum(side).over(group) for side in ("pos", "neg")}
    )
    totals = [F.max(side).alias(side) for side in ("positives", "negatives")]
    return (
        steps.groupBy(*by).agg(*totals, *_ranking_metric_exprs()).drop("ks_threshold")
    )
