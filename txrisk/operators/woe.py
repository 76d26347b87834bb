"""Weight of evidence (WoE) and information value (IV), following Siddiqi, *Credit Risk Scorecards* (2006).

Let p and q be a bin's shares of the label 0 and label 1 rows. Its WoE is ln(p / q), so lower-risk bins are
positive, and a feature's IV is the sum of (p - q) * WoE. All operators here take aggregated count tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lag,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    when,
)

from txrisk.checks import collect_with_limit
from txrisk.operators.bin_rules import WoeValues

# Replaces zero counts before totals are computed, so that every WoE is finite.
ZERO_COUNT_REPLACEMENT = 0.9

# Information values are compared at this precision, so that floating-point noise does not break ties.
IV_DECIMALS = 9

# Conventional grades of predictive power, each with its exclusive upper bound on IV.
IV_GRADES = (("not useful", 0.02), ("weak", 0.1), ("medium", 0.3), ("strong", 0.5))
TOP_IV_GRADE = "very strong"

MAX_BINS = 1_000_000


def _smoothed_counts(zero_count: float) -> tuple[Column, Column]:
    counts = (col("row_count") - col("event_count"), col("event_count"))
    return tuple(when(count == 0, zero_count).otherwise(count) for count in counts)


def woe_table(
    bins_df: DataFrame,
    by: Sequence[str] = (),
    positive: int = 0,
    zero_count: float = ZERO_COUNT_REPLACEMENT,
) -> DataFrame:
    """Return each bin's unsmoothed label counts, ``woe`` and ``bin_iv``, and its feature's ``total_iv``.

    WoE is positive where the label ``positive`` is over-represented.
    """
    feature_window = Window.partitionBy(*by, "feature")
    p, q = (
        count / F.sum(count).over(feature_window)
        for count in _smoothed_counts(zero_count)
    )
    shares_df = bins_df.withColumns({"p": q, "q": p} if positive else {"p": p, "q": q})
    return shares_df.select(
        *bins_df.drop("row_count", "event_count").columns,
        expr("row_count - event_count AS count_0"),
        expr("event_count AS count_1"),
        expr("ln(p / q) AS woe"),
        expr("(p - q) * ln(p / q) AS bin_iv"),
    ).withColumn("total_iv", F.sum("bin_iv").over(feature_window))


def woe_values(woe_df: DataFrame) -> WoeValues:
    """Collect a WoE table into the ``{feature: {bin_no: woe}}`` mapping that ``with_woe`` expects."""
    woe_values = {}
    for feature, bin_no, woe in collect_with_limit(
        woe_df.select("feature", "bin_no", "woe"), MAX_BINS, "bins"
    ):
        woe_values.setdefault(feature, {})[bin_no] = woe
    return woe_values


def info_value(zero_count: float = ZERO_COUNT_REPLACEMENT) -> Column:
    """Return an aggregate expression for a feature's IV, treating each count row as a bin.

    Because p and q both sum to 1, the totals cancel out of the logarithm. That leaves plain sums, so a feature
    with billions of distinct values needs neither a window nor a second pass.
    """
    good_count, bad_count = _smoothed_counts(zero_count)
    log_odds = log(good_count / bad_count)
    divergence = F.sum(good_count * log_odds) / F.sum(good_count) - F.sum(
        bad_count * log_odds
    ) / F.sum(bad_count)
    return when(F.count("*") > 1, greatest(divergence, lit(0.0))).otherwise(0.0)


def information_values(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each feature's ``bin_count`` and ``info_value`` from per-value or per-bin counts."""
    return counts_df.groupBy(*by, "feature").agg(
        F.count("*").alias("bin_count"), info_value().alias("info_value")
    )


def rank_and_grade_by_iv(iv_df: DataFrame) -> DataFrame:
    """Rank features by descending IV, breaking ties by name, and grade their predictive power."""
    entry = struct(
        (-F.round("info_value", IV_DECIMALS)).alias("weakness"), "feature", "info_value"
    )
    sorted_df = iv_df.agg(sort_array(collect_list(entry)).alias("features"))
    grades = [
        when(col("entry.info_value") < upper_bound, grade)
        for grade, upper_bound in IV_GRADES
    ]
    return sorted_df.select(posexplode("features").alias("position", "entry")).select(
        "entry.feature",
        "entry.info_value",
        (col("position") + 1).alias("iv_rank"),
        coalesce(*grades, lit(TOP_IV_GRADE)).alias("strength"),
    )


def bin_report(bins_df: DataFrame) -> DataFrame:
    """Return each bin's row share and default rate, and its feature's ``trend`` excluding special bins."""
    window = Window.partitionBy("feature")
    rates_df = bins_df.withColumn("default_rate", col("event_count") / col("row_count"))
    regular_rate = when(col("bin_no") >= 0, col("default_rate"))
    diffs_df = rates_df.withColumn(
        "step", regular_rate - lag(regular_rate).over(window.orderBy("bin_no"))
    )
    rises = F.max("step").over(window) > 0
    falls = F.min("step").over(window) < 0
    trend = (
        when(rises & falls, "mixed")
        .when(rises, "increasing")
        .when(falls, "decreasing")
        .otherwise("flat")
    )
    return diffs_df.select(
        "feature",
        "bin_no",
        "row_count",
        (col("row_count") / F.sum("row_count").over(window)).alias("row_share"),
        "default_rate",
        trend.alias("trend"),
    )
