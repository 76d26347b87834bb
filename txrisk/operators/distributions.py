"""Distributions of numeric columns: moments, quartiles, histograms and outliers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from txrisk.checks import require_columns
from txrisk.functions.values import equal_width_bucket, normalize_double
from txrisk.operators.ordering import coalesce_for_sketch, quantile, running_totals
from txrisk.schema import MONEY_COLUMNS
from txrisk.sources.storage import materialise
from txrisk.sources.tables import create_small_table

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
HISTOGRAM_BINS = 10


def _unpivot_values(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per non-missing value, with ``id_columns``, ``column_name`` and ``value``."""
    require_columns(df, [*id_columns, *columns])
    numeric_df = df.select(
        *id_columns, *[normalize_double(column).alias(column) for column in columns]
    )
    return numeric_df.unpivot(
        list(id_columns), list(columns), "column_name", "value"
    ).filter("value IS NOT NULL")


def _materialise_column_stats(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Eagerly compute per-column statistics, adding a row of nulls for each column missing from ``stats_df``."""
    stats_by_column = {row["column_name"]: tuple(row) for row in stats_df.collect()}
    nulls = (None,) * (len(stats_df.columns) - 1)
    rows = [stats_by_column.get(column, (column, *nulls)) for column in columns]
    return create_small_table(stats_df.sparkSession, rows, stats_df.schema.toNullable())


def _fences() -> dict[str, Column]:
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    return {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}


def _within_fences() -> Column:
    return col("value").between(col("lower_fence"), col("upper_fence"))


@dataclass(frozen=True)
class Distributions:
    """Exact statistics of numeric columns, derived from value counts computed in a single scan.

    ``counts`` has one row per column and distinct value. ``landmarks`` has one row per column, with its count,
    minimum, maximum, mean, mode frequency, quartiles and IQR fences.
    """

    counts: DataFrame
    landmarks: DataFrame
    columns: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str] = MONEY_COLUMNS
    ) -> "Distributions":
        """Compute the distributions of ``columns`` in ``df``, ignoring null and NaN."""
        grouped = _unpivot_values(df, columns).groupBy("column_name", "value")
        counts_df = materialise(grouped.agg(count("*").alias("row_count")))
        cumulative_df = running_totals(
            counts_df, "value", ["row_count"], ["column_name"]
        )
        stats_df = cumulative_df.groupBy("column_name").agg(
            F.sum("row_count").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            expr("sum(value * row_count) / sum(row_count)").alias("mean_value"),
            F.max("row_count").alias("mode_count"),
            *[
                quantile("value", "row_count", probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
        )
        stats_df = _materialise_column_stats(
            stats_df.withColumns(_fences()), columns
        ).fillna({"value_count": 0})
        return cls(counts_df, stats_df, columns)

    def _with_aggregates(self, *aggregates: Column) -> DataFrame:
        joined_df = self.counts.join(broadcast(self.landmarks), "column_name")
        return self.landmarks.join(
            joined_df.groupBy("column_name").agg(*aggregates), "column_name", "left"
        )

    def summary(self) -> DataFrame:
        """Return summary statistics, using the smallest mode, sample variance, and bias-corrected skew and kurtosis."""
        is_constant = col("min_value") == col("max_value")
        deviation = when(is_constant, 0.0).otherwise(col("value") - col("mean_value"))
        moments_df = self._with_aggregates(
            F.min(when(col("row_count") == col("mode_count"), col("value"))).alias(
                "mode_value"
            ),
            *[
                F.sum(col("row_count") * deviation**power).alias(f"m{power}")
                for power in (2, 3, 4)
            ],
        )

        n = col("value_count").cast("double")
        variance = when(n > 1, col("m2") / (n - 1))
        skewness = n / ((n - 1) * (n - 2)) * try_divide("m3", variance**1.5)
        fourth_moment_term = n * (n + 1) / (n - 1) * try_divide("m4", variance**2)
        kurtosis = (fourth_moment_term - 3 * (n - 1) ** 2) / ((n - 2) * (n - 3))
        return moments_df.select(
            "column_name",
            "value_count",
            "min_value",
            "max_value",
            "mean_value",
            col("q2").alias("median_value"),
            "mode_value",
            sqrt(variance).alias("std_value"),
            variance.alias("variance_value"),
            (col("max_value") - col("min_value")).alias("value_range"),
            (col("q3") - col("q1")).alias("iqr"),
            when(n < 3, None)
            .when(is_constant, 0.0)
            .otherwise(skewness)
            .alias("skewness"),
            when(n < 4, None)
            .when(is_constant, 0.0)
            .otherwise(kurtosis)
            .alias("kurtosis"),
        )

    def box_stats(self) -> DataFrame:
        """Return quartiles, fences, whiskers (the extreme values within the fences) and the outlier count."""
        inlier_value = when(_within_fences(), col("value"))
        stats_df = self._with_aggregates(
            F.min(inlier_value).alias("lower_whisker"),
            F.max(inlier_value).alias("upper_whisker"),
            F.sum(when(~_within_fences(), col("row_count"))).alias("outlier_count"),
        )
        stat_columns = [
            *QUARTILES,
            "lower_fence",
            "upper_fence",
            "lower_whisker",
            "upper_whisker",
            "outlier_count",
        ]
        return stats_df.select("column_name", *stat_columns).fillna(
            {"outlier_count": 0}
        )

    def histograms(self, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
        """Return the same result as the module-level ``histograms``, reusing the precomputed value counts."""
        return _histograms(self.counts, self.landmarks, num_bins)

    def outliers(self, df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Return one row per value in ``df`` strictly outside its column's fences, along with ``id_columns``."""
        values_df = _unpivot_values(df, self.columns, id_columns).join(
            broadcast(self.landmarks), "column_name"
        )
        return values_df.filter(~_within_fences()).select(
            *id_columns,
            "column_name",
            col("value").alias("outlier_value"),
            when(col("value") < col("lower_fence"), "low")
            .otherwise("high")
            .alias("side"),
        )


def column_min_max(df: DataFrame, columns: Sequence[str] = MONEY_COLUMNS) -> DataFrame:
    """Return the minimum and maximum of each column that has at least one non-missing value."""
    grouped = _unpivot_values(df, columns).groupBy("column_name")
    return grouped.agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )


def histograms(
    df: DataFrame,
    columns: Sequence[str] = MONEY_COLUMNS,
    num_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute equal-width bins with their edges, centres and counts, including empty bins.

    The last bin includes the maximum, and a constant column's range is widened by 0.5 on each side.
    """
    values_df = _unpivot_values(df, columns).withColumn("row_count", lit(1))
    return _histograms(
        values_df,
        _materialise_column_stats(column_min_max(df, columns), columns),
        num_bins,
    )


def _histograms(
    counts_df: DataFrame, min_max_df: DataFrame, num_bins: int
) -> DataFrame:
    margin = when(col("min_value") == col("max_value"), 0.5).otherwise(0.0)
    ranges_df = min_max_df.filter("min_value IS NOT NULL").select(
        "column_name",
        (col("min_value") - margin).alias("low"),
        (col("max_value") + margin).alias("high"),
    )
    low = col("low")
    high = col("high")
    bin_no = col("bin_no")
    bin_counts_df = (
        counts_df.join(broadcast(ranges_df), "column_name")
        .groupBy(
            "column_name",
            equal_width_bucket(col("value"), low, high, num_bins).alias("bin_no"),
        )
        .agg(F.sum("row_count").alias("row_count"))
    )
    lower_edge, upper_edge = (
        low + edge_no * (high - low) / num_bins for edge_no in (bin_no, bin_no + 1)
    )
    all_bins_df = ranges_df.withColumn(
        "bin_no", explode(sequence(lit(0), lit(num_bins - 1)))
    )
    return all_bins_df.join(bin_counts_df, ["column_name", "bin_no"], "left").select(
        "column_name",
        "bin_no",
        lower_edge.alias("lower_edge"),
        upper_edge.alias("upper_edge"),
        ((lower_edge + upper_edge) / 2).alias("centre"),
        coalesce("row_count", lit(0)).alias("row_count"),
    )


def approx_box_stats(
    df: DataFrame, columns: Sequence[str] = MONEY_COLUMNS, rank_error: float = 0.0005
) -> DataFrame:
    """Return quartiles within ``rank_error`` of their true rank, their fences and the exact count outside them.

    Takes two scans and does not shuffle the values, regardless of cardinality.
    """
    values_df = _unpivot_values(df, columns)
    estimates = coalesce_for_sketch(df).approxQuantile(
        list(columns), list(QUARTILES.values()), rank_error
    )
    quartiles = [
        (column, *(estimate or [None] * 3))
        for column, estimate in zip(columns, estimates)
    ]
    stats_df = create_small_table(
        df.sparkSession,
        quartiles,
        "column_name string, q1 double, q2 double, q3 double",
    )
    stats_df = stats_df.withColumns(_fences())
    aggregates_df = (
        values_df.join(broadcast(stats_df), "column_name")
        .groupBy("column_name")
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            count_if(~_within_fences()).alias("outlier_count"),
        )
    )
    return (
        stats_df.join(aggregates_df, "column_name", "left")
        .select(
            "column_name",
            "value_count",
            "min_value",
            "max_value",
            *stats_df.columns[1:],
            "outlier_count",
        )
        .fillna({"value_count": 0, "outlier_count": 0})
    )
