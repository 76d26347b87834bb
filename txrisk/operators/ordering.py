"""Exact running totals, quantiles and ranks for tables too large to sort in a single task.

A window over a whole table, or over a heavily skewed group, runs in one task. These operators instead split the
values into range buckets of similar size, sort each bucket independently and offset it by the total of the
preceding buckets. As in Spark's own sort, bucket boundaries are estimated from a sample. They only affect load
balancing: every row is counted, and results are exact.

Every operator reads its input more than once, so pass a stored or materialised table.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_first,
    ceil,
    col,
    count,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    floor,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from txrisk.functions.values import normalize_double
from txrisk.operators.intervals import isolating_cuts, with_intervals
from txrisk.operators.joins import lookup_join
from txrisk.session import get_target_parallelism
from txrisk.sources.storage import materialise

_RANGES_PER_TASK = 8
_MAX_RANGES = 10_000
_SAMPLES_PER_RANGE = 100
_VALUES_PER_FIXED_RANGE = 2**18


def _with_range_buckets(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_range``, a bucket ID that increases with the value. Hot values get their own bucket."""
    if not columns:
        return df
    num_ranges = min(
        _RANGES_PER_TASK * get_target_parallelism(df.sparkSession), _MAX_RANGES
    )
    sample_df = df.sample(
        min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(df.count(), 1)), seed=0
    )
    bounds = sample_df.approxQuantile(
        list(columns),
        [i / num_ranges for i in range(1, num_ranges)],
        1 / (4 * num_ranges),
    )
    return with_intervals(df, dict(zip(columns, map(isolating_cuts, bounds))), "_range")


def running_totals(
    counts: DataFrame,
    value_col: str,
    weight_cols: Sequence[str],
    by: Sequence[str] = (),
    descending: bool = False,
    spacing: float | None = None,
) -> DataFrame:
    """Add ``running_<weight>`` (an inclusive cumulative sum) and ``total_<weight>`` within each group.

    ``counts`` must have one row per group and non-missing value of ``value_col``. Null group keys form their own
    group. If values are known to be at least ``spacing`` apart, fixed-width buckets hold a bounded number of them.
    No sampling is needed in that case, so ``counts`` may be an unmaterialised aggregate.
    """
    sort_order = desc if descending else asc
    range_col = f"{value_col}_range"
    if spacing:
        bucketed = counts.withColumn(
            range_col, floor(col(value_col) / (spacing * _VALUES_PER_FIXED_RANGE))
        )
    else:
        bucketed = _with_range_buckets(counts, [value_col])

    # Prepend an offset row with the total of the preceding buckets to each bucket, to avoid a join.
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(sort_order(range_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        bucketed.groupBy(*by, range_col)
        .agg(*[F.sum(weight).alias(weight) for weight in weight_cols])
        .withColumns(
            {
                f"total_{weight}": F.sum(weight).over(group_window)
                for weight in weight_cols
            }
        )
        .withColumns(
            {weight: F.sum(weight).over(preceding_window) for weight in weight_cols}
        )
    )

    offset_first = (
        desc_nulls_first(value_col) if descending else asc_nulls_first(value_col)
    )
    running_window = (
        Window.partitionBy(*by, range_col)
        .orderBy(offset_first)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_exprs = {
        f"running_{weight}": F.sum(weight).over(running_window)
        for weight in weight_cols
    }
    total_exprs = {
        f"total_{weight}": F.max(f"total_{weight}").over(running_window)
        for weight in weight_cols
    }
    return (
        bucketed.unionByName(offsets, allowMissingColumns=True)
        .withColumns(running_exprs | total_exprs)
        .filter(col(value_col).isNotNull())
        .drop(range_col)
    )


def with_running_sums(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    **weights: Column,
) -> DataFrame:
    """Add the inclusive cumulative sum of each weight within each group. ``order_by`` must have no ties.

    A weight of 1 gives row numbers. Uses Spark's own range partitioning and materialises the result so that a
    retried task sees the same partitions; ``df`` may therefore be an unmaterialised aggregate.
    """
    partitioned = df.withColumns(weights).repartitionByRange(*by, *order_by)
    bucketed = materialise(partitioned.withColumn("_range", spark_partition_id()))

    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = bucketed.groupBy(*by, "_range").agg(
        *[F.sum(name).alias(name) for name in weights]
    )
    offsets = totals.withColumns(
        {name: F.sum(name).over(preceding_window) for name in weights}
        | {"_opens": lit(True)}
    )

    range_window = Window.partitionBy(*by, "_range").orderBy(
        desc_nulls_last("_opens"), *order_by
    )
    sum_exprs = {
        name: F.sum(name).over(range_window.rowsBetween(Window.unboundedPreceding, 0))
        for name in weights
    }
    with_sums = bucketed.unionByName(offsets, allowMissingColumns=True).withColumns(
        sum_exprs
    )
    return with_sums.filter("_opens IS NULL").drop("_range", "_opens")


def quantile(value_col: str, weight_col: str, probability: float) -> Column:
    """Aggregate ``running_totals`` output to an exact quantile, interpolated at position probability * (n - 1)."""
    running_weight = col(f"running_{weight_col}")
    position = (col(f"total_{weight_col}") - 1) * float(probability)
    lower = F.min(when(running_weight > floor(position), col(value_col)))
    upper = F.min(when(running_weight > ceil(position), col(value_col)))
    return lower + (upper - lower) * F.max(position % 1)


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    spacing: float | None = None,
) -> DataFrame:
    """Return one row per group with the named quantiles of a column's non-missing values.

    Spark's ``percentile`` gives the same results, but holds every distinct value in one aggregation buffer.
    """
    values = df.unpivot(
        list(by), normalize_double(column).alias(column), "_column", "value"
    )
    counts = values.filter("value IS NOT NULL").groupBy(*by, "_column", "value").count()
    counts = counts if spacing else materialise(counts)
    cumulative = running_totals(
        counts, "value", ["count"], [*by, "_column"], spacing=spacing
    )
    return cumulative.groupBy(*by).agg(
        *[
            quantile("value", "count", p).alias(name)
            for name, p in probabilities.items()
        ]
    )


def with_average_ranks(
    df: DataFrame,
    ascending: Mapping[str, bool],
    by: Sequence[str] = (),
    low_cardinality_cols: Collection[str] = (),
) -> DataFrame:
    """Add a 1-based ``<column>_rank`` within each non-null group, giving ties their average rank.

    ``ascending`` maps each column to its sort direction. Missing values get a null rank and do not affect others.
    Columns in ``low_cardinality_cols`` have far fewer distinct values than rows and are ranked from counts alone.
    """
    bucketed = _with_range_buckets(
        df, [column for column in ascending if column not in low_cardinality_cols]
    )
    bucketed = bucketed.withColumns(
        {f"{column}_range": normalize_double(column) for column in low_cardinality_cols}
    )
    offsets = materialise(_range_offsets(bucketed, list(ascending), by))

    for column, is_ascending in ascending.items():
        join_keys = [*by, "_range"]
        column_offsets = offsets.filter(col("_column") == column).drop("_column")
        key_counts = column_offsets.withColumnRenamed("_size", "row_count")
        keyed = bucketed.withColumn("_range", normalize_double(f"{column}_range")).drop(
            f"{column}_range"
        )
        joined = lookup_join(keyed, column_offsets, join_keys, "left", key_counts)

        local_rank = (col("_size") + 1) / 2
        if column not in low_cardinality_cols:
            # Single-value buckets need no sorting, so salt them to keep hot values spread across tasks.
            salt = when(~col("_one_value"), 0).otherwise(spark_partition_id())
            joined = joined.withColumn("_spread", salt)
            rank_window = Window.partitionBy(*join_keys, "_spread").orderBy(column)
            average_rank = (
                F.rank().over(rank_window) + count("*").over(rank_window)
            ) / 2
            local_rank = when(col("_one_value"), local_rank).otherwise(average_rank)

        rank = col("_before") + local_rank
        ranked = joined.withColumn(
            f"{column}_rank", rank if is_ascending else col("_total") + 1 - rank
        )
        bucketed = ranked.drop(
            "_range", "_size", "_one_value", "_before", "_total", "_spread"
        )
    return bucketed.select(*df.columns, *[f"{column}_rank" for column in ascending])


def _range_offsets(
    bucketed: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the size, rank offset, total ranked rows and single-value flag per group, column and bucket."""
    column_structs = [
        struct(
            lit(column).alias("_column"),
            normalize_double(f"{column}_range").alias("_range"),
            normalize_double(column).alias("_value"),
        )
        for column in columns
    ]
    bucket_stats = (
        bucketed.select(*by, inline(array(*column_structs)))
        .groupBy(*by, "_column", "_range")
        .agg(
            count("*").alias("_size"),
            count("_value").alias("_ranked"),
            (F.min("_value") == F.max("_value")).alias("_one_value"),
        )
    )
    group_window = Window.partitionBy(*by, "_column")
    return bucket_stats.withColumns(
        {
            "_before": F.sum("_ranked").over(group_window.orderBy("_range"))
            - col("_ranked"),
            "_total": F.sum("_ranked").over(group_window),
        }
    ).drop("_ranked")


def coalesce_for_sketch(df: DataFrame) -> DataFrame:
    """Cap the partition count without a shuffle before computing a sketch.

    One task merges the sketches of all partitions, so their number should scale with the cluster, not the data.
    """
    return df.coalesce(2 * get_target_parallelism(df.sparkSession))
