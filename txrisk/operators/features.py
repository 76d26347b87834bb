"""Engineered features: calendar parts, customer aggregates and scaled measures."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_pop, try_divide, when

from txrisk.checks import require_columns
from txrisk.functions.times import calendar_parts
from txrisk.functions.values import normalize_double
from txrisk.operators.customer_totals import (
    amount_stddev,
    customer_totals,
    total_amount,
)
from txrisk.operators.joins import lookup_join, join_group_aggregates
from txrisk.schema import MONEY_COLUMNS, TIME_COLUMN
from txrisk.sources.storage import materialise

CALENDAR_FEATURES = (
    "transaction_hour",
    "transaction_day",
    "transaction_month",
    "transaction_year",
)
AGGREGATE_FEATURES = (
    "total_transaction_amount",
    "average_transaction_amount",
    "transaction_count",
    "std_transaction_amount",
)


def with_calendar_features(transactions_df: DataFrame) -> DataFrame:
    """Add the UTC hour, day of month, month and year of each transaction."""
    require_columns(transactions_df, [TIME_COLUMN])
    return transactions_df.withColumns(
        {
            f"transaction_{unit}": part
            for unit, part in calendar_parts(TIME_COLUMN).items()
        }
    )


def customer_aggregates(transactions_df: DataFrame) -> DataFrame:
    """Compute the total, average, count and sample standard deviation of transaction amounts per customer."""
    totals_df = customer_totals(transactions_df).filter("customer_id IS NOT NULL")
    return totals_df.select(
        "customer_id",
        total_amount().alias("total_transaction_amount"),
        try_divide(total_amount(), "amount_count").alias("average_transaction_amount"),
        col("frequency").alias("transaction_count"),
        amount_stddev().alias("std_transaction_amount"),
    )


def with_customer_aggregates(transactions_df: DataFrame) -> DataFrame:
    """Join customer aggregates onto each transaction, dropping transactions with a null ``customer_id``."""
    aggregates_df = materialise(customer_aggregates(transactions_df))
    key_counts_df = aggregates_df.withColumnRenamed("transaction_count", "row_count")
    valid_df = transactions_df.filter("customer_id IS NOT NULL")
    return lookup_join(
        valid_df, aggregates_df, ["customer_id"], key_counts=key_counts_df
    )


def min_max_scale(
    rows: DataFrame,
    columns: Sequence[str] = MONEY_COLUMNS,
    fitted_on: DataFrame | None = None,
) -> DataFrame:
    """Add ``<column>_scaled``, which maps the column's range in ``fitted_on`` (``rows`` by default) to [0, 1]."""
    return _rescale(
        rows,
        columns,
        fitted_on,
        "_scaled",
        F.min,
        lambda value: F.max(value) - F.min(value),
    )


def standardize(
    rows: DataFrame,
    columns: Sequence[str] = MONEY_COLUMNS,
    fitted_on: DataFrame | None = None,
) -> DataFrame:
    """Add ``<column>_z``, the z-score based on the mean and population standard deviation of ``fitted_on``."""
    return _rescale(rows, columns, fitted_on, "_z", avg, stddev_pop)


def _rescale(
    rows: DataFrame,
    columns: Sequence[str],
    fitted_on: DataFrame | None,
    suffix: str,
    offset_fn: Callable[[Column], Column],
    scale_fn: Callable[[Column], Column],
) -> DataFrame:
    """Add (value - offset) / scale for each column. Missing values stay null, and a constant column maps to 0."""
    require_columns(rows, columns)
    aggregates, scaled_columns = {}, {}
    for column in columns:
        value = normalize_double(column)
        offset_col = f"_{column}_origin"
        scale_col = f"_{column}_unit"
        aggregates[offset_col] = offset_fn(value)
        aggregates[scale_col] = when(F.max(value) > F.min(value), scale_fn(value))
        scaled_columns[column + suffix] = when(
            col(scale_col) > 0, (value - col(offset_col)) / col(scale_col)
        ).when(value.isNotNull(), 0.0)
    fit_df = rows if fitted_on is None else fitted_on
    stats_df = fit_df.agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return (
        join_group_aggregates(rows, stats_df)
        .withColumns(scaled_columns)
        .drop(*aggregates)
    )
