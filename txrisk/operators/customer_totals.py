"""Per-customer totals: the single transaction aggregation from which all customer metrics are derived.

A totals row holds ``last_time`` and a set of sums. Amounts and their squares are summed as fixed-point decimals,
with amounts in units of 1/10,000. Totals are therefore exact regardless of row order, and can be merged or
retracted by addition. Any residual too small or too large for fixed point is summed separately as a double.

Spark partially aggregates totals before the shuffle, so even a heavily skewed customer shuffles one row per task.
Rows with a null customer ID also form a group, because they count towards the table's latest timestamp.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    rint,
    sqrt,
    when,
)

from txrisk.checks import require_columns
from txrisk.functions.values import normalize_double
from txrisk.schema import TIME_COLUMN

# Number of decimal places to which monetary value and stability are rounded.
DECIMALS = 6

SUM_COLUMNS = (
    "frequency",
    "amount_count",
    "units",
    "squared_units",
    "rest",
    "squared_rest",
)

_FIXED_POINT_SCALE = 10_000
_MAX_EXACT_DOUBLE_INT = 2.0**53


def row_totals(count_column: str = "*") -> dict[str, Column]:
    """Return expressions for a single transaction's contribution to each total."""
    amount = coalesce(normalize_double("amount"), lit(0.0))
    units = when(
        F.abs(amount * _FIXED_POINT_SCALE) < _MAX_EXACT_DOUBLE_INT,
        rint(amount * _FIXED_POINT_SCALE),
    ).otherwise(0.0)
    decimal_units = units.cast("bigint").cast("decimal(16, 0)")
    residual = amount - units / _FIXED_POINT_SCALE
    return {
        "last_time": col(TIME_COLUMN),
        "frequency": (
            lit(True) if count_column == "*" else isnotnull(count_column)
        ).cast("bigint"),
        "amount_count": isnotnull(normalize_double("amount")).cast("bigint"),
        "units": decimal_units,
        "squared_units": decimal_units * decimal_units,
        "rest": residual,
        "squared_rest": residual * (amount + units / _FIXED_POINT_SCALE),
    }


def merge_totals_exprs(
    partials: dict[str, Column] | None = None, window: WindowSpec | None = None
) -> list[Column]:
    """Build aggregates, or window functions over ``window``, that merge totals rows or the given ``partials``."""
    partials = partials or {name: col(name) for name in ("last_time", *SUM_COLUMNS)}
    totals = {
        name: F.sum(expr) if name in SUM_COLUMNS else F.max(expr)
        for name, expr in partials.items()
    }
    if window is not None:
        totals = {name: total.over(window) for name, total in totals.items()}
    totals["units"] = totals["units"].cast("decimal(38, 0)")
    return [total.alias(name) for name, total in totals.items()]


def customer_totals(
    transactions_df: DataFrame, group_by: Sequence[str] = (), count_column: str = "*"
) -> DataFrame:
    """Aggregate batch or streaming transactions into totals per group and customer.

    ``frequency`` counts the non-null values of ``count_column``.
    """
    require_columns(transactions_df, [*group_by, "customer_id", "amount", TIME_COLUMN])
    return transactions_df.groupBy(*group_by, "customer_id").agg(
        *merge_totals_exprs(row_totals(count_column))
    )


def cumulative_totals(totals_df: DataFrame, order_by: str) -> DataFrame:
    """Compute running totals per customer, ordered by the ``order_by`` column (for example, a month number)."""
    running_window = (
        Window.partitionBy("customer_id")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return totals_df.select(
        "customer_id", order_by, *merge_totals_exprs(window=running_window)
    )


def merge_totals(*totals_dfs: DataFrame) -> DataFrame:
    """Merge several totals DataFrames into one row per customer."""
    return (
        reduce(DataFrame.unionByName, totals_dfs)
        .groupBy("customer_id")
        .agg(*merge_totals_exprs())
    )


def negate_totals(totals_df: DataFrame) -> DataFrame:
    """Negate the sums so that merging retracts them. ``last_time`` is set to null, as a maximum can't be retracted."""
    return totals_df.withColumns(
        {"last_time": lit(None).cast("timestamp")}
        | {name: -col(name) for name in SUM_COLUMNS}
    )


def total_amount() -> Column:
    """Return the signed sum of amounts from a totals row, or 0 if there are no amounts."""
    return F.round(
        col("units").cast("double") / _FIXED_POINT_SCALE + col("rest"), DECIMALS
    )


def amount_stddev() -> Column:
    """Return the sample standard deviation of amounts from a totals row, or 0 for fewer than two amounts.

    The sum of squares is centred on the integer part of the mean, in decimal arithmetic, to avoid catastrophic
    cancellation and overflow.
    """
    count = col("amount_count")
    units = col("units")
    residual = col("rest")
    mean = call_function("div", units, count)
    remainder = units % count
    centred_sum_sq = (col("squared_units") - mean * (units + remainder)).cast(
        "double"
    ) - F.pow(remainder, 2) / count
    residual_term = (
        col("squared_rest")
        - residual * (2 * units.cast("double") / _FIXED_POINT_SCALE + residual) / count
    )
    stddev = sqrt(
        greatest(centred_sum_sq / _FIXED_POINT_SCALE**2 + residual_term, lit(0.0))
        / (count - 1)
    )
    return when(count > 1, F.round(stddev, DECIMALS)).otherwise(0.0)
