"""Point-in-time customer measures, computed from the customer's history before each transaction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, isnotnull, unix_micros, when

from txrisk.operators.customer_totals import (
    customer_totals,
    merge_totals_exprs,
    row_totals,
)
from txrisk.operators.rfms import measure_columns
from txrisk.schema import MEASURES, TIME_COLUMN

# Transactions are sorted within periods of this length to spread high-volume customers across tasks.
_PERIOD_MICROS = 600 * 1_000_000


def with_point_in_time_measures(transactions: DataFrame) -> DataFrame:
    """Add RFMS measures over the customer's strictly earlier transactions, with recency as of the current one.

    All measures are null if there are no earlier transactions, or if the row has no customer ID or timestamp.
    """
    columns = transactions.columns
    is_valid = isnotnull("customer_id") & isnotnull(TIME_COLUMN)
    bucketed = transactions.filter(is_valid).withColumn(
        "_period", expr(f"unix_micros({TIME_COLUMN}) DIV {_PERIOD_MICROS}")
    )

    # Prepend an offset row with the totals of the preceding periods to each period, to avoid a join.
    period_window = (
        Window.partitionBy("customer_id")
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = customer_totals(bucketed, ["_period"]).select(
        "customer_id", "_period", *merge_totals_exprs(window=period_window)
    )
    offsets = offsets.filter("frequency > 0").withColumn(
        "_moment", (col("_period") - 1) * _PERIOD_MICROS
    )
    increments = bucketed.withColumns(
        row_totals() | {"_moment": unix_micros(TIME_COLUMN)}
    )

    time_window = Window.partitionBy("customer_id", "_period").orderBy("_moment")
    prior_exprs = merge_totals_exprs(
        window=time_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    totals = (
        increments.unionByName(offsets, allowMissingColumns=True)
        .select(*columns, *prior_exprs)
        .filter(isnotnull(TIME_COLUMN))
    )
    measures = [
        when(col("frequency") > 0, value).alias(name)
        for name, value in zip(MEASURES, measure_columns(TIME_COLUMN))
    ]
    return totals.select(*columns, *measures).unionByName(
        transactions.filter(~is_valid), allowMissingColumns=True
    )
