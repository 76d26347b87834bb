"""Monetary sums that are independent of row order."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint


def money_sum(amount: Column, window: WindowSpec | None = None) -> Column:
    """Sum amounts as an aggregate or over ``window``; return 0 if there are none.

    The rounding error in a plain sum of doubles depends on partitioning, which can break a tie between
    customers and flip a label. Whole cents sum exactly in a double (up to 9e13 currency units), at a
    fraction of the cost of decimals. Sub-cent remainders are summed separately to preserve precision.
    """
    cents = rint(amount * 100)
    cents_sum = F.sum(cents)
    remainder_sum = F.sum(amount - cents / 100)
    if window is not None:
        cents_sum = cents_sum.over(window)
        remainder_sum = remainder_sum.over(window)
    return coalesce(cents_sum / 100 + remainder_sum, lit(0.0))
