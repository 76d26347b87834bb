"""Helpers for null handling, literals and recoding categorical values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, floor, least, lit, try_divide, when

# Maps the common pricing strategy codes to the category names used in bin rules.
PRICING_STRATEGY_NAMES = {"0": "strat0", "1": "strat1", "2": "strat2", "4": "strat4"}


def quote_identifier(name: str) -> str:
    """Quote a column name for Spark SQL, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def normalize_double(name: str) -> Column:
    """Cast a numeric column to double, normalizing NaN to null and -0.0 to 0.0."""
    return expr(f"nanvl(CAST({quote_identifier(name)} AS DOUBLE), NULL) + 0D")


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles in a single JVM call, regardless of length."""
    return expr(
        f"CAST(array({', '.join(f'{float(value)!r}D' for value in values)}) AS ARRAY<DOUBLE>)"
    )


def recode_values(column: Column, mapping: dict[str, str]) -> Column:
    """Cast a column to string and apply ``mapping``; unmapped values and nulls pass through."""
    text = column.cast("string")
    return coalesce(
        *[when(text == value, replacement) for value, replacement in mapping.items()],
        text,
    )


def equal_width_bucket(
    value: Column, low: Column, high: Column, num_buckets: int
) -> Column:
    """Return the zero-based bucket of ``value``, with ``high`` in the last bucket; 0 if the range has zero width."""
    bucket = least(
        floor(num_buckets * (value - low) / (high - low)), lit(num_buckets - 1)
    )
    return when(high > low, bucket).otherwise(0).cast("int")


def ratio_or_zero(dividend: Column, divisor: Column) -> Column:
    """Divide two columns, returning 0 if the divisor is 0 or either value is null."""
    return coalesce(try_divide(dividend, divisor), lit(0.0))
