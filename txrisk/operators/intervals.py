"""Bucketing of numeric values by sorted cut points, using binary search and no shuffle."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from txrisk.functions.values import normalize_double


def with_intervals(
    df: DataFrame, cuts: Mapping[str, Sequence[float]], suffix: str
) -> DataFrame:
    """Add the interval index ``<column><suffix>``: the number of the column's ascending cuts at or below its value.

    The index is null for null and NaN values.
    """
    columns_with_cuts = [column for column in cuts if cuts[column]]
    input_cols = [f"_searched_{index}" for index in range(len(columns_with_cuts))]
    output_cols = [f"_found_{index}" for index in range(len(columns_with_cuts))]
    if columns_with_cuts:
        splits = [
            [-math.inf, *map(float, cuts[column]), math.inf]
            for column in columns_with_cuts
        ]
        df = df.withColumns(
            {
                name: normalize_double(column)
                for name, column in zip(input_cols, columns_with_cuts)
            }
        )
        df = Bucketizer(
            splitsArray=splits, inputCols=input_cols, outputCols=output_cols
        ).transform(df)

    intervals = {
        column: col(name).cast("int")
        for column, name in zip(columns_with_cuts, output_cols)
    }
    intervals |= {
        column: when(normalize_double(column).isNotNull(), 0)
        for column in cuts
        if not cuts[column]
    }
    return df.withColumns({column + suffix: intervals[column] for column in cuts}).drop(
        *input_cols, *output_cols
    )


def isolating_cuts(values: Sequence[float]) -> list[float]:
    """Return cut points that put each of ``values`` in an interval containing only that value."""
    edges = {
        edge + 0.0
        for value in values
        for edge in (value, math.nextafter(value, math.inf))
    }
    return sorted(edge for edge in edges if math.isfinite(edge))
