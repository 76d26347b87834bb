"""Read and write CSV files with headers, for passing tables between jobs losslessly."""

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    left,
    length,
    lit,
    raise_error,
    try_element_at,
    when,
)

from txrisk.checks import require_columns
from txrisk.functions.values import quote_identifier
from txrisk.schema import TRANSACTION_COLUMNS, TRANSACTION_FIELDS, Field
from txrisk.session import session_settings

# RFC 4180: quotes are escaped by doubling; backslashes and leading or trailing whitespace are literal.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Null markers that other tools write in numeric columns. In string columns they are ordinary values.
_NUMERIC_NULL_VALUES = ("nan", "NaN", "NA", "N/A", "null", "NULL", "None")

# Values may contain line breaks, so files aren't splittable; this limits how much one task has to read.
_ROWS_PER_FILE = 1_000_000


def _create_csv_reader(spark: SparkSession):
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")


def write_csv(
    df: DataFrame,
    location: str,
    headers: Sequence[str] | None = None,
    frequent: Mapping[str, Iterable[float]] | None = None,
) -> DataFrame:
    """Overwrite ``location`` with CSV files that have headers, and return a DataFrame that reads them back.

    ``headers`` default to the column names and may differ from each other only by case. Nulls are written
    as empty fields, and empty strings as a pair of quotes. ``frequent`` maps double columns to their common
    values, which are then cast to string once rather than per row; this doesn't change the output.
    """
    spark, headers = df.sparkSession, headers or df.columns
    formatted = {
        name: _format_double_column(name, values)
        for name, values in (frequent or {}).items()
        if name in df.columns
    }
    has_case_collision = len({header.lower() for header in headers}) < len(headers)
    with session_settings(
        spark, {"spark.sql.caseSensitive": "true"} if has_case_collision else {}
    ):
        writer = (
            (df.withColumns(formatted) if formatted else df)
            .toDF(*headers)
            .write.mode("overwrite")
        )
        writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE)
        writer.csv(location, timestampFormat=_TIME_FORMAT, lineSep="\n")

    # Use a null marker that never occurs in the data, so that only unquoted empty fields are read as null.
    return (
        _create_csv_reader(spark)
        .schema(df.schema)
        .csv(location, lineSep="\n", nullValue=uuid.uuid4().hex)
    )


def _format_double_column(name: str, frequent_values: Iterable[float]) -> Column:
    """Format a double column as strings, using a lookup map for frequent values.

    Zero is excluded from the map because 0.0 and -0.0 compare equal.
    """
    keys = [
        lit(float(value)) for value in sorted(set(frequent_values)) if abs(value) > 0
    ]
    column = col(quote_identifier(name))
    lookup = create_map(*[expr for key in keys for expr in (key, key.cast("string"))])
    return (
        coalesce(try_element_at(lookup, column), column.cast("string"))
        if keys
        else column
    )


def read_csv(spark: SparkSession, location: str, fields: Sequence[Field]) -> DataFrame:
    """Read the given fields by header name, ignoring column order and extra columns.

    Empty strings are read as null, and timestamps without a time zone as UTC. A missing column, an unparseable
    value or a header mismatch between files fails the job; use ``txrisk.sources.uploads`` for untrusted files.
    """
    raw_df = _create_csv_reader(spark).csv(location)
    require_columns(raw_df, [field.header for field in fields])
    timestamp_cols = {field.header for field in fields if field.type == "timestamp"}
    schema = ", ".join(
        f"{quote_identifier(name)} {'timestamp' if name in timestamp_cols else 'string'}"
        for name in raw_df.columns
    )
    df = _create_csv_reader(spark).schema(schema).csv(location, enforceSchema=False)
    return df.select(*[_cast_field(field).alias(field.name) for field in fields])


def _cast_field(field: Field) -> Column:
    """Cast a field to its type, accepting the null markers and integers like ``2.0`` that DataFrame tools write."""
    column = col(quote_identifier(field.header))
    if field.type in ("string", "timestamp"):
        return column
    integer_text = when(
        column.endswith(".0"), left(column, length(column) - 2)
    ).otherwise(column)
    cast_error = raise_error(
        concat(lit(f"{field.header} holds a value that is no {field.type}: "), column)
    )
    parsed = (column if field.type == "double" else integer_text).try_cast(field.type)
    return when(~column.isin(*_NUMERIC_NULL_VALUES), coalesce(parsed, cast_error))


def write_transactions_csv(transactions_df: DataFrame, location: str) -> None:
    """Overwrite ``location`` with the transactions, using the standard CSV headers."""
    require_columns(transactions_df, TRANSACTION_COLUMNS)
    headers = [field.header for field in TRANSACTION_FIELDS]
    write_csv(transactions_df.select(*TRANSACTION_COLUMNS), location, headers)
