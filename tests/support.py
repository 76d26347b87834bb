"""Helpers for building small tables and comparing results."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from txrisk.schema import TRANSACTION_COLUMNS, TRANSACTION_FIELDS
from txrisk.sources.tables import create_small_table

TRANSACTION_DDL = ", ".join(
    f"{field.name} {field.type}" for field in TRANSACTION_FIELDS
)
FEED_DDL = f"delivery_id bigint, received_at timestamp, {TRANSACTION_DDL}"
UPLOAD_DDL = (
    "upload_id bigint, received_at timestamp, file_name string, csv_text string"
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_transaction(
    transaction_id, customer_id=None, amount=None, time=None, **extra_fields
) -> dict:
    """Build a transaction from the given values, defaulting all other columns to null."""
    overrides = {
        "transaction_id": transaction_id,
        "customer_id": customer_id,
        "amount": amount,
        **extra_fields,
    }
    return (
        dict.fromkeys(TRANSACTION_COLUMNS)
        | {"transaction_start_time": time and utc(time)}
        | overrides
    )


def create_transactions_df(spark, rows) -> DataFrame:
    return create_small_table(
        spark,
        [[row[name] for name in TRANSACTION_COLUMNS] for row in rows],
        TRANSACTION_DDL,
    )


def write_rows(path, rows, ddl: str) -> str:
    """Write row dictionaries to a single Parquet file and return its path."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, ddl.split(","))
        ]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def read_table_rows(data_dir, table_name: str) -> list[dict]:
    """Read a Parquet table as row dictionaries, converting NaN to None."""
    rows = pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
    return [
        {key: None if value != value else value for key, value in row.items()}
        for row in rows
    ]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dictionary indexed by the key columns, asserting that the key is unique."""
    rows = collect_rows(df)
    rows_by_key = {
        (row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not a key"
    return rows_by_key


def query_duckdb(data_dir, sql: str) -> list[dict]:
    """Run a query in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(row: dict):
    def flatten(values):
        for value in values:
            yield from flatten(value) if isinstance(value, list) else [value]

    values = list(flatten(row.values()))
    non_floats = [
        str(v.timestamp() if isinstance(v, datetime) else v)
        for v in values
        if not isinstance(v, float)
    ]
    return non_floats, [
        float(f"{value:.7g}") for value in values if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"{list(actual_row)} instead of {list(expected_row)}"
        assert _values_match(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} instead of {expected_row}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
