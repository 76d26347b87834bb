"""Read and write Parquet and JSON Lines tables. Named tables use the layout ``<folder>/<table>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.checks import collect_with_limit
from txrisk.functions.values import quote_identifier
from txrisk.schema import TRANSACTION_FIELDS
from txrisk.sources.csv_files import read_csv
from txrisk.sources.keyed_table import KeyedTable
from txrisk.sources.storage import join_path

# Folder name of the incrementally maintained history, stored as a snapshot plus subsequent change batches.
MAINTAINED_HISTORY = "txn_history.batches"

# SQL templates, by data type, that normalise stored columns to the library's conventions.
_CONVERSIONS = {
    "double": "nanvl({}, NULL)",
    "float": "nanvl({}, NULL)",
    "timestamp_ntz": "timestamp_seconds(CAST({} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(18, 6)))",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in ``folder``."""
    return join_path(folder, f"{name}.parquet")


def is_csv(location: str) -> bool:
    """Return whether ``location`` has a ``.csv`` extension; anything else is assumed to be Parquet."""
    return str(location).rstrip("/").lower().endswith(".csv")


def normalise_columns(df: DataFrame) -> DataFrame:
    """Replace NaN with null, so that missing values have one representation, and treat ``timestamp_ntz`` as UTC."""
    converted_cols = {
        name: expr(_CONVERSIONS[sql_type].format(quote_identifier(name)))
        for name, sql_type in df.dtypes
        if sql_type in _CONVERSIONS
    }
    return df.withColumns(converted_cols) if converted_cols else df


def read_parquet(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet file or folder and normalise its columns."""
    return normalise_columns(spark.read.parquet(location))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``folder`` and normalise its columns."""
    return read_parquet(spark, table_path(folder, name))


def history_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the maintained history in ``folder``. An upsert replaces all rows with the same ``transaction_id``."""
    return KeyedTable(spark, join_path(folder, MAINTAINED_HISTORY), ["transaction_id"])


def read_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Read transactions from Parquet, a maintained history, or a ``*.csv`` file or folder with headers."""
    folder, _, name = str(location).rstrip("/").rpartition("/")
    if name == MAINTAINED_HISTORY:
        return history_table(spark, folder).read()
    if is_csv(location):
        return normalise_columns(read_csv(spark, location, TRANSACTION_FIELDS))
    return read_parquet(spark, location)


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table ``name`` in ``folder``, and return a DataFrame that reads it back."""
    location = table_path(folder, name)
    df.write.parquet(location, mode="overwrite", partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(location)


def write_small_table(df: DataFrame, folder: str, name: str) -> None:
    """Overwrite the table ``name`` with a ``create_small_table`` result, as a single file rather than one per core."""
    write_table(df.coalesce(1), folder, name)


def write_json_lines(df: DataFrame, location: str) -> DataFrame:
    """Overwrite ``location`` with JSON Lines files, and return a DataFrame that reads them back."""
    df.write.mode("overwrite").json(location)
    return df.sparkSession.read.schema(df.schema).json(location, mode="FAILFAST")


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Using Arrow embeds the data in the plan, so its size is known."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialise_small_table(
    df: DataFrame, max_rows: int, description: str
) -> DataFrame:
    """Materialise a small DataFrame on the driver, enforcing ``max_rows`` so that it is safe to broadcast."""
    return create_small_table(
        df.sparkSession, collect_with_limit(df, max_rows, description), df.schema
    )
