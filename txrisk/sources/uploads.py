"""Parse and validate CSV files uploaded for scoring, represented as a table of ``upload_id`` and ``csv_text``.

Uploads are untrusted input. Each has its own header, and errors are reported per record or file without
failing the job. Parsing uses only built-in Spark expressions.
"""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    isnull,
    lit,
    posexplode_outer,
    sequence,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from txrisk.checks import require_columns
from txrisk.functions.csv_text import parse_value, split_fields, split_lines
from txrisk.operators.joins import lookup_join
from txrisk.schema import TRANSACTION_COLUMNS, TRANSACTION_FIELDS
from txrisk.session import get_target_parallelism
from txrisk.sources.storage import materialise
from txrisk.sources.tables import is_csv, create_small_table

OK = "ok"
RECORD_KEY = ("upload_id", "record_no")

# Split files into blocks of this many lines so that large files are parsed in parallel.
_LINES_PER_BLOCK = 500

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_HEADERS = [field.header for field in TRANSACTION_FIELDS]
_FILE_COLUMNS = ("upload_id", "status", "missing_names", "record_count")


def read_files_as_uploads(
    reader: DataFrameReader | DataStreamReader, pattern: str
) -> DataFrame:
    """Read the files that match a path or glob as uploads, with their path as ``upload_id``.

    Spark skips zero-byte files.
    """
    directory, file_pattern = posixpath.split(str(pattern))
    files = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(directory or ".", pathGlobFilter=file_pattern)
    )
    return files.selectExpr(
        "path AS upload_id", "make_valid_utf8(string(content)) AS csv_text"
    )


def find_zero_byte_uploads(spark: SparkSession, pattern: str) -> DataFrame:
    """Return matching zero-byte files, which Spark lists but doesn't read, as uploads with empty ``csv_text``."""
    uploads = read_files_as_uploads(spark.read, pattern)
    listed_files = [
        (unquote(uri).replace(":///", ":/", 1), "") for uri in uploads.inputFiles()
    ]
    return create_small_table(
        spark, listed_files, "upload_id string, csv_text string"
    ).join(uploads, "upload_id", "left_anti")


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read uploads from Parquet, or from CSV files (including empty ones) if the path or glob ends in ``.csv``."""
    if not is_csv(path):
        return spark.read.parquet(path)
    return read_files_as_uploads(spark.read, path).unionByName(
        find_zero_byte_uploads(spark, path)
    )


def _split_into_blocks(uploads: DataFrame) -> DataFrame:
    """Validate each file's header and split its records into blocks. An unreadable file yields one null block."""
    require_columns(uploads, ["upload_id", "csv_text"])
    files = uploads.select(
        "upload_id", split_lines(col("csv_text")).alias("lines")
    ).withColumns(
        {
            "header": coalesce(split_fields(get("lines", 0)), array()),
            "record_count": greatest(array_size("lines") - 1, lit(0)),
        }
    )
    files = files.withColumn("absent", array_except(lit(sorted(_HEADERS)), "header"))
    files = files.withColumn(
        "status",
        when(isnull("lines"), "no_file")
        .when(col("record_count") == 0, "empty")
        .when(array_size("absent") > 0, "missing_columns")
        .otherwise(OK),
    )

    block_starts = sequence(lit(2), col("record_count") + 1, lit(_LINES_PER_BLOCK))
    blocks = transform(
        block_starts, lambda start: F.slice("lines", start, _LINES_PER_BLOCK)
    )
    return files.select(
        "upload_id",
        "status",
        when(col("status") == "missing_columns", array_join("absent", ",")).alias(
            "missing_names"
        ),
        col("record_count").cast("bigint"),
        array_size("header").alias("field_count"),
        transform(lit(_HEADERS), lambda name: array_position("header", name) - 1).alias(
            "positions"
        ),
        posexplode_outer(when(col("status") == OK, blocks)).alias("block_no", "block"),
    )


def _parse_records(uploads: DataFrame) -> DataFrame:
    """Return one typed, validated row per record with its file's status. An unreadable file yields a placeholder row."""
    blocks = _split_into_blocks(uploads).repartition(
        get_target_parallelism(uploads.sparkSession), "upload_id", "block_no"
    )
    lines = blocks.select("*", posexplode_outer("block").alias("line_no", "line")).drop(
        "block"
    )
    raw_records = lines.withColumn("fields", split_fields(col("line"))).withColumns(
        {
            f"{field.name}_text": expr(
                f"nullif(get(fields, int(positions[{position}])), '')"
            )
            for position, field in enumerate(TRANSACTION_FIELDS)
        }
    )
    typed_records = raw_records.withColumns(
        {
            name: parse_value(col(f"{name}_text"), dtype)
            for name, dtype, _ in TRANSACTION_FIELDS
        }
    )

    def has_parse_error(*dtypes: str):
        names = [field.name for field in TRANSACTION_FIELDS if field.type in dtypes]
        return expr(
            " OR ".join(
                f"({name} IS NULL AND {name}_text IS NOT NULL)" for name in names
            )
        )

    validated_records = typed_records.withColumn(
        "error",
        when(isnull("line"), None)
        .when(~array_size("fields").eqNullSafe(col("field_count")), "bad_fields")
        .when(has_parse_error("int", "bigint", "double"), "bad_number")
        .when(has_parse_error("timestamp"), "bad_time"),
    )
    return validated_records.selectExpr(
        *_FILE_COLUMNS,
        f"block_no * {_LINES_PER_BLOCK} + line_no + 1 AS record_no",
        *[f"if(error IS NULL, {name}, NULL) AS {name}" for name in TRANSACTION_COLUMNS],
        "error",
        "if(error IS NULL, NULL, line) AS record_text",
    )


def _summarise_validation(lines: DataFrame) -> DataFrame:
    error_counts = lines.groupBy(*_FILE_COLUMNS).agg(count("error").alias("bad_count"))
    return error_counts.withColumn(
        "status", expr("if(bad_count > 0, 'bad_records', status)")
    )


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per upload with its ``status``, ``missing_names``, ``record_count`` and ``bad_count``.

    The status is, in order of precedence, ``no_file``, ``empty`` (no records), ``missing_columns``,
    ``bad_records`` or ``ok``.
    """
    return _summarise_validation(_parse_records(uploads))


@dataclass(frozen=True)
class ParsedUploads:
    """Uploads parsed once, for jobs that need both the records and the validation results."""

    lines: DataFrame
    columns: Sequence[str]

    @classmethod
    def parse(
        cls, uploads: DataFrame, columns: Sequence[str] = TRANSACTION_COLUMNS
    ) -> "ParsedUploads":
        """Validate every field of every record and materialise the results with the typed ``columns``."""
        parsed_lines = _parse_records(uploads).select(
            *_FILE_COLUMNS, "record_no", *columns, "error", "record_text"
        )
        return cls(materialise(parsed_lines), columns)

    def records(self) -> DataFrame:
        """Return all records from files with a complete header, numbered from 1 within each file.

        Malformed records have null values and an ``error`` of ``bad_fields``, ``bad_number`` or ``bad_time``.
        """
        return self.lines.filter("record_no IS NOT NULL").select(
            *RECORD_KEY, *self.columns, "error"
        )

    def bad_records(self) -> DataFrame:
        """Return the malformed records with their ``error`` and ``record_text``."""
        return self.lines.filter("error IS NOT NULL").select(
            *RECORD_KEY, "error", "record_text"
        )

    def sound_records(self) -> DataFrame:
        """Return all valid records, including those from uploads that also contain malformed records."""
        return self.records().filter("error IS NULL").drop("error")

    def accepted_records(self) -> DataFrame:
        """Materialise and return the records from uploads with no validation errors."""
        invalid_upload_ids = materialise(
            self.bad_records().select("upload_id").distinct()
        )
        key_counts = self.lines.filter("record_no = 1").selectExpr(
            "upload_id", "record_count AS row_count"
        )
        return materialise(
            lookup_join(
                self.sound_records(),
                invalid_upload_ids,
                ["upload_id"],
                "left_anti",
                key_counts,
            )
        )

    def verdicts(self) -> DataFrame:
        """Return the same per-upload validation summary as ``validate_uploads``."""
        return _summarise_validation(self.lines)

    def unreadable_files(self) -> DataFrame:
        """Return the uploads that produced no records, with their ``status`` as the reason."""
        return self.lines.filter("record_no IS NULL").select(*_FILE_COLUMNS)
