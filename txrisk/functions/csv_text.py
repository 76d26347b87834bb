"""Strict parsing of individual CSV lines and fields.

Spark's built-in CSV functions are permissive (stray quotes, padded numbers, thousands separators, partial dates).
Malformed files submitted for a credit decision must be rejected instead, so the text is validated with regexes.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows, even for very long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_INTEGER_PATTERN = r"\A-?\d++\z"
_DECIMAL_PATTERN = r"\A-?\d++(?:\.\d++)?\z"
_HOURS_MINUTES_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d[T ]{_HOURS_MINUTES_PATTERN}:[0-5]\d(?:Z|[+-]{_HOURS_MINUTES_PATTERN})?\z"


def split_lines(text: Column) -> Column:
    """Split file contents on LF or CRLF, dropping empty lines and any leading byte-order mark."""
    body = when(text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))).otherwise(
        text
    )
    return array_remove(split(replace(body, lit("\r\n"), lit("\n")), "\n"), "")


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields; return null if it has stray or unclosed quotes."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    simple_split = when(~line.contains('"'), split(line, ","))
    return simple_split.when(line.rlike(_LINE_PATTERN), transform(fields, _unquote))


def _unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def parse_value(text: Column, sql_type: str) -> Column:
    """Parse a string column as ``sql_type``; return null for malformed or out-of-range values."""
    if sql_type == "string":
        return text
    if sql_type == "timestamp":
        return when(text.rlike(_TIMESTAMP_PATTERN), _parse_timestamp(text))
    value = text.try_cast(sql_type)
    if sql_type == "double":
        return when(
            text.rlike(_DECIMAL_PATTERN) & (F.abs(value) <= sys.float_info.max), value
        )
    return when(text.rlike(_INTEGER_PATTERN), value)


def _parse_timestamp(text: Column) -> Column:
    """Parse a 19-character date and time followed by an optional UTC offset (``+HH:MM`` or ``-HH:MM``)."""
    local_as_utc = concat(substring(text, 1, 19), lit("Z")).try_cast("timestamp")
    sign = substring(text, 20, 1)
    offset = (
        substring(text, 21, 2).try_cast("int") * 60
        + substring(text, 24, 2).try_cast("int")
    ) * 60
    utc_offset_seconds = (
        when(sign == "+", offset).when(sign == "-", -offset).otherwise(0)
    )
    return timestamp_seconds(unix_seconds(local_as_utc) - utc_offset_seconds)
