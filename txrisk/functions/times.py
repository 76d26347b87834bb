"""UTC date and time arithmetic. Uses epoch offsets, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    pmod,
    unix_micros,
    unix_seconds,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Extract the UTC hour, day of month, month and year from a timestamp."""
    date = utc_date(timestamp)
    return {
        "hour": (
            pmod(unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR
        ).cast("int"),
        "day": dayofmonth(date),
        "month": month(date),
        "year": year(date),
    }


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Count full 24-hour periods between two timestamps; ``datediff`` would count date boundaries instead."""
    return call_function(
        "div", unix_micros(end) - unix_micros(start), lit(MICROS_PER_DAY)
    )
