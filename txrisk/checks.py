"""Input validation checks and the exceptions that jobs raise on invalid input."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row


class MissingColumnError(ValueError):
    """A DataFrame is missing a required column."""


class OneClassError(ValueError):
    """The training data for a supervised fit does not contain both classes."""


class NotConvergedError(RuntimeError):
    """An iterative fit reached its iteration limit without converging."""


class TooLargeError(ValueError):
    """A table that must be small, such as a vocabulary or rule set, exceeds its size limit."""


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise ``MissingColumnError`` listing any missing columns; Spark's ``drop`` would silently ignore them."""
    columns = df.columns
    missing = [name for name in required_columns if name not in columns]
    if missing:
        raise MissingColumnError(f"Missing column(s): {', '.join(missing)}")


def require_both_labels(row_count: int | None, event_count: int | None) -> None:
    """Raise ``OneClassError`` unless both classes are present; ``event_count`` is the number of rows with label 1."""
    if not row_count:
        raise OneClassError("Fitting needs rows of both classes, but there are no rows")
    if event_count in (0, row_count):
        label = int(event_count > 0)
        raise OneClassError(
            f"Fitting needs rows of both classes, but only one label occurs: {label}"
        )


def collect_with_limit(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver; raise ``TooLargeError`` rather than truncate above ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooLargeError(f"There are more than {limit:,} {description}")
    return rows
