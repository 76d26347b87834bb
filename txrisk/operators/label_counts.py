"""Row and event (label 1) counts per feature value or bin, computed for many features in one scan.

Bin fitting, weight of evidence, information value and screening all need only these counts. Partial
aggregation before the shuffle reduces each frequent value to one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, stack, when

from txrisk.checks import require_both_labels, require_columns
from txrisk.functions.values import normalize_double
from txrisk.operators.bin_rules import NUMERIC, BinRule, with_bins
from txrisk.schema import CATEGORICALS, TRANSACTION_NUMBERS


def sum_counts(counts: DataFrame, *keys) -> DataFrame:
    """Sum ``row_count`` and ``event_count`` grouped by ``keys``."""
    return counts.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), F.sum("event_count").alias("event_count")
    )


def _unit_counts(rows: DataFrame, label: str) -> DataFrame:
    return rows.withColumns(
        {"row_count": lit(1), "event_count": col(label).cast("int")}
    )


def value_counts(
    rows: DataFrame,
    label: str,
    numeric: Sequence[str] = (),
    categorical: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``row_count`` and ``event_count`` per group, ``feature`` and value.

    Numeric values go in ``number`` and categorical values, cast to string, in ``level``. A feature's null and
    NaN values are counted in a single row where both columns are null. ``label`` must be 0 or 1.
    """
    require_columns(rows, [*by, label, *numeric, *categorical])
    return weighted_value_counts(_unit_counts(rows, label), numeric, categorical, by)


def weighted_value_counts(
    rows: DataFrame,
    numeric: Sequence[str] = (),
    categorical: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``value_counts`` from rows that already have ``row_count`` and ``event_count`` columns."""
    null_number = lit(None).cast("double")
    null_level = lit(None).cast("string")
    stack_rows = [(lit(name), normalize_double(name), null_level) for name in numeric]
    stack_rows += [
        (lit(name), null_number, col(name).cast("string")) for name in categorical
    ]
    stack_expr = stack(
        lit(len(stack_rows)), *[expr for stack_row in stack_rows for expr in stack_row]
    )
    unpivoted_df = rows.select(
        *by, "row_count", "event_count", stack_expr.alias("feature", "number", "level")
    )
    return sum_counts(unpivoted_df, *by, "feature", "number", "level")


def transaction_value_counts(
    rows: DataFrame,
    label: str,
    customer_features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``value_counts`` for transaction-level features and numeric customer-level features."""
    require_columns(rows, [*by, label, *TRANSACTION_NUMBERS, *CATEGORICALS])
    unit_counts = _unit_counts(rows, label)

    # Level combinations have low cardinality, so pre-aggregating processes each row once, not once per feature.
    categorical_counts = weighted_value_counts(
        sum_counts(unit_counts, *by, *CATEGORICALS), categorical=CATEGORICALS, by=by
    )
    customer_counts = weighted_value_counts(
        sum_counts(unit_counts, *by, *customer_features), customer_features, by=by
    )
    return (
        value_counts(rows, label, TRANSACTION_NUMBERS, by=by)
        .union(categorical_counts)
        .union(customer_counts)
    )


def bin_counts(rows: DataFrame, label: str, rules: Sequence[BinRule]) -> DataFrame:
    """Return ``row_count`` and ``event_count`` per ``feature`` and ``bin_no``, omitting empty bins."""
    require_columns(rows, [label])
    return weighted_bin_counts(_unit_counts(rows, label), rules)


def weighted_bin_counts(rows: DataFrame, rules: Sequence[BinRule]) -> DataFrame:
    """Compute ``bin_counts`` from rows that already have ``row_count`` and ``event_count`` columns."""
    features = [rule.feature for rule in rules]

    # Bin combinations have low cardinality, so pre-aggregating processes each row once, not once per feature.
    combination_counts = sum_counts(
        with_bins(rows, rules), *[col(f"{name}_bin").alias(name) for name in features]
    )
    unpivoted_df = combination_counts.unpivot(
        ["row_count", "event_count"], features, "feature", "bin_no"
    )
    return sum_counts(unpivoted_df, "feature", "bin_no")


def value_counts_to_bin_counts(
    counts: DataFrame, rules: Sequence[BinRule], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``value_counts`` output into bin counts without rescanning the source data."""
    is_feature = {rule.feature: col("feature") == rule.feature for rule in rules}
    value_exprs = {
        rule.feature: when(
            is_feature[rule.feature], col("number" if rule.kind == NUMERIC else "level")
        )
        for rule in rules
    }
    binned_df = with_bins(
        counts.filter(col("feature").isin(list(value_exprs))).withColumns(value_exprs),
        rules,
    )
    bin_no = coalesce(
        *[when(condition, col(f"{name}_bin")) for name, condition in is_feature.items()]
    )
    return sum_counts(binned_df, *by, "feature", bin_no.alias("bin_no"))


def check_both_labels(counts: DataFrame) -> DataFrame:
    """Return a materialised count table unchanged, or raise if it does not contain both classes."""
    require_both_labels(*sum_counts(counts).first())
    return counts
