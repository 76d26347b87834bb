"""Recency, frequency, monetary value and stability (RFMS), and the proxy default label derived from them.

When no defaults have been observed, behaviour serves as a proxy: a customer with long inactivity, few purchases,
low spend and little variation in amounts ranks high on all four measures and is labelled high risk.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    sequence,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from txrisk.checks import collect_with_limit, require_columns
from txrisk.functions.times import elapsed_days, utc_date
from txrisk.functions.values import equal_width_bucket
from txrisk.operators.columns import format_pricing_strategies
from txrisk.operators.customer_totals import (
    amount_stddev,
    cumulative_totals,
    customer_totals,
    total_amount,
)
from txrisk.operators.joins import lookup_join, join_group_aggregates
from txrisk.operators.ordering import exact_quantiles, with_average_ranks
from txrisk.schema import MEASURES, TIME_COLUMN
from txrisk.sources.storage import materialise, materialised
from txrisk.sources.tables import create_small_table

# Whether risk is assumed to increase with each measure.
RISK_RISES_WITH = {
    "recency": True,
    "frequency": False,
    "monetary": False,
    "stability": False,
}

# Recency has one value per day of history, and n transactions yield fewer than sqrt(2n) distinct frequencies.
_LOW_CARDINALITY_MEASURES = ("recency", "frequency")

# Average ranks, and therefore their sums, are multiples of 0.5.
_SCORE_SPACING = 0.5

_MAX_MONTHS = 12 * 10_000

# Transaction columns retained in the labelled output.
MODELLING_COLUMNS = (
    "transaction_id",
    "customer_id",
    "provider_id",
    "product_id",
    "product_category",
    "channel_id",
    "amount",
    "pricing_strategy",
    "fraud_result",
)


def measure_columns(as_of: Column | str) -> list[Column]:
    """Return expressions that derive the RFMS measures from totals, with recency relative to ``as_of``."""
    amount_measures = total_amount().alias("monetary"), amount_stddev().alias(
        "stability"
    )
    return [
        elapsed_days("last_time", as_of).alias("recency"),
        col("frequency"),
        *amount_measures,
    ]


def _select_measures(totals_with_as_of: DataFrame, by: Sequence[str]) -> DataFrame:
    valid_totals = totals_with_as_of.filter("customer_id IS NOT NULL")
    return valid_totals.select(
        *by, "customer_id", "last_time", *measure_columns("as_of")
    )


def customer_measures(
    transactions: DataFrame,
    by: Sequence[str] = (),
    counted: str = "*",
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute and materialise ``last_time`` and the RFMS measures per customer and ``by`` group in a single scan.

    Recency is relative to ``as_of``, which defaults to the group's latest transaction, never the wall clock. It
    is null for customers with no timestamps. Frequency counts the non-null values of ``counted``.
    """
    totals = customer_totals(transactions, by, counted)
    measures = materialise(
        totals.select(*by, "customer_id", "last_time", *measure_columns("last_time"))
    )
    if as_of:
        with_as_of = measures.withColumn("as_of", lit(as_of))
    elif by:
        with_as_of = join_group_aggregates(
            measures, measures.groupBy(*by).agg(F.max("last_time").alias("as_of")), by
        )
    else:
        latest_micros = measures.agg(unix_micros(F.max("last_time"))).first()[0]
        with_as_of = measures.withColumn(
            "as_of", timestamp_micros(lit(latest_micros).cast("bigint"))
        )
    with_recency = with_as_of.withColumn("recency", elapsed_days("last_time", "as_of"))
    return with_recency.filter("customer_id IS NOT NULL").select(*measures.columns)


def measures_from_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Like ``customer_measures``, but from stored totals. Recency is derived on read, so it needs no updates."""
    latest_times = totals.groupBy(*by).agg(F.max("last_time").alias("as_of"))
    return _select_measures(join_group_aggregates(totals, latest_times, by), by)


def month_end_measures(transactions: DataFrame) -> DataFrame:
    """Return month-end snapshots of the measures for each UTC month with transactions, keyed by ``month_start``.

    Transactions are aggregated once per customer and month. Each month's running totals are then forward-filled
    until the customer's next active month.
    """
    with_month = transactions.filter(col(TIME_COLUMN).isNotNull()).withColumn(
        "month", trunc(utc_date(TIME_COLUMN), "month")
    )
    monthly_totals = materialise(customer_totals(with_month, ["month"]))

    month_ends = monthly_totals.groupBy("month").agg(unix_micros(F.max("last_time")))
    months = sorted(
        collect_with_limit(month_ends, _MAX_MONTHS, "months with transactions")
    )
    month_rows = [(month_no, *month) for month_no, month in enumerate(months)]
    calendar = broadcast(
        create_small_table(
            monthly_totals.sparkSession,
            month_rows,
            "month_no int, month date, end bigint",
        )
    )

    cumulative = cumulative_totals(
        monthly_totals.join(calendar.drop("end"), "month").drop("month"), "month_no"
    )
    next_active = lead("month_no", 1, len(months)).over(
        Window.partitionBy("customer_id").orderBy("month_no")
    )
    snapshots = (
        cumulative.withColumn("next_active", next_active)
        .withColumn("month_no", explode(sequence("month_no", col("next_active") - 1)))
        .join(calendar, "month_no")
        .withColumns({"month_start": col("month"), "as_of": timestamp_micros("end")})
    )
    return _select_measures(snapshots, ["month_start"])


def with_risk_score(
    customers: DataFrame,
    by: Sequence[str] = (),
    ascending: Mapping[str, bool] = RISK_RISES_WITH,
) -> DataFrame:
    """Add each measure's exact ``<measure>_rank`` and their sum, ``risk_score``, to a materialised table.

    The score is null if any rank is null. Grouped measures come from a join, so they are materialised here first.
    """
    require_columns(customers, [*by, *ascending])
    low_cardinality_cols = [
        measure for measure in _LOW_CARDINALITY_MEASURES if measure in ascending
    ]
    ranked = with_average_ranks(
        materialise(customers) if by else customers, ascending, by, low_cardinality_cols
    )
    return ranked.withColumn(
        "risk_score", expr(" + ".join(f"{measure}_rank" for measure in ascending))
    )


def with_risk_label(
    scored: DataFrame, by: Sequence[str] = (), share: float = 0.5
) -> DataFrame:
    """Add ``score_cut`` (the ``share`` quantile of the scores) and ``risk_label`` (1 if strictly above it)."""
    return _label_stored_scores(materialise(scored), by, share)


def label_measures(
    customers: DataFrame, by: Sequence[str] = (), share: float = 0.5
) -> DataFrame:
    """Return each customer's RFMS measures with ``risk_score`` and ``risk_label``."""
    return _score_and_label(lambda: customers, by, share)


def label_customers(transactions: DataFrame, share: float = 0.5) -> DataFrame:
    """Aggregate transactions to one row per customer with RFMS measures, ``risk_score`` and ``risk_label``."""
    return _score_and_label(lambda: customer_measures(transactions), (), share)


def _score_and_label(
    get_measures: Callable[[], DataFrame], by: Sequence[str], share: float
) -> DataFrame:
    """Score and label customers. Only the scores stay materialised; intermediate tables are removed."""
    columns = [*by, "customer_id", *MEASURES]

    @materialised
    def compute_scores() -> DataFrame:
        return with_risk_score(get_measures().select(*columns), by).select(
            *columns, "risk_score"
        )

    return _label_stored_scores(compute_scores(), by, share).drop("score_cut")


def _label_stored_scores(
    scored: DataFrame, by: Sequence[str], share: float
) -> DataFrame:
    thresholds = exact_quantiles(
        scored, "risk_score", {"score_cut": share}, by, _SCORE_SPACING
    )
    return join_group_aggregates(scored, thresholds, by).withColumn(
        "risk_label", expr("if(risk_score > score_cut, 1, 0)")
    )


def label_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return customers whose label differs between two versions of the transactions, or who appear in only one.

    ``change_kind`` is ``worse``, ``better``, ``new`` or ``gone``. Both versions are ranked at once, as separate groups.
    """
    versions = [
        customer_totals(df).withColumn("version", lit(name))
        for name, df in (("old", old_df), ("new", new_df))
    ]
    totals = materialise(versions[0].union(versions[1]))
    labelled = label_measures(measures_from_totals(totals, ["version"]), ["version"])
    pivot_exprs = [
        expr(
            f"max(if(version = '{version}', risk_{metric}, NULL)) AS {version}_{metric}"
        )
        for metric in ("score", "label")
        for version in ("old", "new")
    ]
    old_label = col("old_label")
    new_label = col("new_label")
    change_kind = when(old_label.isNull(), "new").when(new_label.isNull(), "gone")
    change_kind = change_kind.when(new_label > old_label, "worse").otherwise("better")
    changed = (
        labelled.groupBy("customer_id")
        .agg(*pivot_exprs)
        .filter(~old_label.eqNullSafe(new_label))
    )
    return changed.select(
        "customer_id", change_kind.alias("change_kind"), *changed.columns[1:]
    )


def join_customer_columns(
    transactions: DataFrame,
    customers: DataFrame,
    by: Sequence[str] = (),
    lists_everyone: bool = True,
) -> DataFrame:
    """Inner-join transactions to the materialised ``customers`` table.

    Set ``lists_everyone`` if the table covers every customer in ``transactions``; its frequencies then identify hot keys.
    """
    join_keys = [*by, "customer_id"]
    key_counts = (
        customers.select(*join_keys, col("frequency").alias("row_count"))
        if lists_everyone
        else None
    )
    return lookup_join(
        transactions.filter("customer_id IS NOT NULL"),
        customers,
        join_keys,
        key_counts=key_counts,
    )


def label_transactions(
    transactions: DataFrame, customers: DataFrame, lists_everyone: bool = True
) -> DataFrame:
    """Join each transaction's modelling columns to its labelled customer and format the pricing strategy."""
    require_columns(transactions, MODELLING_COLUMNS)
    joined = join_customer_columns(
        transactions.select(*MODELLING_COLUMNS),
        customers,
        lists_everyone=lists_everyone,
    )
    return format_pricing_strategies(
        joined.select(*MODELLING_COLUMNS, *customers.drop("customer_id").columns)
    )


def measure_grid(customers: DataFrame, num_buckets: int = 10) -> DataFrame:
    """Return customer count and mean stability on an equal-width grid of recency, frequency and monetary value."""
    axes = ("recency", "frequency", "monetary")
    measures = customers.filter("recency IS NOT NULL").select(*MEASURES)
    bounds = measures.agg(
        *[
            expr(f"{agg}({axis}) AS {agg}_{axis}")
            for axis in axes
            for agg in ("min", "max")
        ]
    )
    buckets = [
        equal_width_bucket(
            col(axis), col(f"min_{axis}"), col(f"max_{axis}"), num_buckets
        )
        for axis in axes
    ]
    return (
        join_group_aggregates(measures, bounds)
        .groupBy(*[bucket.alias(f"{axis}_cell") for axis, bucket in zip(axes, buckets)])
        .agg(
            count("*").alias("customer_count"), avg("stability").alias("mean_stability")
        )
    )
