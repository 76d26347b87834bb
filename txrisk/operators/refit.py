"""Batch scoring with labels, bins and weights of evidence (WoE) refitted per batch.

Each batch, such as one uploaded file, is prepared as if it were a training set, and only the logistic regression
weights come from the saved model. All batches go through the grouped operators together, so one huge batch
is distributed across the cluster just as well as a million small ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from txrisk.operators.bin_fitting import monotonic_bins
from txrisk.operators.bin_rules import MISSING_BIN
from txrisk.operators.columns import format_pricing_strategies
from txrisk.operators.joins import lookup_join, join_group_aggregates
from txrisk.operators.label_counts import value_counts
from txrisk.operators.level_groups import categorical_bins
from txrisk.operators.models import with_predictions
from txrisk.operators.rfms import (
    customer_measures,
    label_measures,
    join_customer_columns,
)
from txrisk.operators.scorecard import encoded_features
from txrisk.operators.woe import woe_table
from txrisk.schema import CATEGORICALS
from txrisk.sources.storage import materialise


def score_with_refit(
    transactions: DataFrame, weights: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Return transactions that have a customer ID, adding ``risk_label``, ``probability`` and ``prediction``.

    Each ``by`` group is one batch. Predictions are meaningless for a batch whose labels are all 0.
    """
    customers = materialise(
        label_measures(
            customer_measures(transactions, by, counted="transaction_id"), by
        )
    )
    labelled = format_pricing_strategies(
        join_customer_columns(transactions, customers, by)
    )

    features = encoded_features(weights)
    numeric = [feature for feature in features if feature not in CATEGORICALS]
    categorical = [feature for feature in features if feature in CATEGORICALS]
    counts = materialise(value_counts(labelled, "risk_label", numeric, categorical, by))

    level_bins = materialise(categorical_bins(counts, by))
    bin_woe = materialise(woe_table(_fitted_bins(counts, level_bins, by), by))

    encoded = labelled
    if numeric:
        bin_struct = struct("bin_no", "lower_value", "woe")
        bin_arrays = [
            sort_array(collect_list(when(col("feature") == name, bin_struct)))
            for name in numeric
        ]
        batch_bins = bin_woe.groupBy(*by).agg(
            *[bins.alias(f"{name}_bins") for name, bins in zip(numeric, bin_arrays)]
        )
        encoded = join_group_aggregates(encoded, batch_bins, by).withColumns(
            {f"{name}_woe": _woe(name) for name in numeric}
        )

    level_woe = materialise(_level_woe(level_bins, bin_woe, by))
    for name in categorical:
        feature_woe = level_woe.filter(col("feature") == name)
        lookup = feature_woe.select(*by, "_level", col("woe").alias(f"{name}_woe"))
        encoded = lookup_join(
            encoded.withColumn("_level", _null_safe_level_key(name)),
            lookup,
            [*by, "_level"],
            key_counts=feature_woe,
        )
    return with_predictions(encoded, weights).select(
        *transactions.columns, "risk_label", "probability", "prediction"
    )


def _fitted_bins(
    counts: DataFrame, level_bins: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return all bins with their counts and, for numeric features, their ``lower_value``."""
    missing_bins = counts.filter("number IS NULL AND level IS NULL").withColumn(
        "bin_no", lit(MISSING_BIN)
    )
    value_bins = monotonic_bins(counts, by=by).unionByName(
        level_bins, allowMissingColumns=True
    )
    return (
        value_bins.unionByName(missing_bins, allowMissingColumns=True)
        .groupBy(*by, "feature", "bin_no")
        .agg(
            F.min("lower_value").alias("lower_value"),
            F.sum("row_count").alias("row_count"),
            F.sum("event_count").alias("event_count"),
        )
    )


def _null_safe_level_key(column: str) -> Column:
    """Encode a categorical level as a null-safe join key."""
    return coalesce(concat(lit("="), column), lit(""))


def _level_woe(
    level_bins: DataFrame, bin_woe: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return ``woe`` and ``row_count`` per batch, feature and level, including the null level."""
    join_keys = [*by, "feature", "bin_no"]
    non_null_levels = lookup_join(
        level_bins, bin_woe.select(*join_keys, "woe"), join_keys
    )
    null_levels = bin_woe.filter(col("bin_no") == MISSING_BIN).withColumn(
        "row_count", expr("count_0 + count_1")
    )
    all_levels = non_null_levels.unionByName(null_levels, allowMissingColumns=True)
    return all_levels.select(
        *by,
        "feature",
        _null_safe_level_key("level_name").alias("_level"),
        "woe",
        "row_count",
    )


def _woe(feature: str) -> Column:
    value = col(feature)

    def is_candidate_bin(entry: Column) -> Column:
        return when(value.isNull(), entry["bin_no"] == MISSING_BIN).otherwise(
            entry["lower_value"] <= value
        )

    return try_element_at(F.filter(f"{feature}_bins", is_candidate_bin), lit(-1))["woe"]
