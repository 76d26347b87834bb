"""Supervised binning, weight of evidence, information value, and the training sets built from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, size, when

from txrisk.operators import bin_fitting, bin_rules, level_groups, rfms, woe
from txrisk.operators.columns import format_pricing_strategies
from txrisk.operators.deliveries import distinct_deliveries
from txrisk.operators.label_counts import (
    bin_counts,
    check_both_labels,
    value_counts,
    weighted_bin_counts,
)
from txrisk.operators.scorecard import encoded_features
from txrisk.plans.feature_selection import screen_variables, select_informative_features
from txrisk.plans.maintenance import revise_bin_rules
from txrisk.plans.scorecard_upkeep import fit_bins
from txrisk.plans.training_set import build_holdout_training_set, build_training_set
from txrisk.queries.inputs import (
    read_history,
    history_path,
    read_history_with_outcome,
    outcomes_path,
    read_train_rows,
)
from txrisk.schema import (
    CATEGORICALS,
    LABEL,
    MEASURES,
    MODEL_FEATURES,
    TRANSACTION_FEATURES,
)
from txrisk.sources.model_store import load_rules, load_woe, read_scorecard_table
from txrisk.sources.storage import materialise, scratch_folder
from txrisk.sources.tables import (
    read_table,
    materialise_small_table,
    table_path,
    write_small_table,
    write_table,
)

_FITTED_NUMERIC_FEATURES = ("amount", *MEASURES, "risk_score")


def _train_value_counts(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    return check_both_labels(
        materialise(value_counts(read_train_rows(spark, data_dir), LABEL, features))
    )


def _formatted_outcome_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return format_pricing_strategies(read_history_with_outcome(spark, data_dir))


def monotonic_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit numeric bins with increasing default rates on the train split, with none too small or too similar."""
    counts_df = _train_value_counts(spark, data_dir, _FITTED_NUMERIC_FEATURES)
    return bin_fitting.monotonic_bins(counts_df).drop("direction", "info_value")


def monotonic_bins_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit monotonic bins in each feature's more informative direction, so that decreasing risk is also captured."""
    return bin_fitting.monotonic_bins(
        _train_value_counts(spark, data_dir, _FITTED_NUMERIC_FEATURES), "auto"
    )


def categorical_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each categorical feature's levels by observed default rate, and save the groups as bin rules."""
    counts_df = value_counts(
        _formatted_outcome_rows(spark, data_dir), "defaulted", categorical=CATEGORICALS
    )
    output = scratch_folder(spark)
    levels_df = write_table(
        level_groups.categorical_bins(check_both_labels(materialise(counts_df))),
        output,
        "levels",
    )
    rules = bin_fitting.category_rules(levels_df, CATEGORICALS)
    write_small_table(bin_rules.rules_to_table(spark, rules), output, "bin_rules")
    return levels_df


def merge_bin_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the revised bin rules into the base rules, and return each stored rule with its bin count."""
    merged_df = revise_bin_rules(
        spark, table_path(data_dir, "bin_rules"), scratch_folder(spark)
    )
    is_numeric = col("kind") == bin_rules.NUMERIC
    bin_count = when(is_numeric, size("cuts") + 1).otherwise(size("level_groups"))
    return merged_df.select(
        "feature",
        "rule_set",
        "kind",
        "cuts",
        "level_groups",
        bin_count.alias("bin_count"),
    )


def category_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved category groups with the data to find unused and unmapped levels."""
    rules = load_rules(spark, data_dir, CATEGORICALS)
    return bin_rules.rule_coverage(
        format_pricing_strategies(read_history(spark, data_dir)), rules
    )


def bin_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every transaction to a bin under each saved numeric and categorical rule."""
    rules = load_rules(spark, data_dir, TRANSACTION_FEATURES)
    binned_df = bin_rules.with_bins(
        format_pricing_strategies(read_history(spark, data_dir)), rules
    )
    return binned_df.select(
        "transaction_id", *[f"{feature}_bin" for feature in TRANSACTION_FEATURES]
    )


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts, WoE and IV of every saved bin against observed defaults."""
    rules = load_rules(spark, data_dir, TRANSACTION_FEATURES)
    counts_df = bin_counts(_formatted_outcome_rows(spark, data_dir), "defaulted", rules)
    return woe.woe_table(
        check_both_labels(materialise_small_table(counts_df, woe.MAX_BINS, "bins"))
    )


def bin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bin's row share and default rate, and each feature's trend, under the revised bin rules."""
    revised_df = bin_rules.apply_revision(
        read_scorecard_table(spark, data_dir, "bin_rules"), "revised"
    )
    rules = bin_rules.rules_from_table(revised_df, [*TRANSACTION_FEATURES, "txn_value"])
    return woe.bin_report(
        bin_counts(_formatted_outcome_rows(spark, data_dir), "defaulted", rules)
    )


def woe_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every transaction's amount, provider, product and pricing strategy with the saved WoE values."""
    features = ("amount", "provider_id", "product_id", "pricing_strategy")
    txn_df = format_pricing_strategies(read_history(spark, data_dir))
    encoded_df = bin_rules.with_woe(
        txn_df, load_rules(spark, data_dir, features), load_woe(spark, data_dir)
    )
    return encoded_df.select(
        "transaction_id", "amount", *[f"{feature}_woe" for feature in features]
    )


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IV of every raw and WoE column in the train split, treating each distinct value as a bin."""
    return woe.information_values(_train_value_counts(spark, data_dir, MODEL_FEATURES))


def _proxy_label_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count proxy labels per bin, binning customer features once per customer so transactions need only the label."""
    txn_df = read_history(spark, data_dir)
    rules = load_rules(spark, data_dir)
    customers_df = rfms.label_customers(txn_df)
    customer_rules = [rule for rule in rules if rule.feature in customers_df.columns]
    transaction_rules = [rule for rule in rules if rule not in customer_rules]

    weighted_df = customers_df.selectExpr(
        "*", "frequency AS row_count", "frequency * risk_label AS event_count"
    )
    labelled_df = format_pricing_strategies(
        rfms.join_customer_columns(txn_df, customers_df)
    )
    customer_bins_df = weighted_bin_counts(weighted_df, customer_rules)
    return customer_bins_df.union(
        bin_counts(labelled_df, "risk_label", transaction_rules)
    )


def proxy_label_woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts, WoE and IV of every saved bin against the proxy label."""
    return woe.woe_table(_proxy_label_bin_counts(spark, data_dir))


def iv_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and grade all features with saved bins by their IV against the proxy label."""
    return woe.rank_and_grade_by_iv(
        woe.information_values(_proxy_label_bin_counts(spark, data_dir))
    )


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the feed and the history over each feature's saved bins.

    The population stability index (PSI) equals the IV with the source dataset as the label. Above about 0.25, the
    saved WoE values should be refitted.
    """
    baseline_df = read_history(spark, data_dir).select(
        *TRANSACTION_FEATURES, lit(0).alias("delivered")
    )
    feed_df = distinct_deliveries(
        read_table(spark, data_dir, "txn_feed"), *TRANSACTION_FEATURES
    )
    combined_df = format_pricing_strategies(
        baseline_df.union(feed_df.select(*TRANSACTION_FEATURES, lit(1)))
    )
    counts_df = bin_counts(
        combined_df, "delivered", load_rules(spark, data_dir, TRANSACTION_FEATURES)
    )
    return woe.information_values(counts_df).withColumnRenamed(
        "info_value", "stability_index"
    )


def select_by_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every prepared row with only the features whose IV on the train split is at least 0.02."""
    training_set = select_informative_features(
        spark, table_path(data_dir, "model_rows"), scratch_folder(spark)
    )
    return training_set.rows.select(
        "row_id",
        "split_name",
        lit(",".join(training_set.features)).alias("features"),
        array(*training_set.features).cast("array<double>").alias("feature_values"),
        LABEL,
    )


def variable_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the raw columns, flagging those that are uninformative, mostly missing or nearly constant."""
    return screen_variables(
        spark, history_path(data_dir), outcomes_path(data_dir), scratch_folder(spark)
    )


def training_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard train and test tables from raw transactions, and read them back."""
    training_set = build_training_set(
        spark, history_path(data_dir), scratch_folder(spark)
    )
    return training_set.rows.select(
        "transaction_id", "split_name", *training_set.features, LABEL
    )


def training_set_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read back the customer-holdout train and test tables, with the selected features' WoE in an array."""
    training_set = build_holdout_training_set(
        spark, history_path(data_dir), scratch_folder(spark)
    )
    return training_set.rows.select(
        "transaction_id",
        "customer_id",
        "split_name",
        lit(",".join(encoded_features(training_set.features))).alias("features"),
        array(*training_set.features).cast("array<double>").alias("woe_values"),
        LABEL,
    )


def bin_fitting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save bin rules for all twelve features against the proxy label, and return every bin with its WoE."""
    return fit_bins(spark, history_path(data_dir), scratch_folder(spark))
