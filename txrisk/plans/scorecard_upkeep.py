"""Scorecard maintenance jobs: bin fitting, refitting with revised bins, backtesting and calibration checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, posexplode

from txrisk.functions.logistic import predicted_label
from txrisk.operators import bin_rules, rfms
from txrisk.operators.bin_fitting import fit_rules
from txrisk.operators.columns import format_pricing_strategies
from txrisk.operators.label_counts import (
    bin_counts,
    check_both_labels,
    value_counts_to_bin_counts,
    value_counts,
    weighted_value_counts,
)
from txrisk.operators.metrics import (
    calibration_bands,
    confusion_counts,
    evaluate,
    cumulative_score_counts,
)
from txrisk.operators.models import fit_logistic
from txrisk.operators.outcomes import customers_with_outcome
from txrisk.operators.rank_scale import rank_knots, build_rank_scale
from txrisk.operators.scorecard import Scorecard, encoded_features
from txrisk.operators.woe import MAX_BINS, woe_table, woe_values
from txrisk.plans.model_training import LOGISTIC_MODEL_NAME
from txrisk.schema import (
    CATEGORICALS,
    LABEL,
    MEASURES,
    MODEL_FEATURES,
    TRANSACTION_NUMBERS,
)
from txrisk.sources import model_store
from txrisk.sources.storage import materialise, scratch_scope
from txrisk.sources.tables import (
    read_parquet,
    read_transactions,
    materialise_small_table,
    create_small_table,
    write_small_table,
    write_table,
)

# Round mean probabilities so that floating-point noise does not break ties between customers.
_PROBABILITY_DECIMALS = 9

_COUNTS = ["customer_count", "tp", "fp", "tn", "fn"]


@scratch_scope()
def fit_bins(spark: SparkSession, transactions: str, output: str) -> DataFrame:
    """Fit bin rules for all twelve features against the proxy label, and save them for downstream jobs.

    Overwrites the scorecard tables ``bin_rules``, ``saved_woe`` and ``saved_knots`` in ``output``, and ``bins``
    (returned), which has each bin's lower cut point or levels, counts and WoE under the reloaded rules.
    """
    txn_df = read_transactions(spark, transactions)
    customers_df = materialise(rfms.label_customers(txn_df))
    customer_features = [*MEASURES, "risk_score"]
    labelled_df = format_pricing_strategies(
        rfms.join_customer_columns(txn_df, customers_df)
    )
    weighted_df = customers_df.selectExpr(
        "*", "frequency AS row_count", "frequency * risk_label AS event_count"
    )
    txn_counts_df = value_counts(
        labelled_df, "risk_label", TRANSACTION_NUMBERS, CATEGORICALS
    )
    counts_df = check_both_labels(
        materialise(
            txn_counts_df.union(weighted_value_counts(weighted_df, customer_features))
        )
    )

    rules_df = bin_rules.rules_to_table(
        spark,
        fit_rules(counts_df, [*TRANSACTION_NUMBERS, *customer_features], CATEGORICALS),
    )
    if conflict := rules_df.filter("level_lists IS NOT NULL").first():
        raise ValueError(
            f"A level of {conflict.feature} can't be listed with the separator {bin_rules.LEVEL_SEPARATOR}"
        )
    write_small_table(rules_df.drop("level_lists"), output, "bin_rules")
    model_store.save_rank_scale(
        spark, build_rank_scale(rank_knots(customers_df, rfms.RISK_RISES_WITH)), output
    )

    rules = model_store.load_rules(spark, output)
    woe_df = woe_table(value_counts_to_bin_counts(counts_df, rules)).join(
        _bin_contents(rules_df), ["feature", "bin_no"], "left"
    )
    columns = [
        "feature",
        "bin_no",
        "lower_cut",
        "level_group",
        "count_0",
        "count_1",
        "woe",
    ]
    bins_df = write_table(woe_df.select(*columns), output, "bins")
    write_small_table(bins_df.select("feature", "bin_no", "woe"), output, "saved_woe")
    return bins_df


@scratch_scope()
def refit_scorecard(
    spark: SparkSession,
    history: str,
    outcomes: str,
    model: str,
    models: str,
    revision: str = "revised",
) -> str:
    """Apply a scorecard's revised bin rules, and refit its WoE values and weights on observed defaults.

    Saves a complete new scorecard, with the same rank scale, under ``models`` and returns its path.
    """
    revised_df = bin_rules.apply_revision(
        model_store.read_scorecard_table(spark, model, "bin_rules"), revision
    )
    rules = bin_rules.rules_from_table(revised_df)
    rank_scale = model_store.load_rank_scale(spark, model)
    woe_rules = bin_rules.rules_from_table(revised_df, encoded_features(MODEL_FEATURES))

    txn_df = read_transactions(spark, history)
    measures_df = rank_scale.with_risk_score(rfms.customer_measures(txn_df))
    customers_df = customers_with_outcome(measures_df, read_parquet(spark, outcomes))
    joined_df = rfms.join_customer_columns(
        txn_df, materialise(customers_df), lists_everyone=False
    )
    feature_columns = {*encoded_features(MODEL_FEATURES), *MODEL_FEATURES}.intersection(
        joined_df.columns
    )
    labelled_df = materialise(
        format_pricing_strategies(joined_df).select(
            *sorted(feature_columns), col("defaulted").alias(LABEL)
        )
    )

    bins_df = check_both_labels(
        materialise_small_table(
            bin_counts(labelled_df, LABEL, woe_rules), MAX_BINS, "bins"
        )
    )
    woe = woe_values(woe_table(bins_df))
    fitted_model = fit_logistic(
        materialise(
            bin_rules.with_woe(labelled_df, woe_rules, woe).select(
                *MODEL_FEATURES, LABEL
            )
        )
    )
    model_path = model_store.save_model(
        spark, fitted_model, models, LOGISTIC_MODEL_NAME
    )
    model_store.save_scorecard(
        spark, Scorecard(rules, woe, fitted_model.weights, rank_scale), model_path
    )
    return model_path


@scratch_scope()
def backtest_scorecard(
    spark: SparkSession, history: str, outcomes: str, model: str, output: str
) -> DataFrame:
    """Backtest a saved scorecard against observed defaults, with the risk score as a baseline.

    Overwrites two tables in ``output``: ``customers``, with each customer's mean probability, risk score and outcome,
    and ``backtest`` (returned), with metrics for both scores over the customers who have a score and an outcome.
    """
    scorecard = model_store.load_scorecard(spark, model)
    txn_df = read_transactions(spark, history)
    measures_df = scorecard.describe_customers(txn_df)
    means_df = _mean_probabilities(scorecard.score(txn_df, measures_df))
    baseline_df = rfms.label_measures(measures_df).select(
        "customer_id", "risk_score", "risk_label"
    )
    outcomes_df = read_parquet(spark, outcomes).select("customer_id", "defaulted")
    customers_df = write_table(
        baseline_df.join(means_df, "customer_id").join(
            outcomes_df, "customer_id", "left"
        ),
        output,
        "customers",
    )

    def unpivot_scores(scorecard_column: Column, baseline_column: Column) -> DataFrame:
        score_columns = [
            scorecard_column.alias("scorecard"),
            baseline_column.alias("risk_score"),
        ]
        scored_df = customers_df.filter("mean_probability IS NOT NULL")
        return scored_df.unpivot(
            col("defaulted").alias(LABEL), score_columns, "score_name", "probability"
        )

    by = ["score_name"]
    mean_probability = col("mean_probability")
    confusion_df = confusion_counts(
        unpivot_scores(predicted_label(mean_probability), col("risk_label")), by
    )
    auc_ks_df = evaluate(
        cumulative_score_counts(
            unpivot_scores(mean_probability, col("risk_score")), by
        ),
        by,
    ).select(*by, "auc", "ks")
    names_df = create_small_table(
        spark, [("scorecard",), ("risk_score",)], "score_name string"
    )
    metrics_df = (
        names_df.join(confusion_df, by, "left")
        .join(auc_ks_df, by, "left")
        .withColumnRenamed("row_count", _COUNTS[0])
    )
    return write_table(
        metrics_df.select(*by, *_COUNTS, "accuracy", "auc", "ks").fillna(0, _COUNTS),
        output,
        "backtest",
    )


@scratch_scope()
def check_calibration(
    spark: SparkSession,
    history: str,
    outcomes: str,
    model: str,
    output: str,
    bands: int = 10,
) -> DataFrame:
    """Check whether a saved scorecard's probabilities are calibrated, as pricing and provisioning assume.

    Overwrites the table ``calibration`` in ``output`` and returns it: the predicted and observed default rates per
    band of mean customer probability. Customers without a score or a known outcome are excluded.
    """
    scorecard = model_store.load_scorecard(spark, model)
    txn_df = read_transactions(spark, history)
    means_df = _mean_probabilities(
        scorecard.score(txn_df, scorecard.describe_customers(txn_df))
    )
    outcomes_df = read_parquet(spark, outcomes).select(
        "customer_id", col("defaulted").alias(LABEL)
    )
    labelled_df = means_df.withColumnRenamed("mean_probability", "probability").join(
        outcomes_df, "customer_id"
    )
    calibration_df = calibration_bands(labelled_df, bands=bands).withColumnRenamed(
        "row_count", "customer_count"
    )
    return write_table(calibration_df, output, "calibration")


def _mean_probabilities(scored_df: DataFrame) -> DataFrame:
    mean_probability = F.round(avg("probability"), _PROBABILITY_DECIMALS)
    return scored_df.groupBy("customer_id").agg(
        mean_probability.alias("mean_probability")
    )


def _bin_contents(rules_df: DataFrame) -> DataFrame:
    """Explode stored rules into each bin's ``lower_cut`` or ``level_group``, omitting the first numeric bin."""
    cuts_df = rules_df.select(
        "feature", posexplode("cuts").alias("bin_no", "lower_cut")
    )
    groups_df = rules_df.select(
        "feature", posexplode("level_groups").alias("bin_no", "level_group")
    )
    return cuts_df.withColumn("bin_no", col("bin_no") + 1).unionByName(
        groups_df, allowMissingColumns=True
    )
