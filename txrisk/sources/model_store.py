"""Save and load models and scorecards.

A model's folder name includes the time it was saved. It contains a Spark ML forest or a logistic model's
``coefficients`` and, for a scorecard, the small tables ``bin_rules``, ``saved_woe``, ``saved_weights`` and
``saved_knots``. Scoring reads only these four tables, so a scorecard can also be reviewed or written by hand.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from txrisk.checks import collect_with_limit
from txrisk.functions.logistic import INTERCEPT
from txrisk.operators.bin_rules import (
    BASE_RULE_SET,
    RULE_SCHEMA,
    BinRule,
    WoeValues,
    rules_from_table,
    select_active_rules,
    rules_to_table,
)
from txrisk.operators.models import WEIGHT_SCHEMA, LogisticModel, Model, weights_table
from txrisk.operators.rank_scale import KNOT_SCHEMA, RankScale
from txrisk.operators.scorecard import Scorecard, encoded_features
from txrisk.operators.woe import woe_values
from txrisk.session import run_concurrently
from txrisk.sources.storage import join_path, exists, list_names
from txrisk.sources.tables import create_small_table, table_path, write_small_table

# Timestamp suffix of a saved model's name: dd-mm-YYYY-HH-MM-SS-00.
TIMESTAMP_FORMAT = "%d-%m-%Y-%H-%M-%S-00"

_SCHEMAS = {
    "bin_rules": f"{RULE_SCHEMA}, in_force boolean",
    "coefficients": WEIGHT_SCHEMA,
    "saved_woe": "feature string, bin_no int, woe double",
    "saved_weights": WEIGHT_SCHEMA,
    "saved_knots": KNOT_SCHEMA,
}
_MAX_ROWS = 100_000


def save_model(
    spark: SparkSession,
    model: Model,
    folder: str,
    name: str,
    now: datetime | None = None,
) -> str:
    """Save the model to ``<folder>/<name>-dd-mm-YYYY-HH-MM-SS-00`` (UTC) and return that path.

    Existing models are never overwritten: the timestamp is incremented by one second until the path is unused.
    """
    timestamp = now or datetime.now(timezone.utc)
    while exists(
        spark,
        path := join_path(folder, f"{name}-{timestamp.strftime(TIMESTAMP_FORMAT)}"),
    ):
        timestamp += timedelta(seconds=1)
    if isinstance(model, LogisticModel):
        write_small_table(weights_table(spark, model.weights), path, "coefficients")
    else:
        model.write().save(path)
    return path


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the model saved at ``path``."""
    if exists(spark, table_path(path, "coefficients")):
        return LogisticModel(
            dict(
                collect_with_limit(
                    read_scorecard_table(spark, path, "coefficients"),
                    _MAX_ROWS,
                    "model terms",
                )
            )
        )
    if not exists(spark, join_path(path, "metadata")):
        raise FileNotFoundError(f"There is no saved model at {path}")
    return PipelineModel.load(path)


def list_saved_models(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Return the paths of the models saved under ``name``, oldest first."""
    versions = []
    for entry in list_names(spark, folder):
        try:
            versions.append(
                (
                    datetime.strptime(entry.removeprefix(f"{name}-"), TIMESTAMP_FORMAT),
                    join_path(folder, entry),
                )
            )
        except ValueError:
            continue
    return [path for _, path in sorted(versions)]


def read_scorecard_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the scorecard table ``name`` with its expected schema."""
    location = table_path(folder, name)
    if not exists(spark, location):
        raise FileNotFoundError(f"The saved model lacks its table {name}: {location}")
    return spark.read.schema(_SCHEMAS[name]).parquet(location)


def load_rules(
    spark: SparkSession, folder: str, features: Sequence[str] | None = None
) -> list[BinRule]:
    """Load the active bin rules for ``features``, or for all features by default."""
    return rules_from_table(
        select_active_rules(read_scorecard_table(spark, folder, "bin_rules")), features
    )


def load_woe(spark: SparkSession, folder: str) -> WoeValues:
    """Load the weight of evidence (WoE) of each bin in the base rule set."""
    return woe_values(read_scorecard_table(spark, folder, "saved_woe"))


def load_weights(spark: SparkSession, folder: str) -> dict[str, float]:
    """Load the logistic regression weights, keyed by term."""
    weights = dict(
        collect_with_limit(
            read_scorecard_table(spark, folder, "saved_weights"),
            _MAX_ROWS,
            "model terms",
        )
    )
    if INTERCEPT not in weights:
        raise ValueError(f"The saved weights in {folder} have no term {INTERCEPT!r}")
    return weights


def load_rank_scale(spark: SparkSession, folder: str) -> RankScale:
    """Load the scale that maps customer measures to ranks."""
    return RankScale.from_rows(
        collect_with_limit(
            read_scorecard_table(spark, folder, "saved_knots"), _MAX_ROWS, "knots"
        )
    )


def save_rank_scale(spark: SparkSession, scale: RankScale, folder: str) -> None:
    """Save a rank scale to the ``saved_knots`` table read by ``load_rank_scale``."""
    write_small_table(scale.to_table(spark), folder, "saved_knots")


def load_scorecard(spark: SparkSession, folder: str) -> Scorecard:
    """Load a scorecard, raising an error that names any missing table or rule, or a rule with stale WoE values."""
    loaders = (
        load_rules,
        load_woe,
        load_weights,
        load_rank_scale,
        _get_revised_features,
    )
    *components, revised_features = run_concurrently(
        spark, *[partial(loader, spark, folder) for loader in loaders]
    )
    scorecard = Scorecard(*components)
    if stale := sorted(
        revised_features.intersection(encoded_features(scorecard.weights))
    ):
        raise ValueError(
            f"The saved WoE values predate the revised bins of {', '.join(stale)}: refit the scorecard"
        )
    return scorecard


def _get_revised_features(spark: SparkSession, folder: str) -> set[str]:
    rules_df = select_active_rules(read_scorecard_table(spark, folder, "bin_rules"))
    revised_df = rules_df.filter(rules_df["rule_set"] != BASE_RULE_SET).select(
        "feature"
    )
    return {
        row.feature for row in collect_with_limit(revised_df, _MAX_ROWS, "bin rules")
    }


def save_scorecard(spark: SparkSession, scorecard: Scorecard, folder: str) -> None:
    """Save a scorecard's tables. The weights are written last, so they serve as a completion marker."""
    woe_rows = [
        (feature, *entry)
        for feature, by_bin in scorecard.woe.items()
        for entry in sorted(by_bin.items())
    ]
    write_small_table(rules_to_table(spark, scorecard.rules), folder, "bin_rules")
    write_small_table(
        create_small_table(spark, woe_rows, _SCHEMAS["saved_woe"]), folder, "saved_woe"
    )
    save_rank_scale(spark, scorecard.rank_scale, folder)
    write_small_table(weights_table(spark, scorecard.weights), folder, "saved_weights")
