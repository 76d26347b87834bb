"""Default risk models: L1 logistic regression and a Spark ML random forest."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from txrisk.checks import require_both_labels, require_columns
from txrisk.functions.logistic import INTERCEPT, logistic_probability, predicted_label
from txrisk.operators import forest_growth
from txrisk.operators.columns import drop_missing
from txrisk.operators.forest_export import as_spark_forest
from txrisk.operators.lasso import fit_lasso
from txrisk.operators.shared_trees import SharedTree
from txrisk.operators.splits import spread_by_content
from txrisk.schema import LABEL, MODEL_FEATURES, WOE_SUFFIX
from txrisk.sources.storage import scratch_scope
from txrisk.sources.tables import create_small_table

# Inverse regularisation strength: the weight of the total log loss relative to the L1 norm of the coefficients.
LOSS_WEIGHT = 0.9

WEIGHT_SCHEMA = "term string, weight double"

# Declaring the number of classes saves each fit a pass over the data to infer it.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Spark ML traverses every tree row by row during training. Above this row count, vectorised histograms are faster.
_MAX_ROWS_FITTED_ONE_BY_ONE = 500_000

# Forest training caches a bootstrap count per row and tree, about a kilobyte per row.
_MAX_FOREST_ROWS_PER_TASK = 250_000

# Below that cap, this many rows get one task, and the task count grows with the square root of the row count.
_SINGLE_TASK_FOREST_ROWS = 500


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression intercept and coefficients, on the original feature scale."""

    weights: Mapping[str, float]


Model = LogisticModel | PipelineModel


class _ForestModel(RandomForestClassificationModel):
    """Makes ``trees`` a plain property; otherwise PySpark 4.1 spends seconds wrapping every tree after each fit."""

    @property
    def trees(self) -> list:
        return super().trees


class _ForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> _ForestModel:
        return _ForestModel(java_model)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``split_features`` defaults to floor(sqrt(12)) for twelve features."""

    trees: int = 200
    max_depth: int = 5
    min_leaf: int = 5
    split_features: int = 3
    seed: int = 42

    def estimator(self) -> RandomForestClassifier:
        """Build a Spark ML estimator with these settings."""
        return _ForestClassifier(
            labelCol=LABEL,
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf,
            featureSubsetStrategy=str(self.split_features),
            seed=self.seed,
        )


def _assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def _prepare_training_rows(
    train: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Select ``columns`` and the label, and return the complete rows and their count. Both classes must be present."""
    rows = drop_missing(train, [*columns, LABEL]).select(*columns, LABEL)
    row_count, event_count = rows.agg(count("*"), F.sum(LABEL)).first()
    require_both_labels(row_count, event_count)
    return rows, row_count


def fit_logistic(
    train: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    loss_weight: float = LOSS_WEIGHT,
) -> LogisticModel:
    """Fit a logistic model on unscaled features, minimising the L1 penalty plus ``loss_weight`` times total log loss.

    ``train`` should be materialised. The intercept is not penalised, and rows with a missing feature are dropped.
    The solver runs to convergence, even when a feature separates the classes, and raises if it cannot converge.
    """
    rows, _ = _prepare_training_rows(train, features)
    feature_array = array(*[col(name).cast("double") for name in features])
    examples = rows.select(feature_array.alias("features"), col(LABEL).alias("label"))
    weights = fit_lasso(examples, len(features), 1 / loss_weight)
    return LogisticModel(dict(zip([INTERCEPT, *features], weights)))


@contextmanager
def forest_vectors(
    rows: DataFrame, row_count: int, features: Sequence[str]
) -> Iterator[DataFrame]:
    """Assemble ``rows``, which must have no missing values, into feature vectors cached for the duration of a fit.

    Rows are partitioned and sorted by content, and the partition count depends only on the row count. This keeps
    bootstrap sampling deterministic across clusters and when partitions are recomputed after an executor failure.
    Low-cardinality columns come first in the sort key so that adjacent rows follow the same tree paths, which is
    significantly faster.
    """
    min_partitions = math.ceil(math.sqrt(row_count / _SINGLE_TASK_FOREST_ROWS))
    partitioned_df = spread_by_content(
        rows, max(min_partitions, math.ceil(row_count / _MAX_FOREST_ROWS_PER_TASK))
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        *sorted(rows.columns, key=lambda name: not name.endswith(WOE_SUFFIX))
    )
    label = col(LABEL).alias(LABEL, metadata=_BINARY_LABEL_METADATA)
    vectors = _assembler(features).transform(sorted_df).select("features", label)
    try:
        yield vectors.persist()
    finally:
        vectors.unpersist()


def fit_forest(
    train: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    settings: ForestSettings = ForestSettings(),
) -> PipelineModel:
    """Fit a random forest, dropping rows with a missing feature.

    Large datasets use the same histogram-based trainer as the hyperparameter search. It follows Spark ML's
    algorithm but draws different random samples.
    """
    rows, row_count = _prepare_training_rows(train, features)
    if row_count > _MAX_ROWS_FITTED_ONE_BY_ONE and settings.max_depth > 0:
        return PipelineModel(
            [
                _assembler(features),
                _fit_histogram_forest(rows, row_count, features, settings),
            ]
        )
    with forest_vectors(rows, row_count, features) as vectors:
        return PipelineModel([_assembler(features), settings.estimator().fit(vectors)])


@scratch_scope()
def _fit_histogram_forest(
    rows: DataFrame, row_count: int, features: Sequence[str], settings: ForestSettings
) -> RandomForestClassificationModel:
    """Train a forest on all rows by assigning them to fold 1 and holding out the empty fold 0."""
    examples = forest_growth.to_training_examples(
        rows.withColumn("fold_no", lit(1)), features, settings.seed
    )
    bin_edges = forest_growth.compute_bin_edges(examples, [0])
    blocks = forest_growth.build_binned_blocks(examples, bin_edges, row_count).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    tree_params = (len(features), settings.split_features, [settings.min_leaf])
    trees = {
        (0, tree_index): SharedTree.root(settings.seed, tree_index, *tree_params)
        for tree_index in range(settings.trees)
    }
    try:
        for _ in range(settings.max_depth):
            trees = forest_growth.grow_next_level(blocks, trees)
    finally:
        blocks.unpersist()
    return as_spark_forest(
        rows.sparkSession,
        [trees[key] for key in sorted(trees)],
        bin_edges[0],
        settings.estimator(),
    )


def get_model_features(model: Model) -> list[str]:
    """Return the model's input column names."""
    if isinstance(model, LogisticModel):
        return [term for term in model.weights if term != INTERCEPT]
    return model.stages[0].getInputCols()


def predict(model: Model, rows: DataFrame) -> DataFrame:
    """Add the positive-class ``probability`` and the ``prediction``, dropping rows with a missing feature."""
    complete_df = drop_missing(rows, get_model_features(model))
    if isinstance(model, LogisticModel):
        return with_predictions(complete_df, model.weights)
    scored_df = model.transform(complete_df)
    probabilities_df = scored_df.select(
        *rows.columns, vector_to_array("probability")[1].alias("probability")
    )
    return probabilities_df.withColumn(
        "prediction", predicted_label(col("probability"))
    )


def with_predictions(rows: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Add a logistic model's ``probability`` and ``prediction``; both are null if a feature is missing."""
    require_columns(rows, [term for term in weights if term != INTERCEPT])
    scored_df = rows.withColumn("probability", logistic_probability(weights))
    return scored_df.withColumn("prediction", predicted_label(col("probability")))


def weights_table(spark: SparkSession, weights: Mapping[str, float]) -> DataFrame:
    """Convert logistic regression weights to a DataFrame for storage."""
    return create_small_table(spark, weights.items(), WEIGHT_SCHEMA)


def forest_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return normalised Gini feature importances, ranked in descending order with ties broken by name."""
    importances = zip(
        get_model_features(model),
        model.stages[-1].featureImportances.toArray().tolist(),
    )
    sorted_importances = sorted(importances, key=lambda item: (-item[1], item[0]))
    rows = [(*item, rank) for rank, item in enumerate(sorted_importances, start=1)]
    return create_small_table(
        spark, rows, "feature string, importance double, importance_rank int"
    )
