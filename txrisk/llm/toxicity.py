"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

The training sample is split into folds. Features use out-of-fold lexicons to avoid target leakage, so lexicon hits
are no more reliable in training than on unseen texts. One fold is held out from tree training for calibration.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from txrisk.llm.frames import unpack_columns, pack_columns
from txrisk.llm.labelled import (
    MAX_TRAINING_ROWS,
    held_for_fitting,
    count_labels,
    sample_training_data,
)
from txrisk.llm.runtime import STEP_SPARK_CONF, text_udf
from txrisk.llm.toxic_features import FEATURES, INSULTS, extract_toxicity_features
from txrisk.llm.toxic_lexicon import learn_lexicons
from txrisk.session import session_settings
from txrisk.sources.storage import join_path, materialise, scratch_scope
from txrisk.sources.tables import read_table, create_small_table, write_small_table

TOXICITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicitySettings:
    """Training configuration: the predefined lexicon, hyperparameters and maximum sample size."""

    listed_terms: Sequence[str] = INSULTS
    trees: int = 20
    max_depth: int = 3
    folds: int = 5
    max_training_rows: int = MAX_TRAINING_ROWS
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """The predefined and learned lexicons, and the pipeline that maps ``features`` to a calibrated ``score``."""

    listed_terms: Sequence[str]
    learned_terms: Sequence[str]
    stages: PipelineModel

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to a directory, which must not already contain one."""
        self.stages.save(join_path(model_dir, "stages"))
        lexicons = [(list(self.listed_terms), list(self.learned_terms))]
        write_small_table(
            create_small_table(
                spark, lexicons, "listed array<string>, learned array<string>"
            ),
            model_dir,
            "terms",
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ToxicityModel":
        """Load a saved model."""
        return cls(
            *read_table(spark, model_dir, "terms").first(),
            PipelineModel.load(join_path(model_dir, "stages")),
        )


@scratch_scope()
def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on (``doc_id``, ``text``) and (``doc_id``, ``label``), where 1 is toxic. See ``sample_training_data``.

    If the training folds lack either class, the model always predicts the fraction of toxic examples, or 0 if there
    are none.
    """
    fold = pmod(xxhash64("text", lit(settings.seed)), lit(settings.folds))
    with session_settings(docs.sparkSession, STEP_SPARK_CONF):
        sample = materialise(
            sample_training_data(docs, labels, settings.max_training_rows).withColumn(
                "fold", fold
            )
        )
        *fold_lexicons, learned_terms = learn_lexicons(
            sample, settings.folds, settings.listed_terms
        )
    features = _features_column(
        docs.sparkSession, settings.listed_terms, fold_lexicons, col("fold")
    )
    with held_for_fitting(
        sample.select("label", "fold", features.alias("features"))
    ) as examples:
        stages = _fit_stages(
            examples.withColumn("features", array_to_vector("features")), settings
        )
    return ToxicityModel(settings.listed_terms, learned_terms, PipelineModel(stages))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` as a whole is toxic. A null text is scored as empty."""
    return unpack_columns(_apply_model(docs, model), "score")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` with a toxicity score below ``threshold``."""
    return unpack_columns(_apply_model(docs, model).filter(col("score") < threshold))


def _apply_model(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    features = _features_column(
        docs.sparkSession, model.listed_terms, [model.learned_terms], lit(0)
    )
    features_df = pack_columns(docs, features.alias("features"))
    return model.stages.transform(
        features_df.withColumn("features", array_to_vector("features"))
    )


def _features_column(
    spark: SparkSession,
    listed: Sequence[str],
    lexicons: Sequence[Sequence[str]],
    lexicon_index: Column,
) -> Column:
    return text_udf(
        spark, partial(_extract_features_batch, listed, lexicons), "array<double>"
    )("text", lexicon_index)


def _extract_features_batch(
    listed: Sequence[str],
    lexicons: Sequence[Sequence[str]],
    texts: pa.Array,
    choices: pa.Array,
) -> pa.Array:
    features = np.empty((len(texts), len(FEATURES)))
    for lexicon_index in choices.unique().to_pylist():
        row_mask = choices.to_numpy() == lexicon_index
        features[row_mask] = extract_toxicity_features(
            texts.filter(row_mask), listed, lexicons[lexicon_index]
        )
    return pa.FixedSizeListArray.from_arrays(features.ravel(), len(FEATURES))


def _fit_stages(examples: DataFrame, settings: ToxicitySettings) -> list:
    train_df = examples.filter("fold > 0")
    calibration_df = examples.filter("fold = 0")
    if not all(count_labels(train_df)):
        clean_count, toxic_count = count_labels(examples)
        return [
            SQLTransformer(
                statement=f"SELECT *, {toxic_count / max(clean_count + toxic_count, 1)!r}D AS score FROM __THIS__"
            )
        ]

    gbt = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=64,
        minInstancesPerNode=3,
        seed=settings.seed,
    )
    gbt_model = gbt.fit(train_df)
    # Anchor the calibration curve with one fully confident example per class, for ranges the fold doesn't cover.
    anchors = create_small_table(
        examples.sparkSession,
        [(0, [1.0, 0.0]), (1, [0.0, 1.0])],
        "label int, odds array<double>",
    )
    predictions = gbt_model.transform(calibration_df).select("label", "probability")
    calibrator = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    return [
        gbt_model,
        calibrator.fit(
            predictions.union(
                anchors.select("label", array_to_vector("odds"))
            ).coalesce(1)
        ),
    ]
