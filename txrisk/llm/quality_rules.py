"""An interpretable quality classifier based on a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Each decision path in a shallow random forest trained on text statistics is a candidate rule. Lasso logistic
regression selects and weights a small subset, which is compiled into a single column expression.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr

from txrisk.llm.frames import unpack_columns, pack_columns, with_struct_fields
from txrisk.llm.labelled import (
    MAX_TRAINING_ROWS,
    held_for_fitting,
    count_labels,
    sample_training_data,
)
from txrisk.llm.runtime import text_udf
from txrisk.llm.text_statistics import STATISTICS, text_statistics
from txrisk.operators.lasso import fit_lasso
from txrisk.sources.tables import create_small_table

_BRANCH_PATTERN = re.compile(
    r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True)
class RuleSettings:
    """Training settings: random forest parameters, the per-row lasso penalty and the training sample limit."""

    trees: int = 30
    max_conditions: int = 3
    penalty: float = 0.002
    max_training_rows: int = MAX_TRAINING_ROWS
    seed: int = 0


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of good quality are the intercept plus the weights of all matching rules.

    A rule is an SQL condition on the text statistics, such as ``symbol_share <= 0.02D AND word_count > 12.5D``.
    """

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the text statistics columns."""
        terms = [
            f"IF({rule}, {weight!r}D, 0D)" for rule, weight in self.weights.items()
        ]
        return expr(
            f"1 / (1 + exp(-{_balanced_sum([f'({self.intercept!r}D)', *terms])}))"
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Export (``rule``, ``weight``) rows for review or storage. The intercept is stored as the rule ``TRUE``."""
        return create_small_table(
            spark,
            [("TRUE", self.intercept), *self.weights.items()],
            "rule string, weight double",
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "RuleEnsemble":
        """Load an ensemble from the output of ``to_table``."""
        weights = dict(sorted(table.select("rule", "weight").collect()))
        return cls(weights.pop("TRUE"), weights)


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> RuleEnsemble:
    """Fit a rule ensemble on documents (``doc_id``, ``text``) and labels (``doc_id``, ``label``), where 1 is good.

    Training rows are selected by ``sample_training_data``. If either class is missing, the ensemble has no rules
    and every score is the smoothed positive rate.
    """
    sample = sample_training_data(docs, labels, settings.max_training_rows)
    with held_for_fitting(_with_statistics(sample).drop("text")) as examples:
        n_negative, n_positive = count_labels(examples)
        rules = (
            _generate_candidate_rules(examples, settings)
            if n_negative and n_positive
            else []
        )
        if not rules:
            return RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)), {})
        rule_features = expr(
            f"CAST(array({', '.join(rules)}) AS ARRAY<DOUBLE>) AS features"
        )
        with held_for_fitting(examples.select(rule_features, "label")) as indicators:
            intercept, *weights = fit_lasso(
                indicators, len(rules), settings.penalty * (n_negative + n_positive)
            )
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def score_quality(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is of good quality. Null text is treated as empty."""
    return unpack_columns(
        _with_statistics(pack_columns(docs, "text")), score=ensemble.probability()
    )


def _with_statistics(df: DataFrame) -> DataFrame:
    statistics_udf = text_udf(
        df.sparkSession,
        text_statistics,
        ", ".join(f"{name} double" for name in STATISTICS),
    )
    return with_struct_fields(df, statistics_udf("text"))


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build an SQL sum as a balanced tree, so it stays shallow enough for the optimiser with any number of terms."""
    middle = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:middle])} + {_balanced_sum(terms[middle:])})"
        if middle
        else terms[0]
    )


def _generate_candidate_rules(examples: DataFrame, settings: RuleSettings) -> list[str]:
    forest_params = {"numTrees": settings.trees, "maxDepth": settings.max_conditions}
    forest = RandomForestClassifier(
        **forest_params, maxBins=128, minInstancesPerNode=2, seed=settings.seed
    )
    model = forest.fit(
        examples.select("label", array_to_vector(array(*STATISTICS)).alias("features"))
    )
    return sorted(set(parse_tree_paths(model.toDebugString, STATISTICS)))


def parse_tree_paths(debug_string: str, feature_names: Sequence[str]) -> Iterator[str]:
    """Yield each decision path in a Spark ML debug string as SQL, keeping only each feature's tightest bounds."""
    path = {}
    for indent, feature, operator, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = {
            depth: condition for depth, condition in path.items() if depth < len(indent)
        }
        path[len(indent)] = (feature_names[int(feature)], operator), float(threshold)
        yield " AND ".join(
            f"{name} {op} {bound!r}D"
            for (name, op), bound in sorted(dict(path.values()).items())
        )
