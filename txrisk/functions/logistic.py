"""Column expressions for logistic regression probabilities and predicted labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, nanvl

from txrisk.functions.values import normalize_double

INTERCEPT = "intercept"

# Label 1 is predicted strictly above this probability.
DECISION_THRESHOLD = 0.5


def logistic_probability(weights: Mapping[str, float]) -> Column:
    """Compute 1 / (1 + e^-z), where z is the intercept plus the weighted feature sum; null if any feature is missing.

    Terms are summed in name order, so the floating-point result does not depend on the order of ``weights``.
    """
    terms = [
        normalize_double(term) * weights[term]
        for term in sorted(weights)
        if term != INTERCEPT
    ]
    return nanvl(1 / (1 + exp(-sum(terms, lit(float(weights[INTERCEPT]))))), lit(None))


def predicted_label(probability: Column) -> Column:
    """Return 1 above the decision threshold and 0 otherwise, or null if the probability is null."""
    return (probability > DECISION_THRESHOLD).cast("int")
