"""Learn lexicons of words and stems that indicate toxicity from labelled texts in any language."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    btrim,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    xxhash64,
)

from txrisk.llm.runtime import text_udf
from txrisk.llm.toxic_features import text_terms

# Minimum gain to select a term: newly covered toxic texts minus matching clean texts.
_MIN_GAIN = 3

# Maximum number of candidate terms, which bounds the model size.
_MAX_CANDIDATES = 20_000


def learn_lexicons(
    sample: DataFrame, num_folds: int, listed: Sequence[str]
) -> list[list[str]]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon learned from all folds.

    ``sample`` must be a materialised, bounded DataFrame of (``text``, ``label``, ``fold``).

    Terms are selected greedily to cover toxic texts not yet covered by ``listed`` or an earlier term, which excludes
    the benign words of heavily duplicated toxic texts. An incidental mention in a long text counts neither for nor
    against a term; the classifier is responsible for distinguishing such low densities from abusive ones.
    """
    spark = sample.sparkSession
    terms_udf = text_udf(spark, partial(text_terms, listed=listed), "array<string>")

    def explode_terms(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("text", terms_udf("text"))
            .withColumn("term", explode("text"))
            .drop("text")
        )

    clean_counts_by_fold = [
        count_if(expr(f"label = 0 AND fold = {fold}")) for fold in range(num_folds)
    ]
    term_counts = (
        explode_terms(sample)
        .groupBy("term")
        .agg(
            F.sum("label").alias("toxic"),
            count("*").alias("texts"),
            array(*clean_counts_by_fold).alias("clean"),
        )
    )
    eligible_terms = term_counts.filter(
        expr(f"toxic >= {_MIN_GAIN} AND 2 * toxic > texts")
        | col("term").isin(list(listed))
    )
    # Break ties in favour of the longest term, which matches the fewest benign words.
    longest_first = length(btrim("term", lit("*"))).desc()
    candidates = (
        eligible_terms.orderBy(expr("texts - 2 * toxic"), longest_first, "term")
        .limit(_MAX_CANDIDATES)
        .collect()
    )
    if not candidates:
        return [[] for _ in range(num_folds + 1)]

    terms = [row.term for row in candidates]
    term_lookup_df = spark.createDataFrame(
        pa.table({"term": terms, "term_no": range(len(terms))})
    )
    toxic_df = sample.filter("label = 1").withColumn("digest", xxhash64("text"))
    matches = (
        explode_terms(toxic_df)
        .join(broadcast(term_lookup_df), "term")
        .select("digest", "term_no", "fold")
        .toArrow()
    )
    text_indices = np.unique(matches["digest"].to_numpy(), return_inverse=True)[1]
    term_indices = matches["term_no"].to_numpy()
    text_folds = matches["fold"].to_numpy()
    is_uncovered = ~np.isin(
        text_indices,
        text_indices[np.array([term in listed for term in terms])[term_indices]],
    )

    clean_counts = np.array([row.clean for row in candidates])
    lexicons = []
    for held_out_fold in range(num_folds + 1):
        train_mask = is_uncovered & (text_folds != held_out_fold)
        costs = clean_counts[:, np.arange(num_folds) != held_out_fold].sum(axis=1)
        lexicons.append(
            [
                terms[term_index]
                for term_index in _greedy_set_cover(
                    text_indices[train_mask], term_indices[train_mask], costs
                )
            ]
        )
    return lexicons


def _greedy_set_cover(
    text_indices: np.ndarray, term_indices: np.ndarray, costs: np.ndarray
) -> list[int]:
    """Select terms by greedy set cover over (text, term) pairs, breaking ties in gain by lowest cost."""
    selected = []
    while True:
        gains = np.bincount(term_indices, minlength=len(costs)) - costs
        best_term = np.lexsort((costs, -gains))[0]
        if gains[best_term] < _MIN_GAIN:
            return selected
        selected.append(best_term)
        is_uncovered = ~np.isin(text_indices, text_indices[term_indices == best_term])
        text_indices = text_indices[is_uncovered]
        term_indices = term_indices[is_uncovered]
