"""Feature screening and selection, treating each distinct value as its own bin."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from txrisk.checks import require_columns
from txrisk.operators.label_counts import value_counts
from txrisk.operators.woe import info_value

MIN_INFO_VALUE = 0.02
MAX_MISSING_RATE = 0.95
MAX_TOP_SHARE = 0.95


def distinct_value_counts(
    df: DataFrame, label_col: str, features: Sequence[str]
) -> DataFrame:
    """Compute ``value_counts`` for features of any type. Integers are treated as strings to avoid precision loss."""
    require_columns(df, features)
    dtypes = dict(df.dtypes)
    float_features = [name for name in features if dtypes[name] in ("double", "float")]
    return value_counts(
        df,
        label_col,
        float_features,
        [name for name in features if name not in float_features],
    )


def informative_features(
    feature_stats: DataFrame,
    candidates: Sequence[str],
    min_info_value: float = MIN_INFO_VALUE,
) -> list[str]:
    """Return the ``candidates`` whose ``info_value`` is at least ``min_info_value``, preserving their order."""
    selected_rows = (
        feature_stats.filter(col("info_value") >= min_info_value)
        .select("feature")
        .collect()
    )
    return [name for name in candidates if (name,) in selected_rows]


def screen_features(
    counts: DataFrame,
    min_info_value: float = MIN_INFO_VALUE,
    max_missing_rate: float = MAX_MISSING_RATE,
    max_top_share: float = MAX_TOP_SHARE,
) -> DataFrame:
    """Return each feature's information value, missing rate, share of its most frequent value and ``kept`` flag."""
    is_missing = col("number").isNull() & col("level").isNull()
    row_count = col("row_count")
    total_count = F.sum("row_count")
    feature_stats = counts.groupBy("feature").agg(
        info_value().alias("info_value"),
        (F.sum(when(is_missing, row_count).otherwise(0)) / total_count).alias(
            "missing_rate"
        ),
        (F.max(when(is_missing, 0).otherwise(row_count)) / total_count).alias(
            "top_share"
        ),
    )
    return feature_stats.withColumn(
        "kept",
        (col("info_value") >= min_info_value)
        & (col("missing_rate") <= max_missing_rate)
        & (col("top_share") <= max_top_share),
    )
