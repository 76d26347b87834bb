"""Row-level transformations: dropping, filling, recoding and selecting columns by name."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif

from txrisk.checks import require_columns
from txrisk.functions.values import PRICING_STRATEGY_NAMES, recode_values
from txrisk.schema import LABEL, MODEL_FEATURES


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, raising an error that names any that are missing."""
    require_columns(df, columns)
    return df.drop(*columns)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``."""
    require_columns(df, columns)
    return df.dropna(subset=list(columns))


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | str]) -> DataFrame:
    """Replace null and NaN with a per-column constant."""
    require_columns(df, fill_values)
    return df.fillna(dict(fill_values))


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    string_columns = [name for name, sql_type in df.dtypes if sql_type == "string"]
    return df.withColumns({name: nullif(name, lit("")) for name in string_columns})


def format_pricing_strategies(df: DataFrame) -> DataFrame:
    """Recode ``pricing_strategy`` to the level names used in bin rules, such as ``strat2``."""
    return df.withColumn(
        "pricing_strategy",
        recode_values(col("pricing_strategy"), PRICING_STRATEGY_NAMES),
    )


def select_features(
    df: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    label: str = LABEL,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Select the columns of a train or test set: keys, features, then the label (if present) aliased as ``vd``."""
    require_columns(df, [*keys, *features])
    label_columns = [col(label).alias(LABEL)] if label in df.columns else []
    return df.select(*keys, *features, *label_columns)
