"""One-hot encoding with a vocabulary that is fitted once and applied to any DataFrame."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, from_json, lit, when
from pyspark.sql.types import NumericType

from txrisk.checks import collect_with_limit, require_columns
from txrisk.operators.ordering import with_running_sums
from txrisk.operators.profile import level_counts
from txrisk.schema import CATEGORICALS

_LEVEL_ORDER = ("number", "level_name")


def _distinct_levels(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's distinct non-null levels as strings, with a ``number`` sort key for numeric features."""
    levels_df = level_counts(df, features).select(
        col("column_name").alias("feature"), "level_name"
    )
    numeric_features = [
        name for name in features if isinstance(df.schema[name].dataType, NumericType)
    ]
    return levels_df.withColumn(
        "number",
        when(
            col("feature").isin(numeric_features), col("level_name").try_cast("double")
        ),
    )


def build_vocabulary(
    df: DataFrame, features: Sequence[str] = CATEGORICALS
) -> DataFrame:
    """Index each feature's non-null levels in its data type's sort order. Level 0 is the dropped reference level."""
    ranked_df = with_running_sums(
        _distinct_levels(df, features), ["feature"], _LEVEL_ORDER, place=lit(1)
    )
    return ranked_df.selectExpr(
        "feature",
        "level_name",
        "int(place - 1) AS level_no",
        "if(place > 1, concat_ws('_', feature, level_name), NULL) AS indicator_name",
    )


@dataclass(frozen=True)
class OneHotVocabulary:
    """The sorted levels of each feature. Null, the first level and unseen levels encode as all zeros."""

    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str] = CATEGORICALS,
        max_levels: int | None = None,
    ) -> "OneHotVocabulary":
        """Learn the levels in ``df``. Each becomes a column, so use ``max_levels`` to reject high-cardinality IDs."""
        levels_df = _distinct_levels(df, features).orderBy(*_LEVEL_ORDER)
        level_rows = (
            levels_df.collect()
            if max_levels is None
            else collect_with_limit(levels_df, max_levels, "levels to encode")
        )
        levels = {feature: [] for feature in features}
        for row in level_rows:
            levels[row.feature].append(row.level_name)
        return cls(levels)

    @property
    def indicators(self) -> dict[str, str]:
        """Map each indicator's column name, ``<feature>_no<level_no>``, to its display name, ``<feature>_<level>``.

        Display names can't be used as column names because levels that differ only in case would collide in Spark.
        """
        return {
            f"{feature}_no{level_no}": f"{feature}_{level}"
            for feature, levels in self.levels.items()
            for level_no, level in enumerate(levels[1:], start=1)
        }

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the features with 0/1 indicator columns, appended after the remaining columns."""
        require_columns(df, self.levels)
        passthrough_cols = [
            column for column in df.columns if column not in self.levels
        ]
        indexed_df = df.withColumns(
            {feature: self._level_no(feature) for feature in self.levels}
        )
        indicator_cols = [
            expr(f"CAST({feature} <=> {level_no} AS INT) AS {feature}_no{level_no}")
            for feature, levels in self.levels.items()
            for level_no in range(1, len(levels))
        ]
        return indexed_df.select(*passthrough_cols, *indicator_cols)

    def unseen_count(self) -> Column:
        """Return an expression that counts the out-of-vocabulary feature values in each row."""
        return sum(
            (
                self._level_no(feature).eqNullSafe(-1).cast("int")
                for feature in self.levels
            ),
            lit(0),
        )

    def _level_no(self, feature: str) -> Column:
        levels = from_json(lit(json.dumps(list(self.levels[feature]))), "array<string>")
        return array_position(levels, col(feature).cast("string")) - 1
