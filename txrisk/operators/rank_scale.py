"""Piecewise-linear rank scales for ranking customers with a lookup instead of a sort.

Exact ranks grow with the number of customers and shift whenever one is added. A model therefore saves the
scale it was trained on and ranks new customers by interpolating between its knots.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, when

from txrisk.checks import require_columns
from txrisk.functions.values import normalize_double, double_array_literal
from txrisk.operators.intervals import isolating_cuts, with_intervals
from txrisk.operators.ordering import coalesce_for_sketch
from txrisk.schema import MEASURES
from txrisk.sources.storage import materialise
from txrisk.sources.tables import create_small_table

KNOT_SCHEMA = "metric string, knot_value double, knot_rank double"

# Rank error is at most half a grid step plus the sketch's relative error: 0.15% of the customer count.
_GRID_STEPS = 500
_SKETCH_ERROR = 0.0005


@dataclass(frozen=True)
class RankScale:
    """The (value, rank) interpolation knots of each measure, in ascending order of value."""

    knots: Mapping[str, Sequence[tuple[float, float]]]

    @classmethod
    def from_rows(cls, rows: Iterable[Sequence]) -> "RankScale":
        """Build the scale from (metric, knot_value, knot_rank) rows in any order."""
        knots = {}
        for metric, value, rank in sorted({tuple(row) for row in rows}):
            knots.setdefault(metric, []).append((value, rank))
        return cls(knots)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the scale to a DataFrame for storage."""
        rows = [
            (metric, *knot) for metric, knots in self.knots.items() for knot in knots
        ]
        return create_small_table(spark, rows, KNOT_SCHEMA)

    def with_risk_score(self, customers: DataFrame) -> DataFrame:
        """Add ``risk_score``, the sum of the interpolated ranks. Out-of-range values are clamped to the end knots."""
        require_columns(customers, MEASURES)
        missing_measures = [
            measure for measure in MEASURES if measure not in self.knots
        ]
        if missing_measures:
            raise ValueError(
                f"The rank scale has no knots for: {', '.join(missing_measures)}"
            )

        score = lit(0.0)
        for measure in MEASURES:
            knots = self.knots[measure]
            values, ranks = zip(knots[0], *knots)
            slopes = [
                0,
                *[(r2 - r1) / (v2 - v1) for (v1, r1), (v2, r2) in pairwise(knots)],
                0,
            ]
            start, rank, slope = (
                get(double_array_literal(c), f"{measure}_knot")
                for c in (values, ranks, slopes)
            )
            score += rank + slope * (normalize_double(measure) - start)

        cuts = {
            measure: [value for value, _ in self.knots[measure]] for measure in MEASURES
        }
        bucketed = with_intervals(customers, cuts, "_knot")
        return bucketed.withColumn("risk_score", score).drop(
            *[f"{measure}_knot" for measure in MEASURES]
        )


@dataclass(frozen=True)
class _QuantileSketch:
    """One measure's values at evenly spaced quantiles, from its minimum to its maximum."""

    grid: Sequence[float]
    count: int
    ascending: bool

    def rank(self, value: float) -> float:
        """Estimate the average rank of ``value``, whether or not it occurs in the data."""
        grid_position = (
            bisect_left(self.grid, value) + bisect_right(self.grid, value) - 1
        ) / 2
        percent_rank = min(max(grid_position / _GRID_STEPS, 0), 1)
        return 1 + (self.count - 1) * (
            percent_rank if self.ascending else 1 - percent_rank
        )


def _sketch_measures(
    customers: DataFrame, ascending: Mapping[str, bool]
) -> dict[str, _QuantileSketch]:
    """Build a quantile sketch for each measure that has non-missing values."""
    measures = list(ascending)
    counts = customers.agg(
        *[F.count(normalize_double(measure)) for measure in measures]
    ).first()
    probabilities = [step / _GRID_STEPS for step in range(_GRID_STEPS + 1)]
    grids = coalesce_for_sketch(customers).approxQuantile(
        measures, probabilities, _SKETCH_ERROR
    )
    return {
        measure: _QuantileSketch(grid, count, ascending[measure])
        for measure, grid, count in zip(measures, grids, counts)
        if count
    }


def rank_knots(customers: DataFrame, ascending: Mapping[str, bool]) -> DataFrame:
    """Return 101 knots (approximate percentiles and their ranks) per measure of a materialised customer table."""
    knots = [
        (measure, knot_no, value, sketch.rank(value), sketch.count)
        for measure, sketch in _sketch_measures(customers, ascending).items()
        for knot_no, value in enumerate(sketch.grid[:: _GRID_STEPS // 100])
    ]
    schema = "metric string, knot_no int, knot_value double, knot_rank double, customer_count bigint"
    return create_small_table(customers.sparkSession, knots, schema)


def build_rank_scale(knots: DataFrame) -> RankScale:
    """Build a scale from the deduplicated output of ``rank_knots``."""
    return RankScale.from_rows(
        knots.select("metric", "knot_value", "knot_rank").collect()
    )


def approx_label_measures(
    customers: DataFrame, ascending: Mapping[str, bool], share: float = 0.5
) -> DataFrame:
    """Add ``risk_score`` and ``risk_label`` from approximate ranks, without sorting or shuffling the customers.

    For n customers, each score is within 0.006 * n of the exact score, so labels differ only near the threshold.
    """
    customers = materialise(customers)
    sketches = _sketch_measures(customers, ascending)
    cuts = {
        measure: isolating_cuts(sketch.grid) for measure, sketch in sketches.items()
    }

    score = lit(0.0 if len(sketches) == len(ascending) else None).cast("double")
    for measure, sketch in sketches.items():
        ranks = double_array_literal(map(sketch.rank, cuts[measure]))
        score += get(ranks, col(f"{measure}_step") - 1)
    scored = with_intervals(customers, cuts, "_step").select(
        *customers.columns, score.alias("risk_score")
    )

    thresholds = coalesce_for_sketch(scored).approxQuantile(
        "risk_score", [share], _SKETCH_ERROR
    )
    above_threshold = col("risk_score") > thresholds[0] if thresholds else lit(False)
    return scored.withColumn("risk_label", when(above_threshold, 1).otherwise(0))
