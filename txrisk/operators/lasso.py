"""L1-penalised logistic regression for up to a few hundred features, using a proximal Newton solver.

Each iteration computes the loss, gradient and Hessian in one aggregation. When a feature almost perfectly separates
the classes, Spark ML's first-order solver is still far from the minimum after hundreds of passes; proximal Newton
converges in a few dozen (Lee, Sun and Saunders, 2014). The input is evaluated once and materialised as binary
blocks that each iteration reads as dense matrices.

Under near-separation the iteration count grows with the row count, but after a few iterations most rows are
saturated and add negligible loss. The solver then applies shrinking: it materialises the remaining active rows and
proposes their minimiser as a single step. Step acceptance and convergence are always checked on the full dataset,
so the result minimises the full objective.
"""

from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txrisk.checks import NotConvergedError
from txrisk.operators.ordering import coalesce_for_sketch
from txrisk.shipping import ship_package
from txrisk.sources.storage import materialise, scratch_scope

MAX_PASSES = 200

# The fit has converged when a full step would reduce the objective by less than this fraction.
_TOLERANCE = 1e-8

# Armijo condition: accept a step if it achieves this fraction of the predicted decrease.
_SUFFICIENT_DECREASE = 1e-4

# Keeps the Hessian invertible when features are collinear; does not change the minimum.
_DAMPING = 1e-10

# Small enough that a Spark batch of thousands of blocks takes only a few tens of megabytes.
_VALUES_PER_BLOCK = 512

# Sized so that the blocks and their intermediate results fit in a core's CPU cache.
_BLOCKS_PER_MATRIX = 64

# A row with this margin (log odds of its true label) contributes less than 1e-13 to the loss.
_SURE_MARGIN = 30

# Shrinking is worthwhile only when the fraction of active rows is small enough and the dataset large enough.
_UNSURE_SHARE = 0.3
_MIN_ROWS_TO_NARROW = 200_000


class _LossTerms(NamedTuple):
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray
    row_count: float
    unsure_count: float


@scratch_scope()
def fit_lasso(
    examples: DataFrame, width: int, penalty: float, max_passes: int = MAX_PASSES
) -> list[float]:
    """Return the intercept and weights that minimise total log loss plus ``penalty`` times the weights' L1 norm.

    ``examples`` has a ``features`` column (arrays of ``width`` doubles) and a ``label`` column containing both 0
    and 1. The intercept is not penalised. Raises ``NotConvergedError`` if the solver does not converge.
    """
    ship_package(examples.sparkSession)
    blocks = coalesce_for_sketch(materialise(_to_blocks(examples, width)))
    penalties = np.r_[0, np.full(width, penalty)]

    # Centre the features to avoid precision loss from large offsets. This only shifts the intercept.
    initial_hessian = _loss_terms(blocks, np.zeros(width + 1), np.zeros(width)).hessian
    means = initial_hessian[0, 1:] / initial_hessian[0, 0]

    weights = _minimise_loss(blocks, np.zeros(width + 1), means, penalties, max_passes)
    return [float(weights[0] - weights[1:] @ means), *weights[1:].tolist()]


def _minimise_loss(
    blocks: DataFrame,
    weights: np.ndarray,
    means: np.ndarray,
    penalties: np.ndarray,
    max_passes: int,
) -> np.ndarray:
    """Run proximal Newton with backtracking line search from ``weights`` until convergence on all of ``blocks``."""
    step = 0
    objective = np.inf
    predicted_decrease = 0
    shrinking_attempted = False
    for _ in range(max_passes):
        loss, gradient, hessian, row_count, active_count = _loss_terms(
            blocks, weights + step, means
        )
        trial_objective = loss + penalties @ np.abs(weights + step)
        if trial_objective > objective - _SUFFICIENT_DECREASE * predicted_decrease:
            step = step / 2
            predicted_decrease = predicted_decrease / 2
            continue
        weights = weights + step
        objective = trial_objective
        candidate = _solve_quadratic_subproblem(weights, gradient, hessian, penalties)
        step = candidate - weights
        predicted_decrease = (
            penalties @ (np.abs(weights) - np.abs(candidate)) - gradient @ step
        )
        if abs(predicted_decrease) <= _TOLERANCE * objective:
            return weights
        if (
            not shrinking_attempted
            and row_count >= _MIN_ROWS_TO_NARROW
            and 0 < active_count <= _UNSURE_SHARE * row_count
        ):
            shrinking_attempted = True
            with scratch_scope(), suppress(NotConvergedError):
                active_blocks = coalesce_for_sketch(
                    materialise(_filter_active_rows(blocks, weights, means))
                )
                step, predicted_decrease = (
                    _minimise_loss(active_blocks, weights, means, penalties, max_passes)
                    - weights,
                    0,
                )
    raise NotConvergedError(
        f"The logistic fit had not converged after {max_passes} passes"
    )


def _to_blocks(examples: DataFrame, width: int) -> DataFrame:
    """Pack rows into a binary ``block`` column of row-major doubles, with each row's label before its features."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _pack_blocks(
                np.column_stack([column.to_numpy() for column in batch.columns])
            )

    value_exprs = [col("label"), *[col("features")[index] for index in range(width)]]
    flattened_df = examples.select(
        *[
            expr.cast("double").alias(f"value_{index}")
            for index, expr in enumerate(value_exprs)
        ]
    )
    return flattened_df.mapInArrow(pack_batches, "block binary")


def _pack_blocks(rows: np.ndarray) -> pa.RecordBatch:
    rows_per_block = max(_VALUES_PER_BLOCK // rows.shape[1], 1)
    blocks = [
        rows[start : start + rows_per_block].tobytes()
        for start in range(0, len(rows), rows_per_block)
    ]
    return pa.record_batch([pa.array(blocks, pa.binary())], ["block"])


def _iter_margins(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray, means: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the rows, centred design matrix and margins (log odds of the true label) for each chunk of blocks."""
    offsets = np.r_[0, means]
    for batch in batches:
        for start in range(0, len(batch), _BLOCKS_PER_MATRIX):
            blocks = (
                batch["block"]
                .slice(start, _BLOCKS_PER_MATRIX)
                .to_numpy(zero_copy_only=False)
            )
            rows = np.frombuffer(b"".join(blocks)).reshape(-1, len(weights))
            design_matrix = rows - offsets
            design_matrix[:, 0] = 1
            yield rows, design_matrix, (2 * rows[:, 0] - 1) * (design_matrix @ weights)


def _filter_active_rows(
    blocks: DataFrame, weights: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Return blocks containing only the rows with non-negligible loss at ``weights``."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, margins in _iter_margins(batches, weights, means):
            yield _pack_blocks(rows[margins < _SURE_MARGIN])

    return blocks.mapInArrow(filter_batches, "block binary")


def _loss_terms(
    blocks: DataFrame, weights: np.ndarray, means: np.ndarray
) -> _LossTerms:
    """Compute the total log loss, gradient and Hessian at ``weights`` from one partial sum per task."""
    num_weights = len(weights)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + num_weights + num_weights * num_weights + 2)
        for rows, design_matrix, margins in _iter_margins(batches, weights, means):
            losses = np.logaddexp(0, -margins)
            signs = 2 * rows[:, 0] - 1
            error_probs = -np.expm1(-losses)
            hessian = (
                design_matrix.T * (error_probs * np.exp(-losses))
            ) @ design_matrix
            counts = [len(rows), np.count_nonzero(margins < _SURE_MARGIN)]
            sums += np.concatenate(
                [
                    [losses.sum()],
                    -(signs * error_probs) @ design_matrix,
                    hessian.ravel(),
                    counts,
                ]
            )
        yield pa.record_batch([pa.array([sums])], ["sums"])

    partial_sums = blocks.mapInArrow(
        aggregate_partition, "sums array<double>"
    ).collect()
    sums = np.sum([row.sums for row in partial_sums], axis=0)
    return _LossTerms(
        sums[0],
        sums[1 : num_weights + 1],
        sums[num_weights + 1 : -2].reshape(num_weights, num_weights),
        *sums[-2:],
    )


def _solve_quadratic_subproblem(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise the penalised quadratic approximation around ``weights`` exactly, using an active-set method.

    With the signs of the non-zero weights fixed, this reduces to a linear system. A weight that would change sign
    is clamped to zero, and a zero weight enters the active set when its gradient magnitude exceeds its penalty.
    """
    scales = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
    scaled_hessian = hessian / np.outer(scales, scales) + _DAMPING * np.eye(
        len(weights)
    )
    solution = weights * scales
    scaled_penalties = penalties / scales
    linear_term = scaled_hessian @ solution - gradient / scales
    signs = np.sign(solution) * (scaled_penalties > 0)

    for _ in range(20 * len(weights)):
        active = (signs != 0) | (scaled_penalties == 0)
        candidate = np.zeros(len(solution))
        candidate[active] = np.linalg.solve(
            scaled_hessian[np.ix_(active, active)],
            (linear_term - scaled_penalties * signs)[active],
        )
        if len(sign_changes := np.flatnonzero(candidate * signs < 0)):
            step_sizes = solution[sign_changes] / (solution - candidate)[sign_changes]
            solution = solution + step_sizes.min() * (candidate - solution)
            solution[sign_changes[step_sizes.argmin()]] = signs[
                sign_changes[step_sizes.argmin()]
            ] = 0
            continue
        solution = candidate
        neg_gradient = linear_term - scaled_hessian @ candidate
        kkt_violations = np.where(
            active, 0, np.abs(neg_gradient) - scaled_penalties * (1 + _TOLERANCE)
        )
        if kkt_violations.max() <= 0:
            break
        signs[kkt_violations.argmax()] = np.sign(neg_gradient[kkt_violations.argmax()])
    return solution / scales
