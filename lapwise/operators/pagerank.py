"""PageRank with a guaranteed error bound and a pluggable function for propagating values along edges.

The rating is proportional to the solution of x = 1 + damping * P x, and the largest residual of that
equation bounds every node's relative error. Power iteration shrinks the residual by the damping factor
per step. Here every few steps are combined by least squares instead (reduced rank extrapolation), which
takes about a third as many passes over the data.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.sources.workspace import materialize_and_release

# Steps between two extrapolations; ``r0`` is the residual and ``r1``, ``r2``, ... are its successive iterates.
_STEPS_PER_CYCLE = 8

PropagateFn = Callable[[DataFrame, str], DataFrame]


def pagerank(
    nodes: DataFrame,
    propagate: PropagateFn,
    damping: float = 0.85,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Return each ``node`` with its ``rating``, to a relative error of about ``tolerance``. Ratings sum to 1.

    ``propagate(state, column)`` distributes each node's value of ``column`` over its outgoing edges.
    It must return each row of ``state`` at least once, with ``received`` amounts that sum to the node's
    incoming total. A dangling node is treated as distributing its rating evenly over all nodes.
    """
    state = nodes.selectExpr("node", "0D AS x", "1D AS r0")
    best_sq_residual = np.inf
    iterates = state
    while True:
        iterates = materialize_and_release(
            iterates, _run_power_iterations(state, propagate, damping), "ratings"
        )
        weights, best_sq_residual = _solve_step_weights(
            _compute_gram_matrix(iterates), best_sq_residual, damping
        )
        state = iterates.selectExpr(
            "node",
            f"x + {_linear_combination_sql(weights)} AS x",
            f"{_linear_combination_sql(_residual_weights(weights))} AS r0",
        )
        max_residual, total = state.agg(
            F.expr("coalesce(max(abs(r0)), 0D)"), F.sum("x")
        ).first()
        if max_residual <= tolerance:
            return state.select("node", (F.col("x") / total).alias("rating"))


def _run_power_iterations(
    state: DataFrame, propagate: PropagateFn, damping: float
) -> DataFrame:
    for step in range(_STEPS_PER_CYCLE):
        passthrough_columns = [
            F.expr(f"max({column}) AS {column}")
            for column in state.columns
            if column != "node"
        ]
        next_residual = F.expr(
            f"{damping}D * coalesce(sum(received), 0D) AS r{step + 1}"
        )
        state = (
            propagate(state, f"r{step}")
            .groupBy("node")
            .agg(*passthrough_columns, next_residual)
        )
    return state


def _compute_gram_matrix(state: DataFrame) -> np.ndarray:
    """Compute the pairwise inner products of the residual iterates."""
    row_indices, column_indices = np.triu_indices(_STEPS_PER_CYCLE + 1)
    gram = np.zeros((_STEPS_PER_CYCLE + 1, _STEPS_PER_CYCLE + 1))
    inner_products = state.selectExpr(
        *(
            f"coalesce(sum(r{i} * r{j}), 0D)"
            for i, j in zip(row_indices, column_indices)
        )
    ).first()
    gram[row_indices, column_indices] = gram[column_indices, row_indices] = (
        inner_products
    )
    return gram


def _residual_weights(weights: np.ndarray) -> np.ndarray:
    """Return the new residual as coefficients of the iterates, after adding them to the solution with ``weights``."""
    return np.append(1, weights) - np.append(weights, 0)


def _solve_step_weights(
    gram: np.ndarray, best_sq_residual: float, damping: float
) -> tuple[np.ndarray, float]:
    """Return the weight of each step in the solution update, and the smallest squared residual so far.

    Power iteration gives every step a weight of 1 and always converges. The least-squares weights are used
    only if they improve on the best residual by as much as power iteration guarantees, so they can't stall.
    """
    unit_weights = np.ones(_STEPS_PER_CYCLE)
    diff_matrix = np.eye(_STEPS_PER_CYCLE + 1, _STEPS_PER_CYCLE) - np.eye(
        _STEPS_PER_CYCLE + 1, _STEPS_PER_CYCLE, k=-1
    )
    normal_matrix = diff_matrix.T @ gram @ diff_matrix
    scale = np.sqrt(np.where(np.diag(normal_matrix) > 0, np.diag(normal_matrix), 1))
    correction, *_ = np.linalg.lstsq(
        normal_matrix / np.outer(scale, scale),
        diff_matrix.T @ gram[-1] / scale,
        rcond=1e-13,
    )
    weights = unit_weights + correction / scale
    sq_residual = abs(_residual_weights(weights) @ gram @ _residual_weights(weights))
    best_sq_residual = min(best_sq_residual, gram[0, 0])
    return (
        (weights, sq_residual)
        if sq_residual < best_sq_residual * damping ** (2 * _STEPS_PER_CYCLE)
        else (unit_weights, best_sq_residual)
    )


def _linear_combination_sql(weights: np.ndarray) -> str:
    return " + ".join(
        f"{weight!r}D * r{step}" for step, weight in enumerate(weights.tolist())
    )
