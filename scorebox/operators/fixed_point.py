"""Fixed-point solver for mutually dependent ratings on a matchup graph.

Each iteration propagates node values along the edges, and only a few dot products are collected to the driver.
They are used to combine recent iterations into a much better estimate than the latest alone (Anderson
acceleration; Walker and Ni, 2011), which cuts the number of iterations to about a third.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, col, expr

from scorebox.operators.networks import EDGES_PER_TASK, laid_out
from scorebox.sources.scratch import checkpoint, materialize

MOST_SWEEPS = 1000

_HISTORY_SIZE = 10
_RESTART_FACTOR = 4.0
_FLOATING_POINT_FLOOR = 1e-14

log = logging.getLogger(__name__)


class NotConverged(RuntimeError):
    """Raised when the solver does not converge within the iteration limit."""


class _AndersonAccelerator:
    """Computes the weights of recent iterations, newest first, that minimize the combined residual."""

    def __init__(self):
        self._products = np.empty((0, 0))

    @property
    def remembered(self) -> int:
        return min(len(self._products), _HISTORY_SIZE - 1)

    def weights(self, dot_products: list[float]) -> list[float]:
        """Return mixing weights, given the latest residual's dot products with itself and each stored residual."""
        previous_gram = self._products[: self.remembered, : self.remembered]
        if (
            len(previous_gram) > 1
            and not dot_products[0] <= _RESTART_FACTOR * previous_gram[0, 0]
        ):
            # The last extrapolation overshot. Restart from the previous iteration's unaccelerated result.
            self._products = np.empty((0, 0))
            return [0.0, 1.0]
        self._products = np.empty((len(dot_products), len(dot_products)))
        self._products[0, :] = self._products[:, 0] = dot_products
        self._products[1:, 1:] = previous_gram
        norms = np.sqrt(np.diag(self._products))
        cosines = self._products / np.outer(norms, norms) + 1e-10 * np.eye(
            len(dot_products)
        )
        weights = np.linalg.solve(cosines, 1 / norms) / norms
        return (weights / weights.sum()).tolist()


def _combine_proposals(weights: list[float]) -> Column:
    """Return the weighted sum of a node's recent proposals. Passing weights as an array reuses the generated code."""
    weights_sql = ", ".join(f"{weight!r}D" for weight in weights)
    terms_sql = f"zip_with(array({weights_sql}), slice(proposals, 1, {len(weights)}), (weight, proposal) -> weight * proposal)"
    return expr(f"aggregate({terms_sql}, 0D, (total, term) -> total + term)")


def solve_fixed_point(
    nodes: DataFrame,
    edges: DataFrame,
    *,
    message: Column,
    proposal: Column,
    error: Column,
    tolerance: float,
    mutual: bool = False,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Iterate to the fixed point at which each node's `value` equals its proposal.

    nodes: `node`, an initial `value`, and any other columns the expressions reference.
    edges: `source`, `target` and any other columns `message` references.
    message: the value sent to an edge's target, from `source_value` and, if edges are `mutual`, `target_value`.
    proposal: a node's next value, computed from `inflow`, the sum of its incoming messages.
    error: an aggregate over nodes that bounds the error in `value`, where `step` is the residual (proposal - value).
    """
    residual = proposal - col("value")
    history_columns = {
        "proposals": expr(
            f"slice(array_prepend(proposals, value + step), 1, {_HISTORY_SIZE})"
        ),
        "steps": expr(f"slice(array_prepend(steps, step), 1, {_HISTORY_SIZE})"),
    }
    metrics = [
        error.alias("error"),
        expr("max(abs(step) / (1 + abs(value)))").alias("movement"),
        *(
            expr(f"sum(step * get(steps, {lag}))").alias(f"product_{lag}")
            for lag in range(_HISTORY_SIZE)
        ),
    ]
    accelerator = _AndersonAccelerator()
    with laid_out(nodes, edges, edges_per_task) as network:
        state = network.nodes.withColumns(
            dict.fromkeys(history_columns, array().cast("array<double>"))
        )
        for iteration in range(1, MOST_SWEEPS + 1):
            with_inflow = network.gather(state, {"inflow": message}, mutual).fillna(
                0.0, "inflow"
            )
            observation = Observation()
            state = checkpoint(
                with_inflow.withColumn("step", residual)
                .withColumns(history_columns)
                .observe(observation, *metrics)
            )
            error_bound, max_relative_change, *dot_products = observation.get.values()
            log.debug("Sweep %d: error at most %s", iteration, error_bound)
            if (
                error_bound is None
                or error_bound <= tolerance
                or max_relative_change <= _FLOATING_POINT_FLOOR
            ):
                return materialize(
                    state.select(*nodes.columns), into=nodes.sparkSession
                )
            state = state.withColumn(
                "value",
                _combine_proposals(
                    accelerator.weights(dot_products[: accelerator.remembered + 1])
                ),
            )
    raise NotConverged(
        f"The error is still up to {error_bound} after {MOST_SWEEPS} sweeps"
    )
