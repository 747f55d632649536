"""Steady-state PageRank (the random surfer's stationary distribution) with an error bound.

Dead ends use the same teleport distribution as random jumps. The ranks are therefore proportional
to the solution of ``visits = 1 + beta * incoming``, which needs no global aggregation in any
iteration and is normalised once at the end.

After the baseline iterations, each page propagates only its residual and defers it while it is
negligible. Most of a graph converges long before its cycles do, and converged pages stop sending
messages.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit, try_divide

from linkloom.defaults import BETA
from linkloom.functions.numeric import or_zero
from linkloom.functions.tiles import PropagationStep, ColumnArrays, fill_nulls_with_zero
from linkloom.operators.matrix import link_matrix
from linkloom.operators.propagation import STEPS_PER_CHECKPOINT, run_steps
from linkloom.runtime.workspace import checkpoint, store_with_metrics

log = logging.getLogger(__name__)

TOLERANCE = 1e-3
MIN_TOLERANCE = 1e-9
BASELINE_STEPS = STEPS_PER_CHECKPOINT


class SteadyStateRanks(NamedTuple):
    """Ranks normalised to sum to 1, with the run's convergence statistics.

    ``last_change`` is the sum of absolute residuals, i.e. rank changes not yet propagated.
    """

    ranks: DataFrame
    steps: int
    last_change: float
    error_bound: float


def compute_steady_state_ranks(
    links: DataFrame,
    pages: DataFrame,
    *,
    beta: float = BETA,
    tolerance: float = TOLERANCE,
    previous: DataFrame | None = None,
) -> SteadyStateRanks:
    """Compute PageRank for ``pages`` over their ``links``, within a relative ``tolerance`` per page.

    Passing the ``previous`` ranks of an earlier version of the graph warm-starts the run and
    limits the work to pages affected by the changes.

    The stopping criterion compares each page's residual with a baseline (the ``yardstick``
    column): its visits after m iterations from a cold start. If no residual exceeds e times its
    baseline, every page's relative error is at most ``e * (m + 1)``. The iteration count is
    therefore independent of both the page count and the maximum rank.
    """
    if not 0 <= beta < 1:
        raise ValueError(f"beta must be at least 0 and below 1, not {beta}")
    if tolerance < MIN_TOLERANCE:
        raise ValueError(f"tolerance must be at least {MIN_TOLERANCE}, not {tolerance}")
    pages = pages.select("page_id")
    initial_state = _initial_visits(links, pages, previous, beta).withColumn(
        "yardstick", lit(1.0)
    )
    columns = ["visits", "change", "yardstick"]

    relative_residual = col("change") / col("yardstick")
    metric_exprs = {
        "total": F.sum("visits"),
        "moved": or_zero(F.sum(F.abs("change"))),
        "spread": greatest(F.max(relative_residual), lit(0.0))
        - least(F.min(relative_residual), lit(0.0)),
    }
    with link_matrix(links, pages, ["share"]) as matrix:
        state = matrix.run(
            initial_state,
            _build_baseline_steps(beta, is_cold=previous is None),
            columns,
        )
        # Deferred positive and negative residuals each use at most a third of the tolerance.
        residual_step = _build_residual_step(
            beta, tolerance / (1 + tolerance) / (BASELINE_STEPS + 1) / 3
        )
        messages, _ = run_steps(state, matrix.launch(residual_step), 1)
        agg_exprs = [expr.alias(name) for name, expr in metric_exprs.items()]
        steps, residual_bound = BASELINE_STEPS, 1.0
        while residual_bound > tolerance * (1 - residual_bound):
            messages, _ = run_steps(
                messages, matrix.relay(residual_step, STEPS_PER_CHECKPOINT), 1
            )
            metrics = matrix.kept(messages, residual_step).agg(*agg_exprs).first()
            steps += STEPS_PER_CHECKPOINT
            residual_bound = metrics["spread"] * (BASELINE_STEPS + 1)
        state, _ = run_steps(messages, lambda df: matrix.kept(df, residual_step), 1)

    total = metrics["total"] or 1.0
    ranks = state.select("page_id", (col("visits") / total).alias("rank"))
    result = SteadyStateRanks(
        ranks, steps, metrics["moved"] / total, residual_bound / (1 - residual_bound)
    )
    log.info(
        "ranks settled after %d steps; last change %.3g, error at most %.3g",
        *result[1:],
    )
    return result


def _build_baseline_steps(beta: float, is_cold: bool) -> list[PropagationStep]:
    """Build the steps that compute the baseline, which equals ``visits`` on a cold start."""
    weight_by_column = dict.fromkeys(
        ["visits"] if is_cold else ["visits", "yardstick"], "share"
    )

    def update_visits(_: ColumnArrays, incoming: ColumnArrays) -> ColumnArrays:
        return {
            name: fill_nulls_with_zero(values) * beta + 1.0
            for name, values in incoming.items()
        }

    def compute_residuals(state: ColumnArrays, incoming: ColumnArrays) -> ColumnArrays:
        updated = update_visits(state, incoming)
        visits = updated["visits"]
        baseline = updated.get("yardstick", visits)
        return {
            "visits": visits,
            "change": visits - state["visits"],
            "yardstick": baseline,
        }

    return [PropagationStep(weight_by_column, update_visits)] * (BASELINE_STEPS - 1) + [
        PropagationStep(weight_by_column, compute_residuals, ["visits"])
    ]


def _build_residual_step(beta: float, threshold: float) -> PropagationStep:
    """Build a step that propagates only residuals larger than ``threshold`` times the baseline."""

    def split_residuals(state: ColumnArrays) -> ColumnArrays:
        residual = state["change"]
        should_propagate = np.abs(residual) > threshold * state["yardstick"]
        return {
            "passed": np.where(should_propagate, residual, np.nan),
            "held": np.where(should_propagate | (residual == 0), np.nan, residual),
        }

    def update(state: ColumnArrays, incoming: ColumnArrays) -> ColumnArrays:
        delta = fill_nulls_with_zero(incoming["passed"]) * beta
        deferred = fill_nulls_with_zero(split_residuals(state)["held"])
        return state | {"visits": state["visits"] + delta, "change": deferred + delta}

    return PropagationStep(
        {"passed": "share"},
        update,
        ["visits", "change", "yardstick"],
        prepare=split_residuals,
    )


def _initial_visits(
    links: DataFrame, pages: DataFrame, previous: DataFrame | None, beta: float
) -> DataFrame:
    """Return one visit per page, or the ``previous`` ranks scaled to one teleport per page."""
    if previous is None:
        return pages.withColumn("visits", lit(1.0))
    sources = links.select(
        col("src").alias("page_id"), lit(beta).alias("follows")
    ).distinct()
    previous_ranks = pages.join(previous, "page_id", "left").join(
        sources, "page_id", "left"
    )
    teleport_per_page = avg(col("rank") * (1 - or_zero("follows")))
    previous_ranks, metrics = store_with_metrics(
        checkpoint, previous_ranks, scale=try_divide(lit(1.0), teleport_per_page)
    )
    scaled_rank = col("rank") * (metrics["scale"] or 0.0)
    return previous_ranks.select(
        "page_id", greatest(scaled_rank, lit(1.0)).alias("visits")
    )
