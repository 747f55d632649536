"""Fit the PageRank damping factor to observed page views."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, col, count, expr, lit, to_json

from linkloom.functions.tiles import PropagationStep, ColumnArrays, fill_nulls_with_zero
from linkloom.operators.links import with_normalized_weights
from linkloom.operators.matrix import LinkMatrix, link_matrix
from linkloom.operators.propagation import STEPS_PER_CHECKPOINT, Step, run_steps

log = logging.getLogger(__name__)

# 0.05 to 0.95 in steps of 0.025.
DAMPING_CANDIDATES = tuple(i / 40 for i in range(2, 39))
RELATIVE_TOLERANCE = 5e-4
# Fit scores that differ by less than this are treated as tied.
ABSOLUTE_TOLERANCE = 1e-6
# A page counts as underrated if its share of views is this many times its share of visits.
UNDERRATED_FACTOR = 3

_TERM_COLUMNS = tuple(f"term_{i}" for i in range(STEPS_PER_CHECKPOINT))


class DampingFit(NamedTuple):
    """A candidate's current fit score, bounds on its exact score, and total visits to observed pages."""

    beta: float
    fit: float
    low: float
    high: float
    visits: float


def fit_damping_factor(
    links: DataFrame, pages: DataFrame, candidates: Sequence[float] = DAMPING_CANDIDATES
) -> DampingFit | None:
    """Return the candidate whose steady-state ranks best fit ``views``, or None if there are no views.

    The fit score is the view-weighted mean log of each page's share of the total rank of observed
    pages, i.e. the rows of ``pages`` with non-null ``views``.

    A page's steady-state visits are a power series in beta, whose k-th coefficient is the mass it
    receives after k undamped steps. All candidates can therefore share one propagation run. The
    series remainder bounds each candidate's score: a candidate is pruned as soon as it cannot be
    the best, and iteration stops once the best candidate is determined.
    """
    if not all(0 <= beta < 1 for beta in candidates):
        raise ValueError("every candidate must be at least 0 and below 1")
    observed = pages.dropna().withColumn("views", col("views").cast("double"))
    n_observed, total_views = observed.agg(count("*"), F.sum("views")).first()
    if not total_views:
        return None
    totals = {float(candidate): float(n_observed) for candidate in candidates}
    # One row per page, with an array holding its visits for each remaining candidate.
    visits = observed.select(
        "page_id",
        (col("views") / total_views).alias("weight"),
        array_repeat(lit(1.0), len(totals)).alias("visits"),
    )
    terms = pages.select("page_id", lit(1.0).alias(_TERM_COLUMNS[-1]))
    stored_betas, n_steps = list(totals), 0
    with link_matrix(
        with_normalized_weights(links), pages.select("page_id"), ["share"]
    ) as matrix:
        terms_step = _build_series_terms_step(matrix)
        while True:
            terms, term_metrics = run_steps(
                terms, terms_step, 1, left=F.sum(_TERM_COLUMNS[-1])
            )
            beta_indices = {beta: stored_betas.index(beta) for beta in totals}
            visits_step = _build_visits_step(terms, beta_indices, n_steps)
            visits, fit_metrics = run_steps(
                visits, visits_step, 1, fits=to_json(_aggregate_fit_stats(totals))
            )
            stored_betas, n_steps = list(totals), n_steps + len(_TERM_COLUMNS)

            fits = _compute_fit_bounds(
                json.loads(fit_metrics["fits"]), totals, term_metrics["left"], n_steps
            )
            best = max(fits, key=lambda fit: fit.fit)
            remaining = [
                fit
                for fit in fits
                if fit != best and fit.high > best.low + ABSOLUTE_TOLERANCE
            ]
            converged = best.high - best.low <= max(
                RELATIVE_TOLERANCE * abs(best.fit), ABSOLUTE_TOLERANCE
            )
            if converged and not remaining:
                log.info(
                    "beta %.3f fits best, as was certain after %d steps",
                    best.beta,
                    n_steps,
                )
                return best
            totals = {fit.beta: fit.visits for fit in (best, *remaining)}


def _build_series_terms_step(matrix: LinkMatrix) -> Step:
    """Build a step that computes the next batch of series terms from the last, one column per term."""

    def build_term_step(index: int) -> PropagationStep:
        prev_term = _TERM_COLUMNS[index - 1]
        term = _TERM_COLUMNS[index]

        def update(state: ColumnArrays, received: ColumnArrays) -> ColumnArrays:
            updated = state | {term: received[prev_term]}
            # Nulls cost nothing to propagate, so fill them with zeros only after the last term.
            return (
                {t: fill_nulls_with_zero(updated[t]) for t in _TERM_COLUMNS}
                if term == _TERM_COLUMNS[-1]
                else updated
            )

        return PropagationStep({prev_term: "share"}, update, kept=_TERM_COLUMNS[:index])

    step = matrix.step(
        [build_term_step(index) for index in range(len(_TERM_COLUMNS))], _TERM_COLUMNS
    )
    return lambda terms: step(
        terms.select("page_id", _TERM_COLUMNS[-1]).filter(col(_TERM_COLUMNS[-1]) > 0)
    )


def _build_visits_step(
    terms: DataFrame, beta_indices: Mapping[float, int], n_steps: int
) -> Step:
    """Build a step that adds ``terms``, starting at power ``n_steps + 1``, to each candidate's visits."""

    def build_visits_sql(beta: float, index: int) -> str:
        powers = enumerate(_TERM_COLUMNS, start=n_steps + 1)
        return " + ".join(
            [f"visits[{index}]", *[f"{beta**k!r}D * {term}" for k, term in powers]]
        )

    visits_col = array(
        *[expr(build_visits_sql(*candidate)) for candidate in beta_indices.items()]
    ).alias("visits")
    return lambda visits: visits.join(terms, "page_id").select(
        "page_id", "weight", visits_col
    )


def _aggregate_fit_stats(totals: Mapping[float, float]) -> Column:
    """Return an aggregate of the four statistics that determine each candidate's score and bounds."""

    def build_stats_sql(index: int, total: float) -> str:
        visits = f"visits[{index}]"
        lift = f"greatest(weight / {visits} / {UNDERRATED_FACTOR / total!r}D, 1D)"
        return (
            f"array(sum({visits}), sum(weight * ln({visits})),"
            f" sum(weight * (ln({lift}) - 1 + 1 / {lift})), max(weight / {visits}))"
        )

    return array(
        *[expr(build_stats_sql(*candidate)) for candidate in enumerate(totals.values())]
    )


def _compute_fit_bounds(
    stats: Sequence[Sequence[float]],
    totals: Mapping[float, float],
    last_total: float,
    n_steps: int,
) -> list[DampingFit]:
    """Compute each candidate's fit score and bounds. No later term sums to more than ``last_total``.

    The lower bound assumes that all remaining visits go to pages without views. The upper bound
    assumes that they raise every underrated page to the threshold, after which each visit adds at
    most ``marginal_gain``. This holds for any such value; the previous ``totals`` give a good one.
    """
    fits = []
    for beta, (total, mean_log, lift_gain, max_marginal_gain) in sorted(
        zip(totals, stats)
    ):
        marginal_gain = UNDERRATED_FACTOR / totals[beta]
        remainder = last_total * beta ** (n_steps + 1) / (1 - beta)
        gain = min(
            lift_gain + remainder * marginal_gain,
            math.log1p(remainder * max_marginal_gain),
        )
        fit = mean_log - math.log(total)
        fits.append(
            DampingFit(
                beta, fit, fit - math.log1p(remainder / total), fit + gain, total
            )
        )
    return fits
