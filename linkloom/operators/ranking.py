"""PageRank by power iteration with a fixed number of iterations.

In each iteration, every ranked page splits its rank over its out-links. A page with incoming
contributions gets ``beta * incoming_rank + teleport``. A page with none becomes unranked: it has
no row, gets no teleport and contributes nothing. Rank on dead ends is lost, and ranks are not
normalised.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from linkloom.defaults import BETA, ITERATIONS
from linkloom.functions.numeric import or_zero
from linkloom.functions.tiles import PropagationStep, ColumnArrays, fill_nulls_with_zero
from linkloom.operators.frames import union_all
from linkloom.operators.matrix import link_matrix, should_cluster
from linkloom.operators.propagation import (
    LinkIndex,
    Step,
    index_links,
    run_steps,
    with_self_loops,
)
from linkloom.runtime.workspace import non_owning_view, checkpoint


@dataclass(frozen=True)
class RankRule:
    """The update rule for the rank in ``column``, using the link weight column ``share``.

    ``teleport`` is a constant, or an aggregate over the columns of a page that is kept ranked
    by :meth:`Ranking.keeping`.
    """

    column: str = "rank"
    beta: float = 1.0
    teleport: float | Column = 0.0
    share: str = "share"

    def __post_init__(self) -> None:
        if not 0 <= self.beta <= 1:
            raise ValueError(f"beta must be between 0 and 1, not {self.beta}")

    @classmethod
    def taxed(
        cls,
        n_pages: int,
        beta: float = BETA,
        column: str = "rank",
        share: str = "share",
    ) -> RankRule:
        """Create a damped rule with a uniform teleport term of ``(1 - beta) / n_pages``."""
        return cls(column, beta, (1 - beta) / max(n_pages, 1), share)

    def contribution(self) -> Column:
        """Return the rank that one link contributes to its target."""
        return col(self.column) * col(self.share)

    def after_tax(self, incoming_rank: Column) -> Column:
        """Apply the damping factor and teleport term to ``incoming_rank``."""
        return incoming_rank * self.beta + self.teleport

    def update(self) -> Column:
        """Return an aggregate that computes a page's new rank from its in-links."""
        return self.after_tax(F.sum(self.contribution())).alias(self.column)


class IterationStats(NamedTuple):
    """The number of ranked pages and their total rank after an iteration."""

    iteration: int
    n_ranked: int
    total_rank: float


@dataclass(frozen=True)
class Ranking:
    """A runnable ranking: weighted links, initial ranks and one update rule per rank column.

    Extra rank columns are cheap because all columns share every join and shuffle. A null value
    means the page is unranked in that column. Links used only by :meth:`run` may omit their
    weights, in which case each page's rank is split evenly.
    """

    links: DataFrame
    start: DataFrame
    rules: tuple[RankRule, ...]

    def alongside(self, other: Ranking) -> Ranking:
        """Return a ranking that also computes the columns of ``other``, which uses the same links."""
        initial_ranks = self.start.join(other.start, "page_id", "full")
        return replace(self, start=initial_ranks, rules=self.rules + other.rules)

    def keeping(self, pages: DataFrame) -> Ranking:
        """Keep ``pages`` ranked and apply their teleport term, even without incoming rank.

        A rule's teleport term can aggregate any additional columns of ``pages``.
        """
        weight_columns = [
            rule.share for rule in self.rules if rule.share in self.links.columns
        ]
        zero_weights = dict.fromkeys(weight_columns, lit(0.0))
        return replace(
            self, links=with_self_loops(self.links, pages.withColumns(zero_weights))
        )

    def step(self, index: LinkIndex) -> Step:
        """Return a function that runs one iteration over the indexed links."""
        return index.step(*[rule.update() for rule in self.rules])

    def run(self, iterations: int = ITERATIONS) -> DataFrame:
        """Return the ranks after the given number of ``iterations``."""
        validate_iterations(iterations)
        if not iterations:
            return checkpoint(self.start)
        columns = [rule.column for rule in self.rules]
        initial_ranks = self.start.select(
            "page_id", *[col(name).cast("double") for name in columns]
        )
        links = self.links
        pages = initial_ranks.select("page_id")
        if "stay" in links.columns:
            floors = [
                lit(rule.teleport).alias(f"floor_{rule.column}") for rule in self.rules
            ]
            retained_pages = (
                links.filter("stay").groupBy(col("dst").alias("page_id")).agg(*floors)
            )
            links = links.filter(~col("stay"))
            pages = union_all([pages, retained_pages])
        weight_columns = sorted({rule.share for rule in self.rules})
        clustered = should_cluster(len(columns), iterations)
        with link_matrix(links, pages, weight_columns, clustered=clustered) as matrix:
            if clustered:
                return matrix.repeat(
                    initial_ranks, self._move()._replace(kept=columns), iterations
                )
            return matrix.run(initial_ranks, [self._move()] * iterations, columns)

    def _move(self) -> PropagationStep:
        """Build one matrix iteration. Pages kept ranked use their teleport term as a floor."""
        rule_params = [
            (
                rule.column,
                rule.beta,
                np.nan if isinstance(rule.teleport, Column) else rule.teleport,
            )
            for rule in self.rules
        ]

        def update_ranks(state: ColumnArrays, incoming: ColumnArrays) -> ColumnArrays:
            ranks = {}
            for column, beta, teleport in rule_params:
                damped = incoming[column] * beta
                floor = state.get(f"floor_{column}", np.nan)
                retained_rank = fill_nulls_with_zero(damped) + floor
                ranks[column] = np.where(
                    np.isnan(retained_rank), damped + teleport, retained_rank
                )
            return ranks

        return PropagationStep(
            {rule.column: rule.share for rule in self.rules}, update_ranks
        )

    def history(self, iterations: int = ITERATIONS) -> DataFrame:
        """Return the ranks after every ``iteration``; iteration 0 holds the initial ranks."""
        validate_iterations(iterations)
        with index_links(self.links) as index:
            step = self.step(index)
            states = [checkpoint(self.start.repartition("page_id"))]
            for _ in range(iterations):
                states.append(checkpoint(step(states[-1])))
        return union_all(
            ranks.withColumn("iteration", lit(i)) for i, ranks in enumerate(states)
        )

    def run_reporting(
        self, iterations: int, on_step: Callable[[IterationStats], None]
    ) -> DataFrame:
        """Like :meth:`run`, but call ``on_step`` with the first rank column's stats per iteration."""
        validate_iterations(iterations)
        column = self.rules[0].column
        metrics = {"n_ranked": count(column), "total_rank": or_zero(F.sum(column))}
        ranks = non_owning_view(self.start)
        with index_links(self.links) as index:
            step = self.step(index)
            for iteration in range(1, iterations + 1):
                ranks, stats = run_steps(ranks, step, 1, **metrics)
                on_step(IterationStats(iteration, **stats))
        return ranks


def validate_iterations(iterations: int) -> None:
    """Raise ``ValueError`` if ``iterations`` is negative."""
    if iterations < 0:
        raise ValueError(f"iterations must not be negative, not {iterations}")


def build_uniform_ranking(
    links: DataFrame, pages: DataFrame, n_pages: int, *rules: RankRule
) -> Ranking:
    """Build a ranking with every rank column initialized to ``1 / n_pages`` for all ``pages``."""
    initial_columns = [lit(1 / max(n_pages, 1)).alias(rule.column) for rule in rules]
    return Ranking(links, pages.select("page_id", *initial_columns), rules)


def taxed_ranking(
    links: DataFrame,
    pages: DataFrame,
    n_pages: int,
    beta: float = BETA,
    column: str = "rank",
) -> Ranking:
    """Build a damped (taxed) ranking, initialized uniformly over the ``n_pages`` rows of ``pages``."""
    return build_uniform_ranking(
        links, pages, n_pages, RankRule.taxed(n_pages, beta, column)
    )


def ideal_ranking(
    links: DataFrame, adjacency: DataFrame, n_lines: int, column: str = "rank"
) -> Ranking:
    """Build an undamped ranking. Each source starts with ``1 / n_lines`` per adjacency line."""
    by_source = adjacency.groupBy(col("src").alias("page_id"))
    initial_ranks = by_source.agg((count("*") / max(n_lines, 1)).alias(column))
    return Ranking(links, initial_ranks, (RankRule(column),))
