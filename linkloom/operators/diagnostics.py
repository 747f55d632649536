"""Ranking diagnostics: mass balance, convergence, dropped pages and top contributors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    min_by,
    size,
    struct,
    try_divide,
    when,
)

from linkloom.defaults import ITERATIONS
from linkloom.functions.numeric import ranking_order, or_zero
from linkloom.operators.frames import unpivot_columns
from linkloom.operators.ordering import small_table_window, top_k_per_group
from linkloom.operators.propagation import advance, index_links
from linkloom.operators.ranking import Ranking, validate_iterations
from linkloom.runtime.workspace import materialize

# Changes below this threshold are floating-point noise and are reported as 0.
CONVERGENCE_EPSILON = 1e-9


def compute_mass_balance(
    ranking: Ranking, adjacency: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Break down the rank mass lost and gained in each iteration.

    ``total_after`` is ``total_before - dead_end_loss + repeat_gain - tax + teleport``. The gain
    comes from sources with multiple rows in ``adjacency``: each row distributes the full rank.
    """
    (rule,) = ranking.rules
    rank = col(rule.column)
    n_lines = or_zero("n_lines")
    by_source = adjacency.filter(size("neighbors") > 0).groupBy(
        col("src").alias("page_id")
    )
    states = ranking.history(iterations).join(
        by_source.agg(count("*").alias("n_lines")), "page_id", "left"
    )
    totals = states.groupBy("iteration").agg(
        count("*").alias("n_ranked"),
        F.sum(rank).alias("held"),
        F.sum(when(n_lines == 0, rank)).alias("stuck"),
        F.sum(when(n_lines > 1, rank * (n_lines - 1))).alias("repeated"),
        F.sum(rank * n_lines).alias("passed"),
    )

    def lag(column: str) -> Column:
        return F.lag(column).over(small_table_window("iteration"))

    filled_totals = (
        _iteration_range(totals, 0, iterations)
        .join(totals, "iteration", "left")
        .fillna(0)
    )
    return filled_totals.select(
        "iteration",
        lag("held").alias("total_before"),
        lag("stuck").alias("dead_end_loss"),
        lag("repeated").alias("repeat_gain"),
        (lag("passed") * (1 - rule.beta)).alias("tax"),
        (col("n_ranked") * rule.teleport).alias("teleport"),
        col("held").alias("total_after"),
    ).filter(col("iteration") > 0)


def compute_convergence_metrics(
    ranking: Ranking, iterations: int = ITERATIONS
) -> DataFrame:
    """Return rank changes and dropped page counts per rank column (``variant``) and iteration."""
    variants = [rule.column for rule in ranking.rules]
    change = F.abs(or_zero("after") - or_zero("before"))

    def null_if_negligible(value: Column) -> Column:
        return when(value >= CONVERGENCE_EPSILON, value)

    transitions = _rank_transitions(ranking.history(iterations), variants, iterations)
    per_step = transitions.groupBy("variant", "iteration").agg(
        null_if_negligible(F.sum(change)).alias("total_change"),
        null_if_negligible(F.max(change)).alias("max_change"),
        count_if(col("after").isNull()).alias("n_dropped"),
    )
    all_steps = _iteration_range(per_step, 1, iterations).withColumn(
        "variant", explode(lit(variants))
    )
    return all_steps.join(per_step, ["variant", "iteration"], "left").fillna(0)


def find_dropped_pages(ranking: Ranking, iterations: int = ITERATIONS) -> DataFrame:
    """Return once-ranked pages that end up unranked, with the iteration that first dropped them."""
    (rule,) = ranking.rules
    dropped_at = when(col("after").isNull(), col("iteration"))
    ends_ranked = (col("iteration") == iterations) & col("after").isNotNull()
    transitions = _rank_transitions(
        ranking.history(iterations), [rule.column], iterations
    )
    page_status = transitions.groupBy("page_id").agg(
        F.min(dropped_at).alias("dropped_at"),
        min_by("before", dropped_at).alias("last_rank"),
        bool_or(ends_ranked).alias("ends_ranked"),
    )
    return page_status.filter(~col("ends_ranked")).drop("ends_ranked")


def top_contributors(
    ranking: Ranking, k: int, iterations: int = ITERATIONS
) -> DataFrame:
    """Return each page's top ``k`` sources by contribution in the last iteration, before damping."""
    validate_iterations(iterations - 1)
    (rule,) = ranking.rules
    with index_links(ranking.links) as index:
        last_step = index.follow(
            advance(ranking.start, ranking.step(index), iterations - 1)
        )
        per_pair = last_step.groupBy("page_id", "dst").agg(F.sum(rule.contribution()))
        contributions = materialize(per_pair.toDF("src_id", "page_id", "amount"))
    totals = contributions.groupBy("page_id").agg(F.sum("amount").alias("received"))
    top_sources = top_k_per_group(
        contributions, ["page_id"], ranking_order("amount", "src_id"), k
    )
    share = try_divide("amount", "received").alias("share")
    return top_sources.join(totals, "page_id").select(
        "page_id", "position", "src_id", "amount", share
    )


def _rank_transitions(
    history: DataFrame, variants: Sequence[str], iterations: int
) -> DataFrame:
    """Return each page's rank ``before`` and ``after`` every iteration where either is non-null."""
    ranks = unpivot_columns(
        history, {name: name for name in variants}, "variant", "rank"
    )
    iteration = col("iteration")
    rank = col("rank")
    window = Window.partitionBy("page_id", "variant").orderBy("iteration")
    prev_rank = when(
        F.lag(iteration).over(window) == iteration - 1, F.lag(rank).over(window)
    )
    has_next = lead(iteration).over(window).eqNullSafe(iteration + 1)
    windowed = ranks.withColumns({"previous": prev_rank, "goes_on": has_next})

    def make_transition(step: Column, before: Column, after: Column) -> Column:
        return struct(
            step.alias("iteration"), before.alias("before"), after.alias("after")
        )

    rank_update = make_transition(iteration, col("previous"), rank)
    rank_drop = when(
        ~col("goes_on"), make_transition(iteration + 1, rank, lit(None).cast("double"))
    )
    transitions = windowed.select(
        "page_id", "variant", explode(array(rank_update, rank_drop)).alias("m")
    )
    return transitions.select("page_id", "variant", "m.*").filter(
        iteration.between(1, iterations)
    )


def _iteration_range(df: DataFrame, first: int, last: int) -> DataFrame:
    numbers = df.sparkSession.range(first, last + 1, numPartitions=1)
    return numbers.select(col("id").cast("int").alias("iteration"))
