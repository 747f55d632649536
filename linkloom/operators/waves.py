"""Level-by-level graph traversals: click depth (BFS) and iterative dead-end pruning."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from linkloom.defaults import BETA, ITERATIONS
from linkloom.functions.numeric import or_zero
from linkloom.operators.chains import (
    SHORT_CHAIN_LENGTH,
    relax_levels,
    propagate_dag_ranks,
)
from linkloom.operators.frames import union_all
from linkloom.operators.links import (
    prefix_page_columns,
    join_ends,
    induced_subgraph,
    reverse,
    to_simple_graph,
)
from linkloom.operators.propagation import (
    STEPS_PER_CHECKPOINT,
    LinkIndex,
    Step,
    advance,
    index_links,
    own,
    with_self_loops,
)
from linkloom.operators.ranking import taxed_ranking
from linkloom.operators.redirects import resolve_redirect_chains
from linkloom.operators.skew import skew_join
from linkloom.runtime.workspace import checkpoint, materialize, store_with_metrics

# Links are filtered to the active pages each time the unreached count shrinks by this factor.
SHRINK_FACTOR = 16

# Takes the links among the active (frontier or unreached) pages, and those pages. Returns the
# ``level`` and ``via`` of the pages that the traversal is guaranteed to reach.
FastForward = Callable[[DataFrame, DataFrame], DataFrame]


def compute_click_depths(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each page's shortest distance from an ``is_start`` page, or null if unreachable.

    ``via_id`` is the smallest ID among its predecessors at the previous depth.
    """
    initial_state = pages.select(
        "page_id", (~col("is_start")).cast("bigint").alias("waiting")
    )
    return propagate_frontier(links, initial_state, _fast_forward_by_shortcuts).toDF(
        "page_id", "depth", "via_id"
    )


def prune_dead_ends(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Iteratively remove pages that have no links to any remaining page.

    ``removed_round`` is the 1-based round of removal, or null for pages that remain.
    """
    out_degrees = links.groupBy(col("src").alias("page_id")).agg(
        count("*").alias("waiting")
    )
    initial_state = (
        pages.select("page_id").join(out_degrees, "page_id", "left").fillna(0)
    )
    levels = propagate_frontier(
        reverse(links), initial_state, _fast_forward_along_chains
    )
    return levels.select("page_id", (col("level") + 1).alias("removed_round"))


def rank_with_dead_end_pruning(
    links: DataFrame, pages: DataFrame, beta: float = BETA, iterations: int = ITERATIONS
) -> DataFrame:
    """Rank the pages left after pruning dead ends, then score pruned pages from their in-links.

    A pruned page gets its share of each predecessor's final rank, without damping. Pruned pages
    form a DAG, so these scores are exact.
    """
    removed_round = col("removed_round")
    removal_rounds, metrics = store_with_metrics(
        checkpoint,
        prune_dead_ends(links, pages),
        n_kept=count_if(removed_round.isNull()),
        depth=or_zero(F.max(removed_round)),
    )
    core_pages = removal_rounds.filter(removed_round.isNull()).select("page_id")
    pruned_pages = materialize(
        removal_rounds.filter(removed_round.isNotNull()).select("page_id")
    )

    core_links = materialize(
        skew_join(
            links.select("src", "dst"),
            prefix_page_columns(pruned_pages, "dst"),
            "dst",
            "anti",
        )
    )
    core_ranking = taxed_ranking(
        core_links, core_pages, metrics["n_kept"], beta
    ).keeping(core_pages)
    core_ranks = core_ranking.run(iterations)

    pruned_links = materialize(
        skew_join(
            links.select("src", "dst"),
            prefix_page_columns(pruned_pages, "dst"),
            "dst",
            "semi",
        )
    )
    shares = materialize(links.groupBy("src").agg((1 / count("*")).alias("share")))
    weighted_links = materialize(skew_join(pruned_links, shares, "src"))
    core_inflows = (
        skew_join(weighted_links, prefix_page_columns(core_ranks, "src"), "src")
        .groupBy(col("dst").alias("page_id"))
        .agg(F.sum(col("src_rank") * col("share")).alias("inflow"))
    )
    inflows = materialize(
        pruned_pages.join(core_inflows, "page_id", "left").fillna(0.0, ["inflow"])
    )
    dag_links = skew_join(
        weighted_links,
        prefix_page_columns(inflows.select("page_id"), "src"),
        "src",
        "semi",
    )
    return removal_rounds.join(
        union_all(
            [core_ranks, propagate_dag_ranks(dag_links, inflows, metrics["depth"])]
        ),
        "page_id",
    )


def propagate_frontier(
    links: DataFrame, pages: DataFrame, fast_forward: FastForward
) -> DataFrame:
    """Expand a frontier along ``links`` until no more pages can be reached, with no depth limit.

    A page is reached once ``waiting`` of its incoming links have been traversed; pages with 0 form
    the initial frontier. The result has each page's ``level``, one more than the highest level it
    waited for, and ``via``, the smallest ID among the last predecessors to arrive. Both are null
    for unreached pages. Long traversals periodically call ``fast_forward`` to skip levels.
    Finished pages are removed from the iteration state whenever they outnumber the active ones.
    """
    in_frontier = col("fresh")
    is_unreached = col("waiting") > 0
    is_finished = ~in_frontier & ~is_unreached
    metric_exprs = {
        "n_fresh": count_if(in_frontier),
        "n_unreached": count_if(is_unreached),
        "n_behind": count_if(is_finished),
    }
    initial_state = pages.withColumns(
        {
            "fresh": ~is_unreached,
            "level": when(~is_unreached, 0),
            "via": lit(None).cast("bigint"),
        }
    )
    state, metrics = store_with_metrics(checkpoint, initial_state, **metric_exprs)
    links = links.select("src", "dst")
    finished_dfs, steps_since_fast_forward = [], 0
    while metrics["n_fresh"] and metrics["n_unreached"]:
        if finished_dfs:
            links = materialize(induced_subgraph(links, state))
        shrink_threshold = metrics["n_unreached"] // SHRINK_FACTOR
        with index_links(with_self_loops(links, state.select("page_id"))) as index:
            step = _build_frontier_step(index)
            while metrics["n_fresh"] and metrics["n_unreached"] > shrink_threshold:
                if metrics["n_behind"] > metrics["n_fresh"] + metrics["n_unreached"]:
                    finished_dfs.append(state.filter(is_finished))
                    state = state.filter(~is_finished)
                if steps_since_fast_forward >= SHORT_CHAIN_LENGTH:
                    state, steps_since_fast_forward = (
                        _apply_fast_forward(links, state, fast_forward),
                        0,
                    )
                next_state = advance(state, step, STEPS_PER_CHECKPOINT)
                state, metrics = store_with_metrics(
                    checkpoint, next_state, **metric_exprs
                )
                steps_since_fast_forward += STEPS_PER_CHECKPOINT
        finished_dfs.append(state.filter(is_finished))
        state = state.filter(~is_finished)
    level = when(~is_unreached, col("level")).alias("level")
    return union_all([*finished_dfs, state]).select("page_id", level, "via")


def _build_frontier_step(index: LinkIndex) -> Step:
    """Build one frontier expansion step. For unreached pages, ``level`` holds a lower bound."""
    is_incoming = ~col("stay")
    was_unreached = own("waiting") > 0
    n_pending = own("waiting") - count_if(is_incoming)
    is_newly_reached = was_unreached & (n_pending <= 0)
    level = when(
        was_unreached, F.max(col("level") + is_incoming.cast("int"))
    ).otherwise(own("level"))
    predecessor = when(
        is_newly_reached, F.min(when(is_incoming, col("page_id")))
    ).otherwise(own("via"))
    step = index.step(
        n_pending.alias("waiting"),
        is_newly_reached.alias("fresh"),
        level.alias("level"),
        predecessor.alias("via"),
        where=col("stay") | col("fresh"),
    )
    return lambda state: step(state).filter(col("waiting").isNotNull())


def _apply_fast_forward(
    links: DataFrame, state: DataFrame, fast_forward: FastForward
) -> DataFrame:
    active_pages = materialize(state.filter(col("fresh") | (col("waiting") > 0)))
    reached = materialize(
        fast_forward(induced_subgraph(links, active_pages), active_pages)
    )
    new_frontier = reached.withColumns({"waiting": lit(0), "fresh": lit(True)})
    return materialize(state.join(reached, "page_id", "anti").unionByName(new_frontier))


def _fast_forward_by_shortcuts(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute all remaining levels of a traversal in which any one incoming link reaches a page."""
    links = materialize(to_simple_graph(links))
    links_with_levels = join_ends(links, relax_levels(links, pages))
    shortest_path_links = links_with_levels.filter(
        col("src_level") + 1 == col("dst_level")
    )
    return (
        shortest_path_links.groupBy("dst", "dst_level")
        .agg(F.min("src"))
        .toDF("page_id", "level", "via")
    )


def _fast_forward_along_chains(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Resolve chains starting at the frontier, for traversals that require all incoming links.

    A page with a single pending predecessor is resolved like a redirect to it. Pages already
    updated from beyond the frontier's lowest level are excluded, because their level may depend
    on that update.
    """
    frontier = pages.filter("fresh").select("page_id", "level")
    min_level = frontier.agg(F.min("level")).first()[0]
    eligible_pages = pages.filter(~col("fresh") & (or_zero("level") <= min_level + 1))
    sole_predecessors = links.groupBy(col("dst").alias("page_id")).agg(
        when(F.min("src") == F.max("src"), F.min("src")).alias("redirect_to")
    )
    chain_pages = materialize(
        union_all(
            [
                sole_predecessors.dropna().join(eligible_pages, "page_id", "semi"),
                frontier,
            ]
        )
    )
    resolved = resolve_redirect_chains(chain_pages).join(
        frontier.toDF("final_id", "level"), "final_id"
    )
    levels = resolved.select("page_id", (col("level") + col("hops")).alias("level"))
    return levels.join(
        chain_pages.select("page_id", col("redirect_to").alias("via")), "page_id"
    )
