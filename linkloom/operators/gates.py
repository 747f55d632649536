"""Dominator tree construction.

A page's immediate dominator (``gate_id``) is the last page that every path from the start page
must pass through to reach it.

The tree is initialized to the shortest-path tree, in which a page's dominators are among its
ancestors. Each pass reparents every page to the lowest common ancestor of its predecessors. This
never skips a dominator, and at convergence every ancestor is a dominator. It is the algorithm of
Cooper, Harvey and Kennedy ("A Simple, Fast Dominance Algorithm", 2001), with all pages updated in
parallel. Direct children of the start page are final, so most links are pruned in the first pass.
A subtree under the start page is also final once none of its pages changes parent, and later
passes skip it.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log2,
    min_by,
    size,
    when,
    zip_with,
)

from linkloom.operators.chains import add_shortcut_links
from linkloom.operators.frames import union_all
from linkloom.operators.links import prefix_page_columns, join_ends
from linkloom.operators.skew import skew_join
from linkloom.operators.waves import compute_click_depths
from linkloom.runtime.workspace import (
    non_owning_view,
    store_with_count,
    materialize,
    store_with_metrics,
    release,
    scratch_scope,
)

# Without shortcut edges, a bidirectional chain converges by only one page per pass.
PASSES_BEFORE_SHORTCUTS = 4


def build_dominator_tree(
    links: DataFrame, pages: DataFrame, start: int | None
) -> DataFrame:
    """Return ``gate_id``, ``n_gates`` and ``n_cut_off`` for ``pages`` reachable from ``start``."""
    depths = compute_click_depths(
        links, pages.withColumn("is_start", col("page_id").eqNullSafe(start))
    )
    reachable = depths.filter(col("depth").isNotNull())
    tree = materialize(reachable.select("page_id", col("via_id").alias("gate_id")))
    links = non_owning_view(links)
    converged = []
    for pass_no in count(1):
        with scratch_scope(links.sparkSession) as keep:
            ancestors = _ladder(tree, start)
            pending_updates, active_links = _moves(links, ancestors, start)
            updates, n_updates = store_with_count(materialize, pending_updates)
            if not n_updates:
                result = keep(
                    materialize(
                        _with_descendant_counts(union_all([*converged, ancestors]))
                    )
                )
                release(tree, links, *converged)
                return result
            changed_subtrees = materialize(
                ancestors.join(updates, "page_id", "semi").select("top").distinct()
            )
            converged.append(
                keep(materialize(skew_join(ancestors, changed_subtrees, "top", "anti")))
            )
            active_tree = skew_join(ancestors, changed_subtrees, "top", "semi").select(
                *tree.columns
            )
            next_tree = keep(
                materialize(
                    active_tree.join(updates, "page_id", "anti").unionByName(updates)
                )
            )
            if pass_no % PASSES_BEFORE_SHORTCUTS == 0:
                active_links = materialize(
                    _with_shortcut_edges(active_links, next_tree)
                )
            keep(active_links)
        release(tree, links)
        tree, links = next_tree, active_links


def _ladder(tree: DataFrame, start: int | None) -> DataFrame:
    """Build the ancestor table for binary lifting, using pointer jumping.

    ``top`` is the page's ancestor directly under ``start``, and ``height`` is its depth below
    ``top``. ``jumps`` lists the ancestors 1, 2, 4, ... levels up, capped at ``top``.
    """
    parent = col("gate_id")
    is_done = parent.isNull() | parent.eqNullSafe(start)
    pointers = tree.withColumns(
        {
            "top": when(is_done, col("page_id")).otherwise(parent),
            "height": when(parent.isNull(), -1).otherwise((~is_done).cast("int")),
            "jumps": array(parent),
            "done": is_done,
        }
    )
    doubling_exprs = {
        "top": col("top_top"),
        "height": col("height") + col("top_height"),
        "jumps": array_append("jumps", col("top_top")),
        "done": col("top_done"),
    }
    previous_rounds = []
    while True:
        current, metrics = store_with_metrics(
            materialize, pointers, n_open=count_if(~col("done"))
        )
        ancestors = union_all([*[df.filter("done") for df in previous_rounds], current])
        if not metrics["n_open"]:
            result = materialize(ancestors.drop("done"))
            release(*previous_rounds, current)
            return result
        previous_rounds.append(current)
        top_lookup = prefix_page_columns(
            ancestors.select("page_id", "top", "height", "done"), "top"
        )
        unresolved = skew_join(current.filter(~col("done")), top_lookup, "top")
        pointers = unresolved.withColumns(doubling_exprs).select(*current.columns)


def _moves(
    links: DataFrame, ancestors: DataFrame, start: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return the ``gate_id`` updates for one pass and the links to pages that may change again.

    A page with a predecessor under a different ``top`` is reparented directly to ``start``,
    skipping the lowest common ancestor search.
    """
    joined = join_ends(links, ancestors.select("page_id", "top")).filter(
        "dst != dst_top AND src != dst"
    )
    flagged = materialize(
        joined.select("src", "dst", expr("src_top != dst_top").alias("crosses"))
    )
    cross_targets = materialize(flagged.filter("crosses").select("dst").distinct())
    active_links = materialize(
        skew_join(flagged, cross_targets, "dst", "anti").select("src", "dst").distinct()
    )

    parents = ancestors.select("page_id", "gate_id")
    predecessors = skew_join(
        active_links.withColumnRenamed("dst", "page_id"), parents, "page_id"
    )
    lca_pairs = predecessors.withColumnRenamed("gate_id", "dst").filter("src != dst")
    lcas_by_page = _lowest_common_ancestors(materialize(lca_pairs), ancestors).groupBy(
        "page_id"
    )
    new_parents = lcas_by_page.agg(min_by("dst", "height").alias("gate_id"))
    start_children = cross_targets.select("dst", lit(start).cast("bigint"))
    return (
        new_parents.join(parents, parents.columns, "anti").union(start_children),
        active_links,
    )


def _lowest_common_ancestors(pairs: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Lift ``src`` and ``dst`` to their lowest common ancestor and add its ``height``.

    Both pages of a pair must have the same ``top``.
    """
    height_diff = col("src_height") - col("dst_height")
    mismatches = zip_with("src_jumps", "dst_jumps", lambda left, right: left != right)
    last_mismatch = size(F.filter(mismatches, lambda differs: differs)) - 1
    level = when(height_diff == 0, greatest(last_mismatch, lit(0))).otherwise(
        log2(F.abs(height_diff))
    )

    def lift(endpoint: str, should_lift: Column) -> Column:
        ancestor = get(f"{endpoint}_jumps", col("rung"))
        return when(should_lift, ancestor).otherwise(col(endpoint)).alias(endpoint)

    height = least("src_height", "dst_height") - (height_diff == 0).cast("int")
    resolved = []
    while True:
        joined = join_ends(pairs, ancestors.select("page_id", "height", "jumps"))
        lifted = joined.withColumn("rung", level.cast("int")).select(
            "page_id",
            lift("src", height_diff >= 0),
            lift("dst", height_diff <= 0),
            height.alias("height"),
        )
        stored, metrics = store_with_metrics(
            materialize, lifted, n_apart=count_if(expr("src != dst"))
        )
        resolved.append(stored.filter("src = dst"))
        if not metrics["n_apart"]:
            return union_all(resolved)
        pairs = stored.filter("src != dst")


def _with_shortcut_edges(links: DataFrame, tree: DataFrame) -> DataFrame:
    """Add shortcut edges over links that are not tree edges, which preserves all dominators."""
    with_parents = skew_join(links, prefix_page_columns(tree, "dst"), "dst")
    non_tree_links = materialize(
        with_parents.filter("src != dst_gate_id").select("src", "dst")
    )
    shortcuts = add_shortcut_links(non_tree_links, non_tree_links.count())
    return links.union(shortcuts.select("src", "dst")).distinct()


def _with_descendant_counts(ancestors: DataFrame) -> DataFrame:
    """Count each page's descendants by propagating partial sums up power-of-two jumps."""
    n_reachable, max_height = ancestors.agg(
        F.count("*"), greatest(F.max("height"), lit(0))
    ).first()
    sizes = ancestors.select("page_id", lit(1).cast("bigint").alias("size"))
    for level in range(max_height.bit_length()):
        deep_pages = ancestors.filter(col("height") >= 2**level)
        jumps = deep_pages.select("page_id", get("jumps", level).alias("above"))
        receiver = explode(array("page_id", "above")).alias("page_id")
        contributions = (
            sizes.join(jumps, "page_id", "left").select(receiver, "size").dropna()
        )
        sizes = contributions.groupBy("page_id").agg(F.sum("size").alias("size"))
    subtree_size = when(col("gate_id").isNull(), n_reachable).otherwise(col("size"))
    return ancestors.join(sizes, "page_id").select(
        "page_id",
        "gate_id",
        (col("height") + 1).alias("n_gates"),
        (subtree_size - 1).alias("n_cut_off"),
    )
