"""Modularity-based community detection using a parallel variant of the Louvain method."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    greatest,
    least,
    lit,
    struct,
    when,
)

from linkloom.functions.numeric import hashed_uniform, or_zero
from linkloom.functions.tiles import ColumnArrays
from linkloom.operators.components import compose_merges, assign_component_ids
from linkloom.operators.links import both_ways, join_ends, reverse, to_simple_graph
from linkloom.operators.matrix import link_matrix
from linkloom.operators.propagation import (
    LinkIndex,
    Step,
    index_links,
    own,
    with_self_loops,
)
from linkloom.operators.skew import KeyDistribution, with_group_aggregates
from linkloom.runtime.workspace import (
    checkpoint,
    materialize,
    store_with_metrics,
    release,
)

log = logging.getLogger(__name__)

# Fraction of nodes allowed to move per sweep. If all moved, neighbors could swap communities forever.
MOVE_PROBABILITY = 0.7
# Stop once a sweep or level improves modularity by no more than this threshold.
MIN_MODULARITY_GAIN = 0.001

# ``best`` is a node's best candidate community; ``inside`` is its edge weight within its current one.
_CHOICES_SCHEMA = "page_id BIGINT, best BIGINT, group BIGINT, degree BIGINT, inside BIGINT, volume BIGINT"


def find_communities(
    links: DataFrame, pages: DataFrame, min_gain: float = MIN_MODULARITY_GAIN
) -> DataFrame:
    """Return each page's community as ``component_id`` and ``component_size``, ignoring direction.

    At each level, nodes move to the neighboring community with the highest modularity gain, and
    the communities are then contracted into the nodes of the next level. All sums are integers
    and all sampling is hash-based, so the result is deterministic.
    """
    simple_edges = to_simple_graph(links.withColumns(_canonicalize_edge("src", "dst")))
    edges = materialize(simple_edges.withColumn("weight", lit(1).cast("bigint")))
    nodes, total, modularity = _compute_graph_stats(edges)
    singletons = nodes.select("page_id", col("page_id").alias("group"))
    merges = []
    while total:
        groups = _move_nodes(edges, nodes, total, len(merges), min_gain)
        group_edges = join_ends(edges, groups).withColumns(
            _canonicalize_edge("src_group", "dst_group")
        )
        edges = materialize(
            group_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )
        nodes, total, new_modularity = _compute_graph_stats(edges)
        gain = new_modularity - modularity
        if gain > 0:
            merges.append(groups)
            modularity = new_modularity
        if gain <= min_gain:
            break
    log.info("found communities with a modularity of %.4f", modularity)
    return assign_component_ids(compose_merges(merges or [singletons]), pages)


def _canonicalize_edge(src_col: str, dst_col: str) -> dict[str, Column]:
    """Return expressions that order an edge's endpoints so that ``src <= dst``."""
    return {"src": least(src_col, dst_col), "dst": greatest(src_col, dst_col)}


def _compute_graph_stats(edges: DataFrame) -> tuple[DataFrame, int, float]:
    """Return each node's ``degree``, the total degree, and the modularity of singleton communities."""
    self_loop_weight = when(col("src") == col("dst"), col("weight"))
    degree = col("degree").cast("decimal(18, 0)")
    node_weights = (
        both_ways(edges).groupBy("src").agg(F.sum("weight"), F.sum(self_loop_weight))
    )
    nodes, metrics = store_with_metrics(
        checkpoint,
        node_weights.toDF("page_id", "degree", "inside"),
        total=or_zero(F.sum("degree")),
        inside=or_zero(F.sum("inside")),
        squares=F.sum(degree * degree),
    )
    total = metrics["total"]
    modularity = (
        metrics["inside"] / total - int(metrics["squares"]) / total**2 if total else 0.0
    )
    return nodes.drop("inside"), total, modularity


def _move_nodes(
    edges: DataFrame, nodes: DataFrame, total: int, level: int, min_gain: float
) -> DataFrame:
    """Run one level's local moving phase until modularity converges and return each node's ``group``.

    Each node sends its neighbors its group along with the group's total degree, which avoids
    joining the links on the potentially skewed group key. Each sweep also computes the modularity
    of its input assignment, so no extra pass is needed.
    """
    state = nodes.toDF("page_id", "volume").withColumn("group", col("page_id"))
    degree = col("degree")
    metric_exprs = {
        "inside": F.sum("inside"),
        "squares": F.sum(
            degree.cast("decimal(18, 0)") * col("volume").cast("decimal(18, 0)")
        ),
    }
    prev_groups = state
    groups = state
    modularity = -math.inf
    with _community_selection_step(edges, nodes, total) as select_communities:
        for sweep in count():
            can_move = (
                hashed_uniform("page_id", lit(f"{level}/{sweep}")) < MOVE_PROBABILITY
            )
            new_group = when(can_move, col("best")).otherwise(col("group"))
            next_groups = (
                select_communities(state).withColumn("group", new_group).drop("best")
            )
            next_groups, metrics = store_with_metrics(
                checkpoint, next_groups, **metric_exprs
            )
            new_modularity = (
                metrics["inside"] / total - int(metrics["squares"]) / total**2
            )
            # Don't stop in the first sweeps: simultaneous moves from singletons rarely end up in
            # the same community, so the initial gains are small.
            if sweep > 2 and new_modularity - modularity <= min_gain:
                return (groups if new_modularity > modularity else prev_groups).select(
                    "page_id", "group"
                )
            release(prev_groups)
            prev_groups, groups, modularity = groups, next_groups, new_modularity
            members = next_groups.select("page_id", "group", "degree")
            state = with_group_aggregates(members, "group", volume=F.sum(degree)).drop(
                "degree"
            )


@contextmanager
def _community_selection_step(
    edges: DataFrame, nodes: DataFrame, total: int
) -> Iterator[Step]:
    """Yield a step that selects each node's best community from a ``group`` and ``volume`` state.

    Each link matrix block handles its own nodes, which avoids shuffling one row per edge. Only
    hubs, which have too many edges for one task, aggregate their candidates in a shuffle.
    """
    links = both_ways(edges.filter(col("src") != col("dst")))
    distribution = KeyDistribution.of(links, "src")
    with ExitStack() as stack:
        if distribution.hot is not None:
            hub_ids = broadcast(distribution.hot.select(col("src").alias("page_id")))
            hubs = materialize(
                nodes.join(hub_ids, "page_id").toDF("page_id", "dst_degree")
            )
            hub_in_links = reverse(links).join(
                broadcast(hubs.toDF("dst", "dst_degree")), "dst"
            )
            hub_links = with_self_loops(hub_in_links, hubs.withColumn("weight", lit(0)))
            hub_index = stack.enter_context(index_links(hub_links))
            links = links.join(broadcast(distribution.hot), "src", "anti")
        degrees = nodes.withColumn("degree", col("degree").cast("double"))
        matrix = stack.enter_context(
            link_matrix(links, degrees, ["weight"], at_sources=True)
        )

        def select_communities(state: DataFrame) -> DataFrame:
            choices = matrix.gather(
                state,
                ["weight"],
                _make_block_community_selector(total),
                _CHOICES_SCHEMA,
            )
            if distribution.hot is None:
                return choices
            return choices.join(hub_ids, "page_id", "anti").union(
                _select_hub_communities(hub_index, state, total)
            )

        yield select_communities


def _make_block_community_selector(
    total: int,
) -> Callable[[ColumnArrays, ColumnArrays], ColumnArrays]:
    """Build a block function that picks each node's lowest-loss group, breaking ties by lowest id."""

    def select_communities(nodes: ColumnArrays, links: ColumnArrays) -> ColumnArrays:
        slots = np.arange(len(nodes["page_id"]))
        self_loops = nodes | {"slot": slots, "weight": np.zeros(len(slots))}
        messages = {
            name: np.concatenate([self_loops[name], links[name]]) for name in links
        }
        order = np.lexsort((messages["group"], messages["slot"]))
        key_changed = (np.diff(messages["slot"][order]) != 0) | (
            np.diff(messages["group"][order]) != 0
        )
        starts = np.flatnonzero(np.append(True, key_changed))
        weight = np.add.reduceat(messages["weight"][order], starts)
        first_rows = order[starts]
        slot = messages["slot"][first_rows]
        group = messages["group"][first_rows]
        is_current = first_rows < len(slots)
        degree = nodes["degree"][slot]
        loss = (
            degree * ((messages["volume"][first_rows] - degree * is_current) / total)
            - weight
        )
        min_loss = np.minimum.reduceat(loss, np.searchsorted(slot, slots))
        is_best = loss == min_loss[slot]
        result = {
            name: nodes[name] for name in ("page_id", "group", "degree", "volume")
        }
        result["best"] = group[is_best][np.searchsorted(slot[is_best], slots)]
        result["inside"] = weight[is_current]
        return {name: values.astype(np.int64) for name, values in result.items()}

    return select_communities


def _select_hub_communities(
    hub_index: LinkIndex, state: DataFrame, total: int
) -> DataFrame:
    """Select the best community for each hub, using the same criterion as the block selector."""
    candidates = hub_index.follow(state).groupBy("dst", "group")
    candidates = candidates.agg(
        F.sum("weight").alias("weight"),
        F.max("volume").alias("volume"),
        F.max("dst_degree").alias("degree"),
        bool_or("stay").alias("stay"),
    )
    degree = col("degree")
    volume_without_hub = col("volume") - when(col("stay"), degree).otherwise(0)
    best_group = F.min(
        struct(degree * (volume_without_hub / total) - col("weight"), "group")
    )["group"]
    per_hub = candidates.groupBy("dst")
    return per_hub.agg(
        best_group, own("group"), F.max(degree), own("weight"), own("volume")
    )
