"""Connected and strongly connected components.

Both rest on one building block: every page learns the lowest label among the pages that reach
it. Labels are scrambled ids, so that no layout of ids makes a long chain slow, and pages found
to belong together are merged, so that only the first few steps see the whole graph.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    when,
    xxhash64,
)

from linkloom.functions.scramble import IdPermutation
from linkloom.functions.tiles import LinkArrays, PropagationStep, ColumnArrays
from linkloom.operators.degrees import count_links
from linkloom.operators.frames import union_all
from linkloom.operators.links import (
    both_ways,
    join_ends,
    linked_pages,
    reverse,
    to_simple_graph,
)
from linkloom.operators.matrix import LinkMatrix, link_matrix
from linkloom.operators.ordering import with_global_row_number
from linkloom.operators.propagation import (
    STEPS_PER_CHECKPOINT,
    index_links,
    own,
    run_steps,
    with_self_loops,
)
from linkloom.operators.skew import skew_join, with_group_aggregates
from linkloom.runtime.workspace import (
    checkpoint,
    store_with_count,
    materialize,
    release,
)

# Propagation steps between graph contractions, or between rounds of pointer jumping.
STEPS_PER_PASS = 10
UNDIRECTED_STEPS_PER_PASS = 5
# Labels still changing after the first pass are on long chains, where pointer jumping does most
# of the work.
STEPS_PER_LATE_PASS = 3
# The hub search defers to the later passes, which can use pointer jumping, once few pages are
# still changing or masked by a hub, or once it reaches these step and search limits.
MAX_HUB_STEPS = 30
MAX_HUB_SEARCHES = 4
FEW_PAGES = 300
FEW_PAGES_SHARE = 0.01

_DIRECTIONS = {"down": lambda links: links, "up": reverse, "either": both_ways}


def connected_components(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``component_id`` and ``component_size`` for ``pages`` and all linked pages.

    Link direction is ignored, and a component is identified by its smallest page id. Each pass
    shortens every chain by a constant factor.
    """
    merges = []
    for seed in count():
        labels = lowest_reaching(
            links, ["either"], IdPermutation(seed), UNDIRECTED_STEPS_PER_PASS
        )
        merges.append(labels.select("page_id", col("either").alias("group")))
        links, n_links = _contract_links(links, merges[-1], lit(True))
        if n_links == 0:
            return assign_component_ids(compose_merges(merges), pages)


def strongly_connected_components(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``component_id`` and ``component_size`` of each page's strongly connected component.

    A page whose forward and backward labels point to the same page is in that page's component.
    The first pass gives high-degree pages the lowest labels, to contract most of every large
    component at once. Later passes run until the labels converge, and then also prune links that
    cannot lie on a cycle: those between pages with different labels, and those on short acyclic
    branches.
    """
    return _condense(links, pages)[0]


def _condense(links: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the strong components and a reduced link set with the same inter-component connections."""
    down, up = col("down"), col("up")
    group = when(down == up, down).otherwise(col("page_id"))
    same_labels = (col("src_down") == col("dst_down")) & (
        col("src_up") == col("dst_up")
    )
    keep = same_labels & ~col("src_on_branch") & ~col("dst_on_branch")
    degree_product = (col("in_links").cast("double") * col("out_links")).alias(
        "through"
    )
    degree_products = materialize(count_links(links).select("page_id", degree_product))
    grouped, cross_links = _contract_around_hubs(links, degree_products)
    merges = [grouped.select("page_id", "group")]
    links, n_links = store_with_count(
        materialize, cross_links.filter(~col("at_end")).select("src", "dst")
    )
    while n_links:
        labels = lowest_reaching(
            links, ["down", "up"], IdPermutation(len(merges)), find_branches=True
        )
        grouped = labels.withColumn("group", group)
        merges.append(grouped.select("page_id", "group"))
        links, n_links = _contract_links(links, grouped, keep)
    return assign_component_ids(compose_merges(merges), pages), cross_links


def count_component_links(links: DataFrame, components: DataFrame) -> DataFrame:
    """Count the links (``n_links``) from each component to itself and to every other component."""
    endpoints = join_ends(
        links.select("src", "dst"), components.select("page_id", "component_id")
    )
    pair_counts = endpoints.groupBy(
        col("src_component_id"), col("dst_component_id")
    ).count()
    return materialize(pair_counts.toDF("src", "dst", "n_links"))


def bow_tie_decomposition(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the strong components, with each page's ``region`` relative to the largest one."""
    components, cross_links = _condense(links, pages)
    largest = components.orderBy(desc("component_size"), "component_id").first()
    core = largest.component_id if largest else 0
    regions = _classify_bow_tie_regions(
        count_component_links(cross_links, components), core
    )
    in_core = col("component_id").eqNullSafe(core)
    non_core = skew_join(components.filter(~in_core), regions, "component_id", "left")
    classified = union_all(
        [components.filter(in_core).withColumn("region", lit("core")), non_core]
    )
    return classified.fillna("island", ["region"])


def _classify_bow_tie_regions(links: DataFrame, core: int) -> DataFrame:
    """Return the ``region`` of each ``component_id`` connected to the core in the component graph.

    Most components are adjacent to the core. Its in-neighbors and out-neighbors are each contracted
    into one node before searching for the rest. This preserves all regions because the component
    graph is acyclic.
    """
    enters_core = col("dst") == core
    core_neighbors = links.filter(enters_core != (col("src") == core)).select(
        when(enters_core, col("src")).otherwise(col("dst")).alias("page_id"),
        when(enters_core, "in").otherwise("out").alias("region"),
    )
    representatives = core_neighbors.groupBy("region").agg(
        F.min("page_id").alias("group")
    )
    groups = materialize(
        core_neighbors.join(broadcast(representatives), "region").select(
            "page_id", "group"
        )
    )
    endpoints = [coalesce(f"{end}_group", end).alias(end) for end in ("src", "dst")]
    contracted = materialize(
        to_simple_graph(join_ends(links, groups, "left").select(*endpoints))
    )
    labels = lowest_reaching(
        contracted, ["down", "up", "either"], IdPermutation(0, lowest=core)
    )
    region = when(col("up") == core, "in").when(col("down") == core, "out")
    connected = labels.filter(col("either") == core).withColumnRenamed(
        "page_id", "group"
    )
    connected = connected.join(broadcast(representatives), "group", "anti")
    regions = core_neighbors.union(
        connected.select("group", region.otherwise("fringe"))
    )
    return materialize(regions.toDF("component_id", "region"))


def find_spider_trap_members(links: DataFrame) -> DataFrame:
    """Return the pages of every strong component with an internal link and no outgoing links.

    ``entering_links`` counts the links into the page's component from other components.
    """
    empty_pages = links.select(col("src").alias("page_id")).limit(0)
    components = strongly_connected_components(links, empty_pages)
    is_internal = col("src") == col("dst")
    endpoints = count_component_links(links, components).select(
        "*", explode(array("src", "dst")).alias("component_id")
    )
    is_outgoing = ~is_internal & (col("component_id") == col("src"))
    link_stats = endpoints.groupBy("component_id").agg(
        (bool_or(is_internal) & ~bool_or(is_outgoing)).alias("closed"),
        F.sum(when(is_internal, 0).otherwise(col("n_links"))).alias("entering_links"),
    )
    return skew_join(
        components, link_stats.filter("closed").drop("closed"), "component_id"
    )


def lowest_reaching(
    links: DataFrame,
    directions: Sequence[str],
    permutation: IdPermutation,
    n_steps: int | None = None,
    *,
    find_branches: bool = False,
) -> DataFrame:
    """For each linked page, find the lowest-labeled page that reaches it, including itself.

    Returns one column per direction: ``down`` (forward), ``up`` (backward) or ``either``
    (undirected). Propagation runs for ``n_steps``, or until convergence if omitted. In the latter
    case, pointer jumping between passes halves the length of long chains each time.

    By default, a page sends messages only when its label has changed. With ``find_branches``, it
    stays active as long as it receives messages. A page that becomes inactive is then not on any
    cycle and is marked ``on_branch``.
    """
    edges = links.select("src", "dst").filter(col("src") != col("dst"))
    layered_edges = union_all(
        _DIRECTIONS[name](edges).withColumn("layer", lit(layer))
        for layer, name in enumerate(directions)
    )
    layers = explode(lit(list(range(len(directions))))).alias("layer")
    nodes = materialize(linked_pages(links)).select(layers, "page_id")
    state = nodes.withColumns(
        {"label": permutation.label(col("page_id")), "speaks": lit(True)}
    )
    label_changed = F.min("label") < own("label")
    is_active = bool_or(~col("stay")) if find_branches else label_changed
    with index_links(with_self_loops(layered_edges, nodes), ["layer"]) as index:
        step = index.step(
            F.min("label").alias("label"),
            label_changed.alias("moved"),
            is_active.alias("speaks"),
            where=col("stay") | col("speaks"),
        )
        steps_per_pass = n_steps or STEPS_PER_PASS
        while True:
            state, metrics = run_steps(
                state, step, steps_per_pass, n_moved=count_if("moved")
            )
            if n_steps or not metrics["n_moved"]:
                break
            prev_state, state = state, materialize(
                _apply_pointer_jumping(state, permutation)
            )
            release(prev_state)
            steps_per_pass = STEPS_PER_LATE_PASS
        columns = [
            permutation.page(F.min(when(col("layer") == layer, col("label")))).alias(
                name
            )
            for layer, name in enumerate(directions)
        ]
        if find_branches:
            columns.append((~bool_and("speaks")).alias("on_branch"))
        return checkpoint(state.groupBy("page_id").agg(*columns))


def _apply_pointer_jumping(state: DataFrame, permutation: IdPermutation) -> DataFrame:
    pointers = state.withColumn("found", permutation.page(col("label")))
    labels = state.select("layer", "page_id", "label").toDF("layer", "found", "lower")
    return skew_join(pointers, labels, ["layer", "found"]).select(
        "layer",
        "page_id",
        col("lower").alias("label"),
        (col("speaks") | (col("lower") < col("label"))).alias("speaks"),
    )


def _contract_around_hubs(
    links: DataFrame, degree_products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ``group`` of every linked page and the distinct links between different groups.

    Sources and sinks, whose degree product (``through``) is 0, are flagged ``at_end``, as are their
    links, which cannot lie on a cycle. This pass processes the full graph, so it runs on the link
    matrix and filters out intra-group links locally in each block.
    """
    singletons = degree_products.withColumns(
        {"group": col("page_id"), "at_end": col("through") == 0}
    )
    singletons = singletons.drop("through")
    interior_pages = degree_products.filter("through > 0")
    n_interior = interior_pages.count()
    page_threshold = max(FEW_PAGES, n_interior * FEW_PAGES_SHARE)
    if n_interior <= page_threshold:
        endpoints = join_ends(
            to_simple_graph(links), singletons.filter(~col("at_end")), "left"
        )
        at_end = col("src_group").isNull() | col("dst_group").isNull()
        return singletons, materialize(
            endpoints.select("src", "dst", at_end.alias("at_end"))
        )

    def select_cross_links(_: ColumnArrays, joined: LinkArrays) -> pa.Table:
        src, dst = joined.src, joined.dst
        pairs = {
            "src": src["group"],
            "dst": dst["group"],
            "at_end": src["at_end"] | dst["at_end"],
        }
        return pa.table(pairs).filter(src["group"] != dst["group"])

    with link_matrix(links, degree_products.select("page_id")) as matrix:
        hub_groups = _group_around_hubs(
            matrix, interior_pages, page_threshold
        ).withColumn("at_end", lit(False))
        grouped = union_all([hub_groups, singletons.filter("at_end")])
        state = grouped.withColumn("group", col("group").cast("bigint"))
        cross_links = matrix.join_ends(
            state, select_cross_links, "src BIGINT, dst BIGINT, at_end BOOLEAN"
        )
        return grouped, materialize(cross_links.distinct())


def _group_around_hubs(
    matrix: LinkMatrix, pages: DataFrame, page_threshold: float
) -> DataFrame:
    """Assign each page a ``group``: either itself or a page in the same strong component.

    Labels are row numbers by descending degree product (``through``). A hub's label masks other
    components upstream or downstream of it. Their pages form buckets with the same label pair, and
    buckets larger than ``page_threshold`` are searched again with their own labels as seeds.
    """
    order = [desc("through"), xxhash64("page_id"), "page_id"]
    numbered = with_global_row_number(pages, order, "place")
    initial_labels = materialize(
        numbered.select("page_id", col("place").cast("double"))
    )
    seeds, states = initial_labels, []
    while len(states) < MAX_HUB_SEARCHES:
        states.append(_propagate_seed_labels(matrix, seeds, page_threshold))
        unresolved = states[-1].filter("down != up").join(seeds, "page_id")
        sizes = unresolved.groupBy("down", "up").count()
        large_buckets, n_buckets = store_with_count(
            materialize, sizes.filter(col("count") > page_threshold)
        )
        if not n_buckets:
            break
        seeds = unresolved.join(broadcast(large_buckets), ["down", "up"]).select(
            *initial_labels.columns
        )
    resolved = (
        union_all(states)
        .filter("down = up")
        .select("page_id", col("down").alias("place"))
    )
    min_labels = materialize(
        resolved.union(initial_labels)
        .groupBy("page_id")
        .agg(F.min("place").alias("led"))
    )
    assignments = skew_join(min_labels, initial_labels.toDF("group", "led"), "led")
    grouped = materialize(assignments.select("page_id", "group"))
    release(initial_labels, min_labels, *states)
    return grouped


def _propagate_seed_labels(
    matrix: LinkMatrix, seeds: DataFrame, page_threshold: float
) -> DataFrame:
    """Propagate the lowest seed labels ``down`` and ``up`` until at most ``page_threshold`` pages change."""
    state = seeds.select("page_id", "place", "place").toDF("page_id", "down", "up")
    step = matrix.step(
        _build_label_propagation_steps() * STEPS_PER_CHECKPOINT, ["down", "up", "moved"]
    )
    for _ in range(0, MAX_HUB_STEPS, STEPS_PER_CHECKPOINT):
        state, metrics = run_steps(state, step, 1, n_moved=F.count("moved"))
        if metrics["n_moved"] <= page_threshold:
            break
    return state


def _build_label_propagation_steps() -> list[PropagationStep]:
    """Build a forward and a backward step. ``moved`` is null where neither lowers a label."""

    def update_forward(state: ColumnArrays, messages: ColumnArrays) -> ColumnArrays:
        changed = np.where(messages["down"] < state["down"], 1.0, np.nan)
        return state | {
            "down": np.fmin(state["down"], messages["down"]),
            "moved": changed,
        }

    def update_backward(state: ColumnArrays, messages: ColumnArrays) -> ColumnArrays:
        changed = np.where(messages["up"] < state["up"], 1.0, state["moved"])
        return state | {"up": np.fmin(state["up"], messages["up"]), "moved": changed}

    return [
        PropagationStep({"down": None}, update_forward, ["down", "up"], lowest=True),
        PropagationStep(
            {"up": None},
            update_backward,
            ["down", "up", "moved"],
            backward=True,
            lowest=True,
        ),
    ]


def _contract_links(
    links: DataFrame, grouped: DataFrame, keep: Column
) -> tuple[DataFrame, int]:
    """Return the distinct inter-group links that satisfy the ``keep`` predicate, and their count."""
    endpoints = join_ends(links.select("src", "dst"), grouped)
    cross_links = endpoints.filter(keep & (col("src_group") != col("dst_group")))
    pairs = cross_links.select("src_group", "dst_group").toDF("src", "dst").distinct()
    return store_with_count(materialize, pairs)


def compose_merges(merges: Sequence[DataFrame]) -> DataFrame:
    """Compose successive ``page_id`` to ``group`` mappings, starting with the last and smallest."""
    composed = merges[-1]
    for merge in reversed(merges[:-1]):
        joined = skew_join(merge, composed.toDF("group", "later"), "group", "left")
        composed = joined.select("page_id", coalesce("later", "group").alias("group"))
    return composed


def assign_component_ids(grouped: DataFrame, pages: DataFrame) -> DataFrame:
    """Use each group's smallest page id as its component id. Ungrouped ``pages`` become singletons."""
    all_pages = grouped.join(pages.select("page_id"), "page_id", "full")
    assignments = checkpoint(
        all_pages.withColumn("group", coalesce("group", "page_id"))
    )
    components = with_group_aggregates(
        assignments,
        "group",
        component_id=F.min("page_id"),
        component_size=F.count("page_id"),
    )
    return materialize(components.drop("group"))
