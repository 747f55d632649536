"""Approximate betweenness centrality by sampling one shortest path per random pair of pages.

The probability that a page lies on a sampled path equals its betweenness, so the error depends only
on the number of pairs and not on the graph. Each pair runs a balanced bidirectional BFS, always
expanding the frontier with fewer links to follow, until the frontiers meet or one is exhausted.
This visits a small part of a large graph and avoids expanding hubs (Borassi and Natale, "KADABRA
is an ADaptive Algorithm for Betweenness via Random Approximation", 2016). All pairs advance
together, one join per level. A page's links are stored in a few adjacency list rows, which are only
exploded in the partition that holds the pair's search state.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_and,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from linkloom.functions.numeric import or_zero
from linkloom.operators.degrees import count_links
from linkloom.operators.frames import union_all
from linkloom.operators.links import join_ends, to_simple_graph
from linkloom.operators.ordering import broadcast_if_small, with_global_row_number
from linkloom.operators.propagation import LinkIndex, index_links
from linkloom.runtime.session import partitions_for, scoped_settings
from linkloom.runtime.workspace import (
    checkpoint,
    materialize,
    store_with_metrics,
    release,
)

# At this sample size the standard error is 13% for a betweenness of 0.002, and never above 0.003.
N_PAIRS = 30_000
LINKS_PER_LIST = 32
# Target number of page and link rows per task in each BFS level.
ROWS_PER_TASK = 1_000_000

# Lets a join on pair and page reuse an existing partitioning by pair alone.
_JOIN_BY_PAIR = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class _PartitionStrategy(NamedTuple):
    """How to partition a BFS level: ``by_pair``, unless a search is too large for one task."""

    partitions: int
    by_pair: bool

    def place(self, df: DataFrame) -> DataFrame:
        """Repartition so that rows with the same ``pair`` and ``dst`` are co-located."""
        return df.repartition(
            self.partitions, *(["pair"] if self.by_pair else ["pair", "dst"])
        )

    def links(self, adjacency: DataFrame) -> DataFrame:
        """Explode adjacency lists into one row per link, partitioned as in ``place``."""
        link = posexplode("targets").alias("entry", "dst")
        if self.by_pair:
            return self.place(adjacency).select("*", link)
        return self.place(adjacency.select("*", link))


def estimate_betweenness(
    links: DataFrame,
    pages: DataFrame,
    n_pages: int,
    n_pairs: int = N_PAIRS,
    seed: int = 0,
) -> DataFrame:
    """Estimate each page's mean fraction of the shortest paths between two other ``pages``.

    Path length is unbounded. Only exact shortest paths are counted, so a page on none scores 0.
    """
    if n_pairs < 1:
        raise ValueError(f"the number of pairs must be at least 1, not {n_pairs}")
    if n_pages < 3:
        return pages.withColumn("betweenness", lit(0.0))
    ends = materialize(_sample_endpoint_pairs(pages, n_pages, n_pairs, seed))
    with (
        index_links(
            materialize(_build_bidirectional_adjacency(links)), ["forward"]
        ) as index,
        scoped_settings(links.sparkSession, _JOIN_BY_PAIR),
    ):
        paths = _sample_shortest_paths(index, ends, n_pairs, seed)
    path_counts = (
        paths.select(explode("route").alias("page_id")).groupBy("page_id").count()
    )
    # Rescale to exclude the pairs in which the page itself is an endpoint (2 in every n_pages).
    betweenness = or_zero("count") / n_pairs * (n_pages / (n_pages - 2))
    page_counts = pages.join(path_counts, "page_id", "left")
    return page_counts.select(
        "page_id", least(betweenness, lit(1.0)).alias("betweenness")
    )


def _sample_endpoint_pairs(
    pages: DataFrame, n_pages: int, n_pairs: int, seed: int
) -> DataFrame:
    """Sample two distinct pages per ``pair``: one to search ``forward`` from and one backward."""
    first = pmod(xxhash64("id", lit(seed), lit("first")), lit(n_pages))
    stride = 1 + pmod(xxhash64("id", lit(seed), lit("stride")), lit(n_pages - 1))
    row_numbers = posexplode(array(first + 1, (first + stride) % n_pages + 1)).alias(
        "end", "place"
    )
    sampled = broadcast_if_small(
        pages.sparkSession.range(n_pairs).select("id", row_numbers), 2 * n_pairs
    )
    endpoints = with_global_row_number(pages, ["page_id"], "place").join(
        sampled, "place"
    )
    return endpoints.select(
        col("id").alias("pair"), "page_id", (col("end") == 0).alias("forward")
    )


def _build_bidirectional_adjacency(links: DataFrame) -> DataFrame:
    """Build ``forward`` and backward adjacency lists of distinct ``targets``.

    ``onward`` holds each target's degree in the same direction.
    """
    distinct_links = materialize(to_simple_graph(links))
    with_degrees = join_ends(distinct_links, materialize(count_links(distinct_links)))
    schema = (
        "STRUCT<src BIGINT, dst BIGINT, forward BOOLEAN, n_links BIGINT, onward BIGINT>"
    )
    forward_link = struct(
        "src", "dst", lit(True), "src_out_links", "dst_out_links"
    ).cast(schema)
    backward_link = struct(
        "dst", "src", lit(False), "dst_in_links", "src_in_links"
    ).cast(schema)
    bucket = pmod(xxhash64("dst"), ceil(col("n_links") / LINKS_PER_LIST))
    bucketed = with_degrees.select(
        inline(array(forward_link, backward_link))
    ).withColumn("part", bucket)
    keys = ["src", "forward", "part"]
    entries = collect_list(struct("dst", "onward")).alias("entries")
    adjacency = bucketed.repartition(*keys).groupBy(*keys).agg(entries)
    return adjacency.select(
        "src", "forward", col("entries.dst").alias("targets"), "entries.onward"
    )


def _sample_shortest_paths(
    index: LinkIndex, ends: DataFrame, n_pairs: int, seed: int
) -> DataFrame:
    """Uniformly sample one shortest path per reachable pair, with its interior pages as ``route``.

    The state holds the pages each search has visited. Frontier pages have a ``cost``, which is their
    degree in the search direction, and one ``route`` out of the ``n_paths`` that reach them. The
    last level is usually the largest, so intersections are checked before a level is materialized.
    """
    is_forward = col("forward")
    forward_cost, backward_cost = (
        F.sum(when(side, col("cost"))) for side in (is_forward, ~is_forward)
    )
    expand_forward = when(
        (forward_cost > 0) & (backward_cost > 0), forward_cost <= backward_cost
    ).alias("turn")
    search_size = (count("*") + least(forward_cost, backward_cost)).alias("size")
    size_aggs = {"n_rows": F.sum("size"), "largest": F.max("size")}
    empty_path = array().cast("array<bigint>")
    state = ends.withColumns({"cost": lit(1), "n_paths": lit(1.0), "route": empty_path})
    paths = state.select("pair", "route").limit(0)
    while True:
        searches = state.groupBy("pair").agg(expand_forward, search_size).dropna()
        directions, metrics = store_with_metrics(checkpoint, searches, **size_aggs)
        if not metrics["n_rows"]:
            release(state, directions)
            return paths
        n_partitions = partitions_for(
            state.sparkSession, metrics["n_rows"], ROWS_PER_TASK
        )
        strategy = _PartitionStrategy(
            n_partitions, by_pair=metrics["largest"] <= ROWS_PER_TASK
        )
        active = state.join(
            broadcast_if_small(directions.drop("size"), n_pairs), "pair"
        ).withColumn("moves", (is_forward == col("turn")) & col("cost").isNotNull())
        next_paths = materialize(
            paths.union(
                _find_frontier_intersections(index, strategy, active, seed)
            ).repartition("pair")
        )
        unresolved = active.join(
            broadcast_if_small(next_paths.select("pair"), n_pairs), "pair", "anti"
        )
        next_state = materialize(_expand_frontiers(index, strategy, unresolved, seed))
        release(state, directions, paths)
        state, paths = next_state, next_paths


def _find_frontier_intersections(
    index: LinkIndex, strategy: _PartitionStrategy, state: DataFrame, seed: int
) -> DataFrame:
    """Return a full ``route`` for each pair whose expanding frontier links to the opposite one."""
    idle_frontier = state.filter(~col("moves") & col("cost").isNotNull())
    opposite = idle_frontier.select("pair", "page_id", "n_paths", "route").toDF(
        "pair", "dst", "n_far", "rest"
    )
    links = strategy.links(index.follow(state.filter("moves")))
    connecting_links = links.join(
        strategy.place(opposite).hint("shuffle_hash"), ["pair", "dst"]
    )
    paths_by_pair = connecting_links.withColumn(
        "n_paths", col("n_paths") * col("n_far")
    ).groupBy("pair")
    return paths_by_pair.agg(
        min_by(concat("route", "rest"), _weighted_sample_key(seed)).alias("route")
    )


def _expand_frontiers(
    index: LinkIndex, strategy: _PartitionStrategy, state: DataFrame, seed: int
) -> DataFrame:
    """Advance each frontier flagged by ``moves`` one hop, to pages its search has not visited.

    Each new page samples a predecessor first and then joins to get that predecessor's route.
    Carrying routes through the aggregation would force a sort of all links.
    """
    frontier = state.filter("moves")
    candidates = strategy.links(index.follow(frontier)).select(
        "pair",
        "dst",
        "page_id",
        get("onward", "entry").alias("cost"),
        "n_paths",
        _weighted_sample_key(seed).alias("ticket"),
    )
    visited = strategy.place(state.select("pair", col("page_id").alias("dst")))
    by_target = union_all([candidates, visited]).groupBy("pair", "dst")
    predecessors = by_target.agg(
        bool_and(col("ticket").isNotNull()).alias("is_new"),
        min_by("page_id", "ticket").alias("page_id"),
        F.max("cost").alias("cost"),
        F.sum("n_paths").alias("n_paths"),
    )
    paths = frontier.select("pair", "page_id", "forward", "route").hint("shuffle_hash")
    advanced_columns = {
        "page_id": col("dst"),
        "route": array_append("route", col("dst")),
    }
    next_frontier = (
        predecessors.filter("is_new")
        .join(paths, ["pair", "page_id"])
        .withColumns(advanced_columns)
    )
    cleared_columns = {
        name: when(~col("moves"), col(name)) for name in ("cost", "route")
    }
    retained_state = state.withColumns(cleared_columns).drop("turn", "moves")
    return retained_state.union(next_frontier.select(*retained_state.columns))


def _weighted_sample_key(seed: int) -> Column:
    """Return a deterministic key per link. Taking a group's minimum samples by ``n_paths`` weight."""
    bits = shiftrightunsigned(xxhash64("pair", "page_id", "dst", lit(seed)), 11)
    return -log((bits + 0.5) / 2**53) / col("n_paths")
