"""Top-k co-citation: each page's most similar pages by Jaccard similarity of their in-neighbors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from linkloom.functions.numeric import or_zero
from linkloom.operators.frames import union_all
from linkloom.operators.links import to_simple_graph
from linkloom.operators.ordering import range_partition_and_sort, top_k_per_group
from linkloom.operators.similarity import (
    LISTED_ITEMS,
    count_shared,
    collect_item_lists,
    tiled_join,
)
from linkloom.operators.skew import skew_join, with_group_aggregates
from linkloom.runtime.session import partitions_for
from linkloom.runtime.workspace import materialize

# Sources with an out-degree above this are hubs, and are not expanded into pairs of their targets.
BROAD_LINKER_LINKS = 128


def find_top_cocited(
    links: DataFrame, k: int, hub_threshold: int = BROAD_LINKER_LINKS
) -> DataFrame:
    """Return each page's ``k`` most similar pages among those sharing at least two in-neighbors.

    ``similarity`` is ``n_shared`` divided by the size of the union of both pages' in-neighbors.
    Low-degree sources generate all pairs of their targets, at most ``hub_threshold`` pairs per link.
    Shared hubs are counted exactly for those pairs and for any others that can reach a top ``k``.
    """
    citations = materialize(to_simple_graph(links).toDF("item", "page_id"))
    with_out_degree = materialize(
        with_group_aggregates(citations, "item", breadth=count("item"))
    )
    is_hub = col("breadth") > hub_threshold
    in_degree_aggs = count("*").alias("linkers"), count_if(is_hub).alias("size")
    pages = materialize(with_out_degree.groupBy("page_id").agg(*in_degree_aggs))
    with_degrees = materialize(skew_join(with_out_degree, pages, "page_id"))
    hub_links = with_degrees.filter(is_hub)
    candidates = union_all(
        [
            _generate_low_degree_pairs(with_degrees.filter(~is_hub)),
            _generate_high_degree_candidates(hub_links, pages, k),
        ]
    )
    pair_keys = ["a", "b", "linkers_a", "linkers_b", "size_a"]
    low_degree_counts = candidates.groupBy(*pair_keys).agg(
        or_zero(F.sum("n_narrow")).alias("n_narrow")
    )
    eligible_pairs = materialize(
        low_degree_counts.filter(col("n_narrow") + col("size_a") >= 2)
    )

    pairs_with_hubs = eligible_pairs.filter(col("size_a") > 0)
    counts = union_all(
        [
            eligible_pairs.filter(col("size_a") == 0),
            count_shared(pairs_with_hubs, hub_links),
        ]
    )
    n_shared = col("n_narrow") + or_zero("n_shared")
    similarity = _jaccard_similarity(n_shared, col("linkers_a"), col("linkers_b"))
    related = counts.filter(n_shared >= 2).select(
        explode(create_map("a", "b", "b", "a")).alias("page_id", "related_id"),
        n_shared.alias("n_shared"),
        similarity.alias("similarity"),
    )
    top_related = top_k_per_group(
        related, ["page_id"], [desc("similarity"), asc("related_id")], k
    )
    return top_related.select(
        "page_id", "position", "related_id", "n_shared", "similarity"
    )


def _jaccard_similarity(
    n_shared: Column, in_degree: Column, other_in_degree: Column
) -> Column:
    return n_shared / (in_degree + other_in_degree - n_shared)


def _cited_page_struct() -> Column:
    """Return a page struct that sorts by the number of hubs linking to the page."""
    return struct("size", "page_id", "linkers")


def _pair_columns(first: Column, second: Column) -> list[Column]:
    return [
        first["page_id"].alias("a"),
        second["page_id"].alias("b"),
        first["linkers"].alias("linkers_a"),
        second["linkers"].alias("linkers_b"),
        first["size"].alias("size_a"),
    ]


def _generate_low_degree_pairs(low_degree_links: DataFrame) -> DataFrame:
    """Emit one row per low-degree source and pair of its targets, sizing partitions by output."""
    n_pairs = low_degree_links.agg(F.sum("breadth") / 2).first()[0] or 0
    partitioned = low_degree_links.repartition(
        partitions_for(low_degree_links.sparkSession, n_pairs), "item"
    )
    target_lists = partitioned.groupBy("item").agg(
        sort_array(collect_list(_cited_page_struct())).alias("all")
    )
    exploded = target_lists.select("all", posexplode("all").alias("place", "first"))
    later_targets = F.slice("all", col("place") + 2, size("all"))
    pairs = exploded.select("first", explode(later_targets).alias("second"))
    return pairs.select(
        *_pair_columns(col("first"), col("second")), lit(1).alias("n_narrow")
    )


def _generate_high_degree_candidates(
    hub_links: DataFrame, pages: DataFrame, k: int
) -> DataFrame:
    """Generate the pairs that can reach a top ``k`` even though they share only hubs.

    Such a pair is also in a page's top ``k`` when only hubs count as shared. It is matched on its
    lowest-degree shared hub, so the overlap is bounded by either page's number of hubs from that
    position on (``rest``). The pair is pruned if this cannot reach the page's ``floor``.

    Most pages have few hubs and carry them inline as ``items``. Two such pages are compared once,
    directly in the join, which emits at most ``k`` pairs per page. Pages with identical items have
    the same overlap with any other, so the ``k + 1`` with the lowest in-degree represent them all.
    """
    eligible_links = hub_links.filter(col("size") >= 2)
    hub_lists = collect_item_lists(
        eligible_links.filter(col("size") <= LISTED_ITEMS), "breadth"
    )
    pages_with_items = materialize(
        _add_similarity_lower_bounds(materialize(pages.join(hub_lists, "page_id")), k)
    )
    representatives = top_k_per_group(
        pages_with_items, ["items"], [asc("linkers"), asc("page_id")], k + 1
    )
    overflow_links = _get_overflow_links(
        eligible_links.filter(col("size") > LISTED_ITEMS)
    )

    def build_join_side(with_items: DataFrame, alias: str) -> DataFrame:
        exploded = with_items.select("*", posexplode("items").alias("place", "item"))
        rows = union_all(
            [exploded.withColumn("rest", col("size") - col("place")), overflow_links]
        )
        entry = struct(
            _cited_page_struct().alias("page"), "linkers", "rest", "items", "floor"
        )
        return rows.filter(col("rest") >= 2).select("item", entry.alias(alias))

    left, right = col("one"), col("other")
    probes = build_join_side(pages_with_items, "one").filter(
        left["rest"] / left["linkers"] >= left["floor"]
    )
    joined = tiled_join(
        materialize(probes),
        materialize(build_join_side(representatives, "other")),
        "item",
    )
    upper_bound = _jaccard_similarity(
        least(left["rest"], right["rest"]), left["linkers"], right["linkers"]
    )
    candidates = joined.filter(
        (left["page"] != right["page"]) & (upper_bound >= left["floor"])
    )

    shared_hubs = array_intersect(left["items"], right["items"])
    similarity = _jaccard_similarity(
        array_size(shared_hubs), left["linkers"], right["linkers"]
    )
    is_match = (
        (shared_hubs[0] == col("item"))
        & (array_size(shared_hubs) >= 2)
        & (similarity >= left["floor"])
    )
    page_columns = left["page"].alias("one"), right["page"].alias("other")
    scored_pairs = candidates.filter(is_match).select(
        *page_columns, similarity.alias("exact")
    )
    top_pairs = top_k_per_group(
        scored_pairs, ["one"], [desc("exact"), right["page_id"]], k
    )
    unscored_pairs = candidates.filter(
        left["items"].isNull() | right["items"].isNull()
    ).select(*page_columns)
    pairs = union_all([top_pairs, unscored_pairs])
    return pairs.select(
        *_pair_columns(least(left, right), greatest(left, right))
    ).distinct()


def _add_similarity_lower_bounds(pages_with_items: DataFrame, k: int) -> DataFrame:
    """Add ``floor``, a lower bound on each page's ``k``-th highest similarity, or 0 if unknown.

    The bound comes from nearby rows when sorted by ``items``, which tend to be similar.
    """
    partitioned = range_partition_and_sort(
        pages_with_items, ["items", "page_id"]
    ).withColumn("range", spark_partition_id())
    neighbor_window = (
        Window.partitionBy("range")
        .orderBy("items", "page_id")
        .rowsBetween(-2 * k, 2 * k)
    )
    neighbors = collect_list(struct("page_id", "linkers", "items")).over(
        neighbor_window
    )

    def similarity_to(neighbor: Column) -> Column:
        n_shared = size(array_intersect("items", neighbor["items"]))
        is_related = (n_shared >= 2) & (neighbor["page_id"] != col("page_id"))
        return when(
            is_related,
            _jaccard_similarity(n_shared, col("linkers"), neighbor["linkers"]),
        )

    similarities_desc = sort_array(transform("neighbors", similarity_to), asc=False)
    lower_bound = coalesce(get(similarities_desc, k - 1), lit(0.0)).alias("floor")
    return (
        materialize(partitioned)
        .withColumn("neighbors", neighbors)
        .select(*pages_with_items.columns, lower_bound)
    )


def _get_overflow_links(hub_links: DataFrame) -> DataFrame:
    """Return links to pages with too many hubs to list inline, with an upper bound as ``rest``."""
    hub_sort_key = struct("breadth", "item")
    with_largest_hub = with_group_aggregates(
        hub_links, "page_id", broadest=F.max(hub_sort_key)
    )
    max_remaining = when(hub_sort_key == col("broadest"), 1).otherwise(col("size"))
    return materialize(
        with_largest_hub.withColumns({"rest": max_remaining, "floor": lit(0.0)}).drop(
            "broadest"
        )
    )
