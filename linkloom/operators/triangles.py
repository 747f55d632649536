"""Link reciprocity and triangle counting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    least,
    size,
    struct,
    try_divide,
)

from linkloom.operators.links import prefix_page_columns, join_ends
from linkloom.operators.skew import skew_join
from linkloom.runtime.workspace import materialize


def compute_link_exchange_signals(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute neighbor, mutual link and triangle counts, reciprocity and clustering per page."""
    min_id = least("src", "dst").alias("low")
    max_id = greatest("src", "dst").alias("high")
    is_forward = col("src") < col("dst")
    pairs = links.filter(col("src") != col("dst")).groupBy(min_id, max_id)
    edges = materialize(
        pairs.agg(bool_or(is_forward), bool_or(~is_forward)).toDF(
            "src", "dst", "forth", "back"
        )
    )
    endpoints = explode(create_map("src", "forth", "dst", "back")).alias(
        "page_id", "links_out"
    )
    counts = materialize(
        edges.select(endpoints, "forth", "back")
        .groupBy("page_id")
        .agg(
            count("*").alias("n_neighbors"),
            count_if(col("forth") & col("back")).alias("n_mutual"),
            count_if("links_out").alias("n_targets"),
        )
    )
    triangles = count_triangles(
        edges.select("src", "dst"), counts.select("page_id", "n_neighbors")
    )
    signals = pages.select("page_id").join(counts, "page_id", "left")
    signals = signals.join(triangles, "page_id", "left").fillna(0)
    n_neighbors = col("n_neighbors").cast("double")
    return signals.select(
        "page_id",
        "n_neighbors",
        "n_mutual",
        "n_triangles",
        try_divide("n_mutual", "n_targets").alias("reciprocity"),
        try_divide("n_triangles", n_neighbors * (n_neighbors - 1) / 2).alias(
            "clustering"
        ),
    )


def count_triangles(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return ``n_triangles`` per page with at least one, given deduplicated undirected edges.

    Each edge is oriented toward its higher-degree endpoint, according to ``degrees``. This bounds
    the out-degree by ``sqrt(2 * edges)`` even for hubs, so the adjacency lists are safe to
    collect. Triangles are found by intersecting the adjacency lists of each edge's endpoints.
    """
    endpoint_keys = [
        struct(
            col(f"{endpoint}_n_neighbors").alias("n_neighbors"),
            col(endpoint).alias("id"),
        )
        for endpoint in ("src", "dst")
    ]
    oriented_edges = join_ends(edges, degrees).select(
        least(*endpoint_keys)["id"].alias("page_id"),
        greatest(*endpoint_keys)["id"].alias("to"),
    )
    adjacency = materialize(
        oriented_edges.groupBy("page_id").agg(collect_list("to").alias("ahead"))
    )

    candidates = prefix_page_columns(adjacency, "src").filter(size("src_ahead") > 1)
    candidates = candidates.select("*", explode("src_ahead").alias("dst"))
    joined = skew_join(candidates, prefix_page_columns(adjacency, "dst"), "dst")
    common_neighbor = explode(array_intersect("src_ahead", "dst_ahead")).alias("third")
    triangle_vertices = joined.select("src", "dst", common_neighbor).select(
        explode(array("src", "dst", "third")).alias("page_id")
    )
    return triangle_vertices.groupBy("page_id").agg(count("*").alias("n_triangles"))
