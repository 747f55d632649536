"""Parsing and transformations for link tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    sqrt,
    struct,
    when,
)

from linkloom.functions import link_lines
from linkloom.operators.skew import skew_join, with_group_aggregates
from linkloom.runtime.workspace import materialize


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``src`` and ``neighbors``, keeping only valid lines."""
    text = col("line_text")
    parsed = {
        "src": link_lines.parse_source_id(text),
        "neighbors": link_lines.targets(text),
    }
    return lines.filter(link_lines.is_valid(text)).withColumns(parsed).drop("line_text")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose ``line_text`` is neither valid nor blank."""
    return lines.filter(link_lines.is_malformed(col("line_text")))


def parse_adjacency_permissive(lines: DataFrame) -> DataFrame:
    """Parse valid lines into ``src`` and ``neighbors``, keeping ``line_text`` for malformed ones.

    The input is scanned once. Columns that do not apply to a line are null.
    """
    text = col("line_text")
    is_valid = col("valid")
    return lines.withColumn("valid", link_lines.is_valid(text)).select(
        when(is_valid, link_lines.parse_source_id(text)).alias("src"),
        when(is_valid, link_lines.targets(text)).alias("neighbors"),
        when(~is_valid & ~link_lines.is_blank(text), text).alias("line_text"),
    )


def explode_adjacency(adjacency: DataFrame) -> DataFrame:
    """Explode to one row per ``dst``, with its line's ``out_degree`` and 1-based ``link_no``."""
    other_columns = [column for column in adjacency.columns if column != "neighbors"]
    with_degree = adjacency.withColumn("out_degree", size("neighbors").cast("bigint"))
    # A plain explode makes Spark push down a filter for empty lists, which parses each line again.
    target = posexplode_outer("neighbors").alias("_place", "dst")
    edges = with_degree.select(*other_columns, "out_degree", target).filter(
        col("dst").isNotNull()
    )
    return edges.select(
        *other_columns, (col("_place") + 1).alias("link_no"), "dst", "out_degree"
    )


def with_normalized_weights(links: DataFrame, **weights: Column) -> DataFrame:
    """Normalize each named link weight by the total weight of the link's source.

    If no weights are given, links are weighted equally in a single ``share`` column. A null
    weight gives a null share, which excludes the link from rankings that use that column.
    """
    weights = weights or {"share": lit(1)}
    weighted = links.select(
        "src", "dst", *[w.alias(name) for name, w in weights.items()]
    )
    totals = with_group_aggregates(
        weighted, "src", **{f"_all_{name}": F.sum(name) for name in weights}
    )
    shares = [(col(name) / col(f"_all_{name}")).alias(name) for name in weights]
    return totals.select("src", "dst", *shares)


def reverse(links: DataFrame) -> DataFrame:
    """Reverse each link by swapping ``src`` and ``dst``."""
    return links.withColumns({"src": col("dst"), "dst": col("src")})


def both_ways(links: DataFrame) -> DataFrame:
    """Return every link and its reverse, scanning the input once."""
    forward = struct("src", "dst")
    backward = struct(col("dst").alias("src"), col("src").alias("dst"))
    other_columns = [column for column in links.columns if column not in ("src", "dst")]
    return links.select(inline(array(forward, backward)), *other_columns)


def to_simple_graph(links: DataFrame) -> DataFrame:
    """Return the distinct ``src`` and ``dst`` pairs, excluding self-links."""
    return links.select("src", "dst").filter(col("src") != col("dst")).distinct()


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return one link in each direction for every linked pair of pages, excluding self-links."""
    canonical_links = links.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    return both_ways(to_simple_graph(canonical_links))


def degree_normalization_factors(neighbors: DataFrame, prior: float = 0.0) -> DataFrame:
    """Compute each page's ``scale`` as ``1 / sqrt(degree + prior)`` from its ``neighbors``.

    Multiplying the scales of a link's endpoints gives a weight that decreases with both degrees.
    """
    by_page = neighbors.groupBy(col("src").alias("page_id"))
    return by_page.agg((1 / sqrt(count("*") + prior)).alias("scale"))


def linked_pages(links: DataFrame) -> DataFrame:
    """Return the distinct ``page_id`` values that appear as a link source or target."""
    return links.select(explode(array("src", "dst")).alias("page_id")).distinct()


def prefix_page_columns(pages: DataFrame, prefix: str) -> DataFrame:
    """Rename ``page_id`` to ``prefix`` and every other column to ``<prefix>_<name>``."""
    return pages.toDF(
        *[prefix if name == "page_id" else f"{prefix}_{name}" for name in pages.columns]
    )


def join_ends(links: DataFrame, pages: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``pages`` to both link endpoints; column ``x`` becomes ``src_x`` and ``dst_x``."""
    joined = links
    for endpoint in ("dst", "src"):
        joined = skew_join(
            joined, prefix_page_columns(pages, endpoint), endpoint, how, probe=links
        )
    return joined


def induced_subgraph(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the links with both endpoints in ``pages``."""
    return join_ends(links, pages.select("page_id"), "semi").select(*links.columns)


def induced_subgraph_from_adjacency(
    adjacency: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return the links among ``pages``, with ``share`` renormalized per adjacency line."""
    page_ids = pages.select("page_id")
    lines = skew_join(adjacency, prefix_page_columns(page_ids, "src"), "src", "semi")
    lines = materialize(lines.withColumn("line", monotonically_increasing_id()))
    exploded = explode_adjacency(lines).select("line", "src", "dst")
    subgraph_links = materialize(
        skew_join(exploded, prefix_page_columns(page_ids, "dst"), "dst", "semi")
    )
    with_counts = with_group_aggregates(subgraph_links, "line", n_kept=count("dst"))
    return with_counts.select("src", "dst", (1 / col("n_kept")).alias("share"))
