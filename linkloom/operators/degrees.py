"""Per-page link counts and degree distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    posexplode,
    when,
)

from linkloom.functions.numeric import or_zero
from linkloom.operators.frames import union_all


def count_in_links(links: DataFrame) -> DataFrame:
    """Return ``in_links`` for every page with at least one incoming link."""
    return links.groupBy(col("dst").alias("page_id")).agg(count("*").alias("in_links"))


def count_links(links: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Return ``in_links`` and ``out_links`` for every page that appears in ``links`` or ``pages``."""
    counts = _aggregate_degrees(
        links.select("src", "dst", lit(1).alias("copies")), pages
    )
    return counts.select("page_id", "in_links", "out_links")


def compute_degrees(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return per-page link counts and distinct neighbor counts (``in_pages`` and ``out_pages``).

    ``listed`` indicates whether the page is in ``pages``. ``self_links`` counts its links to
    itself, which count as both incoming and outgoing.
    """
    return _aggregate_degrees(
        links.groupBy("src", "dst").agg(count("*").alias("copies")), pages
    )


def _aggregate_degrees(pairs: DataFrame, pages: DataFrame | None) -> DataFrame:
    endpoints = pairs.select(
        posexplode(array("src", "dst")).alias("end", "page_id"),
        (col("src") == col("dst")).alias("to_self"),
        "copies",
    )
    is_outgoing = col("end") == 0
    is_incoming = col("end") == 1
    multiplicity = col("copies")
    return (
        (
            endpoints
            if pages is None
            else union_all([endpoints, pages.select("page_id")])
        )
        .groupBy("page_id")
        .agg(
            bool_or(col("end").isNull()).alias("listed"),
            or_zero(F.sum(when(is_incoming, multiplicity))).alias("in_links"),
            or_zero(F.sum(when(is_outgoing, multiplicity))).alias("out_links"),
            count_if(is_incoming).alias("in_pages"),
            count_if(is_outgoing).alias("out_pages"),
            or_zero(F.sum(when(is_outgoing & col("to_self"), multiplicity))).alias(
                "self_links"
            ),
        )
    )


def degree_histogram(counts: DataFrame) -> DataFrame:
    """Count pages per ``direction`` and ``degree``, with the fraction having at least that degree.

    The window stays small because L links produce at most about ``sqrt(2 L)`` distinct degrees.
    """
    degree_by_direction = create_map(lit("in"), "in_links", lit("out"), "out_links")
    histogram = (
        counts.select(explode(degree_by_direction).alias("direction", "degree"))
        .groupBy("direction", "degree")
        .agg(count("*").alias("n_pages"))
    )
    window = Window.partitionBy("direction")
    cumulative_count = F.sum("n_pages").over(window.orderBy(desc("degree")))
    return histogram.withColumn(
        "share_at_least", cumulative_count / F.sum("n_pages").over(window)
    )
