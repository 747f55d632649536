"""Jobs that profile a graph before it is ranked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from linkloom.operators.degrees import degree_histogram, compute_degrees, count_links
from linkloom.operators.quality import find_missing_targets
from linkloom.operators.redirects import resolve_redirect_chains
from linkloom.sources.dump import open_dump
from linkloom.sources.store import GraphStore


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every redirect chain to its final page, flagging broken chains and cycles."""
    return resolve_redirect_chains(GraphStore(spark, data_dir).catalog)


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List link targets that are missing from the catalog; they act as rank sinks."""
    store = GraphStore(spark, data_dir)
    return find_missing_targets(store.links, store.catalog)


def page_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's in-degree and out-degree, and flag dead ends and orphans."""
    store = GraphStore(spark, data_dir)
    no_in_links = col("in_links") == 0
    no_out_links = col("out_links") == 0
    role = (
        when(no_in_links & no_out_links, "isolated")
        .when(no_out_links, "dead_end")
        .when(no_in_links, "orphan")
        .otherwise("linked")
    )
    return compute_degrees(store.links, store.catalog).select(
        "page_id",
        col("listed").alias("in_catalog"),
        "in_links",
        "out_links",
        "in_pages",
        "out_pages",
        role.alias("role"),
    )


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions of a dump's pages."""
    dump = open_dump(spark, data_dir)
    pages = dump.titled_ids.union(dump.adjacency.select("src"))
    return degree_histogram(count_links(dump.links, pages))
