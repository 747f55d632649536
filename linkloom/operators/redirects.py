"""Resolve redirects to their final target pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from linkloom.operators.frames import union_all
from linkloom.operators.links import prefix_page_columns, to_simple_graph
from linkloom.operators.skew import skew_join
from linkloom.runtime.workspace import materialize, store_with_metrics


def resolve_redirect_chains(catalog: DataFrame) -> DataFrame:
    """Return each redirect's ``status`` (ok, broken or loop), with ``final_id`` and ``hops`` if ok.

    Uses pointer jumping: each pass replaces a redirect's target with that target's own target,
    doubling the distance covered. Every pass resolves at least one redirect while any terminating
    chain is unresolved, so whatever remains after a pass without progress leads into a cycle.
    """
    status = col("status")
    redirects = catalog.select("page_id", col("redirect_to").alias("target")).dropna()
    target_types = catalog.select(
        col("page_id").alias("target"), col("redirect_to").isNull().alias("is_article")
    )
    initial_status = when(col("is_article"), "ok").when(
        col("is_article").isNull(), "broken"
    )
    next_state = skew_join(redirects, target_types, "target", "left").select(
        "page_id",
        "target",
        lit(1).cast("bigint").alias("hops"),
        initial_status.alias("status"),
    )
    n_unresolved = None
    while True:
        state, stats = store_with_metrics(
            materialize, next_state, n_open=count_if(status.isNull())
        )
        if stats["n_open"] in (0, n_unresolved):
            break
        n_unresolved = stats["n_open"]
        successors = state.toDF("target", "next_target", "next_hops", "status")
        advanced = skew_join(
            state.filter(status.isNull()).drop("status"), successors, "target"
        ).select(
            "page_id",
            col("next_target").alias("target"),
            (col("hops") + col("next_hops")).alias("hops"),
            "status",
        )
        next_state = union_all([state.filter(status.isNotNull()), advanced])
    return state.select(
        "page_id",
        coalesce(status, lit("loop")).alias("status"),
        when(status == "ok", col("target")).alias("final_id"),
        when(status == "ok", col("hops")).cast("int").alias("hops"),
    )


def select_articles(catalog: DataFrame) -> DataFrame:
    """Return the ``page_id`` of every page that is not a redirect."""
    return catalog.filter(col("redirect_to").isNull()).select("page_id")


def resolve_article_links(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct links between different articles, after resolving redirected targets."""
    identity_mapping = select_articles(catalog).withColumn("final_id", col("page_id"))
    redirect_mapping = (
        resolve_redirect_chains(catalog).select("page_id", "final_id").dropna()
    )
    target_lookup = prefix_page_columns(
        union_all([identity_mapping, redirect_mapping]), "dst"
    )
    pairs = links.select("src", "dst")
    matched = skew_join(pairs, target_lookup, "dst")
    resolved = matched.select("src", col("dst_final_id").alias("dst"))
    sources = prefix_page_columns(select_articles(catalog), "src")
    return to_simple_graph(skew_join(resolved, sources, "src", "semi", probe=pairs))
