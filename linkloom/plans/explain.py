"""Jobs that compute ranking diagnostics and quality metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from linkloom.defaults import BETA, ITERATIONS
from linkloom.functions.numeric import or_zero, rounded_sort_key
from linkloom.operators import diagnostics, statistics
from linkloom.operators.degrees import count_in_links
from linkloom.operators.flows import compute_topic_flows
from linkloom.operators.frames import unpivot_columns
from linkloom.runtime.workspace import create_local_table
from linkloom.sources.dump import open_dump
from linkloom.sources.store import GraphStore


def rank_mass_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    iterations: int = ITERATIONS,
    beta: float = BETA,
) -> DataFrame:
    """Break down rank gains and losses per damped iteration, showing why ranks don't sum to 1."""
    dump = open_dump(spark, data_dir)
    return diagnostics.compute_mass_balance(
        dump.taxed_ranking(beta), dump.adjacency, iterations
    )


def rank_dropouts(
    spark: SparkSession,
    data_dir: str,
    *,
    iterations: int = ITERATIONS,
    beta: float = BETA,
) -> DataFrame:
    """List titled pages missing from the damped ranking, and the iteration that dropped each."""
    dump = open_dump(spark, data_dir)
    dropped = diagnostics.find_dropped_pages(dump.taxed_ranking(beta), iterations)
    enriched = dropped.join(dump.titles, "page_id").join(
        count_in_links(dump.links), "page_id", "left"
    )
    return enriched.select(
        "page_id",
        "title",
        "dropped_at",
        "last_rank",
        or_zero("in_links").alias("in_links"),
    )


def rank_convergence(
    spark: SparkSession,
    data_dir: str,
    *,
    iterations: int = ITERATIONS,
    beta: float = BETA,
) -> DataFrame:
    """Measure the rank change per iteration for the damped and undamped variants."""
    return diagnostics.compute_convergence_metrics(
        open_dump(spark, data_dir).both_rankings(beta), iterations
    )


def rank_contributors(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 3,
    iterations: int = ITERATIONS,
    beta: float = BETA,
) -> DataFrame:
    """List the top ``k`` contributors to each page's damped rank."""
    ranking = open_dump(spark, data_dir).taxed_ranking(beta)
    return diagnostics.top_contributors(ranking, k, iterations)


def rank_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of total damped rank held by the top pages."""
    return statistics.compute_concentration(
        open_dump(spark, data_dir).taxed_ranking().run()
    )


def rank_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    permilles: Sequence[int] = (10, 100, 250, 500, 750, 900, 990, 999),
) -> DataFrame:
    """Compute the rank percentiles that split pages into tiers."""
    return statistics.compute_percentiles(
        open_dump(spark, data_dir).taxed_ranking().run(), permilles
    )


def rank_vs_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of damped rank with in-link counts and with page views."""
    store = GraphStore(spark, data_dir)
    views = when(col("view_count") >= 0, col("view_count")).alias("views")
    pages = (
        store.taxed_ranking()
        .run()
        .join(store.catalog, "page_id")
        .join(count_in_links(store.links), "page_id")
        .select("page_id", rounded_sort_key("rank").alias("x"), "in_links", views)
    )
    measures = ("in_links", "views")
    points = unpivot_columns(pages, {name: name for name in measures}, "measure", "y")
    measures_df = create_local_table(
        spark, [(name,) for name in measures], "measure STRING"
    )
    correlations = measures_df.join(
        statistics.spearman_correlation(points, "measure"), "measure", "left"
    )
    return correlations.fillna(0, ["n_pages"])


def topic_rank_flow(
    spark: SparkSession,
    data_dir: str,
    *,
    iterations: int = ITERATIONS,
    beta: float = BETA,
) -> DataFrame:
    """Compute the flow of damped rank within and between topics.

    Pages without a topic are grouped under a null topic.
    """
    store = GraphStore(spark, data_dir)
    ranking = store.taxed_ranking(beta)
    return compute_topic_flows(ranking.links, ranking.run(iterations), store.tags)
