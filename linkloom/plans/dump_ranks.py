"""Jobs that compute damped (``taxed``) and undamped (``ideal``) PageRank tables from a dump."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from linkloom.defaults import BETA, ITERATIONS
from linkloom.functions.numeric import ranking_order
from linkloom.functions.text import ascii_lower
from linkloom.operators.estimate import estimate_top_pages
from linkloom.operators.frames import unpivot_columns
from linkloom.operators.links import induced_subgraph_from_adjacency
from linkloom.operators.ordering import with_global_row_number, top_k_per_group
from linkloom.operators.ranking import (
    RankRule,
    IterationStats,
    taxed_ranking,
    build_uniform_ranking,
)
from linkloom.operators.reports import build_full_report
from linkloom.runtime.workspace import checkpoint, store_with_count, create_local_table
from linkloom.sources.dump import open_dump
from linkloom.sources.tables import write_table

log = logging.getLogger(__name__)


def ranks_taxation(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    iterations: int = ITERATIONS,
    beta: float = BETA,
) -> DataFrame:
    """Write the damped rank of every ranked page in a dump, for downstream jobs."""
    return write_table(
        open_dump(spark, data_dir).taxed_ranking(beta).run(iterations), output
    )


def ranks_ideal(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Write the undamped rank of every ranked page, using only the link file."""
    return write_table(
        open_dump(spark, data_dir).ideal_ranking().run(iterations), output
    )


def iteration_progress(
    spark: SparkSession, data_dir: str, *, iterations: int = ITERATIONS
) -> DataFrame:
    """Log the ranked page count and total rank as each undamped iteration finishes."""
    history: list[IterationStats] = []

    def record_stats(stats: IterationStats) -> None:
        log.info("iteration %d finished: %d pages hold a rank of %.9f", *stats)
        history.append(stats)

    open_dump(spark, data_dir).ideal_ranking().run_reporting(iterations, record_stats)
    return create_local_table(
        spark, history, "iteration INT, n_ranked BIGINT, total_rank DOUBLE"
    )


def compare_variants(
    spark: SparkSession,
    data_dir: str,
    *,
    iterations: int = ITERATIONS,
    beta: float = BETA,
) -> DataFrame:
    """Compare each page's rank and position with and without damping."""
    ranks = open_dump(spark, data_dir).both_rankings(beta).run(iterations)
    comparison = ranks.toDF("page_id", "ideal_rank", "taxed_rank")
    for variant, position_col in (
        ("ideal", "ideal_position"),
        ("taxation", "taxed_position"),
    ):
        variant_ranks = ranks.select("page_id", variant).dropna()
        positions = with_global_row_number(
            variant_ranks, ranking_order(variant), position_col
        ).drop(variant)
        comparison = comparison.join(positions, "page_id", "left")
    return comparison.withColumn(
        "places_gained", col("ideal_position") - col("taxed_position")
    )


def damping_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    beta_percents: Sequence[int] = (50, 70, 85, 95),
    k: int = 100,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Rank a dump with several damping factors to measure the sensitivity of its top ``k`` pages.

    All factors are computed in a single run. ``usual_position`` is the page's position at the
    default damping factor, if it is in the top ``k`` there.
    """
    dump = open_dump(spark, data_dir)
    rank_columns = {percent: f"rank_{percent}" for percent in beta_percents}
    rules = [
        RankRule.taxed(dump.n_titles, percent / 100, rank_columns[percent])
        for percent in rank_columns
    ]
    ranks = build_uniform_ranking(
        dump.links, dump.titled_ids, dump.n_titles, *rules
    ).run(iterations)
    unpivoted = unpivot_columns(ranks, rank_columns, "beta_percent", "rank")
    top_pages = top_k_per_group(unpivoted, ["beta_percent"], ranking_order(), k)
    default_position = F.max(
        when(col("beta_percent") == round(100 * BETA), col("position"))
    )
    return top_pages.select(
        "beta_percent",
        "position",
        "page_id",
        "rank",
        default_position.over(Window.partitionBy("page_id")).alias("usual_position"),
    )


def keyword_subgraph_ranks(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = "harbor",
    iterations: int = ITERATIONS,
    beta: float = BETA,
) -> DataFrame:
    """Rank the pages whose title contains a keyword, using only the links among them."""
    dump = open_dump(spark, data_dir)
    has_keyword = ascii_lower(col("title")).contains(ascii_lower(lit(keyword)))
    selected, n_selected = store_with_count(checkpoint, dump.titles.filter(has_keyword))
    links = induced_subgraph_from_adjacency(dump.adjacency, selected)
    return build_full_report(
        taxed_ranking(links, selected, n_selected, beta).run(iterations), selected
    )


def top_pages_estimate(
    spark: SparkSession, data_dir: str, *, k: int = 100
) -> DataFrame:
    """Estimate the top ``k`` pages by damped rank, propagating only significant changes."""
    return estimate_top_pages(open_dump(spark, data_dir).taxed_ranking(), k)
