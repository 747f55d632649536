"""Aggregations of the rank that flows along links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from linkloom.defaults import BETA, ITERATIONS
from linkloom.functions.numeric import or_zero
from linkloom.operators.links import prefix_page_columns, with_normalized_weights
from linkloom.operators.propagation import advance, index_links
from linkloom.operators.ranking import (
    RankRule,
    validate_iterations,
    build_uniform_ranking,
)
from linkloom.operators.skew import skew_join, with_group_aggregates
from linkloom.runtime.workspace import checkpoint, materialize


def compute_topic_flows(
    links: DataFrame, ranks: DataFrame, tags: DataFrame
) -> DataFrame:
    """Compute the rank ``flow`` between topics and its ``share`` of the source topic's outflow.

    Each link carries its share of its source's rank. A page with several ``tags`` is split evenly
    across them, and an untagged page is attributed to the null topic.
    """
    tag_weights = with_group_aggregates(tags, "page_id", n_tags=count("topic_id"))
    tag_weights = materialize(
        tag_weights.select("page_id", "topic_id", (1 / col("n_tags")).alias("part"))
    )

    def apply_weight(value_col: str, weight_col: str) -> Column:
        return col(value_col) * coalesce(weight_col, lit(1.0))

    topic_ranks = ranks.join(tag_weights, "page_id", "left").withColumn(
        "rank", apply_weight("rank", "part")
    )
    # Pre-aggregate by target to avoid a cross product of source and target tags for every link.
    inflows = (
        skew_join(links, prefix_page_columns(topic_ranks, "src"), "src")
        .groupBy("dst", "src_topic_id")
        .agg(F.sum(col("src_rank") * col("share")).alias("received"))
    )
    flows = materialize(
        inflows.join(prefix_page_columns(tag_weights, "dst"), "dst", "left")
        .groupBy("src_topic_id", "dst_topic_id")
        .agg(F.sum(apply_weight("received", "dst_part")).alias("flow"))
    )
    totals = flows.groupBy("src_topic_id").agg(F.sum("flow")).toDF("topic_id", "total")
    flows_with_totals = flows.join(
        totals, col("src_topic_id").eqNullSafe(col("topic_id"))
    )
    return flows_with_totals.select(
        *flows.columns, try_divide("flow", "total").alias("share")
    )


def decompose_rank_changes(
    pairs: DataFrame,
    pages: DataFrame,
    n_pages: int,
    beta: float = BETA,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Compute each page's taxed PageRank in two graph versions and decompose the difference.

    The ``before`` and ``after`` columns of ``pairs`` flag whether a pair is linked in each version.
    Four components of the last iteration sum to the difference: rank gained from added links, rank
    lost from removed links, the change in rank from retained links, and the teleport term of a
    page that is ranked in only one version.
    """
    validate_iterations(iterations - 1)
    versions = ("before", "after")
    links = with_normalized_weights(
        pairs, **{name: when(col(name), 1) for name in versions}
    )
    old_rule, new_rule = (
        RankRule.taxed(n_pages, beta, f"rank_{name}", name) for name in versions
    )
    ranking = build_uniform_ranking(links, pages, n_pages, old_rule, new_rule)
    is_added = col("before").isNull()
    is_removed = col("after").isNull()
    delta = beta * (or_zero(new_rule.contribution()) - or_zero(old_rule.contribution()))

    def sum_delta_where(condition: Column) -> Column:
        return or_zero(F.sum(when(condition, delta)))

    def teleport_term(rule: RankRule) -> Column:
        return when(count(rule.contribution()) > 0, rule.teleport).otherwise(0.0)

    with index_links(links) as index:
        last_step = index.step(
            old_rule.update(),
            new_rule.update(),
            sum_delta_where(is_added).alias("from_added_links"),
            sum_delta_where(is_removed).alias("from_removed_links"),
            sum_delta_where(~is_added & ~is_removed).alias("from_kept_links"),
            (teleport_term(new_rule) - teleport_term(old_rule)).alias("from_teleport"),
        )
        decomposed = last_step(
            advance(ranking.start, ranking.step(index), iterations - 1)
        )
        return checkpoint(
            decomposed.dropna(how="all", subset=[old_rule.column, new_rule.column])
        )
