"""The stages of the first damped PageRank iteration on a dump, for tracing how ranks are derived.

Each job returns one intermediate table of the computation that the full ranking repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from linkloom.defaults import BETA, TOP_K
from linkloom.functions.link_lines import is_valid
from linkloom.operators.frames import unpivot_columns
from linkloom.operators.links import explode_adjacency
from linkloom.operators.ranking import RankRule
from linkloom.operators.reports import top_ranked_pages, build_top_report
from linkloom.operators.skew import skew_join
from linkloom.plans.top_pages import publish_top_pages
from linkloom.runtime.workspace import new_shared_path, create_local_table
from linkloom.sources.dump import Dump, open_dump
from linkloom.sources.text import read_report


def count_link_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid link lines, the denominator of the undamped initial rank."""
    lines = open_dump(spark, data_dir).link_lines
    return lines.agg(count_if(is_valid(col("line_text"))).alias("n_pages"))


def count_titled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the title lines, the denominator of the damped initial rank and teleport term."""
    return create_local_table(
        spark, [(open_dump(spark, data_dir).n_titles,)], "n_pages BIGINT"
    )


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the initial ranks of the damped and undamped variants."""
    ranking = open_dump(spark, data_dir).both_rankings()
    variants = {rule.column: rule.column for rule in ranking.rules}
    return unpivot_columns(ranking.start, variants, "variant", "rank")


def join_links_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every link whose source is ranked, with that rank and its line's out-degree."""
    return _links_with_source_rank(open_dump(spark, data_dir))


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each link's rank contribution to its target."""
    return _contributions(open_dump(spark, data_dir))


def sum_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the incoming contributions per page, before damping."""
    return _received(open_dump(spark, data_dir))


def apply_taxation(
    spark: SparkSession, data_dir: str, *, beta: float = BETA
) -> DataFrame:
    """Apply the damping factor to each page's incoming rank and add the teleport term."""
    return _taxed_ranks(open_dump(spark, data_dir), beta)


def top_k(spark: SparkSession, data_dir: str, *, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` pages after the first iteration, including untitled pages."""
    return top_ranked_pages(_taxed_ranks(open_dump(spark, data_dir), BETA), k)


def attach_titles(spark: SparkSession, data_dir: str, *, k: int = TOP_K) -> DataFrame:
    """Join titles to the top ``k`` pages after the first iteration, dropping untitled pages."""
    dump = open_dump(spark, data_dir)
    return build_top_report(_taxed_ranks(dump, BETA), dump.titles, k)


def write_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the first iteration's report as text, then read it back and return its lines."""
    output = output or new_shared_path(spark, "report")
    publish_top_pages(open_dump(spark, data_dir), "taxation", output, iterations=1)
    return read_report(spark, output)


def _links_with_source_rank(dump: Dump) -> DataFrame:
    edges = explode_adjacency(dump.adjacency).select("src", "dst", "out_degree")
    return skew_join(edges, dump.taxed_ranking().start.toDF("src", "rank"), "src")


def _contributions(dump: Dump) -> DataFrame:
    weighted_links = _links_with_source_rank(dump).withColumn(
        "share", 1 / col("out_degree")
    )
    return weighted_links.select("dst", RankRule().contribution().alias("contribution"))


def _received(dump: Dump) -> DataFrame:
    by_target = _contributions(dump).groupBy(col("dst").alias("page_id"))
    return by_target.agg(F.sum("contribution").alias("rank"))


def _taxed_ranks(dump: Dump, beta: float) -> DataFrame:
    rule = RankRule.taxed(dump.n_titles, beta)
    return _received(dump).withColumn("rank", rule.after_tax(col("rank")))
