"""Search indexes that map words and topics to the top-ranked pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, try_divide

from linkloom.functions.numeric import ranking_order, or_zero
from linkloom.functions.text import normalize_anchor_text, tokenize_title
from linkloom.operators.links import prefix_page_columns
from linkloom.operators.ordering import top_k_per_group
from linkloom.operators.skew import skew_join
from linkloom.runtime.workspace import materialize


def build_inverted_index(ranks: DataFrame, titles: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` pages per title ``word``; ``n_matches`` counts all its ranked pages."""
    word = explode(tokenize_title(col("title"))).alias("word")
    postings = materialize(
        ranks.join(titles, "page_id").select(word, "page_id", "rank")
    )
    match_counts = postings.groupBy("word").agg(count("*").alias("n_matches"))
    top_pages = top_k_per_group(postings, ["word"], ranking_order(), k)
    return top_pages.join(match_counts, "word").select(
        "word", "position", "page_id", "rank", "n_matches"
    )


def top_anchor_texts(links: DataFrame, ranks: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` anchor texts per target page, by the rank their links contribute."""
    sources = (
        links.groupBy("src").count().join(prefix_page_columns(ranks, "src"), "src")
    )
    link_weights = sources.select(
        "src", (col("src_rank") / col("count")).alias("weight")
    )
    anchor_links = links.select(
        "src",
        col("dst").alias("page_id"),
        normalize_anchor_text(col("anchor_text")).alias("phrase"),
    ).filter(col("phrase") != "")
    phrases = (
        skew_join(anchor_links, link_weights, "src", "left", probe=links)
        .groupBy("page_id", "phrase")
        .agg(count("*").alias("n_links"), or_zero(F.sum("weight")).alias("weight"))
    )
    top_phrases = top_k_per_group(
        phrases, ["page_id"], ranking_order("weight", "phrase"), k
    )
    return top_phrases.select("page_id", "position", "phrase", "n_links", "weight")


def top_ranked_per_topic(ranks: DataFrame, tags: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` tagged pages per topic, with their share of the topic's total rank."""
    tagged = tags.join(ranks, "page_id")
    totals = tagged.groupBy("topic_id").agg(F.sum("rank").alias("topic_rank"))
    top_pages = top_k_per_group(tagged, ["topic_id"], ranking_order(), k).join(
        totals, "topic_id"
    )
    return top_pages.withColumn("topic_share", try_divide("rank", "topic_rank")).drop(
        "topic_rank"
    )
