"""Search and recommendation tables derived from ranks and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.defaults import TOP_K
from linkloom.operators.cocitation import find_top_cocited
from linkloom.operators.search import (
    top_anchor_texts,
    top_ranked_per_topic,
    build_inverted_index,
)
from linkloom.sources.dump import open_dump
from linkloom.sources.store import GraphStore
from linkloom.sources.tables import write_table


def top_pages_per_topic(
    spark: SparkSession, data_dir: str, *, k: int = TOP_K
) -> DataFrame:
    """Return each topic's top ``k`` pages by global taxed rank, with their share of its rank."""
    store = GraphStore(spark, data_dir)
    top_pages = top_ranked_per_topic(store.taxed_ranking().run(), store.tags, k)
    enriched = top_pages.join(store.table("topics"), "topic_id").join(
        store.titles, "page_id"
    )
    return enriched.select(
        "topic_id", "topic_name", "position", "page_id", "title", "rank", "topic_share"
    )


def title_search_index(
    spark: SparkSession, data_dir: str, *, output: str | None = None, k: int = 5
) -> DataFrame:
    """Write an inverted index from each title word to the top ``k`` pages that contain it."""
    dump = open_dump(spark, data_dir)
    return write_table(
        build_inverted_index(dump.taxed_ranking().run(), dump.titles, k), output
    )


def anchor_text_ranking(spark: SparkSession, data_dir: str, *, k: int = 3) -> DataFrame:
    """Return each page's top ``k`` anchor texts, weighted by the rank their links contribute."""
    store = GraphStore(spark, data_dir)
    return top_anchor_texts(store.links, store.taxed_ranking().run(), k)


def cocited_pages(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Return each page's top ``k`` related pages by co-citation similarity."""
    return find_top_cocited(GraphStore(spark, data_dir).links, k)
