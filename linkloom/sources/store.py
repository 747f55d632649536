"""Reader for a graph store: a page catalog and edge table with sparse ids, plus related tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from linkloom.defaults import BETA
from linkloom.operators import ranking
from linkloom.operators.links import (
    join_ends,
    linked_pages,
    induced_subgraph,
    with_normalized_weights,
)
from linkloom.operators.skew import skew_join
from linkloom.runtime.session import is_broadcastable
from linkloom.runtime.workspace import (
    checkpoint,
    store_with_count,
    materialize,
    release,
)
from linkloom.sources.tables import read_table


class GraphStore:
    """The graph tables in one folder. Derived data is computed lazily and cached."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def table(self, table_name: str) -> DataFrame:
        """Read one of the store's tables without transforming it."""
        return read_table(self.spark, self.folder, table_name)

    @cached_property
    def catalog(self) -> DataFrame:
        """The page catalog, with one row per page."""
        return self.table("page_catalog")

    @property
    def page_ids(self) -> DataFrame:
        """``page_id`` of every page in the catalog."""
        return self.catalog.select("page_id")

    @property
    def titles(self) -> DataFrame:
        """``page_id`` and ``title`` of every page in the catalog."""
        return self.catalog.select("page_id", "title")

    @cached_property
    def n_pages(self) -> int:
        """The number of pages in the catalog."""
        return self.catalog.count()

    @cached_property
    def links(self) -> DataFrame:
        """Links with non-null ``src`` and ``dst``, including all other columns."""
        links_df = self.table("page_links").withColumnsRenamed(
            {"src_id": "src", "dst_id": "dst"}
        )
        return links_df.filter(col("src").isNotNull() & col("dst").isNotNull())

    @cached_property
    def internal_links(self) -> DataFrame:
        """``src`` and ``dst`` of every link with both endpoints in the catalog.

        When the catalog is too large to broadcast, the set of ids missing from it is usually
        small enough, so anti-joining on those avoids shuffling the links.
        """
        links_df = self.links.select("src", "dst")
        if is_broadcastable(self.page_ids):
            return materialize(induced_subgraph(links_df, self.catalog))
        missing_ids_df = materialize(
            linked_pages(links_df).join(self.page_ids, "page_id", "anti")
        )
        internal_df = materialize(
            join_ends(links_df, missing_ids_df, "anti").select("src", "dst")
        )
        release(missing_ids_df)
        return internal_df

    @property
    def verdicts(self) -> DataFrame:
        """The latest good or spam ``verdict`` per ``page_id``, ignoring other verdicts."""
        labeled_df = self.table("page_reviews").filter(
            col("verdict").isin("good", "spam")
        )
        latest_verdict = max_by("verdict", struct("reviewed_at", "review_id"))
        return labeled_df.groupBy("page_id").agg(latest_verdict.alias("verdict"))

    @cached_property
    def tags(self) -> DataFrame:
        """Distinct ``page_id`` and ``topic_id`` pairs whose page and topic both exist."""
        tags_df = skew_join(
            self.table("page_topics"),
            self.table("topics").select("topic_id"),
            "topic_id",
            "semi",
        )
        return materialize(tags_df.distinct().join(self.page_ids, "page_id", "semi"))

    def taxed_ranking(self, beta: float = BETA) -> ranking.Ranking:
        """Build PageRank with taxation over all links, initialized uniformly over catalog pages."""
        return ranking.taxed_ranking(
            with_normalized_weights(self.links), self.page_ids, self.n_pages, beta
        )

    def ideal_ranking(self) -> ranking.Ranking:
        """Build PageRank without taxation over all links, initialized uniformly over source pages."""
        sources_df, n_sources = store_with_count(
            checkpoint, self.links.select("src").distinct()
        )
        return ranking.ideal_ranking(
            with_normalized_weights(self.links), sources_df, n_sources
        )
