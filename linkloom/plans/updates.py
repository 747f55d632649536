"""Jobs that update links and ranks from link change events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros, when

from linkloom.defaults import BETA, ITERATIONS, TOP_K
from linkloom.functions.numeric import ranking_order
from linkloom.functions.times import week_start
from linkloom.operators.changes import (
    links_before_and_after,
    links_by_week,
    filter_valid_changes,
)
from linkloom.operators.flows import decompose_rank_changes
from linkloom.operators.frames import unpivot_columns, union_all
from linkloom.operators.history import build_validity_periods
from linkloom.operators.links import induced_subgraph, with_normalized_weights
from linkloom.operators.ordering import split_by_quantiles, top_k_per_group
from linkloom.operators.ranking import RankRule, build_uniform_ranking
from linkloom.operators.steady import compute_steady_state_ranks
from linkloom.runtime.workspace import (
    materialize,
    new_shared_path,
    scratch_scope,
    create_local_table,
)
from linkloom.sources.edge_table import EdgeTable
from linkloom.sources.keyed_table import MergeOnReadTable
from linkloom.sources.store import GraphStore
from linkloom.sources.tables import write_table

WEEKS_PER_RUN = 8
_WEEKLY_REPORT = "week_start DATE, position INT, page_id BIGINT, rank DOUBLE"


def merge_link_changes(
    spark: SparkSession, data_dir: str, *, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge link changes into a persisted edge table in batches and return its final state."""
    store = GraphStore(spark, data_dir)
    edges = EdgeTable(spark, output or new_shared_path(spark, "edges"))
    edges.start(store.links)
    for batch in split_by_quantiles(
        store.table("link_changes"), unix_micros("received_at"), batches
    ):
        edges.merge(batch)
    return edges.read()


def link_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each link's validity periods (SCD Type 2) for point-in-time queries of the graph.

    ``valid_from`` is null for a link in the initial graph, and ``valid_to`` is null for a link that
    still exists. Changes are applied in event-time order, regardless of arrival time.
    """
    store = GraphStore(spark, data_dir)
    with scratch_scope(spark):
        return write_table(
            build_validity_periods(store.links, store.table("link_changes")), output
        )


class RankedGraph:
    """A persisted edge table and the persisted steady-state ranks of its pages."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.edges = EdgeTable(spark, f"{folder}/edges")
        self.ranks = MergeOnReadTable(
            spark, f"{folder}/ranks", "page_id BIGINT, rank DOUBLE", ["page_id"]
        )

    def start(self, links: DataFrame, pages: DataFrame) -> None:
        """Initialize the edge table from ``links`` and rank ``pages``, unless already done."""
        self.edges.start(links)
        if self.ranks.commits.latest() is None:
            self._rank(pages, previous=None)

    def refresh(self, changes: DataFrame, pages: DataFrame) -> None:
        """Merge ``changes`` and recompute the ranks, warm-starting from the stored ones."""
        self.edges.merge(changes)
        self._rank(pages, previous=self.ranks.read())

    def _rank(self, pages: DataFrame, previous: DataFrame | None) -> None:
        links = materialize(induced_subgraph(materialize(self.edges.links()), pages))
        self.ranks.replace(
            compute_steady_state_ranks(links, pages, previous=previous).ranks
        )


def ranks_refresh_after_changes(
    spark: SparkSession, data_dir: str, *, graph: str | None = None
) -> DataFrame:
    """Refresh the stored ranks after link changes and return each page's rank before and after.

    Links and ranks are persisted in the ``graph`` directory and initialized first if missing.
    """
    store = GraphStore(spark, data_dir)
    ranked_graph = RankedGraph(spark, graph or new_shared_path(spark, "graph"))
    ranked_graph.start(store.links, store.page_ids)
    ranks_before = ranked_graph.ranks.read().toDF("page_id", "rank_before")
    ranked_graph.refresh(store.table("link_changes"), store.page_ids)
    return ranks_before.join(
        ranked_graph.ranks.read().toDF("page_id", "rank_after"), "page_id", "right"
    )


def rank_change_causes(
    spark: SparkSession,
    data_dir: str,
    *,
    iterations: int = ITERATIONS,
    beta: float = BETA,
) -> DataFrame:
    """Attribute each page's taxed rank change to added links, removed links or in-neighbor ranks.

    Links are deduplicated in the graphs before and after all changes. The four ``from_`` columns
    sum to ``rank_after`` minus ``rank_before``, where null means unranked and is treated as 0.
    """
    store = GraphStore(spark, data_dir)
    link_pairs = materialize(
        links_before_and_after(store.links, store.table("link_changes"))
    )
    return decompose_rank_changes(
        link_pairs, store.page_ids, store.n_pages, beta, iterations
    )


def top_pages_by_week(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = TOP_K,
    iterations: int = ITERATIONS,
    beta: float = BETA,
) -> DataFrame:
    """Return the top ``k`` pages of the graph as of the end of each week with changes.

    Weeks are ranked in batches, as separate columns over a single copy of the links.
    """
    store = GraphStore(spark, data_dir)
    changes = store.table("link_changes")

    def compute_weekly_top_pages(week_starts: Sequence[date]) -> DataFrame:
        share_cols = {monday: f"week_{monday.toordinal()}" for monday in week_starts}
        rank_cols = {monday: f"rank_{monday.toordinal()}" for monday in week_starts}
        link_pairs = materialize(links_by_week(store.links, changes, share_cols))
        links = with_normalized_weights(
            link_pairs, **{name: when(col(name), 1) for name in share_cols.values()}
        )
        rules = [
            RankRule.taxed(store.n_pages, beta, rank_cols[m], share_cols[m])
            for m in week_starts
        ]
        wide_ranks = build_uniform_ranking(
            links, store.page_ids, store.n_pages, *rules
        ).run(iterations)
        weekly_ranks = unpivot_columns(wide_ranks, rank_cols, "week_start", "rank")
        return top_k_per_group(weekly_ranks, ["week_start"], ranking_order(), k)

    weeks = (
        filter_valid_changes(changes)
        .select(week_start("changed_at").alias("monday"))
        .distinct()
    )
    week_starts = (row.monday for row in weeks.orderBy("monday").toLocalIterator())
    reports = [
        compute_weekly_top_pages(batch) for batch in batched(week_starts, WEEKS_PER_RUN)
    ]
    return union_all([create_local_table(spark, [], _WEEKLY_REPORT), *reports])
