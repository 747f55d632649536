"""Streaming jobs that keep the graph and its derived metrics up to date with link changes."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import DataStreamWriter

from linkloom.defaults import TOP_K
from linkloom.operators.ranking import taxed_ranking
from linkloom.operators.reports import build_top_report
from linkloom.runtime.workspace import checkpoint, materialize, create_local_table
from linkloom.sources.commits import CommitLog
from linkloom.sources.edge_table import EdgeTable
from linkloom.sources.keyed_table import MergeOnReadTable
from linkloom.sources.store import GraphStore
from linkloom.sources.text import write_report
from linkloom.streaming.base import StreamJob, for_each_batch

MAX_RETAINED_REPORTS = 100


class LiveGraphJob(StreamJob):
    """Merges each batch of changes into an edge table initialized from the store's links."""

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, store: GraphStore
    ) -> None:
        super().__init__(spark, inbox, folder)
        self.store = store

    def edges(self, spark: SparkSession | None = None) -> EdgeTable:
        """Return the edge table. A micro-batch passes its own session to isolate its config."""
        return EdgeTable(spark or self.spark, f"{self.folder}/edges")

    def prepare(self) -> None:
        """Initialize the tables, unless a previous run already did."""
        self.edges().start(self.store.links)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. After a failure, this is retried with the same batch."""

    def writers(self) -> Iterator[tuple[str, DataStreamWriter]]:
        self.prepare()
        yield "changes", for_each_batch(self.changes(), self.process)


class InlinkCountsJob(LiveGraphJob):
    """Maintains each page's count of distinct linking pages, and how many were gained and lost.

    Counts are updated incrementally: each batch adds its net delta to the stored values, so a
    page's other links are never recounted.
    """

    @property
    def counts(self) -> MergeOnReadTable:
        """Table with one row per target page; ``changed`` flags targets of a valid change."""
        schema = "page_id BIGINT, linkers_before BIGINT, gained BIGINT, lost BIGINT, changed BOOLEAN"
        return MergeOnReadTable(
            self.spark, f"{self.folder}/counts", schema, ["page_id"]
        )

    def prepare(self) -> None:
        super().prepare()
        zero = lit(0).cast("bigint")
        initial_edges_df = self.edges().pairs.read().filter("at_start")
        counts_df = initial_edges_df.groupBy(col("dst_id").alias("page_id")).agg(
            count("*").alias("linkers_before"),
            zero.alias("gained"),
            zero.alias("lost"),
            lit(False).alias("changed"),
        )
        self.counts.replace(counts_df, 0)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        edge_table = self.edges(batch_df.sparkSession)
        resolved_df = edge_table.decide(batch_df)
        edge_delta = col("present").cast("int") - col("was_present").cast("int")

        def sum_delta_if(condition: Column) -> Column:
            return F.sum(when(condition, edge_delta).otherwise(0))

        deltas_df = resolved_df.groupBy(col("dst_id").alias("page_id")).agg(
            lit(0).cast("bigint").alias("linkers_before"),
            sum_delta_if(~col("at_start")).alias("gained"),
            (-sum_delta_if(col("at_start"))).alias("lost"),
        )
        updated_df = self.counts.plus(deltas_df)
        # Commit the counts first: until the edges are committed, a retry computes the same deltas.
        self.counts.upsert(updated_df.withColumn("changed", lit(True)), batch_id + 1)
        edge_table.apply(resolved_df)

    def result(self) -> DataFrame:
        current = (col("linkers_before") + col("gained") - col("lost")).alias(
            "linkers_now"
        )
        changed_df = self.counts.read().filter("changed")
        return changed_df.select("page_id", "linkers_before", current, "gained", "lost")


class LiveTopPagesJob(LiveGraphJob):
    """Recomputes PageRank on the current links after each batch and publishes the top pages.

    Each report is committed atomically under ``reports``, with ``table`` and ``text``
    subdirectories, so readers never see a partial report.
    """

    _SCHEMA = "position INT, page_id BIGINT, title STRING, rank DOUBLE"

    @property
    def reports(self) -> CommitLog:
        """Commit log of published reports, versioned by batch ID."""
        return CommitLog(self.spark, f"{self.folder}/reports")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.reports.has_reached(batch_id):
            return
        edge_table = self.edges(batch_df.sparkSession)
        edge_table.apply(edge_table.decide(batch_df))
        links_df = materialize(edge_table.links())
        ranks_df = taxed_ranking(
            links_df, self.store.page_ids, self.store.n_pages
        ).run()
        report_df = checkpoint(build_top_report(ranks_df, self.store.titles, TOP_K))

        def write_outputs(path: str) -> None:
            report_df.write.parquet(f"{path}/table")
            write_report(report_df, f"{path}/text", TOP_K)

        self.reports.commit(batch_id, write_outputs)
        self.reports.expire(
            keep=islice(self.reports.newest_first(), MAX_RETAINED_REPORTS)
        )

    def result(self) -> DataFrame:
        latest_commit = self.reports.latest()
        if latest_commit is None:
            return create_local_table(self.spark, [], self._SCHEMA)
        return self.spark.read.schema(self._SCHEMA).parquet(
            f"{latest_commit.path}/table"
        )
